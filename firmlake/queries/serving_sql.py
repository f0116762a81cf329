"""DuckDB SQL equivalents of the queries in `firmlake.queries.serving`."""

from firmlake.queries.loads_sql import SCD2_SNAPSHOT, override_tables
from firmlake.queries.marts_sql import FCT_ACTIVE_COMPANIES
from firmlake.queries.staging_sql import STG_PARTNERS, STG_SITES
from firmlake.queries.standardise_sql import HAS_KEY, strip
from firmlake.sources.layouts import LAYOUTS, REGISTRY

LAND_PARTITIONED = " UNION ALL ".join(f"""
    SELECT '{name}' AS entity, dt, count(*) AS stored_rows,
           count(*) FILTER (dt > DATE '2024-04-01') AS exposed_rows
    FROM {name} GROUP BY dt
    """ for name in LAYOUTS)

WRITE_CLUSTERED = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, month_start, count(*) AS n_rows,
           min({sort_key}) AS min_value, max({sort_key}) AS max_value
    FROM (SELECT *, date_trunc('month', {date_expr})::DATE AS month_start FROM ({query}))
    GROUP BY month_start
    """
    for model, query, date_expr, sort_key in (
        ("stg_sites", STG_SITES, "data_situacao_cadastral", "uf"),
        ("fct_active_companies", FCT_ACTIVE_COMPANIES, "data_inicio_atividade", "uf"),
        (
            "scd2_snapshot",
            SCD2_SNAPSHOT,
            "make_timestamp(epoch_us(valid_from))",
            "cnpj_basico",
        ),
        ("stg_partners", STG_PARTNERS, "NULL::DATE", "cnpj_basico"),
    )
)

_DELIVERY_DATES = " UNION ".join(f"SELECT dt FROM {layout.name}" for layout in REGISTRY)
_BEFORE_LAST_DELIVERY = {
    layout.name: f"FROM {layout.name} WHERE dt < (SELECT max(dt) FROM ({_DELIVERY_DATES}))"
    for layout in REGISTRY
}

OVERWRITE_PARTITIONS = f"""
SELECT date_trunc('month', data_inicio_atividade)::DATE AS month_start,
       sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
       bool_or(before <> after) AS rewritten
FROM (
    SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS before,
           count(*) FILTER (NOT is_old) AS after
    FROM (
        SELECT *, true AS is_old FROM ({override_tables(FCT_ACTIVE_COMPANIES, _BEFORE_LAST_DELIVERY)})
        UNION ALL SELECT *, false FROM ({FCT_ACTIVE_COMPANIES})
    ) GROUP BY ALL
) GROUP BY month_start
"""

SEGMENT_QUERY = f"""
SELECT cnpj_basico, razao_social, uf, cod_cnae_principal, data_inicio_atividade, capital_social
FROM ({FCT_ACTIVE_COMPANIES})
WHERE uf = 'SP' AND cod_cnae_principal = '5611201' AND data_inicio_atividade >= DATE '2015-01-01'
"""

SUMMARY_BY_STATE_ACTIVITY = f"""
SELECT uf, cod_cnae_principal, count(*) AS companies,
       sum(qtd_estabelecimentos_ativos)::BIGINT AS active_sites,
       sum(capital_social)::DECIMAL(28, 2) AS total_capital
FROM ({FCT_ACTIVE_COMPANIES}) GROUP BY 1, 2
"""

COMPANY_LOOKUP = f"""
SELECT cnpj_basico, ifnull(partners, 0) AS partners, ifnull(names, []) AS partner_names,
       ifnull(versions, 0) AS versions, first_capital, current_capital, current_since
FROM (SELECT DISTINCT {strip("r.cnpj_basico")} AS cnpj_basico FROM api_respostas r WHERE {HAS_KEY})
LEFT JOIN (
    SELECT cnpj_basico, count(*) AS partners,
           list(nome_socio ORDER BY nome_socio) FILTER (nome_socio IS NOT NULL) AS names
    FROM ({STG_PARTNERS}) GROUP BY 1
) USING (cnpj_basico)
LEFT JOIN (
    SELECT cnpj_basico, count(*) AS versions,
           first(capital_social ORDER BY valid_from) AS first_capital,
           max(capital_social) FILTER (valid_to IS NULL) AS current_capital,
           max(valid_from) FILTER (valid_to IS NULL) AS current_since
    FROM ({SCD2_SNAPSHOT}) GROUP BY 1
) USING (cnpj_basico)
"""

_EXPOSED_ROW_COUNTS = (
    f"SELECT 'raw', entity, dt, exposed_rows FROM ({LAND_PARTITIONED})"
)

PUBLISH_PARTITIONED_TABLES = f"""
FROM (
    SELECT CASE model WHEN 'stg_sites' THEN 'staging' WHEN 'scd2_snapshot' THEN 'snapshots'
                ELSE 'marts' END AS layer,
           replace(model, 'stg_partners', 'restricted_partner_export') AS table_name,
           month_start AS partition_start, n_rows
    FROM ({WRITE_CLUSTERED})
    UNION ALL {_EXPOSED_ROW_COUNTS}
    UNION ALL
    SELECT 'marts', 'summary_by_state_activity', NULL, count(*) FROM ({SUMMARY_BY_STATE_ACTIVITY})
) WHERE n_rows > 0
"""
