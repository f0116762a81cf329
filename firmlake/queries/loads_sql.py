"""The results of `firmlake.queries.loads` in DuckDB SQL.

The jobs go from one stored state to the next. Here the states after all runs are derived at once,
side by side, and told apart by the column `run`.
"""

from firmlake.queries import marts_sql, staging_sql
from firmlake.queries.marts_sql import FCT_ACTIVE_COMPANIES, build_fact_sql
from firmlake.queries.staging_sql import (
    CLEANED_COMPANIES,
    CLEANED_PARTNERS,
    CLEANED_SITES,
    CLEANED_TAX_OPTIONS,
    latest,
)
from firmlake.queries.standardise_sql import HAS_KEY, parse_amount, code, strip, text
from firmlake.sources.layouts import LAYOUTS

_REGISTRY_TABLES = ("empresas", "estabelecimentos", "socios", "simples")
_PARTNER_KEY = "cnpj_basico, documento_socio, cod_qualificacao_socio"

MODELS = {
    "stg_companies": staging_sql.STG_COMPANIES,
    "stg_sites": staging_sql.STG_SITES,
    "stg_partners": staging_sql.STG_PARTNERS,
    "stg_tax_regime": staging_sql.STG_TAX_REGIME,
    "stg_activities": staging_sql.STG_ACTIVITIES,
    "stg_legal_forms": staging_sql.STG_LEGAL_FORMS,
    "stg_enrichment": staging_sql.STG_ENRICHMENT,
    "dim_activity": marts_sql.DIM_ACTIVITY,
    "dim_legal_form": marts_sql.DIM_LEGAL_FORM,
    "dim_company": marts_sql.DIM_COMPANY,
    "fct_active_companies": FCT_ACTIVE_COMPANIES,
}


def override_tables(query: str, tables: dict[str, str]) -> str:
    """`query` with some of its input tables replaced by other queries."""
    replacements = ", ".join(f"new_{name} AS ({rows})" for name, rows in tables.items())
    renamed = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return f"WITH {replacements} SELECT * FROM (WITH {renamed} SELECT * FROM ({query}))"


def with_row_count(fact: str, rows: str, name: str) -> str:
    """`fact` with the number of `rows` of each company."""
    return f"""
    SELECT f.*, ifnull(n, 0) AS {name} FROM ({fact}) f
    LEFT JOIN (SELECT cnpj_basico, count(*) AS n FROM ({rows}) GROUP BY 1) USING (cnpj_basico)
    """


def _run_dates_sql(tables) -> str:
    return " UNION ".join(f"SELECT DISTINCT dt AS run FROM {table}" for table in tables)


def _current(rows: str, table: str) -> str:
    """For each run, the `rows` of the last delivery that `table` had by then."""
    return f"""
    SELECT run, t.* FROM ({rows}) t JOIN (
        SELECT run, max(dt) AS dt FROM runs JOIN (SELECT DISTINCT dt FROM {table}) ON dt <= run
        GROUP BY run
    ) USING (dt)
    """


def _so_far(rows: str) -> str:
    """For each run, the `rows` of all deliveries up to it."""
    return f"SELECT run, t.* FROM ({rows}) t JOIN runs ON dt <= run"


HIGH_WATER_MARK = f"""
SELECT dt, mark, count(*) AS delivered_rows,
       count(*) FILTER (mark IS NULL OR carregado_em > mark) AS passed_rows,
       count(*) FILTER (carregado_em <= mark) AS skipped_rows
FROM estabelecimentos JOIN (
    SELECT dt, (SELECT max(carregado_em) FROM estabelecimentos WHERE dt < d.dt AND {HAS_KEY}) mark
    FROM (SELECT DISTINCT dt FROM estabelecimentos) d
) USING (dt)
GROUP BY dt, mark
"""

_SITE_BATCHES = latest(
    f"""
    SELECT s.* FROM ({CLEANED_SITES}) s JOIN ({HIGH_WATER_MARK}) USING (dt)
    WHERE mark IS NULL OR carregado_em > mark
    """,
    "dt, cnpj",
)

UPSERT_SITES = f"""
SELECT * EXCLUDE (dt) FROM ({_SITE_BATCHES})
QUALIFY cnpj IS NULL OR dt = max(dt) OVER (PARTITION BY cnpj)
"""

_SITES_BY_RUN = f"""
SELECT * FROM ({_so_far(_SITE_BATCHES)})
QUALIFY cnpj IS NULL OR dt = max(dt) OVER (PARTITION BY run, cnpj)
"""

_COMPANIES_BY_RUN = latest(_current(CLEANED_COMPANIES, "empresas"), "run, cnpj_basico")

_FACT_CANDIDATES = build_fact_sql(
    _COMPANIES_BY_RUN,
    _SITES_BY_RUN,
    latest(_current(CLEANED_PARTNERS, "socios"), f"run, {_PARTNER_KEY}"),
    latest(_current(CLEANED_TAX_OPTIONS, "simples"), "run, cnpj_basico"),
    key="run, cnpj_basico",
)

_FACT_BATCHES = f"""
WITH candidates AS MATERIALIZED ({_FACT_CANDIDATES})
SELECT * FROM candidates c
WHERE (carregado_em <= (SELECT max(carregado_em) FROM candidates WHERE run < c.run)) IS NOT TRUE
"""

UPSERT_FACT = f"""
WITH runs AS ({_run_dates_sql(_REGISTRY_TABLES)})
SELECT * EXCLUDE (run) FROM ({_FACT_BATCHES})
QUALIFY run = max(run) OVER (PARTITION BY cnpj_basico)
"""

_SITES_WITH_DISTRICT = CLEANED_SITES.replace(
    "r.carregado_em",
    f"if(dt >= '2024-04-01', {text('r.bairro')}, NULL) AS bairro, r.carregado_em",
)
_WIDE_SITES_BY_RUN = _SITES_BY_RUN.replace(CLEANED_SITES, _SITES_WITH_DISTRICT)

REFRESH_WITH_NEW_COLUMNS = with_row_count(
    f"""
    WITH runs AS ({_run_dates_sql(_REGISTRY_TABLES)})
    SELECT f.* EXCLUDE (run), if(run >= '2024-04-01', districts, NULL) AS qtd_bairros
    FROM ({_FACT_BATCHES}) f JOIN (
        SELECT run, cnpj_basico, count(DISTINCT bairro) AS districts
        FROM ({_WIDE_SITES_BY_RUN}) GROUP BY ALL
    ) USING (run, cnpj_basico)
    QUALIFY run = max(run) OVER (PARTITION BY cnpj_basico)
    """,
    f"FROM ({UPSERT_SITES.replace(CLEANED_SITES, _SITES_WITH_DISTRICT)}) WHERE bairro IS NOT NULL",
    "sites_with_bairro",
)

_REBUILT_FACT_BY_RUN = build_fact_sql(
    latest(_so_far(CLEANED_COMPANIES), "run, cnpj_basico"),
    latest(_so_far(CLEANED_SITES), "run, cnpj"),
    latest(_so_far(CLEANED_PARTNERS), f"run, {_PARTNER_KEY}"),
    latest(_so_far(CLEANED_TAX_OPTIONS), "run, cnpj_basico"),
    key="run, cnpj_basico",
)

UPSERT_FACT_WITH_RETRACTION = f"""
WITH runs AS ({_run_dates_sql(_REGISTRY_TABLES)}),
facts AS MATERIALIZED (
    SELECT *, row(*COLUMNS(* EXCLUDE (run, carregado_em))) AS content FROM ({_REBUILT_FACT_BY_RUN})
), before AS (
    SELECT next_run AS run, cnpj_basico, content FROM facts
    JOIN (SELECT run, lead(run) OVER (ORDER BY run) AS next_run FROM runs) USING (run)
    WHERE next_run IS NOT NULL
)
SELECT run AS dt, cnpj_basico,
       CASE WHEN before.content IS NULL THEN 'insert' WHEN facts.content IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       qtd_estabelecimentos_ativos, qtd_socios, capital_social
FROM facts FULL JOIN before USING (run, cnpj_basico)
WHERE facts.content IS DISTINCT FROM before.content
"""

COMPANY_STATES = f"""
SELECT {strip("r.cnpj_basico")} AS cnpj_basico, {text("r.razao_social")} AS razao_social,
       {parse_amount("r.capital_social", ".,")} AS capital_social, {strip("r.porte")} AS cod_porte,
       carregado_em, dt
FROM empresas r WHERE {HAS_KEY}
"""

SCD2_SNAPSHOT = f"""
SELECT cnpj_basico, razao_social, capital_social, cod_porte,
       cnpj_basico || '@' || epoch_us(valid_from) AS version_id, valid_from,
       lead(valid_from) OVER (PARTITION BY cnpj_basico ORDER BY valid_from) AS valid_to
FROM (
    SELECT *, to_timestamp(epoch(dt)) AS valid_from
    FROM ({latest(COMPANY_STATES, "dt, cnpj_basico")})
    WINDOW company AS (PARTITION BY cnpj_basico ORDER BY dt)
    QUALIFY row_number() OVER company = 1
         OR capital_social IS DISTINCT FROM lag(capital_social) OVER company
         OR cod_porte IS DISTINCT FROM lag(cod_porte) OVER company
)
"""

LAST_DELIVERY = {
    name: f"FROM {name} WHERE dt = (SELECT max(dt) FROM {name})" for name in LAYOUTS
}

FULL_REFRESH = with_row_count(
    override_tables(FCT_ACTIVE_COMPANIES, LAST_DELIVERY), SCD2_SNAPSHOT, "versions"
)

_RAW_ROWS = " UNION ALL ".join(
    _current(f"SELECT dt FROM {name}", name) for name in LAYOUTS
)

_FORMS_WITH_PARTNERS = f"""
SELECT DISTINCT lpad({code("codigo")}, 4, '0') AS cod_natureza_juridica, dt FROM naturezas
WHERE cod_natureza_juridica LIKE '2%' AND cod_natureza_juridica NOT IN ('2135', '2305', '2313')
"""

REFRESH_MONTHLY_DELIVERIES = f"""
WITH runs AS ({_run_dates_sql(LAYOUTS)}),
batches AS MATERIALIZED (SELECT * RENAME (run AS dt) FROM ({_FACT_BATCHES})),
facts AS MATERIALIZED (
    SELECT * FROM ({_so_far("FROM batches")})
    QUALIFY dt = max(dt) OVER (PARTITION BY run, cnpj_basico)
),
versions AS MATERIALIZED (
    SELECT * FROM ({SCD2_SNAPSHOT}) JOIN runs ON epoch(valid_from) <= epoch(run)
),
counted AS (
    SELECT run, 'raw' AS what FROM ({_RAW_ROWS})
    UNION ALL SELECT run, 'site' FROM ({_SITES_BY_RUN})
    UNION ALL SELECT run, 'company' FROM ({_COMPANIES_BY_RUN})
    UNION ALL SELECT run, 'fact' FROM facts
    UNION ALL SELECT dt, 'written' FROM batches
    UNION ALL SELECT run, 'version' FROM versions
    UNION ALL SELECT run, 'open' FROM versions WHERE (epoch(valid_to) <= epoch(run)) IS NOT TRUE
    UNION ALL SELECT run, 'partnerless' FROM facts
        JOIN ({_current(_FORMS_WITH_PARTNERS, "naturezas")}) USING (run, cod_natureza_juridica)
        WHERE qtd_socios = 0
)
SELECT run AS dt, count(*) FILTER (what = 'raw') AS raw_rows,
       count(*) FILTER (what = 'site') AS site_rows,
       count(*) FILTER (what = 'company') AS company_rows,
       count(*) FILTER (what = 'fact') AS fact_rows,
       count(*) FILTER (what = 'written') AS fact_rows_written,
       count(*) FILTER (what = 'version') AS history_rows,
       count(*) FILTER (what = 'open') AS open_versions,
       count(*) FILTER (what = 'partnerless') AS partnerless
FROM counted GROUP BY run
"""

PUBLISH_LAYERS = " UNION ALL ".join(f"""
    SELECT if('{name}' LIKE 'stg%', 'staging', 'marts') AS layer, '{name}' AS model,
           if(layer = 'marts' OR model = 'stg_sites', 'table', 'view') AS kind,
           count(*) AS row_count, least(count(*), 1) AS run_ids
    FROM ({rows})
    """ for name, rows in MODELS.items())

RAW_LOAD_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
           max(carregado_em) AS carregado_em
    FROM (SELECT [{", ".join(layout.columns)}] AS cells, carregado_em FROM {name})
    """ for name, layout in LAYOUTS.items())


def _orphan_counts_sql(per: str, same_group: str) -> str:
    details = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, dt, cnpj_basico FROM {name}"
        for name in _REGISTRY_TABLES[1:]
    )
    return f"""
    SELECT {per}, count(*) FILTER (known) AS kept_rows, count(*) FILTER (NOT known) AS dropped_rows,
           count(DISTINCT cnpj_basico) FILTER (NOT known) AS dropped_keys
    FROM (
        SELECT *, EXISTS (
            FROM empresas e WHERE e.cnpj_basico IS NOT DISTINCT FROM d.cnpj_basico AND {same_group}
        ) AS known
        FROM ({details}) d
    ) GROUP BY {per}
    """


RECONCILE_ORPHANS = _orphan_counts_sql("table_name, dt", "e.dt = d.dt")
RECONCILE_REPORT = _orphan_counts_sql("table_name", "true")
