"""DuckDB SQL equivalents of the queries in `firmlake.queries.quality`."""

from firmlake.domains import STATES
from firmlake.models.fact import FACT_ATTRIBUTES
from firmlake.queries.loads_sql import MODELS, UPSERT_FACT
from firmlake.queries.marts_sql import COMPANIES_WITH_SITES, FCT_ACTIVE_COMPANIES
from firmlake.queries.staging_sql import (
    CLEANED_COMPANIES,
    CLEANED_SITES,
    CLEANED_TAX_OPTIONS,
    STG_ENRICHMENT,
)
from firmlake.queries.standardise_sql import code
from firmlake.sources.layouts import REGISTRY

_WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in MODELS.items()
)
_FACT = "fct_active_companies"

_UNIQUE_CHECKS = [
    ("stg_companies", "cnpj_basico"),
    ("stg_sites", "cnpj"),
    ("stg_tax_regime", "cnpj_basico"),
    ("stg_activities", "cod_cnae"),
    ("stg_legal_forms", "cod_natureza_juridica"),
    ("stg_enrichment", "cnpj_basico"),
    ("dim_activity", "cod_cnae"),
    ("dim_legal_form", "cod_natureza_juridica"),
    ("dim_company", "cnpj_basico"),
    (_FACT, "cnpj_basico"),
]
_NOT_NULL_CHECKS = [
    ("stg_companies", "cnpj_basico", "cnpj_basico"),
    ("stg_sites", "cnpj_basico", "cnpj_basico"),
    ("stg_sites", "cnpj", "cnpj_basico"),
    ("stg_partners", "cnpj_basico", "cnpj_basico"),
    ("stg_tax_regime", "cnpj_basico", "cnpj_basico"),
    ("stg_activities", "cod_cnae", "cod_cnae"),
    ("stg_legal_forms", "cod_natureza_juridica", "cod_natureza_juridica"),
    ("dim_activity", "cod_cnae", "cod_cnae"),
    ("dim_activity", "cod_secao", "cod_cnae"),
    ("dim_legal_form", "cod_natureza_juridica", "cod_natureza_juridica"),
    ("dim_legal_form", "exige_socios", "cod_natureza_juridica"),
    ("dim_company", "cnpj_basico", "cnpj_basico"),
    (_FACT, "cnpj_basico", "cnpj_basico"),
]
_ACCEPTED_VALUES_CHECKS = [
    ("stg_companies", "cod_porte", ("00", "01", "03", "05")),
    ("stg_sites", "cod_matriz_filial", ("1", "2")),
    ("stg_sites", "cod_situacao_cadastral", ("01", "02", "03", "04", "08")),
    ("stg_partners", "cod_tipo_socio", ("1", "2", "3")),
    (_FACT, "uf", STATES),
]
_RELATIONSHIP_CHECKS = [
    ("stg_sites", "cnpj_basico", "cnpj", "cnpj_basico FROM stg_companies"),
    (
        "stg_partners",
        "cnpj_basico",
        "documento_socio",
        "cnpj_basico FROM stg_companies",
    ),
    (_FACT, "cod_cnae_principal", "cnpj_basico", "cod_cnae FROM dim_activity"),
    (
        _FACT,
        "cod_natureza_juridica",
        "cnpj_basico",
        "cod_natureza_juridica FROM dim_legal_form",
    ),
]

# Queries that select each check's failing rows, keyed by check kind and then by (model, field).
_VIOLATION_QUERIES = {
    "unique": {
        (
            model,
            field,
        ): f"SELECT {field} FROM {model} GROUP BY 1 HAVING count({field}) > 1"
        for model, field in _UNIQUE_CHECKS
    },
    "not_null": {
        (model, field): f"SELECT {key} AS row_key FROM {model} WHERE {field} IS NULL"
        for model, field, key in _NOT_NULL_CHECKS
    },
    "accepted_values": {
        (model, field): f"""
            SELECT {field} AS bad_value, count(*) AS n_rows FROM {model}
            WHERE {field} NOT IN {values} GROUP BY 1"""
        for model, field, values in _ACCEPTED_VALUES_CHECKS
    },
    "relationships": {
        (model, field): f"""
            SELECT {key} AS row_key, {field} AS missing_value FROM {model}
            WHERE {field} IS NOT NULL AND {field} NOT IN (SELECT {parent_keys_sql})"""
        for model, field, key, parent_keys_sql in _RELATIONSHIP_CHECKS
    },
    "expression": {
        ("stg_companies", "capital_social"): """
            SELECT cnpj_basico, capital_social, NULL::TEXT AS cod_qualificacao_socio
            FROM stg_companies WHERE capital_social < 0""",
        ("stg_partners", ""): """
            SELECT cnpj_basico, NULL AS capital_social, cod_qualificacao_socio
            FROM stg_partners WHERE nome_socio IS NULL AND documento_socio IS NULL""",
    },
    "range": {
        (_FACT, field): f"""
            SELECT cnpj_basico, {field} AS bad_value, {min_value}::BIGINT AS min_value
            FROM {_FACT} WHERE {field} < {min_value}"""
        for field, min_value in (
            ("qtd_estabelecimentos_ativos", 1),
            ("qtd_socios", 0),
            ("anos_atividade", 0),
        )
    },
    "unique_combination": {("stg_sites", ""): """
            SELECT cnpj_basico, cnpj_ordem, count(*) AS n_rows FROM stg_sites
            GROUP BY 1, 2 HAVING n_rows > 1"""},
    "partnerless_companies": {(_FACT, ""): f"""
            SELECT cnpj_basico, cod_natureza_juridica, qtd_socios FROM {_FACT}
            WHERE qtd_socios = 0 AND cod_natureza_juridica IN (
                SELECT cod_natureza_juridica FROM dim_legal_form WHERE exige_socios
            )"""},
}


def _violations_sql(check_kind: str, columns: str = "*") -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{field}' AS field, * FROM ({query})"
        for (model, field), query in _VIOLATION_QUERIES[check_kind].items()
    )
    return f"{_WITH_MODELS} SELECT {columns} FROM ({union_sql})"


CHECK_NOT_NULL = _violations_sql("not_null")
CHECK_ACCEPTED_VALUES = _violations_sql("accepted_values")
CHECK_RELATIONSHIPS = _violations_sql("relationships")
CHECK_EXPRESSION = _violations_sql("expression", "* EXCLUDE (field)")
CHECK_RANGE = _violations_sql("range", "* EXCLUDE (model)")
CHECK_UNIQUE_COMBINATION = _violations_sql(
    "unique_combination", "* EXCLUDE (model, field)"
)
CHECK_PARTNERLESS_COMPANIES = _violations_sql(
    "partnerless_companies", "* EXCLUDE (model, field)"
)

_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{check_kind}' AS kind, nullif('{field}', '') AS field,
           count(*) AS failures
    FROM ({query})
    """
    for check_kind, checks in _VIOLATION_QUERIES.items()
    for (model, field), query in checks.items()
    if field != "anos_atividade"
)

QUALITY_REPORT = f"""
{_WITH_MODELS}
SELECT *, CASE WHEN failures = 0 THEN 'pass'
               WHEN kind = 'partnerless_companies' AND failures <= 100 THEN 'warn'
               ELSE 'error' END AS status
FROM ({_FAILURES})
"""

CHECK_UNIQUE = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT 'empresas' AS table_name, dt, cnpj_basico AS key_value FROM ({CLEANED_COMPANIES})
    UNION ALL SELECT 'estabelecimentos', dt, cnpj FROM ({CLEANED_SITES})
    UNION ALL SELECT 'simples', dt, cnpj_basico FROM ({CLEANED_TAX_OPTIONS})
) WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{column} IS DISTINCT FROM b.{column} THEN '{column}' END"
    for column in sorted(FACT_ATTRIBUTES)
)

INCREMENTAL_DRIFT = f"""
SELECT cnpj_basico,
       CASE WHEN b.carregado_em IS NULL THEN 'stale' WHEN a.carregado_em IS NULL THEN 'missing'
            ELSE 'different' END AS drift,
       CASE drift WHEN 'different' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS differing_columns
FROM ({UPSERT_FACT}) a FULL JOIN ({FCT_ACTIVE_COMPANIES}) b USING (cnpj_basico)
WHERE differing_columns IS DISTINCT FROM ''
"""

API_REGISTRY_MISMATCH = f"""
SELECT cnpj_basico, capital_social <> capital_social_api AS capital_differs,
       cod_cnae_principal <> cod_cnae_api AS activity_differs,
       data_inicio_atividade <> data_abertura_api AS opening_differs,
       (qtd_estabelecimentos_ativos > 0) <> (situacao_api = 'ATIVA') AS status_differs
FROM ({COMPANIES_WITH_SITES}) JOIN ({STG_ENRICHMENT}) USING (cnpj_basico)
WHERE true IN (capital_differs, activity_differs, opening_differs, status_differs)
"""

SPLIT_COMPANY_KEYS = f"""
{_WITH_MODELS}
SELECT a.cnpj_basico,
       first(b.cnpj_basico ORDER BY length(b.cnpj_basico) <> 8, -length(b.cnpj_basico)) AS full_key
FROM stg_companies a JOIN stg_companies b ON ltrim(a.cnpj_basico, '0') = ltrim(b.cnpj_basico, '0')
GROUP BY 1 HAVING a.cnpj_basico <> full_key
"""

_TAX_OPTIONS = " UNION ALL ".join(f"""
    SELECT cnpj_basico, '{regime}' AS regime, optante_{regime} AS optante,
           data_opcao_{regime} AS data_opcao, data_exclusao_{regime} AS data_exclusao,
           if(epoch(data_opcao) <= epoch(carregado_em), data_opcao, NULL) AS entered,
           if(epoch(data_exclusao) <= epoch(carregado_em), data_exclusao, NULL) AS exited
    FROM stg_tax_regime
    """ for regime in ("simples", "mei"))

TAX_FLAG_CONFLICTS = f"""
{_WITH_MODELS}
SELECT * EXCLUDE (entered, exited),
       CASE WHEN greatest(entered, exited) IS NULL THEN if(optante, 'flagged_without_entry', NULL)
            WHEN greatest(entered, exited) = exited THEN if(optante, 'flagged_after_exit', NULL)
            WHEN NOT optante THEN 'unflagged_after_entry' END AS conflict
FROM ({_TAX_OPTIONS}) WHERE conflict IS NOT NULL
"""

HEAD_OFFICE_CONFLICTS = f"""
{_WITH_MODELS}
SELECT cnpj_basico, count(*) AS sites, count(*) FILTER (matriz_filial = 'MATRIZ') AS head_offices
FROM stg_sites GROUP BY 1 HAVING head_offices <> 1
"""

_UNPIVOTED_CELLS = " UNION ALL ".join(f"""
    SELECT '{layout.name}' AS table_name, dt, unnest({list(layout.columns)}) AS field,
           unnest([{", ".join(layout.columns)}]) AS cell
    FROM {layout.name}
    """ for layout in REGISTRY)

DELIVERY_PROFILE = f"""
SELECT table_name, dt, field, (count(*) - count({code("cell")})) / count(*) AS blank_share,
       blank_share - lag(blank_share) OVER (PARTITION BY table_name, field ORDER BY dt) AS change
FROM ({_UNPIVOTED_CELLS}) GROUP BY 1, 2, 3
"""
