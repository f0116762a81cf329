"""DuckDB SQL equivalents of `firmlake.queries.marts`."""

from firmlake.domains import ACTIVITY_SECTIONS
from firmlake.queries.staging_sql import (
    STG_ACTIVITIES,
    STG_COMPANIES,
    STG_ENRICHMENT,
    STG_LEGAL_FORMS,
    STG_PARTNERS,
    STG_SITES,
    STG_TAX_REGIME,
    latest,
)
from firmlake.queries.standardise_sql import (
    HAS_KEY,
    SITE_KEY,
    activity_hierarchy_sql,
    code,
)


def _site_rollup_sql(sites: str, key: str) -> str:
    def prefer_head_office(column: str) -> str:
        return (
            f"first({column} ORDER BY cod_matriz_filial <> '1', cnpj NULLS LAST)"
            f" FILTER ({column} IS NOT NULL AND cod_matriz_filial IS NOT NULL)"
        )

    return f"""
    SELECT {key}, count(*) AS qtd_estabelecimentos,
           count(CASE cod_situacao_cadastral WHEN '02' THEN 1 END) AS qtd_estabelecimentos_ativos,
           min(data_inicio_atividade) AS data_inicio_atividade,
           {prefer_head_office("uf")} AS uf_matriz, {prefer_head_office("cod_cnae_principal")} AS cod_cnae_principal,
           max(carregado_em) AS carregado_em
    FROM ({sites}) GROUP BY {key}
    """


def _partner_rollup_sql(partners: str, key: str) -> str:
    return f"""
    SELECT {key}, count(*) AS qtd_socios,
           count(CASE cod_tipo_socio WHEN '1' THEN 1 END) AS qtd_socios_pessoa_juridica,
           count(CASE cod_tipo_socio WHEN '2' THEN 1 END) AS qtd_socios_pessoa_fisica,
           min(data_entrada_sociedade) AS data_entrada_primeiro_socio
    FROM ({partners}) GROUP BY {key}
    """


def build_fact_sql(
    companies: str, sites: str, partners: str, tax: str, key: str = "cnpj_basico"
) -> str:
    """Build the fact table SQL from staging queries. Add `run` to `key` for a snapshot per run."""
    return f"""
    SELECT {key}, c.razao_social, c.cod_natureza_juridica, s.cod_cnae_principal,
           s.uf_matriz AS uf, c.cod_porte, c.porte, s.data_inicio_atividade, c.capital_social,
           s.qtd_estabelecimentos, s.qtd_estabelecimentos_ativos,
           ifnull(p.qtd_socios, 0) AS qtd_socios,
           ifnull(p.qtd_socios_pessoa_juridica, 0) AS qtd_socios_pessoa_juridica,
           t.optante_simples IS TRUE AS optante_simples, t.optante_mei IS TRUE AS optante_mei,
           2024 - year(s.data_inicio_atividade) AS anos_atividade, s.carregado_em
    FROM ({_site_rollup_sql(sites, key)}) s
    JOIN ({companies}) c USING ({key})
    LEFT JOIN ({_partner_rollup_sql(partners, key)}) p USING ({key})
    LEFT JOIN ({tax}) t USING ({key})
    WHERE s.qtd_estabelecimentos_ativos >= 1
    """


SITES_PER_COMPANY = _site_rollup_sql(STG_SITES, "cnpj_basico")
PARTNERS_PER_COMPANY = _partner_rollup_sql(STG_PARTNERS, "cnpj_basico")
FCT_ACTIVE_COMPANIES = build_fact_sql(
    STG_COMPANIES, STG_SITES, STG_PARTNERS, STG_TAX_REGIME
)

COMPANIES_WITH_SITES = f"""
SELECT c.* EXCLUDE (carregado_em), s.* EXCLUDE (cnpj_basico)
FROM ({STG_COMPANIES}) c JOIN ({SITES_PER_COMPANY}) s USING (cnpj_basico)
"""

DIM_COMPANY = f"""
SELECT cnpj_basico, razao_social, cod_natureza_juridica, cod_qualificacao_responsavel, cod_porte,
       porte, capital_social, ente_federativo_responsavel, situacao_api, capital_social_api
FROM ({STG_COMPANIES}) LEFT JOIN ({STG_ENRICHMENT}) USING (cnpj_basico)
"""

_SECTION_NAMES = ", ".join(
    f"('{key}', '{name}')" for key, (*_, name) in ACTIVITY_SECTIONS.items()
)

DIM_ACTIVITY = f"""
SELECT a.*, ifnull(name, 'NAO INFORMADO') AS descricao_secao
FROM (SELECT cod_cnae, descricao_cnae, {activity_hierarchy_sql("cod_cnae")} FROM ({STG_ACTIVITIES})) a
LEFT JOIN (VALUES {_SECTION_NAMES}) names(cod_secao, name) USING (cod_secao)
"""

DIM_LEGAL_FORM = f"""
SELECT cod_natureza_juridica, descricao_natureza_juridica,
       cod_natureza_juridica[1] AS cod_categoria,
       ifnull(['NAO INFORMADA', 'ADMINISTRACAO PUBLICA', 'ENTIDADES EMPRESARIAIS',
               'ENTIDADES SEM FINS LUCRATIVOS', 'PESSOAS FISICAS', 'ORGANIZACOES INTERNACIONAIS'
              ][TRY_CAST(cod_categoria AS INT) + 1], 'NAO INFORMADO') AS categoria,
       CASE WHEN cod_natureza_juridica IN ('2135', '2305', '2313') THEN false
            ELSE cod_categoria = '2' END AS exige_socios
FROM ({STG_LEGAL_FORMS})
"""

_ACTIVITY_LISTS = latest(
    f"""
    SELECT {SITE_KEY} AS cnpj, cnae_fiscal_secundaria, carregado_em
    FROM estabelecimentos WHERE {HAS_KEY} AND cnpj IS NOT NULL
    """,
    "cnpj",
)

SECONDARY_ACTIVITY_BRIDGE = f"""
WITH entries AS (
    SELECT cnpj, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place
    FROM (SELECT cnpj, string_split(cnae_fiscal_secundaria, ',') AS parts FROM ({_ACTIVITY_LISTS}))
), codes AS (
    SELECT cnpj, lpad({code("entry")}, 7, '0') AS cod_cnae,
           row_number() OVER (PARTITION BY cnpj ORDER BY place) AS list_position
    FROM entries WHERE cod_cnae IS NOT NULL
)
SELECT cnpj, cod_cnae, min(list_position)::INT AS list_position,
       cod_cnae IN (SELECT cod_cnae FROM ({STG_ACTIVITIES})) AS listed
FROM codes GROUP BY cnpj, cod_cnae
"""

HEAD_OFFICE_ATTRIBUTES = f"""
SELECT cnpj_basico, uf_matriz, cod_cnae_principal FROM ({SITES_PER_COMPANY})
"""

OPTIONAL_ENRICHMENT = f"""
SELECT cnpj_basico, capital_social, situacao_api, capital_social_api FROM ({DIM_COMPANY})
"""

ACTIVE_COMPANIES = f"""
SELECT cnpj_basico, razao_social, qtd_estabelecimentos_ativos FROM ({FCT_ACTIVE_COMPANIES})
"""

JOIN_WITH_DEFAULTS = f"""
SELECT cnpj_basico, ifnull(qtd_socios, 0) AS qtd_socios,
       ifnull(qtd_socios_pessoa_juridica, 0) AS qtd_socios_pessoa_juridica,
       optante_simples IS TRUE AS optante_simples, optante_mei IS TRUE AS optante_mei
FROM ({STG_COMPANIES})
LEFT JOIN ({PARTNERS_PER_COMPANY}) USING (cnpj_basico)
LEFT JOIN ({STG_TAX_REGIME}) USING (cnpj_basico)
"""

CLASSIFY_SECTION = f"""
SELECT cnpj, cod_cnae_principal, {activity_hierarchy_sql("cod_cnae_principal")} FROM ({STG_SITES})
"""

PREFIX_HIERARCHY = f"""
SELECT cnpj_basico, {activity_hierarchy_sql("cod_cnae_principal")}, cod_natureza_juridica[1] AS cod_categoria
FROM ({COMPANIES_WITH_SITES})
"""

COMPANY_AGE = f"""
SELECT cnpj_basico, data_inicio_atividade, 2024 - year(data_inicio_atividade) AS anos_atividade
FROM ({COMPANIES_WITH_SITES})
"""
