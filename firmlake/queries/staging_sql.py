"""DuckDB SQL equivalents of the queries in `firmlake.queries.staging`."""

from firmlake.queries.standardise_sql import (
    HAS_KEY,
    SITE_KEY,
    parse_amount,
    code,
    parse_day_first_date,
    status_label,
    strip,
    text,
    parse_year_first_date,
)


def latest(query: str, key: str) -> str:
    """Build SQL that selects the latest row per `key` from `query`.

    Ties are broken by sorting on all columns in ascending order, nulls last.
    """
    return f"""
    SELECT DISTINCT ON ({key}) * FROM ({query}) ORDER BY carregado_em DESC, COLUMNS(*) NULLS LAST
    """


def _deduplicate_sql(cleaned_query: str, key: str) -> str:
    return latest(f"SELECT * EXCLUDE (dt) FROM ({cleaned_query})", key)


CLEANED_COMPANIES = f"""
SELECT {strip("r.cnpj_basico")} AS cnpj_basico,
       {text("r.razao_social")} AS razao_social,
       lpad({code("r.natureza_juridica")}, 4, '0') AS cod_natureza_juridica,
       {code("r.qualificacao_responsavel")} AS cod_qualificacao_responsavel,
       {parse_amount("r.capital_social", ".,")} AS capital_social,
       {code("r.porte")} AS cod_porte,
       CASE cod_porte WHEN '01' THEN 'MICRO EMPRESA' WHEN '03' THEN 'EMPRESA DE PEQUENO PORTE'
                      WHEN '05' THEN 'DEMAIS' ELSE 'NAO INFORMADO' END AS porte,
       {text("r.ente_federativo_responsavel")} AS ente_federativo_responsavel,
       r.carregado_em, r.dt
FROM empresas r WHERE {HAS_KEY}
"""

CLEANED_SITES = f"""
SELECT {SITE_KEY} AS cnpj,
       {strip("r.cnpj_basico")} AS cnpj_basico,
       {strip("r.cnpj_ordem")} AS cnpj_ordem,
       {code("r.identificador_matriz_filial")} AS cod_matriz_filial,
       CASE cod_matriz_filial WHEN '1' THEN 'MATRIZ' WHEN '2' THEN 'FILIAL'
                              ELSE 'NAO INFORMADO' END AS matriz_filial,
       {text("r.nome_fantasia")} AS nome_fantasia,
       {code("r.situacao_cadastral")} AS cod_situacao_cadastral,
       {status_label("cod_situacao_cadastral")} AS situacao_cadastral,
       {parse_year_first_date("r.data_situacao_cadastral")} AS data_situacao_cadastral,
       {parse_year_first_date("r.data_inicio_atividade")} AS data_inicio_atividade,
       lpad({code("r.cnae_fiscal_principal")}, 7, '0') AS cod_cnae_principal,
       upper({code("r.uf")}) AS uf,
       {strip("r.municipio")} AS cod_municipio,
       {code("r.cep")} AS cep,
       lower({code("r.correio_eletronico")}) AS correio_eletronico,
       r.carregado_em, r.dt
FROM estabelecimentos r WHERE {HAS_KEY}
"""

CLEANED_PARTNERS = f"""
SELECT {strip("r.cnpj_basico")} AS cnpj_basico,
       {code("r.identificador_socio")} AS cod_tipo_socio,
       CASE cod_tipo_socio WHEN '1' THEN 'PESSOA JURIDICA' WHEN '2' THEN 'PESSOA FISICA'
                           WHEN '3' THEN 'ESTRANGEIRO' ELSE 'NAO INFORMADO' END AS tipo_socio,
       {text("r.nome_socio")} AS nome_socio,
       {strip("r.cnpj_cpf_socio")} AS documento_socio,
       {code("r.qualificacao_socio")} AS cod_qualificacao_socio,
       {parse_year_first_date("r.data_entrada_sociedade")} AS data_entrada_sociedade,
       {code("r.faixa_etaria")} AS cod_faixa_etaria,
       r.carregado_em, r.dt
FROM socios r WHERE {HAS_KEY}
"""

CLEANED_TAX_OPTIONS = f"""
SELECT {strip("r.cnpj_basico")} AS cnpj_basico,
       {strip("r.opcao_simples")} = 'S' AS optante_simples,
       {parse_year_first_date("r.data_opcao_simples")} AS data_opcao_simples,
       {parse_year_first_date("r.data_exclusao_simples")} AS data_exclusao_simples,
       {strip("r.opcao_mei")} = 'S' AS optante_mei,
       {parse_year_first_date("r.data_opcao_mei")} AS data_opcao_mei,
       {parse_year_first_date("r.data_exclusao_mei")} AS data_exclusao_mei,
       r.carregado_em, r.dt
FROM simples r WHERE {HAS_KEY}
"""

STG_COMPANIES = _deduplicate_sql(CLEANED_COMPANIES, "cnpj_basico")
STG_SITES = _deduplicate_sql(CLEANED_SITES, "cnpj")
STG_PARTNERS = _deduplicate_sql(
    CLEANED_PARTNERS, "cnpj_basico, documento_socio, cod_qualificacao_socio"
)
STG_TAX_REGIME = _deduplicate_sql(CLEANED_TAX_OPTIONS, "cnpj_basico")

STG_ACTIVITIES = latest(
    f"""
    SELECT lpad({code("codigo")}, 7, '0') AS cod_cnae, {text("descricao")} AS descricao_cnae,
           carregado_em
    FROM cnaes WHERE cod_cnae IS NOT NULL
    """,
    "cod_cnae",
)

STG_LEGAL_FORMS = latest(
    f"""
    SELECT lpad({code("codigo")}, 4, '0') AS cod_natureza_juridica,
           {text("descricao")} AS descricao_natureza_juridica, carregado_em
    FROM naturezas WHERE cod_natureza_juridica IS NOT NULL
    """,
    "cod_natureza_juridica",
)

STG_ENRICHMENT = latest(
    rf"""
    SELECT {strip("r.cnpj_basico")} AS cnpj_basico,
           {text("r.situacao")} AS situacao_api,
           {text("r.porte")} AS porte_api,
           {parse_day_first_date("r.abertura")} AS data_abertura_api,
           {parse_amount("r.capital_social", ".")} AS capital_social_api,
           regexp_replace(r.atividade_principal, '\D', '', 'g') AS cod_cnae_api,
           r.carregado_em
    FROM api_empresas r WHERE {HAS_KEY}
    """,
    "cnpj_basico",
)

AUDIT_COLUMNS = f"""
SELECT *, TIMESTAMPTZ '2024-06-30 00:00:00+00' AS built_at, 'preview' AS run_id
FROM ({STG_COMPANIES})
"""
