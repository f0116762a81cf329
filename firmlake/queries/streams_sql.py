"""DuckDB SQL equivalents of the queries in `firmlake.queries.streams`."""

from firmlake.queries.extraction_sql import DUMP_RECORDS
from firmlake.queries.loads_sql import COMPANY_STATES
from firmlake.queries.staging_sql import STG_SITES, latest
from firmlake.queries.standardise_sql import HAS_KEY, code, strip, parse_year_first_date

STREAM_LAND_DUMPS = f"""
SELECT entity, count(DISTINCT arquivo) AS files, count(*) FILTER (fits) AS landed_rows,
       count(*) FILTER (NOT fits) AS rejected_rows,
       count(DISTINCT fields[1]) FILTER (fits AND entity NOT IN ('cnaes', 'naturezas')) AS companies
FROM ({DUMP_RECORDS}) WHERE arquivo IN (SELECT arquivo FROM dump_cadastro) GROUP BY entity
"""

STREAM_UPSERT_SITES = STG_SITES

STREAM_ACTIVE_SITES = f"""
SELECT uf, cod_cnae_principal, count(*) AS sites,
       count(*) FILTER (cod_situacao_cadastral = '02') AS active_sites
FROM ({STG_SITES}) GROUP BY 1, 2
"""

STREAM_CAPITAL_HISTORY = f"""
SELECT cnpj_basico, razao_social, capital_social, cod_porte, carregado_em AS valid_from,
       lead(carregado_em) OVER (PARTITION BY cnpj_basico ORDER BY carregado_em) AS valid_to
FROM (
    SELECT * FROM ({latest(COMPANY_STATES, "cnpj_basico, carregado_em")})
    WINDOW company AS (PARTITION BY cnpj_basico ORDER BY carregado_em)
    QUALIFY row_number() OVER company = 1
         OR capital_social IS DISTINCT FROM lag(capital_social) OVER company
         OR cod_porte IS DISTINCT FROM lag(cod_porte) OVER company
)
"""

STREAM_ORPHAN_SITES = f"""
SELECT company AS cnpj_basico, carregado_em, count(*) AS site_rows
FROM (SELECT {strip("cnpj_basico")} AS company, * FROM estabelecimentos WHERE {HAS_KEY}) s
WHERE NOT EXISTS (
    FROM empresas c
    WHERE {strip("c.cnpj_basico")} = s.company
      AND abs(epoch_us(c.carregado_em) - epoch_us(s.carregado_em)) <= 86400000000
) GROUP BY 1, 2
"""

STREAM_LOAD_QUALITY = f"""
SELECT load_day, count(*) AS n_rows, count(*) FILTER (dt > load_day) AS late_rows,
       count(*) FILTER (NOT {HAS_KEY}) AS blank_keys,
       count(*) - count({parse_year_first_date("data_inicio_atividade")}) AS bad_dates,
       count(*) FILTER ({code("situacao_cadastral")} NOT IN ('01', '02', '03', '04', '08'))
           AS bad_statuses
FROM (SELECT *, make_timestamp(epoch_us(carregado_em))::DATE AS load_day FROM estabelecimentos)
GROUP BY load_day
"""
