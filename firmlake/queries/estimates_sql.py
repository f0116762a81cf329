"""DuckDB reference SQL for the queries in `firmlake.queries.estimates` with exact results."""

from firmlake.queries.staging_sql import STG_SITES

APPROX_SHARED_EMAILS = f"""
SELECT correio_eletronico, count(DISTINCT cnpj_basico) AS companies
FROM ({STG_SITES}) WHERE correio_eletronico IS NOT NULL GROUP BY 1
QUALIFY companies * 500 >= sum(companies) OVER ()
"""
