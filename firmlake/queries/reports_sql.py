"""DuckDB SQL equivalents of the queries in `firmlake.queries.reports`."""

from firmlake.queries.loads_sql import SCD2_SNAPSHOT
from firmlake.queries.marts_sql import (
    COMPANIES_WITH_SITES,
    DIM_ACTIVITY,
    DIM_LEGAL_FORM,
    FCT_ACTIVE_COMPANIES,
    SECONDARY_ACTIVITY_BRIDGE,
)
from firmlake.queries.staging_sql import CLEANED_SITES, STG_SITES, latest
from firmlake.queries.standardise_sql import section

OPENING_COHORTS = f"""
WITH cohorts AS (
    SELECT uf_matriz AS uf, date_trunc('month', data_inicio_atividade)::DATE AS month_start,
           count(*) AS opened, count(*) FILTER (qtd_estabelecimentos_ativos > 0) AS still_active
    FROM ({COMPANIES_WITH_SITES}) WHERE data_inicio_atividade IS NOT NULL GROUP BY 1, 2
)
SELECT c.*, c.still_active / c.opened AS active_share, ifnull(b.opened, 0) AS opened_year_before,
       (c.opened - b.opened) / b.opened AS growth
FROM cohorts c LEFT JOIN cohorts b
  ON c.uf IS NOT DISTINCT FROM b.uf AND b.month_start = c.month_start - INTERVAL 1 YEAR
"""

CLOSURES_BY_MONTH = f"""
WITH months AS (
    SELECT uf, cod_situacao_cadastral,
           date_trunc('month', data_situacao_cadastral)::DATE AS month_start, count(*) AS sites,
           avg(data_situacao_cadastral - data_inicio_atividade)
               FILTER (data_situacao_cadastral >= data_inicio_atividade) AS mean_days_open
    FROM ({STG_SITES})
    WHERE cod_situacao_cadastral IN ('03', '04', '08') AND data_situacao_cadastral IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT uf, cod_situacao_cadastral, month_start, sites,
       (SELECT sum(sites)::BIGINT FROM months e
        WHERE e.uf IS NOT DISTINCT FROM m.uf AND e.cod_situacao_cadastral = m.cod_situacao_cadastral
          AND e.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
       ) AS sites_12_months,
       mean_days_open
FROM months m
"""

STATUS_TRANSITIONS = f"""
SELECT *, from_status IN ('03', '04', '08') AND to_status = '02' AS reactivated FROM (
    SELECT cnpj, carregado_em, lag(carregado_em) OVER site AS previous_load,
           lag(cod_situacao_cadastral) OVER site AS from_status,
           cod_situacao_cadastral AS to_status, data_situacao_cadastral AS status_date
    FROM ({latest(CLEANED_SITES, "cnpj, carregado_em")})
    WHERE cnpj IS NOT NULL AND cod_situacao_cadastral IS NOT NULL
    WINDOW site AS (PARTITION BY cnpj ORDER BY carregado_em)
) WHERE from_status <> to_status
"""

PORTFOLIO_MATURITY = f"""
SELECT uf, categoria, porte, count(*) AS companies, avg(anos_atividade) AS mean_age,
       quantile_cont(anos_atividade, 0.5) AS median_age,
       avg(optante_simples::INT) AS simples_share, avg(optante_mei::INT) AS mei_share
FROM ({FCT_ACTIVE_COMPANIES}) LEFT JOIN ({DIM_LEGAL_FORM}) USING (cod_natureza_juridica)
GROUP BY 1, 2, 3
"""

ACTIVITY_HIERARCHY_ROLLUP = f"""
SELECT level, code, count(*) AS companies,
       sum(qtd_estabelecimentos_ativos)::BIGINT AS active_sites,
       sum(capital_social)::DECIMAL(28, 2) AS total_capital
FROM (
    SELECT *, unnest(['subclass', 'class', 'group', 'division', 'section', 'total']) AS level,
           unnest([cod_cnae, cod_classe, cod_grupo, cod_divisao, cod_secao, NULL]) AS code
    FROM ({FCT_ACTIVE_COMPANIES}) LEFT JOIN ({DIM_ACTIVITY}) ON cod_cnae_principal = cod_cnae
) GROUP BY 1, 2
"""

TOP_COMPANIES_BY_SEGMENT = f"""
SELECT uf, cod_secao,
       row_number() OVER (segment ORDER BY capital_social DESC, cnpj_basico)::INT AS place,
       cnpj_basico, razao_social, capital_social,
       capital_social::DOUBLE / (sum(capital_social) OVER segment)::DOUBLE AS capital_share
FROM (SELECT *, {section("cod_cnae_principal")} AS cod_secao FROM ({FCT_ACTIVE_COMPANIES}))
WHERE capital_social > 0
WINDOW segment AS (PARTITION BY uf, cod_secao)
QUALIFY place <= 10
"""

_VERSION_PAIRS = f"""
WITH versions AS ({SCD2_SNAPSHOT})
SELECT v.*, p.valid_from IS NOT NULL AS is_change, p.capital_social AS previous_capital,
       p.cod_porte AS previous_porte
FROM versions v LEFT JOIN versions p ON p.cnpj_basico = v.cnpj_basico AND p.valid_to = v.valid_from
"""

HISTORY_WINDOW = f"""
SELECT cnpj_basico, greatest(valid_from, TIMESTAMPTZ '2024-03-01 00:00:00+00') AS effective_from,
       least(valid_to, TIMESTAMPTZ '2024-05-01 00:00:00+00') AS effective_to,
       capital_social, cod_porte, previous_capital
FROM ({_VERSION_PAIRS}) WHERE effective_from < effective_to
"""

SIZE_MIGRATION = f"""
SELECT valid_from AS changed_at, previous_porte AS from_porte, cod_porte AS to_porte,
       count(*) AS companies, count(*) FILTER (capital_social > previous_capital) AS capital_raised,
       count(*) FILTER (capital_social < previous_capital) AS capital_lowered,
       sum(capital_social::DECIMAL(28, 2) - previous_capital)::DECIMAL(28, 2) AS net_capital_change
FROM ({_VERSION_PAIRS}) WHERE is_change GROUP BY 1, 2, 3
"""

CAPITAL_AT_CLOSURE = f"""
SELECT s.*, capital_social, cod_porte, valid_from
FROM (
    SELECT cnpj, cnpj_basico, data_situacao_cadastral AS closed_on FROM ({STG_SITES})
    WHERE cod_situacao_cadastral = '08' AND closed_on IS NOT NULL
) s
ASOF LEFT JOIN ({SCD2_SNAPSHOT}) v
  ON s.cnpj_basico = v.cnpj_basico AND epoch(closed_on) >= epoch(valid_from)
"""

ACTIVITY_PAIRS = f"""
WITH active AS (FROM ({STG_SITES}) WHERE cod_situacao_cadastral = '02'),
members AS (
    SELECT cnpj_basico, cod_cnae_principal AS code FROM active WHERE code IS NOT NULL
    UNION SELECT cnpj_basico, cod_cnae FROM active JOIN ({SECONDARY_ACTIVITY_BRIDGE}) USING (cnpj)
), supported AS (SELECT *, count(*) OVER (PARTITION BY code) AS support FROM members)
SELECT a.code AS cod_cnae_a, b.code AS cod_cnae_b, count(*) AS companies,
       count(*) * (SELECT count(DISTINCT cnpj_basico) FROM members) / (a.support * b.support) lift
FROM supported a JOIN supported b ON a.cnpj_basico = b.cnpj_basico AND a.code < b.code
GROUP BY a.code, b.code, a.support, b.support HAVING count(*) >= 2
"""

COMPANY_SURVIVAL = f"""
WITH lives AS MATERIALIZED (
    SELECT {section("cod_cnae_principal")} AS cod_secao,
           ended AND ended_on <= DATE '2024-06-30' AS is_closed,
           if(is_closed, year(ended_on), 2024) - year(data_inicio_atividade) AS lifetime
    FROM ({COMPANIES_WITH_SITES}) JOIN (
        SELECT cnpj_basico, count(*) = count(*) FILTER (cod_situacao_cadastral = '08') AS ended,
               max(data_situacao_cadastral) AS ended_on
        FROM ({STG_SITES}) GROUP BY 1
    ) USING (cnpj_basico)
    WHERE data_inicio_atividade <= DATE '2024-06-30'
      AND (NOT ended OR ended_on >= data_inicio_atividade)
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY cod_secao ORDER BY age) AS survival
FROM (
    SELECT cod_secao, age::INT AS age, count(*) AS at_risk,
           count(*) FILTER (is_closed AND age = lifetime) AS closed
    FROM (SELECT *, unnest(range(lifetime + 1)) AS age FROM lives) GROUP BY 1, 2
)
"""
