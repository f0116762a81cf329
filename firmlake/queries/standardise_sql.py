"""DuckDB SQL equivalents of `firmlake.queries.standardise`, and their expression builders."""

from firmlake.domains import ACTIVITY_SECTIONS


def strip(expr: str) -> str:
    """Trim leading and trailing spaces, including non-breaking spaces."""
    return f"trim({expr}, ' ' || chr(160))"


def code(expr: str) -> str:
    """Trim a code and convert empty strings to null."""
    return f"nullif({strip(expr)}, '')"


def text(expr: str) -> str:
    """Collapse whitespace and convert to uppercase.

    Sharp s is replaced with "SS" explicitly, since DuckDB would convert it to a capital sharp s.
    """
    single_spaced = (
        rf"array_to_string(regexp_split_to_array({expr}, '[ \t\n\f\r]+'), ' ')"
    )
    return f"upper(replace({code(single_spaced)}, 'ß', 'SS'))"


def parse_amount(expr: str, decimal_separators: str) -> str:
    """Parse an exact decimal amount, accepting any of `decimal_separators`; null if invalid."""
    pattern = rf"[+-]?(\d+[{decimal_separators}]?\d*|[{decimal_separators}]\d+)([eE][+-]?\d+)?"
    return (
        f"CASE WHEN regexp_full_match({strip(expr)}, '{pattern}')"
        f" THEN TRY_CAST(translate({strip(expr)}, ',', '.') AS DECIMAL(18, 2)) END"
    )


def _parse_date(expr: str, pattern: str, year: int, month: int, day: int) -> str:
    date_parts = [
        f"nullif(TRY_CAST(regexp_extract({strip(expr)}, '^{pattern}$', {group}) AS INT), 0)"
        for group in (year, month, day)
    ]
    return f"TRY(make_date({', '.join(date_parts)}))"


def parse_year_first_date(expr: str) -> str:
    """Parse a date in `yyyyMMdd` format."""
    return _parse_date(expr, r"(\d{4})(\d\d)(\d\d)", year=1, month=2, day=3)


def parse_day_first_date(expr: str) -> str:
    """Parse a date in `d/M/yyyy` format."""
    return _parse_date(expr, r"(\d\d?)/(\d\d?)/(\d{4})", year=3, month=2, day=1)


def status_label(expr: str) -> str:
    """Map a status code to its label."""
    return (
        f"CASE {expr} WHEN '01' THEN 'NULA' WHEN '02' THEN 'ATIVA' WHEN '03' THEN 'SUSPENSA'"
        " WHEN '04' THEN 'INAPTA' WHEN '08' THEN 'BAIXADA' ELSE 'NAO INFORMADO' END"
    )


def section(expr: str) -> str:
    """Map an activity code to its section letter."""
    when_clauses = " ".join(
        f"WHEN left({expr}, 2) BETWEEN '{first:02d}' AND '{last:02d}' THEN '{letter}'"
        for letter, (first, last, _) in ACTIVITY_SECTIONS.items()
    )
    return (
        rf"CASE WHEN NOT regexp_matches({expr}, '^\d\d') THEN NULL {when_clauses} END"
    )


def activity_hierarchy_sql(expr: str) -> str:
    """Derive the class, group, division and section columns from an activity code."""
    return (
        f"left({expr}, 5) AS cod_classe, left({expr}, 3) AS cod_grupo,"
        f" left({expr}, 2) AS cod_divisao, {section(expr)} AS cod_secao"
    )


HAS_KEY = f"{code('cnpj_basico')} IS NOT NULL"

SITE_KEY = " || ".join(
    f"lpad({strip(column)}, {width}, '0')"
    for column, width in {"cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2}.items()
)

CLEAN_TEXT = (
    f"SELECT cnpj_basico, razao_social, {text('razao_social')} AS cleaned FROM empresas"
)

STANDARDIZE_MONEY = f"""
SELECT 'empresas' AS table_name, cnpj_basico, capital_social AS raw_value,
       {parse_amount("capital_social", ".,")} AS amount
FROM empresas
UNION ALL
SELECT 'api_empresas', cnpj_basico, capital_social, {parse_amount("capital_social", ".")}
FROM api_empresas
"""

STANDARDIZE_DATES = f"""
SELECT 'estabelecimentos' AS table_name, cnpj_basico, data_inicio_atividade AS raw_value,
       {parse_year_first_date("data_inicio_atividade")} AS parsed
FROM estabelecimentos
UNION ALL
SELECT 'api_empresas', cnpj_basico, abertura, {parse_day_first_date("abertura")} FROM api_empresas
"""

COMPOSE_SITE_KEY = f"""
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, {SITE_KEY} AS cnpj FROM estabelecimentos
"""

DECODE_DOMAIN = f"""
SELECT cnpj_basico, situacao_cadastral, {status_label(strip("situacao_cadastral"))} AS label
FROM estabelecimentos
"""

NORMALIZE_CODES = f"""
SELECT cnae_fiscal_principal, lpad({code("cnae_fiscal_principal")}, 7, '0') AS activity_code,
       uf, upper({code("uf")}) AS state_code,
       correio_eletronico, lower({code("correio_eletronico")}) AS email
FROM estabelecimentos
"""

DECODE_FLAGS = f"""
SELECT cnpj_basico, opcao_simples, {strip("opcao_simples")} = 'S' AS optante_simples,
       opcao_mei, {strip("opcao_mei")} = 'S' AS optante_mei
FROM simples
"""

DIGITS_ONLY = r"""
SELECT cnpj_basico, atividade_principal,
       regexp_replace(atividade_principal, '\D', '', 'g') AS digits
FROM api_empresas
"""

DROP_BLANK_KEYS = f"SELECT * FROM empresas WHERE {HAS_KEY}"

DEDUP_LATEST = """
SELECT DISTINCT ON (cnpj_basico) * FROM (SELECT * EXCLUDE (dt) FROM simples)
ORDER BY carregado_em DESC, COLUMNS(*) NULLS LAST
"""
