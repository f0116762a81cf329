"""DuckDB reference SQL for `firmlake.queries.extraction`."""

from firmlake.sources.layouts import COMPANIES, LAYOUTS

_DECODED_RECORD = r"""
array_to_string(
    [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(registro), '..')], ''
)"""

# All records from recognised files, with their fields and whether the field count is valid.
DUMP_RECORDS = rf"""
SELECT *, len(fields) = CASE entity WHEN 'estabelecimentos' THEN 30 WHEN 'socios' THEN 11
                                    WHEN 'cnaes' THEN 2 WHEN 'naturezas' THEN 2 ELSE 7 END AS fits
FROM (
    SELECT arquivo, linha,
           CASE WHEN suffix(arquivo, '.EMPRECSV') THEN 'empresas'
                WHEN suffix(arquivo, '.ESTABELE') THEN 'estabelecimentos'
                WHEN suffix(arquivo, '.SOCIOCSV') THEN 'socios'
                WHEN suffix(arquivo, '.CNAECSV') THEN 'cnaes'
                WHEN suffix(arquivo, '.NATJUCSV') THEN 'naturezas'
                WHEN regexp_matches(arquivo, 'SIMPLES[^/]*$') THEN 'simples' END AS entity,
           [nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
            FOR field IN regexp_extract_all({_DECODED_RECORD} || ';', '(?:"(?:[^"]|"")*"|[^;]*);')
           ] AS fields
    FROM (FROM dump_cadastro UNION ALL FROM dump_dominios)
) WHERE entity IS NOT NULL
"""


def accepted(entity: str, first_file_only: bool = False) -> str:
    """Build a query for an entity's accepted records, including `arquivo` and `linha`."""
    columns = [
        f"fields[{n}] AS {name}" for n, name in enumerate(LAYOUTS[entity].columns, 1)
    ]
    return f"""
    SELECT arquivo, linha, {", ".join(columns)} FROM ({DUMP_RECORDS}) WHERE entity = '{entity}'
    QUALIFY fits AND (arquivo = min(arquivo) OVER () OR NOT {first_file_only})
    """


SAMPLED_SITES = f"""
SELECT * FROM ({accepted("estabelecimentos", first_file_only=True)}) ORDER BY linha LIMIT 10000
"""


def filter_by_companies(source_sql: str, companies_sql: str) -> str:
    """Build a null-safe semi join of `source_sql` to `companies_sql` on the raw company key."""
    return f"""
    SELECT r.* FROM ({source_sql}) r
    SEMI JOIN ({companies_sql}) c ON r.cnpj_basico IS NOT DISTINCT FROM c.cnpj_basico
    """


SAMPLE_HEAD = f"""
SELECT row_number() OVER (ORDER BY linha) AS sample_position,
       cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral, uf
FROM ({SAMPLED_SITES})
"""

SAMPLE_KEYS = f"SELECT DISTINCT cnpj_basico FROM ({SAMPLED_SITES})"

SAMPLE_BY_KEYS = f"""
SELECT * EXCLUDE (arquivo, linha) FROM ({filter_by_companies(accepted("socios"), SAMPLED_SITES)})
"""

ENRICHMENT_WORKLIST = f"""
SELECT * FROM ({SAMPLE_KEYS}) WHERE cnpj_basico IS NOT NULL ORDER BY cnpj_basico LIMIT 100
"""

FLATTEN_API_RESPONSES = """
SELECT consulta_id, cnpj_basico, answer ->> 'situacao' AS situacao, answer ->> 'porte' AS porte,
       answer ->> 'abertura' AS abertura, answer ->> 'capital_social' AS capital_social,
       answer ->> '$.atividade_principal[0].code' AS atividade_principal
FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS answer FROM api_respostas)
WHERE http_status < 400 AND json_type(answer) = 'OBJECT'
  AND (answer ->> 'status') IS DISTINCT FROM 'ERROR'
"""

LATEST_ANSWERS = f"""
SELECT DISTINCT ON (a.cnpj_basico) a.*
FROM ({FLATTEN_API_RESPONSES}) a JOIN api_respostas USING (consulta_id)
ORDER BY consultado_em DESC, consulta_id DESC
"""

ENRICH_SAMPLE = f"""
SELECT cnpj_basico, consulta_id IS NOT NULL AS answered,
       situacao, porte, abertura, capital_social, atividade_principal
FROM ({ENRICHMENT_WORKLIST}) LEFT JOIN ({LATEST_ANSWERS}) USING (cnpj_basico)
"""

SAMPLE_CSV_ROUNDTRIP = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in COMPANIES.columns)} FROM empresas
"""
