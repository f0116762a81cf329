"""Parse recorded company lookup service responses. This module makes no API calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.dedup import get_first_per_key
from firmlake.sources.layouts import COMPANY_KEY, ENRICHMENT

CALLS_SCHEMA = (
    "consulta_id BIGINT, cnpj_basico STRING, consultado_em TIMESTAMP_LTZ, http_status INT,"
    " body STRING"
)

_RESPONSE_TYPE = (
    "STRUCT<status: STRING, situacao: STRING, porte: STRING, abertura: STRING,"
    " capital_social: STRING, atividade_principal: ARRAY<STRUCT<code: STRING>>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A safe sentinel, since a response body cannot contain its own hash.
_END_MARKER = "md5(body)"


def parse_valid_responses(calls_df: DataFrame) -> DataFrame:
    """Return one flattened row per successful call whose body is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the body is wrapped
    in an array with an end marker and accepted only if the marker parses as the second element.
    """
    wrapped_body = F.expr(
        f"""concat('[', body, ', {{"status": "', {_END_MARKER}, '"}}]')"""
    )
    items = F.from_json(wrapped_body, f"ARRAY<{_RESPONSE_TYPE}>", _STRICT_JSON)
    return (
        calls_df.filter(r"http_status < 400 AND body RLIKE r'^\s*\{'")
        # The generator prevents the filters below from reparsing the body.
        .select("*", F.explode(F.array(items)).alias("items"))
        .filter(
            f"get(items, 1).status = {_END_MARKER} AND NOT get(items, 0).status <=> 'ERROR'"
        )
        .selectExpr(
            "consulta_id", "consultado_em", COMPANY_KEY, "get(items, 0) AS answer"
        )
        .selectExpr(
            "consulta_id",
            "consultado_em",
            COMPANY_KEY,
            "answer.situacao",
            "answer.porte",
            "answer.abertura",
            "answer.capital_social",
            "get(answer.atividade_principal, 0).code AS atividade_principal",
        )
    )


def join_latest_responses(keys_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Left join each company key to its latest valid response; `answered` flags a match."""
    responses_df = parse_valid_responses(
        calls_df.join(keys_df, COMPANY_KEY, "left_semi")
    )
    latest_df = get_first_per_key(
        responses_df, [COMPANY_KEY], ["consultado_em DESC", "consulta_id DESC"]
    )
    return keys_df.join(latest_df, COMPANY_KEY, "left").selectExpr(
        COMPANY_KEY, "consulta_id IS NOT NULL AS answered", *ENRICHMENT.columns[1:]
    )
