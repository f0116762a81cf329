"""Recorded service answers. All bodies, the corrupted ones included, are made up for the tests."""

from firmlake.sources.lookup_service import (
    CALLS_SCHEMA,
    join_latest_responses,
    parse_valid_responses,
)
from tests.compare import assert_rows_equal
from tests.tables import make_df, moment


def parse_bodies(spark, bodies, status=200):
    calls = [
        (call_id, "1", moment(7), status, body) for call_id, body in enumerate(bodies)
    ]
    return parse_valid_responses(make_df(spark, CALLS_SCHEMA, calls))


def test_valid_bodies_are_flattened(spark):
    bodies = [
        '{"situacao": "N\\u00c3O ", "atividade_principal": [{"code": "1"}, {"code": "2"}]}',
        '\n {"status": "error", "atividade_principal": [], "qsa": {"status": "ERROR"}} \n',
        '{"atividade_principal": [null], "situacao": null, "Situacao": "x"}',
        "{}",
    ]
    assert_rows_equal(
        parse_bodies(spark, bodies).select(
            "consulta_id", "situacao", "atividade_principal"
        ),
        [(0, "NÃO ", "1"), (1, None, None), (2, None, None), (3, None, None)],
    )


def test_malformed_non_object_and_error_bodies_are_dropped(spark):
    bodies = [
        '{"status": "ERROR"}',
        '{"situacao": "cut',
        '{"qsa": [1',
        "[{}]",
        "<html>",
        "null",
    ]
    bodies += [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "",
        None,
    ]
    bodies += ['{"situacao":"X"}, {"status":"end of body"}']
    assert_rows_equal(parse_bodies(spark, bodies), [])


def test_failed_calls_are_dropped(spark):
    counts = [
        parse_bodies(spark, ["{}"], status).count() for status in (200, 399, 400, None)
    ]
    assert counts == [1, 1, 0, 0]


def test_failed_call_does_not_override_earlier_valid_response(spark):
    calls = [
        (9, "1", moment(7, 1), 200, '{"porte": "oldest"}'),
        (1, "1", moment(7, 2), 200, '{"porte": "tied"}'),
        (2, "1", moment(7, 2), 200, '{"porte": "wins"}'),
        (3, "1", moment(7, 3), 429, "busy"),
        (4, " 2", moment(7, 1), 200, "{}"),
    ]
    worklist_df = make_df(spark, "cnpj_basico STRING", [("1",), ("2",)])
    joined_df = join_latest_responses(worklist_df, make_df(spark, CALLS_SCHEMA, calls))
    assert_rows_equal(
        joined_df.select("cnpj_basico", "answered", "porte"),
        [("1", True, "wins"), ("2", False, None)],
    )
