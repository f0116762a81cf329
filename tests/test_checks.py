"""Test that each data quality check detects injected errors and the report matches its violations."""

from collections import Counter

import pytest

from firmlake.models.registry import FACT
from firmlake.operators.checks import (
    AcceptedValues,
    AtLeast,
    Expression,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    build_check_report,
)
from firmlake.plans.verify import run_checks, write_violations
from firmlake.quality.suite import CHECKS, PARTNERLESS_COMPANIES_CHECK
from tests.compare import assert_rows_equal
from tests.tables import make_df, make_run


def test_suite_has_expected_check_counts():
    assert Counter(check.kind for check in CHECKS) == {
        "unique": 10,
        "not_null": 13,
        "accepted_values": 5,
        "relationships": 4,
        "expression": 2,
        "range": 2,
        "unique_combination": 1,
        "partnerless_companies": 1,
    }


def test_failure_counts_per_check_type(spark):
    rows = [
        ("x", 1),
        ("x", 1),
        ("x", -1),
        ("ok", 0),
        (None, None),
        (None, None),
        ("", None),
    ]
    tables = {
        "child": make_df(spark, "code STRING, n INT", rows),
        "parent": make_df(spark, "id STRING", [("ok",), ("ok",), (None,)]),
    }
    expected = {
        Unique("child", "code"): 1,
        UniqueCombination("child", None, ("code", "n")): 2,
        NotNull("child", "code"): 2,
        AcceptedValues("child", "code", ("ok",)): 2,
        Relationship("child", "code", "parent", "id"): 4,
        Expression("child", None, "n != 1"): 2,
        AtLeast("child", "n", -1): 0,
    }
    assert {check: check.violations(tables).count() for check in expected} == expected
    assert_rows_equal(
        build_check_report(list(expected), tables),
        [
            (
                "child",
                check.kind,
                check.field,
                failures,
                "error" if failures else "pass",
            )
            for check, failures in expected.items()
        ],
    )


@pytest.mark.parametrize(
    ("companies", "status"), [(0, "pass"), (1, "warn"), (100, "warn"), (101, "error")]
)
def test_partnerless_companies_severity_thresholds(spark, warehouse, companies, status):
    valid_rows = [("2062", 1), ("2135", 0), ("9999", 0), (None, 0)]
    legal_forms = [("2062", True), ("2135", False)]
    tables = {
        FACT: make_df(
            spark,
            "cod_natureza_juridica STRING, qtd_socios BIGINT",
            valid_rows + [("2062", 0)] * companies,
        ),
        "dim_legal_form": make_df(
            spark, "cod_natureza_juridica STRING, exige_socios BOOLEAN", legal_forms
        ),
    }
    result = run_checks(warehouse, tables, make_run(1), [PARTNERLESS_COMPANIES_CHECK])
    assert_rows_equal(result.report.select("failures", "status"), [(companies, status)])
    assert result.failed == (status == "error")
    stored_violations = write_violations(warehouse, PARTNERLESS_COMPANIES_CHECK, tables)
    assert stored_violations.notes == {"failures": companies, "status": status}
