"""Test the standardisation rules on hand-picked values. Malformed ones are intentional and synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from firmlake import domains
from firmlake import functions as rules
from tests.compare import assert_rows_equal
from tests.tables import make_df

NBSP = "\N{NO-BREAK SPACE}"
ARABIC_ONE = "\N{ARABIC-INDIC DIGIT ONE}"


def check(spark, rule, cases: dict) -> None:
    input_df = make_df(spark, "value STRING", [(value,) for value in cases])
    assert_rows_equal(
        input_df.selectExpr("value", f"{rule('value')} AS result"), list(cases.items())
    )


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_clean_text(spark):
    cases = {
        " ação \t\r\n ltda\f": "AÇÃO LTDA",
        f"{NBSP} a{NBSP}{NBSP}b {NBSP}": f"A{NBSP}{NBSP}B",
        "a\vb": "A\vB",
        "straße": "STRASSE",
        " \t ": None,
        None: None,
    }
    check(spark, rules.clean_text, cases)
    check(spark, lambda value: rules.clean_text(rules.clean_text(value)), cases)


def test_decimal_comma_amounts(spark):
    amounts = {
        "120000000000,00": "120000000000",
        "1,005": "1.01",
        "-1,005": "-1.01",
        f" +5,5{NBSP}": "5.5",
        "7.25": "7.25",
        ",5": "0.5",
        "5,": "5",
        "1,5E3": "1500",
        "15e-0000001": "1.5",
        "0" * 50 + "1": "1",
        "9" * 16 + ",994": "9" * 16 + ".99",
        "0e99": "0",
        "1e-50": "0",
        "1e-99999999999": "0",
    }
    invalid = [
        "1.234,56",
        "R$ 1",
        "",
        ",",
        "1e",
        "1e99",
        "NaN",
        "1d",
        "1 0",
        ARABIC_ONE,
        None,
    ]
    invalid += ["9" * 16 + ",995", "1e99999999999"]
    expected = {text: Decimal(amount) for text, amount in amounts.items()}
    check(spark, rules.decimal_comma_amount, expected | dict.fromkeys(invalid))


def test_decimal_point_amounts_reject_commas(spark):
    check(spark, rules.decimal_point_amount, {"10.00": Decimal(10), "10,00": None})


def test_registry_dates(spark):
    valid = {
        f" 20170210{NBSP}": date(2017, 2, 10),
        "20240229": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
        "15821010": date(1582, 10, 10),
        "99991231": date(9999, 12, 31),
    }
    invalid = [
        "0",
        "00000000",
        "00000101",
        "19000229",
        "20171301",
        "2017021",
        "201702100",
    ]
    invalid += ["2017-02-10", "20170210\n", "2017021" + ARABIC_ONE, "", None]
    check(spark, rules.registry_date, valid | dict.fromkeys(invalid))


def test_service_dates(spark):
    valid = dict.fromkeys(["01/02/2017", " 1/2/2017 "], date(2017, 2, 1))
    invalid = [
        "30/02/2017",
        "29/02/1500",
        "1/13/2017",
        "1/2/17",
        "1/2/0000",
        "001/2/2017",
        None,
    ]
    check(spark, rules.service_date, valid | dict.fromkeys(invalid))


def test_site_key(spark):
    cases = [
        (" 123 ", "1", "9", "00000123000109"),
        ("123456789", "A0001", "", "12345678A00000"),
        ("123", None, "9", None),
    ]
    key_parts_df = make_df(
        spark, "a STRING, b STRING, c STRING", [case[:3] for case in cases]
    )
    assert_rows_equal(
        key_parts_df.selectExpr("*", rules.site_key("a", "b", "c")), cases
    )


def test_codes_flags_and_digits(spark):
    codes = {" 12 ": "0012", "123456": "1234", NBSP: None, None: None}
    check(spark, lambda value: rules.optional_code(value, 4), codes)
    check(spark, rules.yes_flag, {" S ": True, "s": False, " ": False, None: None})
    check(
        spark, rules.digits_only, {"56.11-2-01": "5611201", ARABIC_ONE: "", None: None}
    )
    check(spark, rules.is_blank, {"\t": False, NBSP: True, None: True})


def test_labels(spark):
    cases = {"02": "ATIVA", "2": "NAO INFORMADO", None: "NAO INFORMADO"}
    check(spark, lambda value: rules.label(value, domains.STATUSES), cases)


def test_activity_sections(spark):
    sections = {
        "0111301": "A",
        "3399999": "C",
        "3511500": "D",
        "5611201": "I",
        "9900800": "U",
    }
    unassigned = [
        f"{n:02d}00000" for n in (0, 4, 34, 40, 44, 48, 54, 57, 67, 76, 83, 89, 98)
    ]
    invalid = ["+100000", "1 00000", "1.00000", "1A00000", None]
    check(spark, rules.activity_section, sections | dict.fromkeys(unassigned + invalid))


def test_age_counts_calendar_years(spark):
    cases = {"2020-12-31": 1, "2021-12-31": 0, "2030-01-01": -9, None: None}
    check(
        spark,
        lambda value: rules.years_since(f"date({value})", date(2021, 1, 1)),
        cases,
    )


def test_day_boundaries_use_utc(spark):
    midnight = {"2024-03-10": datetime(2024, 3, 10, tzinfo=timezone.utc)}
    check(spark, lambda value: rules.utc_midnight(f"date({value})"), midnight)
    dates = {
        "2024-03-10 00:00:00Z": date(2024, 3, 10),
        "1969-12-31 23:59:59.5Z": date(1969, 12, 31),
    }
    check(spark, lambda value: rules.utc_date(f"timestamp({value})"), dates)


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "' OR '1", "${env:HOME}", "a\nb"]
)
def test_string_literals_round_trip(spark, text):
    assert_rows_equal(spark.sql(f"SELECT {rules.literal(text)}"), [(text,)])
