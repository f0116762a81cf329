"""Secrets against Python's regular expressions. All credentials are made up for the tests."""

import math
import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from firmlake.llm.queries import secret_findings
from firmlake.llm.randomness import generate_training_samples, fit_randomness
from firmlake.llm.secret_scan import find_secrets, redact_secrets
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)

PROSE = (
    "The committee will meet again on Thursday, when the weather should have improved."
)
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness(
        generate_training_samples(documents(spark, [PROSE, None, "", "42"]))
    )


def by_form(text, group=1):
    spans = [
        (match.start(group), rank, match.end(1), kind)
        for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(0)
    parts = ["token", "API_KEY", "PassWd", "toKen", "=", ":", " ", '"', "\n", "😀", "é"]
    parts += ["abc", "AKIA", "ABCD1234", HEX[:12], HEX, "secret = '"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        None,
        "",
        "token: token: abcdefg",
        f"é token={HEX} " * 20_000,
        "f" * 500_000,
    ]
    secrets_df = find_secrets(documents(spark, texts), model)
    spans = [
        [span for span in row if span.kind != "random"]
        for row in collect_by_doc_id(secrets_df, "spans")
    ]
    assert spans == list(map(by_form, texts))
    assert not re.search("Python|Exchange", get_physical_plan(secrets_df))


def test_findings_count_and_hash_full_match_spans(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "token",
        "Api_Key",
        "apikey",
        "PASSWORD",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\r\n",
    ]
    parts += [
        "😀",
        "\0",
        "\ufeff",
        "\u2028",
        "a.b",
        "AKIA",
        "ABCD1234",
        HEX[:12],
        HEX,
        "passwd: ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1000)]
    texts += [None, "", f"token={HEX} " * 600, 'é secret = "made-up"']
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    expected = [by_form(text, group=0) for text in texts]
    counts = [
        [sum(span[2] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS]
        for spans in expected
    ]
    assert [[row.n_assign, row.n_access, row.n_hex] for row in rows] == counts
    assert rows[-1].spans == "assign:2:19"
    for row, spans in zip(rows, expected, strict=True):
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()


def test_model_detects_bare_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        HEX,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    non_secrets = [
        "getCustomerInvoiceTotal",
        "internationalization",
        "MAXIMUM_RETRY_INTERVAL",
        "docs/reference/getting-started",
        "quarterly_report_2023",
        "4000123412341234",
    ]
    docs = documents(spark, [f"é {token}." for token in keys + non_secrets])
    spans = collect_by_doc_id(find_secrets(docs, model), "spans")
    detected = [
        (2, 2 + len(key), "random") in row
        for key, row in zip(keys, spans, strict=False)
    ]
    assert sum(detected) >= 0.98 * len(keys)
    assert spans[len(keys) :] == [[]] * len(non_secrets)


def test_log_ratio_is_learned_from_labelled_samples(spark):
    samples = [("ab", True), ("ba", False), ("", True), (None, False), ("ab", None)]
    model = fit_randomness(make_df(spark, samples, "token STRING, is_random BOOLEAN"))
    p_seen, p_unseen, p_uniform = (
        0.95 * prob + 0.05 / 67 for prob in (34 / 67, 0.5 / 67, 1 / 67)
    )
    expected = math.log(p_seen / p_unseen) + math.log(p_seen / p_uniform)
    ratios = spark.range(1).select(
        *(model.log_ratio(F.lit(token)) for token in ("ab", "ba"))
    )
    assert list(ratios.first()) == pytest.approx([expected, -expected], abs=0.01)


def test_redaction_masks_overlapping_secrets_once(spark, model):
    cases = [
        (
            f'\ufeff😀 token = "{HEX}" and {HEX}',
            '\ufeff😀 token = "[REDACTED]" and [REDACTED]',
        ),
        (f"secret=x.{HEX}.y.{HEX}.z é", "secret=[REDACTED] é"),
        (f"{HEX} " * 20_000, "[REDACTED] " * 20_000),
    ]
    unchanged_rows = [(None, None, None), (5, "", 0), (6, PROSE, 1), (6, PROSE, 1)]
    rows = [(n, before, None) for n, (before, _) in enumerate(cases)] + unchanged_rows
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id LONG, text STRING, n_chars LONG")
    )
    redacted = redact_secrets(docs, model)
    assert redacted.dtypes == docs.dtypes
    expected = [
        (n, after, len(after)) for n, (_, after) in enumerate(cases)
    ] + unchanged_rows
    assert_rows_equal(redacted.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        find_secrets(docs, fit_randomness(generate_training_samples(docs))).count() == 0
    )
