"""Integration tests for the corpus queries and pipeline on the test datasets."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlake.llm import queries, queries_sql
from firmlake.llm.frames import Workspace
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpora import make_df, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def joined(spark, query, data_dir, table_name):
    result_pdf = query(spark, str(data_dir)).toArrow().to_pandas()
    return result_pdf.merge(
        pd.read_parquet(data_dir / f"{table_name}.parquet"), on="doc_id"
    )


def test_near_duplicate_classes_match_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, data_dir)
    assert_tables_equal(queries.near_duplicate_classes(spark, str(data_dir)), expected)


def test_toxicity_recall_and_precision_on_held_out_data(spark, data_root):
    result_pdf = joined(
        spark, queries.toxicity_scores, data_root / "sf0.1", "labels"
    ).query("held_out")
    assert result_pdf.query("toxic == 1").predicted.mean() > 0.85
    assert result_pdf.query("predicted == 1").toxic.mean() > 0.95


def test_language_accuracy_on_held_out_data(spark, data_root):
    result_pdf = joined(
        spark, queries.predicted_languages, data_root / "sf0.01", "documents"
    )
    assert result_pdf.query("held_out").eval("lang_pred == lang").mean() > 0.97


def test_contamination_flags_all_verbatim_matches(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_pdf = joined(spark, queries.benchmark_contamination, data_dir, "documents")
    items = pd.read_parquet(data_dir / "benchmark.parquet").text
    verbatim_mask = result_pdf.text.map(
        lambda text: any(item in text for item in items)
    )
    assert verbatim_mask.any() and result_pdf.contaminated[verbatim_mask].all()
    assert result_pdf.contaminated[~verbatim_mask].mean() < 0.01


def test_detected_licenses_and_secrets_match_source_text(spark, data_root):
    result_pdf = joined(
        spark, queries.stated_licenses, data_root / "sf0.01", "documents"
    )
    assert set(
        result_pdf.licenses[result_pdf.text.str.contains("under the MIT License")]
    ) == {"MIT"}
    result_pdf = joined(
        spark, queries.secret_findings, data_root / "sf0.01", "documents"
    )
    assert (
        result_pdf.n_hex.tolist() == result_pdf.text.str.count("[0-9a-f]{24,}").tolist()
    )
    assert result_pdf.n_hex.tolist() == result_pdf.spans.str.count("hex:").tolist()


def test_mixing_preserves_token_count_and_upsamples_rare_languages(spark, data_root):
    result_pdf = joined(spark, queries.mixing_rates, data_root / "sf0.01", "documents")
    assert result_pdf.eval("rate * n_tokens").sum() == pytest.approx(
        result_pdf.n_tokens.sum(), rel=0.01
    )
    median_rates = result_pdf.groupby("domain").rate.median()
    assert (
        median_rates[queries.LOW_QUALITY] < median_rates["en"] < 1 < median_rates["de"]
    )


def test_stages_filter_and_redact_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    benchmark_text = pd.read_parquet(data_dir / "benchmark.parquet").text[0]
    clean_text = " ".join(
        f"word{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(200)
    )
    # The toxic text and the password are synthetic test data.
    texts = [
        "you stupid idiot",
        clean_text,
        clean_text + " end",
        f"See {benchmark_text}",
        "password: hunter22",
    ]
    texts += [None, "", "long " * 200_000]
    rows = [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        make_df(
            spark, [*rows, rows[1], (None, "no id", "en", "web", 5)], DOCUMENTS_SCHEMA
        )
    )
    input_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = Workspace(spark).store(stage(spark, docs_df, str(data_dir)))
        row_counts.append(docs_df.count())
    assert row_counts == [9, 7, 6, 6, 6]
    assert_rows_equal(
        docs_df.select("doc_id", "text"),
        [
            (None, "no id"),
            (1004, "password: [REDACTED]"),
            *(rows[n][:2] for n in (1, 5, 6, 7)),
        ],
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(f, id=name) for name, f in corpus_pipeline.STAGES]
)
def test_stages_handle_empty_input(spark, data_root, stage):
    assert (
        stage(
            spark, make_df(spark, [], DOCUMENTS_SCHEMA), str(data_root / "sf0.001")
        ).count()
        == 0
    )


def test_pipeline_end_to_end(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001")).where("copy = 0")
    row_count, distinct_text_count = mixed_df.select(
        F.count("*"), F.count_distinct("text")
    ).first()
    assert 100 < row_count == distinct_text_count < 200
    assert mixed_df.where(
        "text RLIKE '[0-9a-f]{24}|moron' OR n_chars != length(text)"
    ).isEmpty()
