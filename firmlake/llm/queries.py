"""Corpus queries that run the operators with production settings, given `(spark, data_dir)`.

The data directory contains `documents`, `labels` and `benchmark` as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.decontamination import flag_contamination
from firmlake.llm.domain_classifier import (
    predict_domain_memberships,
    fit_domain_classifier,
)
from firmlake.llm.jaccard import cluster_near_duplicates
from firmlake.llm.language_id import fit_language_identifier, identify_languages
from firmlake.llm.language_model import score_documents
from firmlake.llm.licenses import scan_licenses
from firmlake.llm.mixing import (
    Mixture,
    estimate_domain_tokens,
    fit_mixture,
    apply_temperature_scaling,
)
from firmlake.llm.randomness import generate_training_samples, fit_randomness
from firmlake.llm.secret_scan import SECRET_PATTERNS, RANDOM, find_secrets
from firmlake.llm.toxicity import fit_lexicon, score_toxicity
from firmlake.sources.landed import read_table

LOW_QUALITY = "low_quality"

_SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality LONG, toxic LONG",
    "benchmark": "item_id LONG, text STRING",
    "pages": "page_id LONG, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return read_table(spark, data_dir, name, _SCHEMAS[name])


def _is_held_out(num_folds: int) -> Column:
    """Flag rows in the fold that is held out from training for evaluation."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> 2").alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on three quarters of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    )
    scores = score_toxicity(documents, lexicon)
    return scores.select("doc_id", _is_held_out(4), "score", "predicted", "n_hits")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_identifier(documents.filter(~_is_held_out(4)))
    )
    return predictions.select("doc_id", _is_held_out(4), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the closest match for each."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihood under a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~_is_held_out(7)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of pattern matches, and all spans.

    Spans cover the whole match, so an assignment's span starts at the variable name.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = find_secrets(
        documents, fit_randomness(generate_training_samples(documents)), with_names=True
    )

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = f"filter(spans, s -> s.kind != '{RANDOM}')"
    return findings.selectExpr(
        "doc_id",
        *map(build_count_expr, SECRET_PATTERNS),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        build_count_expr(RANDOM),
    )


def fit_balanced_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a corpus-sized mixture that upsamples low-resource languages and halves low-quality text.

    Domains are learned from `labels`: one for low-quality documents, and one per language for
    high-quality documents.
    """
    labelled = labels.select("doc_id", "quality").join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    domain = F.expr(
        f"CASE quality WHEN 0 THEN '{LOW_QUALITY}' WHEN 1 THEN string(lang) END"
    )
    classifier = fit_domain_classifier(documents, labelled.withColumn("domain", domain))
    memberships = predict_domain_memberships(documents, classifier)
    domain_tokens = estimate_domain_tokens(memberships)
    low_quality_target = (
        {LOW_QUALITY: domain_tokens.pop(LOW_QUALITY) / 2}
        if LOW_QUALITY in domain_tokens
        else {}
    )
    return fit_mixture(
        memberships, apply_temperature_scaling(domain_tokens) | low_quality_target
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, domain, sampling rate and copies in the balanced mixture.

    The mixture comes from `fit_balanced_mixture`. `posteriors` is a JSON object of membership
    probabilities by domain. Rows are deduplicated on id and text, with their count in `n_rows`.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = fit_balanced_mixture(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    rounded_posteriors = F.transform(
        "posteriors", lambda posterior: F.round(posterior, 6)
    )
    posteriors = F.to_json(
        F.map_from_arrays(F.lit(list(mixture.targets)), rounded_posteriors)
    )
    return mixture.rates.select(
        "doc_id",
        "n_rows",
        "n_tokens",
        "domain",
        "rate",
        "copies",
        posteriors.alias("posteriors"),
    )
