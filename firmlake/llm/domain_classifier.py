"""Soft domain membership of documents by naive Bayes, in built-in functions only."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import document_id, text_or_empty
from firmlake.llm.frames import Workspace, sample_labelled_documents

UNLABELLED = "unlabelled"
MAX_DOMAINS = 256
BUCKETS = 1 << 16

# Naive Bayes is sure of any long text, so no text counts for more than this many tokens.
_EVIDENCE_TOKENS = 16
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A multinomial model over hashed words.

    Attributes:
        log_priors: By domain, in sorted order.
        weights: For each `bucket` of words, its `log_chances` in that order. `BUCKETS` and
            `MAX_DOMAINS` bound its size.
    """

    log_priors: dict[str, float]
    weights: DataFrame


@dataclass(frozen=True)
class DomainMemberships:
    """The posteriors of a corpus.

    Attributes:
        domains: Their order in `posteriors`.
        rows: For each distinct `doc_id` and `text_key` (the text's hash): `n_rows` that have them,
            the text's `n_tokens`, and its `posteriors`, an array that adds up to 1.
    """

    domains: tuple[str, ...]
    rows: DataFrame


def _tokenise(texts: DataFrame) -> DataFrame:
    """A row per run between white space, with its `place` and, unless it is empty, its `bucket`.

    Every text has a row at place 0. Splitting at a single character is far cheaper than at a class.
    """
    spaced = F.col("text")
    for character in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    words = texts.select("*", F.posexplode(F.split(spaced, " ")).alias("place", "word"))
    bucket = F.expr(f"IF(word = '', NULL, pmod(hash(word), {BUCKETS}))")
    return words.withColumn("bucket", bucket).drop("text", "word")


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train on at most `max_examples` documents that `labels` (`doc_id`, `domain`) gives a domain.

    A domain may be a source, a language, a topic or a grade. Null domains are ignored; if no
    example is left, there is the single domain `unlabelled`.
    """
    named = labels.select("doc_id", F.col("domain").cast("string").alias("label"))
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    tokens = _tokenise(sample_labelled_documents(texts, named, max_examples))
    with Workspace(documents.sparkSession) as work:
        counts = work.store(
            tokens.groupBy("label", "bucket").agg(
                F.count("bucket").alias("words"), F.expr("count_if(place = 0) AS texts")
            )
        )
        totals = counts.groupBy("label").agg(F.sum("texts"), F.sum("words"))
        domains = sorted(totals.limit(MAX_DOMAINS + 1).collect()) or [
            (UNLABELLED, 1, 0)
        ]
        if len(domains) > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
        log_chances = [
            F.ln(
                F.sum(F.when(F.col("label") == name, F.col("words")).otherwise(0))
                + _PSEUDO_COUNT
            )
            - math.log(words + _PSEUDO_COUNT * BUCKETS)
            for name, _, words in domains
        ]
        weights = (
            counts.dropna()
            .groupBy("bucket")
            .agg(F.array(*log_chances).alias("log_chances"))
        )
        log_priors = {name: math.log(examples) for name, examples, _ in domains}
        return DomainClassifier(log_priors, work.finish(weights))


def predict_domain_memberships(
    documents: DataFrame, classifier: DomainClassifier
) -> DomainMemberships:
    """Classify all whole texts, whose tokens are the runs between ASCII white space.

    A null or blank text has no tokens and the prior for its posteriors. Other columns are ignored,
    and no rows give no rows. Only one row of sums per text is shuffled.
    """
    texts = documents.select(document_id(), text_or_empty().alias("text"))
    tokens = _tokenise(texts.withColumn("text_key", F.xxhash64("text")))
    evidence = f"least(count(bucket) / count_if(place = 0), {_EVIDENCE_TOKENS})"
    logits = ", ".join(
        f"{prior!r}D + coalesce(avg(log_chances[{number}]), 0) * {evidence}"
        for number, prior in enumerate(classifier.log_priors.values())
    )
    scored = (
        tokens.join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            F.expr("count_if(place = 0) AS n_rows"),
            F.expr("count(bucket) DIV count_if(place = 0) AS n_tokens"),
            F.expr(f"array({logits}) AS logits"),
        )
        .withColumn(
            "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
        )
        .withColumn("total", F.expr("aggregate(odds, 0D, (a, b) -> a + b)"))
        .withColumn("posteriors", F.expr("transform(odds, x -> x / total)"))
    )
    rows = Workspace(documents.sparkSession).store(
        scored.drop("logits", "odds", "total")
    )
    return DomainMemberships(tuple(classifier.log_priors), rows)
