"""Score documents for toxicity with a `Lexicon`, and fit a lexicon on labelled documents."""

import fnmatch
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from firmlake.llm.arrays import decode_texts
from firmlake.llm.columns import document_id, text_bytes
from firmlake.llm.folding import TextNormaliser
from firmlake.llm.frames import Workspace, sample_labelled_documents
from firmlake.llm.jaccard import cluster_near_duplicates
from firmlake.llm.lexicon import STEM_WILDCARD, Lexicon
from firmlake.operators.joins import lookup_join

THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 9)
# Minimum fraction of a learned term's occurrences that must be in toxic texts.
_MIN_WEIGHT = 0.7
# Log-likelihood ratios, in nats, that a term needs to be selected and to get its full weight.
# Between the two, the weight is scaled down so that a low-confidence term needs several hits.
_LEAST_EVIDENCE, _FULL_EVIDENCE = 3.0, 12.0
# Pseudo-count assigned to each weight in the seed lexicon.
_PRIOR_OCCURRENCES = 2


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= `threshold`) and `n_hits`.

    Scans the full texts once, without a shuffle. Null and empty texts are scored as having no
    hits, and duplicate rows get the same score. Other columns are ignored, and an empty input
    produces an empty result.
    """
    matches_df = documents.select(
        document_id(), _measure_term_density(text_bytes(), lexicon).alias("found")
    )
    score = _density_to_score(F.col("found.density"), lexicon)
    return matches_df.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        F.col("found.hits").alias("n_hits"),
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that `score_toxicity` scores below `threshold`, with all columns."""
    return documents.filter(
        _density_to_score(
            _measure_term_density(text_bytes(), lexicon)["density"], lexicon
        )
        < threshold
    )


def _measure_term_density(text: Column, lexicon: Lexicon) -> Column:
    normalise = TextNormaliser()
    result_type = pa.struct({"hits": pa.int64(), "density": pa.float64()})

    @F.arrow_udf("hits LONG, density DOUBLE")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = lexicon.matcher(normalise)
        for texts in batches:
            yield pa.array(
                [match(normalise(item)) for item in decode_texts(texts)], result_type
            )

    return match_terms(text)


def _density_to_score(density: Column, lexicon: Lexicon) -> Column:
    return 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * density))


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Reweight the seed terms, add words and stems that predict toxicity, and calibrate the score.

    Identical texts are deduplicated, and near-duplicates with the same label share the weight of
    one example. Returns `seed_lexicon` unchanged unless the examples contain both classes.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        labels: DataFrame with `doc_id` and `toxic` (1, 0, or null if unknown).
        seed_lexicon: Initial lexicon, used as the prior.
        max_examples: Maximum number of labelled documents to sample.
        max_terms: Approximate number of terms fetched at a time. Does not affect the result.
    """
    normalise = TextNormaliser()

    @F.arrow_udf("STRING")
    def normalise_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(normalise, decode_texts(texts)), pa.string(), size=len(texts)
        )

    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    sample = sample_labelled_documents(
        documents.select("doc_id", "text"), binary_labels, max_examples
    )
    deduplicated_df = (
        sample.select(normalise_texts(text_bytes()).alias("text"), "label")
        .groupBy("text")
        .agg(F.max("label").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
    )
    with Workspace(documents.sparkSession) as workspace:
        texts, metrics = workspace.store_measuring(
            deduplicated_df, toxic=F.avg(F.col("toxic").cast("int"))
        )
        if metrics["toxic"] in (None, 0, 1):
            return seed_lexicon
        weights_df = workspace.store(_compute_example_weights(texts))
        examples = texts.join(F.broadcast(weights_df.drop("toxic")), "example")
        rows = weights_df.collect()
        example_weights = {row.example: row.share for row in rows}
        base_rate = math.fsum(row.share for row in rows if row.toxic) / math.fsum(
            example_weights.values()
        )
        term_stats = workspace.store(_count_terms(examples, list(seed_lexicon.weights)))
        seed_weights = dict(seed_lexicon.weights)
        for stats in term_stats.filter("given").collect():
            smoothed_count = (
                stats.in_toxic + _PRIOR_OCCURRENCES * seed_weights[stats.term]
            )
            seed_weights[stats.term] = smoothed_count / (
                stats.occurrences + _PRIOR_OCCURRENCES
            )
        learned_weights = _select_terms(
            _iter_candidate_terms(examples, term_stats, max_terms, workspace),
            example_weights,
            base_rate,
        )
        lexicon = replace(seed_lexicon, weights=learned_weights | seed_weights)
        density = _measure_term_density(text_bytes(), lexicon)["density"]
        calibration_rows = examples.select(density, "toxic", "share").collect()
    return _calibrate_lexicon(lexicon, *np.array(sorted(calibration_rows), float).T)


def _compute_example_weights(texts: DataFrame) -> DataFrame:
    """Return `example`, `toxic` and `share`: 1 / n for n near-duplicates with the same label."""
    documents = texts.selectExpr("example AS doc_id", "text")
    clusters = cluster_near_duplicates(documents, count_links=False)
    members = clusters.selectExpr("doc_id AS example", "component_id").join(
        F.broadcast(texts.select("example", "toxic")), "example"
    )
    keys = ["component_id", "toxic"]
    with_counts = lookup_join(
        members, F.broadcast(members.groupBy(*keys).count()), keys
    )
    return with_counts.selectExpr("example", "toxic", "1 / count AS share")


def _explode_terms(word: Column) -> Column:
    """Explode a word into one row for the word itself and one for each of its stems."""
    stems = [
        F.concat(F.left(word, F.lit(length)), F.lit(STEM_WILDCARD))
        for length in _STEM_LENGTHS
    ]
    term_count = F.greatest(F.length(word) - _STEM_LENGTHS[0] + 2, F.lit(1))
    return F.explode(F.slice(F.array(word, *stems), 1, term_count))


def _extract_term_occurrences(examples: DataFrame) -> DataFrame:
    """Return one row per `term` of each distinct word in each example.

    `is_first` flags the first occurrence of a term in an example. Words that share a term are
    adjacent once sorted, so computing the flag needs no shuffle.
    """
    distinct_words = F.sort_array(F.array_distinct(F.split("text", " ")))
    words = examples.withColumn("words", distinct_words).selectExpr(
        "example",
        "toxic",
        "share",
        "inline(arrays_zip(words, array_prepend(words, ''))) AS (word, before)",
    )
    terms = words.filter("word != ''").withColumn("term", _explode_terms(F.col("word")))
    previous_has_stem = f"startswith(before, replace(term, '{STEM_WILDCARD}'))"
    is_repeat = (
        f"IF(endswith(term, '{STEM_WILDCARD}'), {previous_has_stem}, before = term)"
    )
    return terms.selectExpr(
        "example", "toxic", "share", "term", f"NOT {is_repeat} AS is_first"
    )


def _count_terms(examples: DataFrame, seed_terms: Sequence[str]) -> DataFrame:
    """Compute weighted counts and `weight` for seed terms and terms associated with toxic texts."""

    def weighted_count(condition: str) -> Column:
        # Floating-point sums depend on row order, so round them to keep the ranking deterministic.
        return F.expr(f"round(sum(IF({condition}, share, 0)), 8)")

    counts = (
        _extract_term_occurrences(examples)
        .groupBy("term")
        .agg(
            weighted_count("true").alias("occurrences"),
            weighted_count("toxic").alias("in_toxic"),
            weighted_count("is_first AND toxic").alias("toxic_texts"),
            weighted_count("is_first AND NOT toxic").alias("clean_texts"),
        )
        .withColumn("weight", F.expr("in_toxic / (occurrences + 1)"))
        .withColumn("leans", F.expr(f"weight >= {_MIN_WEIGHT} AND toxic_texts > 1"))
    )
    return counts.withColumn("given", F.col("term").isin(*seed_terms)).filter(
        "given OR leans"
    )


def _iter_candidate_terms(
    examples: DataFrame, term_stats: DataFrame, page_size: int, workspace: Workspace
) -> Iterator[Row]:
    """Iterate over candidate terms and their toxic `examples`, fetching one partition at a time.

    Terms are ordered by descending strength, with ties going to the most specific term.
    """
    specificity_order = [
        F.col("term").endswith(STEM_WILDCARD),
        F.length("term").desc(),
        "term",
    ]
    sort_order = [F.expr("in_toxic * pow(weight, 4)").desc(), *specificity_order]
    occurrences = _extract_term_occurrences(examples.filter("toxic")).filter("is_first")
    grouped = occurrences.join(term_stats.filter("leans"), "term").groupBy(
        *term_stats.columns
    )
    candidates, count = workspace.store_counting(
        grouped.agg(F.collect_list("example").alias("examples"))
    )
    partitioned_df = candidates.repartitionByRange(count // page_size + 1, *sort_order)
    return partitioned_df.sortWithinPartitions(*sort_order).toLocalIterator()


def _select_terms(
    candidates: Iterable[Row], example_weights: Mapping[int, float], base_rate: float
) -> dict[str, float]:
    """Greedily select terms that predict toxicity beyond the base rate and the earlier terms.

    A toxic example's weight is halved each time one of its terms is selected. Otherwise every rare
    word in a passage quoted by many toxic texts would be selected. A stem replaces more specific
    terms only if the additional words it matches are themselves associated with toxic texts.
    """
    selected: dict[str, Row] = {}
    evidence_by_term: dict[str, float] = {}
    residual_weights = dict(example_weights)
    for candidate in candidates:
        if any(
            candidate.term[:length] + STEM_WILDCARD in selected
            for length in _STEM_LENGTHS
        ):
            continue
        toxic_count = math.fsum(
            residual_weights[example] for example in candidate.examples
        )
        evidence = _log_likelihood_ratio(candidate, toxic_count, base_rate)
        if evidence < _LEAST_EVIDENCE:
            continue
        subsumed = [selected[term] for term in fnmatch.filter(selected, candidate.term)]
        added_toxic = candidate.in_toxic - sum(row.in_toxic for row in subsumed)
        added_total = candidate.occurrences - sum(row.occurrences for row in subsumed)
        if added_toxic / (added_total + 1) < _MIN_WEIGHT:
            continue
        for stats in subsumed:
            del selected[stats.term]
            evidence = max(evidence, evidence_by_term[stats.term])
        selected[candidate.term], evidence_by_term[candidate.term] = candidate, min(
            evidence, _FULL_EVIDENCE
        )
        for example in candidate.examples:
            residual_weights[example] = max(residual_weights[example] / 2, 1e-9)
    return {
        term: row.weight * (evidence_by_term[term] / _FULL_EVIDENCE) ** 2
        for term, row in selected.items()
    }


def _log_likelihood_ratio(stats: Row, toxic_count: float, base_rate: float) -> float:
    """Return a term's log-likelihood ratio against the base rate.

    The ratio is boosted for a stem that matches several words in the same text.
    """
    toxic_rate = toxic_count / (toxic_count + stats.clean_texts)
    if toxic_rate <= base_rate:
        return 0.0
    ratio = toxic_count * math.log(toxic_rate / base_rate)
    if stats.clean_texts:
        ratio += stats.clean_texts * math.log((1 - toxic_rate) / (1 - base_rate))
    return ratio * (1 + math.log(stats.in_toxic / stats.toxic_texts) / 2)


def _calibrate_lexicon(
    lexicon: Lexicon, density: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Lexicon:
    """Fit the intercept and slope by logistic regression.

    Uses a Gaussian prior centred on the lexicon's current coefficients.
    """
    features = np.stack([np.ones_like(density), density], axis=1)
    coefs = prior = np.array([lexicon.intercept, lexicon.slope])
    l2_penalty = 0.1

    def loss(params: np.ndarray) -> float:
        log_loss = np.logaddexp(0, features @ params) - labels * (features @ params)
        return weights @ log_loss + l2_penalty / 2 * ((params - prior) ** 2).sum()

    while True:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * (
            coefs - prior
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        next_coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_coefs) > loss(coefs) - 1e-9:
            return replace(
                lexicon, intercept=float(coefs[0]), slope=float(max(coefs[1], 0))
            )
        coefs = next_coefs
