"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from firmlake.llm import jaccard, prefix_tree
from firmlake.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    ascii_words,
    documents,
    make_df,
    random_words,
    with_conflicting_columns,
)


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets = []
    for tokens in map(ascii_words, texts):
        starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else []
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    cluster_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a] | shingle_sets[b])
        ) >= Fraction(str(threshold)):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], link_counts[i])
        for i in range(len(shingle_sets))
    ]


def make_near_duplicate_texts(seed):
    """Generate groups of near duplicates by successive random edits. Some share a long suffix."""
    rng = random.Random(seed)
    vocabulary = random_words(rng, 60)
    shared_suffix = rng.choices(vocabulary, k=50)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "one two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "x " * 99,
    ]
    for length in (3, 8, 20, 20, 45, 45, 120, 400):
        variants = [
            rng.choices(vocabulary, k=length) + shared_suffix * rng.randrange(2)
        ]
        for _ in range(rng.choice([1, 8, 50])):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = rng.choices(
                    vocabulary, k=rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "threshold", "tree_sets"),
    [(4, 0.85, 1024), (5, 0.8, 4), (1, 0.5, 16), (2, 1.0, 1024)],
)
def test_matches_brute_force(spark, words, threshold, tree_sets):
    texts = make_near_duplicate_texts(seed=words)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), words, threshold, tree_sets
    )
    assert_rows_equal(clusters_df, brute_force_clusters(texts, words, threshold))


@pytest.mark.parametrize(
    ("words", "threshold", "tree_sets"), [(5, 0.8, 3), (1, 0.7, 8)]
)
def test_clusters_are_unchanged_without_link_counts(spark, words, threshold, tree_sets):
    texts = make_near_duplicate_texts(seed=words)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), words, threshold, tree_sets, False
    )
    assert_rows_equal(
        clusters_df, [row[:3] for row in brute_force_clusters(texts, words, threshold)]
    )


def test_dense_cluster_scales_linearly_without_link_counts(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(sorted(set(words) - set(omitted)))
        for omitted in combinations(words, 2)
    ]
    original_join = jaccard._join_in_trees
    probe_counts = []

    def spy_join(paths_df, probes_df, threshold):
        probe_counts.append(
            probes_df.select("node", "tree", "other").distinct().count()
        )
        return original_join(paths_df, probes_df, threshold)

    monkeypatch.setattr(jaccard, "_join_in_trees", spy_join)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), 1, 0.8, 16, count_links=False
    )
    assert_rows_equal(clusters_df, [(doc_id, 58, 0) for doc_id in range(len(texts))])
    assert sum(probe_counts) < 4 * len(texts)


def test_disabling_link_counts_adds_no_jobs_without_dense_clusters(spark):
    docs_df = documents(spark, make_near_duplicate_texts(seed=5))
    sc = spark.sparkContext

    def count_jobs(count_links: bool) -> int:
        job_group = f"count_links={count_links}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            cluster_near_duplicates(docs_df, count_links=count_links)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(count_links=False) <= count_jobs(count_links=True)


def test_template_variants_cluster_only_if_similar_or_transitively_linked(spark):
    def make_variants(template: str, unique_word_count: int) -> list[str]:
        shared_prefix = " ".join(f"{template}{i}" for i in range(20))
        suffixes = (
            [f"{template}-{variant}-{n}" for n in range(unique_word_count)]
            for variant in range(5)
        )
        return [" ".join([shared_prefix, *suffix]) for suffix in suffixes]

    texts = (
        make_variants("close", 1) * 2
        + make_variants("apart", 4)
        + make_variants("via", 4)
        + make_variants("via", 0)
    )
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts), 1, 0.8),
        brute_force_clusters(texts, 1, 0.8),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_000)]
    sizes = [20, 17, 14, 200_000, 170_000, 144_499]
    clusters_df = cluster_near_duplicates(
        documents(spark, [" ".join(words[:n]) for n in sizes]), 1, 0.85
    )
    assert_rows_equal(
        clusters_df, list(zip(range(6), sizes, [0, 0, 2, 3, 3, 5], [1, 1, 0, 1, 1, 0]))
    )


def test_keeps_one_document_per_cluster(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [
        (7, text),
        (3, text + " end"),
        (3, text + " end"),
        (None, text),
        (7, "same id"),
    ]
    rows += [(4, None), (5, None), (6, ""), (None, "no id")]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_keeps_one_document_per_cluster_with_duplicate_or_null_ids(spark):
    def make_variants(doc_id: int | None, stem: str) -> list[tuple]:
        text = " ".join(f"{stem}{i}" for i in range(100))
        return [(doc_id, text + suffix) for suffix in ("", "\n", " end", " the end")]

    rows = [
        *make_variants(1, "a"),
        *make_variants(1, "b"),
        *make_variants(None, "c"),
        (1, ""),
        (1, " "),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, rows)).selectExpr(
        "doc_id", "left(text, 1) AS stem"
    )
    assert_rows_equal(deduped_df, [(1, "a"), (1, "b"), (None, "c"), (1, ""), (1, " ")])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_prefix_tree_matches_brute_force_with_batched_probes(monkeypatch):
    monkeypatch.setattr(prefix_tree, "_MATRIX_CELLS", 100)
    rng = random.Random(0)
    sets = [set(rng.sample(range(9), rng.randint(1, 9))) for _ in range(80)]
    paths = [np.array(sorted(item)) for item in sets]
    sizes = np.array(list(map(len, sets)))
    matches = prefix_tree.PrefixTree(paths, sizes, 9).matches(
        paths, sizes, Fraction(3, 4)
    )
    assert sorted((a, b) for a, neighbours in matches for b in neighbours) == [
        (a, b)
        for a in range(80)
        for b in range(80)
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
