"""Test SimHash fingerprints against a Python reference and block-table search against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from firmlake.graph.components import connected_components
from firmlake.llm.simhash import (
    find_similar_pairs,
    cluster_fingerprints,
    compute_fingerprints,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    random_words,
    get_physical_plan,
)

FINGERPRINTS_SCHEMA = "doc_id LONG, fingerprint LONG"


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def simhash(words):
    votes = [0] * 64
    for word, count in Counter(words).items():
        weight = math.floor(4 + 4 * math.log(count)) * min(len(word), 12)
        word_hash = xxhash.xxh64_intdigest(word.encode(), seed=42)
        votes = [
            vote + weight * (1 if word_hash >> bit & 1 else -1)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_python_reference(spark):
    rng = random.Random(0)
    long_doc = [*rng.choices(random_words(rng, 500), k=200_000), "unmistakeably"]
    texts = [None, "", "?! ", "Tie, die.", "ÉTÉ été\n2024 😀 b", " ".join(long_doc)]
    expected_tokens = [
        [],
        [],
        [],
        ["tie", "die"],
        ["été", "été", "2024", "b"],
        long_doc,
    ]
    fingerprints = compute_fingerprints(documents(spark, texts))
    assert collect_by_doc_id(fingerprints, "fingerprint") == list(
        map(simhash, expected_tokens)
    )
    assert "Python" not in get_physical_plan(fingerprints)


def test_fingerprints_are_deduplicated(spark):
    fingerprints = compute_fingerprints(
        make_df(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a")])
    )
    assert_rows_equal(
        fingerprints, [(1, simhash("a")), (1, simhash("b")), (None, simhash("a"))]
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"), [(3, 6, 256), (3, 4, 5), (5, 7, 20)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, blocks, tile_size):
    rng = random.Random(radius)
    values = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = list(map(signed, values))
    pairs = find_similar_pairs(
        make_df(spark, enumerate([*values, None]), FINGERPRINTS_SCHEMA),
        radius,
        blocks,
        tile_size,
    )
    all_pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(values)), 2)
    ]
    assert_rows_equal(pairs, [pair for pair in all_pairs if pair[2] <= radius])


def test_clustering_is_transitive(spark):
    rows = [
        (5, 0b111111),
        (6, 0b111),
        (7, 0),
        (4, 0),
        (8, -1),
        (9, -1),
        (1, None),
        (2, None),
    ]
    clusters = cluster_fingerprints(make_df(spark, rows, FINGERPRINTS_SCHEMA))
    assert collect_by_doc_id(clusters, "class_id") == [1, 2, 4, 4, 4, 4, 8, 8]


def test_lightly_edited_document_stays_in_same_cluster(spark):
    rng = random.Random(1)
    words = random_words(rng, 3000)
    unrelated_words = random_words(rng, 3000)
    texts = [
        " ".join(words),
        " ".join(unrelated_words),
        " ".join([*words[2:], "added"]),
    ]
    clusters = cluster_fingerprints(compute_fingerprints(documents(spark, texts)))
    assert collect_by_doc_id(clusters, "class_id") == [0, 1, 0]


def test_short_near_duplicates_share_a_cluster(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 200) for _ in range(100)]
    near_duplicates = [list(words) for words in originals]
    for words in near_duplicates:
        words[50::50] = random_words(rng, 3)
    fingerprints = compute_fingerprints(
        documents(spark, map(" ".join, originals + near_duplicates))
    )
    cluster_ids = collect_by_doc_id(cluster_fingerprints(fingerprints), "class_id")
    assert cluster_ids[:100] == list(range(100))
    assert (
        sum(a == b for a, b in zip(cluster_ids[:100], cluster_ids[100:], strict=True))
        >= 95
    )


def test_transitive_clustering_respects_default_radius(spark):
    rows = [(doc_id, 2**n_bits - 1) for doc_id, n_bits in enumerate([0, 7, 14, 22])]
    assert collect_by_doc_id(
        cluster_fingerprints(make_df(spark, rows, FINGERPRINTS_SCHEMA)), "class_id"
    ) == [0, 0, 0, 3]


def test_block_tables_are_not_broadcast_for_small_input(spark, tmp_path):
    spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(
        f"{tmp_path}/prints"
    )
    assert "Broadcast" not in get_physical_plan(
        find_similar_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    )


def test_dense_clusters_are_exact_with_bounded_edge_count(spark, monkeypatch):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    cluster_specs = [
        (base, 3, 900),
        (base ^ 0x7FF, 3, 400),
        (base, 9, 200),
        (~base, 5, 300),
    ]
    values = [
        signed(centre % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)))
        for centre, n_flips, count in cluster_specs
        for _ in range(count)
    ]
    expected = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if expected[a] != expected[b] and distance(values[a], values[b]) <= 7:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if label == high else label for label in expected]
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(
        "firmlake.llm.simhash.connected_components", connected_components_spy
    )
    clusters = cluster_fingerprints(
        make_df(spark, enumerate(values), FINGERPRINTS_SCHEMA)
    )
    assert collect_by_doc_id(clusters, "class_id") == expected
    assert sum(edge_counts) <= 10 * len(values)


def test_empty_input(spark):
    assert cluster_fingerprints(compute_fingerprints(documents(spark, []))).count() == 0
