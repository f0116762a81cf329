"""Tests for the helpers shared across operators."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from firmlake.llm.arrays import pack_varints, unpack_varints
from firmlake.llm.columns import prefix_scan
from firmlake.llm.frames import sample_labelled_documents
from tests.llm.corpora import make_df


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    rng = random.Random(0)
    arrays = [
        [rng.randrange(1000) for _ in range(size)]
        for size in (0, 1, 255, 256, 257, 1000)
    ]
    result_df = make_df(
        spark, [(items,) for items in arrays], "items ARRAY<INT>"
    ).select(
        "items",
        prefix_scan(F.col("items"), lambda a, b: a + b),
        prefix_scan(F.col("items"), lambda a, b: F.greatest(a, b)),
    )
    for items, sums, maxima in result_df.collect():
        assert (sums, maxima) == (list(accumulate(items)), list(accumulate(items, max)))


def test_varints_round_trip_at_every_bit_width():
    boundary_values = [2**bits + offset for bits in range(63) for offset in (-1, 0)]
    arrays = [[128, 0, 127], [], [2**63 - 1], boundary_values]
    packed = pack_varints(np.array(sum(arrays, [])), np.cumsum([0, *map(len, arrays)]))
    assert [
        unpack_varints(packed[n : n + 1]).tolist() for n in range(len(arrays))
    ] == arrays


def test_sample_is_bounded_balanced_and_deterministic(spark):
    ids_df = spark.range(3000).toDF("doc_id")
    labels_df = ids_df.selectExpr(
        "doc_id", "CASE WHEN doc_id < 20 THEN 'rare' ELSE 'usual' END AS label"
    )
    sample = sorted(
        sample_labelled_documents(ids_df, labels_df, 100, balanced=True).collect()
    )
    assert Counter(row.label for row in sample) == {"rare": 20, "usual": 80}
    assert sample == sorted(
        sample_labelled_documents(ids_df, labels_df.repartition(5), 100, True).collect()
    )


def test_duplicate_ids_do_not_inflate_sample(spark):
    docs_df = spark.range(3000).selectExpr(
        "least(id, 4) AS doc_id", "string(id) AS text"
    )
    labels_df = docs_df.selectExpr("doc_id", "true AS label")
    sample = sorted(sample_labelled_documents(docs_df, labels_df, 10).collect())
    assert [row.doc_id for row in sample] == [0, 1, 2, 3, 4]
    assert sample == sorted(
        sample_labelled_documents(docs_df.repartition(5), labels_df, 10).collect()
    )
