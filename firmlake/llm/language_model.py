"""Score documents with an n-gram model trained on the corpus itself, without pruning or sampling.

The model is larger than the corpus, so it stays distributed. Texts are stored as blocks of hashed
tokens. Each block's distinct n-grams and local counts are shuffled to hash-range shards, which
aggregate them and return the global counts. Each block then builds and traverses the part of the
`BackoffAutomaton` reachable from its texts. A frequent n-gram is emitted only once per block, which
avoids hot keys, and block and shard sizes stay constant as the corpus grows.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    lengths_to_offsets,
    packed,
    pack_varints,
    mark_run_starts,
    split_batches,
    unpack_arrays,
    unpack_varints,
    hash_words,
)
from firmlake.llm.backoff_automaton import END, BackoffAutomaton, hash_ngrams
from firmlake.llm.columns import document_id, text_bytes
from firmlake.llm.frames import Workspace
from firmlake.operators.frames import union_all
from firmlake.session import get_shuffle_partitions

_BLOCK_SCHEMA = (
    "doc_ids ARRAY<LONG>, trains ARRAY<BOOLEAN>, lengths BINARY, vocabulary BINARY, words BINARY,"
    " tokens LONG, train_tokens LONG"
)
_SCORE_SCHEMA = (
    "doc_id LONG, held_out BOOLEAN, n_tokens LONG, n_known LONG, train_tokens LONG,"
    " base_score DOUBLE, score DOUBLE"
)
_BYTES_PER_TOKEN = 6


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    prior: float = 2000.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Train an n-gram model on the rows matching `training`, then score all rows.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end token appended. A null
    or empty text has only the end token. Texts are never truncated. Duplicate rows are counted and
    returned once per occurrence. With no training rows, every token is out of vocabulary and
    scores 0. Other columns are ignored, and empty input returns an empty DataFrame. To train on one
    corpus and score another, pass their union.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        training: Predicate that selects the training rows; null is treated as false.
        order: Maximum n-gram length.
        prior: Smoothing strength: the pseudocount given to the lower-order prediction.
        block_bytes: Bytes of text per block. A task needs about 30 times this much memory. Larger
            blocks produce fewer, larger shuffle records. Does not affect the result.

    Returns:
        One row per input row with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
        training), `train_tokens`, `base_score` (log10 probability under add-one smoothed unigrams),
        `score` (log10 probability under the n-gram model) and the model's `perplexity`.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    is_train = F.coalesce(training, F.lit(False)).alias("trains")
    texts = documents.select(document_id(), is_train, text_bytes().alias("text"))
    with Workspace(documents.sparkSession) as workspace:
        blocks = workspace.store(_encode_blocks(texts, block_bytes))
        total_tokens, train_tokens = blocks.select(
            _sum_or_zero("tokens"), _sum_or_zero("train_tokens")
        ).first()
        n_shards = 1 + total_tokens * _BYTES_PER_TOKEN // block_bytes
        # Count one n-gram length at a time, longest first, to minimise peak disk usage.
        counts = [
            workspace.store(_count_ngrams(blocks, length, n_shards))
            for length in range(order, 0, -1)
        ]
        (vocab_size,) = counts[-1].select(_sum_or_zero("distinct")).first()
        # Blocks are few and large, so use more partitions to reduce task skew.
        n_partitions = min(n_shards, 4 * get_shuffle_partitions(documents.sparkSession))
        cogroup_dfs = [
            df.repartition(n_partitions, "block") for df in (blocks, union_all(counts))
        ]
        scores = _score_blocks(
            *cogroup_dfs, order, train_tokens, train_tokens + vocab_size + 1, prior
        )
        perplexity = F.expr("pow(10, -score / n_tokens)")
        return workspace.finish(scores.withColumn("perplexity", perplexity))


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode texts as one row per block. The `block` ID is stable only once materialised."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            hashed = [
                np.append(hash_words(text), END) for text in batch["text"].to_pylist()
            ]
            lengths = np.array([len(tokens) for tokens in hashed])
            vocabulary, token_ids = _build_vocabulary(np.concatenate(hashed))
            is_train = batch["trains"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "trains": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["trains"]
                    ),
                    "lengths": [lengths.tobytes()],
                    "vocabulary": [vocabulary.tobytes()],
                    "words": pack_varints(token_ids, [0, len(token_ids)]),
                    "tokens": [len(token_ids)],
                    "train_tokens": [lengths[is_train].sum()],
                }
            )

    blocks = texts.mapInArrow(encode, _BLOCK_SCHEMA)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_vocabulary(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary, sorted by descending frequency, and each token's index into it."""
    vocabulary, token_ids, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-counts)
    return vocabulary[frequency_order], np.argsort(frequency_order)[token_ids]


def _decode_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a single block into its hashed tokens, text lengths and per-text training flags."""
    tokens = unpack_arrays(block["vocabulary"], np.uint64)[
        unpack_varints(block["words"])
    ]
    is_train = block["trains"][0].values.to_numpy(zero_copy_only=False)
    return tokens, unpack_arrays(block["lengths"], np.int64), is_train


def _count_ngrams(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return the global training `counts` of each block's n-grams, per `block` and `shard`.

    Counts are in ascending hash order. The `distinct` column sums to the number of distinct
    n-grams in the training data.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            tokens, lengths, is_train = _decode_block(block)
            ((positions, hashes),) = deque(hash_ngrams(tokens, length), maxlen=1)
            ngrams, ngram_ids = np.unique(hashes, return_inverse=True)
            local_counts = np.bincount(
                ngram_ids[np.repeat(is_train, lengths)[positions]],
                minlength=len(ngrams),
            )
            shard_ids = (
                (ngrams >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
            ).view(np.int64)
            shard_starts = np.flatnonzero(mark_run_starts(shard_ids))
            offsets = np.append(shard_starts, len(ngrams))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(shard_starts)),
                    "shard": shard_ids[shard_starts],
                    "ngrams": packed(ngrams, offsets),
                    "counts": pack_varints(local_counts, offsets),
                }
            )

    def merge_counts(shard_table: pa.Table) -> pa.Table:
        ngrams = unpack_arrays(shard_table["ngrams"], np.uint64)
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        totals = np.bincount(ngram_ids, unpack_varints(shard_table["counts"])).astype(
            np.int64
        )
        sizes = pc.binary_length(shard_table["ngrams"]).to_numpy() // ngrams.itemsize
        return pa.table(
            {
                "block": shard_table["block"],
                "shard": shard_table["shard"],
                "counts": pack_varints(totals[ngram_ids], lengths_to_offsets(sizes)),
                "distinct": np.count_nonzero(totals)
                * (np.arange(len(shard_table)) == 0),
            }
        )

    partial_counts = blocks.mapInArrow(
        count_per_block, "block LONG, shard LONG, ngrams BINARY, counts BINARY"
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "block LONG, shard LONG, counts BINARY, distinct LONG"
    )
    return global_counts.withColumn("length", F.lit(length))


def _score_blocks(
    blocks: DataFrame,
    counts: DataFrame,
    order: int,
    train_tokens: int,
    unigram_mass: int,
    prior: float,
) -> DataFrame:
    def score_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        tokens, lengths, is_train = _decode_block(block)
        ngram_counts = [
            unpack_varints(
                global_counts.filter(pc.field("length") == n).sort_by("shard")["counts"]
            )
            for n in range(1, order + 1)
        ]
        automaton = BackoffAutomaton(tokens, ngram_counts, unigram_mass, prior)
        unigram_counts = ngram_counts[0][automaton.labels]
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": ~is_train,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(lengths), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10((unigram_counts + 1) / unigram_mass), starts
                ),
                "score": np.add.reduceat(automaton.traverse(), starts),
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
