"""Detect and drop documents that contain exact or approximate matches of benchmark passages."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    decode_texts,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from firmlake.llm.columns import document_id, text_bytes
from firmlake.llm.frames import Workspace
from firmlake.llm.qgram_index import GAP, QGramIndex
from firmlake.operators.joins import lookup_join
from firmlake.session import get_shuffle_partitions

_MATCH_SCHEMA = "doc_id LONG, item_id LONG, start LONG, end LONG, edits LONG"
_SPACE = ord(" ")
_BATCH_BYTES = 1 << 19
_BLOCK_BYTES, _ROW_BYTES = 16 << 20, 200
_CHUNK_CHARS = 10_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings that define when a passage counts as leaked.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Each excerpt type below is searched at every offset of a benchmark item.

    Attributes:
        passage_chars: Maximum length of an excerpt aligned as a unit, which also bounds how many
            edits can occur in one place. Shorter items are aligned in full.
        shortest_chars: Minimum item length. Shorter items, such as a bare "yes", match by chance
            and are not evidence of a leak.
        error_rate: Edits allowed per character; `edit_budget` lowers it for short passages.
        q: Length of the q-grams. Longer ones filter faster but allow fewer edits.
        index_passages: Approximate capacity of one index, in multiples of `passage_chars`. A larger
            benchmark is sharded and indexed within tasks, which gives the same result but shuffles
            the corpus.
        excerpt_words: Number of consecutive words that count as a leak, provided they span at
            least `shortest_chars`.
        excerpt_chars: Number of consecutive characters that count as a leak. Covers long words and
            scripts written without spaces.
    """

    passage_chars: int = 100
    shortest_chars: int = 30
    error_rate: float = 0.1
    q: int = 8
    index_passages: int = 20_000
    excerpt_words: int = 13
    excerpt_chars: int = 75

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.shortest_chars <= self.passage_chars:
            raise ValueError("expected 0 < q <= shortest_chars <= passage_chars")
        if self.excerpt_words < 1 or self.excerpt_chars < self.shortest_chars:
            raise ValueError(
                "expected excerpt_words > 0 and shortest_chars <= excerpt_chars"
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) that share a passage.

    Null and empty texts on either side never match, and long texts are searched in full. Rows with
    the same id, including null, are treated as one. Other columns are ignored. If either input is
    empty, the result is empty.

    Returns:
        `doc_id`, `item_id`, the `start` of the first match and the `end` of the last as code point
        offsets into the document, and the edit distance of the best match as `edits`.
    """
    spark = documents.sparkSession
    texts = documents.select(document_id(), text_bytes().alias("text"))
    with Workspace(spark) as workspace:
        passages, metrics = workspace.store_measuring(
            _extract_passages(benchmark, matching),
            chars=F.expr("sum(length(passage)) DIV 4"),
        )
        if not metrics["chars"]:
            return spark.createDataFrame([], _MATCH_SCHEMA)
        n_shards = -(
            -metrics["chars"] // (matching.index_passages * matching.passage_chars)
        )
        if n_shards == 1:
            matches = texts.mapInArrow(
                _build_searcher(passages.collect(), matching), _MATCH_SCHEMA
            )
        else:
            matches = _search_in_blocks(texts, passages, n_shards, matching)
        leaks = matches.groupBy("doc_id", "item_id").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
        return workspace.finish(leaks)


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `n_items` (items found by `find_leaks`) for each row.

    `item_id`, `start`, `end` and `edits` describe the leak with the fewest edits, with ties broken
    by the smallest `item_id`. They are null for a clean document.
    """
    best_match = F.min(F.struct("edits", "item_id", "start", "end")).alias("closest")
    leaks = find_leaks(documents, benchmark, matching)
    leak_stats = leaks.groupBy("doc_id").agg(F.count("*").alias("items"), best_match)
    return lookup_join(
        documents.select(document_id()), leak_stats, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        *(f"closest.{name}" for name in ("item_id", "start", "end", "edits")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which `find_leaks` finds a leak, preserving all columns.

    The join key is a hash of id and text, so a clean row is kept even if it shares its id (or a
    null id) with a contaminated row. Duplicate rows are either all kept or all dropped.
    """
    row_key = F.xxhash64(document_id(), text_bytes()).alias("doc_id")
    leaks = find_leaks(documents.select(row_key, "text"), benchmark, matching)
    keyed_docs = documents.select(row_key, F.struct("*").alias("document"))
    return keyed_docs.join(leaks, "doc_id", "left_anti").select("document.*")


@cache
def _alphabet() -> np.ndarray:
    """Build the code point normalisation table. Only the first two Unicode planes have case.

    Each process builds its own copy to keep the multi-megabyte table out of the query plan.
    """
    chars = map(chr, range(0x20000))
    folded = [ord(char.lower()[0]) if char.isalnum() else _SPACE for char in chars]
    return np.concatenate([folded, np.arange(len(folded), 0x110000)]).astype(np.uint32)


def _normalise_texts(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts into one code point array, appending `gap` separators to each text.

    Also returns the offset of each character and of each text before spaces were collapsed.
    """
    text_offsets = lengths_to_offsets([len(text) + gap for text in texts])
    joined = "".join(text + " " * gap for text in texts)
    chars = _alphabet().take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    chars[concat_ranges(text_offsets[1:] - gap, np.full(len(texts), gap))] = GAP
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    char_offsets = np.flatnonzero(keep_mask)
    return chars[char_offsets], char_offsets, text_offsets


def _extract_passages(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the distinct pairs of `item_id` and normalised UTF-32 `passage` to search for.

    Very long items are split into overlapping chunks, so every excerpt fits within one chunk.
    """
    overlap = matching.passage_chars
    schema = pa.schema({"item_id": pa.int64(), "passage": pa.binary()})

    def chunk_text(text: str) -> list[bytes]:
        chars = _normalise_texts([text + " "], gap=0)[0][:-1]
        if len(chars) < matching.shortest_chars:
            return []
        starts = range(0, max(len(chars) - overlap, 1), _CHUNK_CHARS)
        return [
            chars[start : start + _CHUNK_CHARS + overlap].tobytes() for start in starts
        ]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            items = zip(
                batch["item_id"].to_pylist(), decode_texts(batch["text"]), strict=True
            )
            rows = [
                dict(item_id=item_id, passage=chunk)
                for item_id, text in items
                for chunk in chunk_text(text)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    items = benchmark.select(F.col("item_id").cast("long"), text_bytes().alias("text"))
    return items.mapInArrow(chunk_batches, "item_id LONG, passage BINARY").distinct()


def _get_excerpt_spans(passage: np.ndarray, matching: MatchConfig) -> np.ndarray:
    """Return (start, length) for each excerpt of a normalised passage that counts as a leak."""
    max_length = min(matching.passage_chars, len(passage))
    excerpt_length = min(matching.excerpt_chars, max_length)
    word_boundaries = np.concatenate(
        [[-1], np.flatnonzero(passage == _SPACE), [len(passage)]]
    )
    starts = word_boundaries[: -matching.excerpt_words] + 1
    lengths = word_boundaries[matching.excerpt_words :] - starts
    in_range = (lengths >= matching.shortest_chars) & (lengths < max_length)
    spans = [(starts[in_range], lengths[in_range])]
    for length in {excerpt_length, max_length}:
        starts = np.arange(len(passage) + 1 - length)
        spans.append((starts, np.full_like(starts, length)))
    return np.concatenate(spans, axis=1, dtype=np.int32).T


def _search_in_blocks(
    texts: DataFrame, passages: DataFrame, n_shards: int, matching: MatchConfig
) -> DataFrame:
    """Find all alignments when the passages do not fit in a single index.

    Each task buffers one block of texts and streams all passages, indexing one shard at a time.
    Both inputs arrive through Spark, so Python workers need no access to cluster storage.
    """
    (n_bytes,) = texts.select(F.sum(F.length("text") + _ROW_BYTES)).first()
    n_blocks = max(
        get_shuffle_partitions(texts.sparkSession), (n_bytes or 0) // _BLOCK_BYTES + 1
    )
    bucketed_texts = texts.selectExpr(
        f"pmod(xxhash64(doc_id, text), {n_blocks}) AS block",
        "-1L AS part",
        "doc_id",
        "text",
    )
    replicated_passages = passages.selectExpr(
        f"explode(sequence(0L, {n_blocks - 1}))",
        f"pmod(xxhash64(item_id, passage), {n_shards})",
        "item_id",
        "passage",
    )
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.binary()})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, block_rows in groupby(rows, itemgetter(0)):
            text_batches = []
            for shard_id, shard_rows in groupby(block_rows, itemgetter(1)):
                distinct_rows = list(dict.fromkeys(row[2:] for row in shard_rows))
                if shard_id < 0:
                    text_batches = [
                        pa.record_batch(
                            list(zip(*distinct_rows, strict=True)), schema=schema
                        )
                    ]
                elif text_batches:
                    yield from _build_searcher(distinct_rows, matching)(text_batches)

    combined = bucketed_texts.union(replicated_passages).repartition(n_blocks, "block")
    return combined.sortWithinPartitions("block", "part").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _build_searcher(
    passages: Sequence[tuple], matching: MatchConfig
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index the passages and return a function that finds all their alignments in text batches."""
    item_ids = pa.array([item_id for item_id, _ in passages], pa.int64())
    passage_arrays = [np.frombuffer(passage, np.uint32) for _, passage in passages]
    get_spans = partial(_get_excerpt_spans, matching=matching)
    index = QGramIndex(passage_arrays, matching.error_rate, matching.q, get_spans)
    # The gap exceeds the maximum edit budget, so no alignment can span two documents.
    gap = index.most_edits + 1

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            chars, char_offsets, text_offsets = _normalise_texts(
                list(decode_texts(batch["text"])), gap
            )
            passage_idx, start, end, edits = index.search(chars).T
            row_idx = (
                np.searchsorted(text_offsets, char_offsets[(start + end) // 2], "right")
                - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "item_id": item_ids.take(passage_idx),
                    "start": (char_offsets[start] - text_offsets[row_idx]).clip(0),
                    "end": np.minimum(
                        char_offsets[end - 1] + 1, text_offsets[row_idx + 1] - gap
                    )
                    - text_offsets[row_idx],
                    "edits": edits,
                }
            )

    return search_batches
