"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CONTINUATION_BIT = 128


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes` each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target_bytes` of `text` to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode binary texts as UTF-8; invalid bytes become replacement characters."""
    return (text.as_py().decode(errors="replace") for text in texts)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per word, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next item."""
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER + next_hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_column(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert one or more numeric arrays to an Arrow list column."""
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def packed(values: np.ndarray, offsets: Sequence[int] | np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into binary blobs, which Spark transfers without decoding."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode blobs produced by `packed` into a single array, preserving order."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def pack_varints(values: np.ndarray, offsets: Sequence[int] | np.ndarray) -> pa.Array:
    """Varint-encode non-negative, mostly small integers into blobs split at `offsets`.

    Each byte holds seven bits of a value, most significant first, plus a continuation bit.
    """
    multibyte_idx = np.flatnonzero(values >= _CONTINUATION_BIT)
    extra_byte_counts = np.searchsorted(
        _CONTINUATION_BIT ** np.arange(1, 9), values[multibyte_idx], "right"
    )
    value_idx = np.repeat(multibyte_idx, extra_byte_counts)
    leading_bytes = (
        values[value_idx] >> -7 * concat_ranges(-extra_byte_counts, extra_byte_counts)
        | _CONTINUATION_BIT
    )
    data = np.insert(
        values.astype(np.uint8) & _CONTINUATION_BIT - 1,
        value_idx,
        leading_bytes.astype(np.uint8),
    )
    return packed(data, offsets + np.searchsorted(value_idx, offsets))


def unpack_varints(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode blobs produced by `pack_varints` into a single integer array, preserving order."""
    data = unpack_arrays(blobs, np.uint8)
    values = data[data < _CONTINUATION_BIT].astype(np.int64)
    leading_idx = np.flatnonzero(data >= _CONTINUATION_BIT)
    value_idx = leading_idx - np.arange(len(leading_idx))
    bytes_from_end = np.searchsorted(value_idx, value_idx, "right") - np.arange(
        len(leading_idx)
    )
    np.add.at(
        values,
        value_idx,
        (data[leading_idx] - _CONTINUATION_BIT).astype(np.int64) << 7 * bytes_from_end,
    )
    return values
