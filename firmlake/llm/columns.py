"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` cast to string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as binary, so that even invalid UTF-8 can be passed to Python."""
    return text_or_empty().cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array from one literal; `F.array` needs a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (running sum or maximum) of an int array, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial_value: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial_value).cast("array<int>"),
            lambda acc, x: F.array_append(acc, merge(F.element_at(acc, -1), x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), merge)
        )
        return let(
            scan(block_totals, F.lit(0)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    scan(block, F.get(offsets, i)), 2, _SCAN_BLOCK_SIZE
                ),
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudo-random number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
