"""Read CSV files with quoted line breaks in parallel.

Spark's `multiLine` CSV reader uses a single task per file, and one dump shard can be a large part
of a delivery. This module scans files as splittable text instead. Most lines are unambiguously
complete records and need no shuffle; only ambiguous lines are shuffled and reassembled.

A quote opens a quoted field only as its first character. In an unquoted field it is a literal.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A closing quote is followed by a delimiter. If a line's first unescaped quote is followed by
# anything else, the line cannot continue a quoted field.
_RECORD_START = r'^[^"]*+(?:""[^"]*+)*+"[^;\r]'

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES = rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^;]*+;)*+"{_INSIDE_QUOTES}\z'

# Quotes further apart than this are treated as two unmatched quotes rather than one quoted field.
_MAX_RECORD_BYTES = 64 << 20


def read_records(text_df: DataFrame, encoding: str) -> DataFrame:
    """Return unparsed records from a text scan of semicolon-delimited files, without line endings.

    Columns: `path` (a URI), `block` and `line`, which together form the sort key, and `record`.
    """
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        f"decode(CAST(value AS BINARY), '{encoding}') AS record",
        f"value RLIKE r'{_RECORD_START}' AND NOT value RLIKE r'{_ENDS_IN_QUOTES}' AS whole",
    )
    records_df = (
        lines_df.filter("whole")
        .drop("whole")
        .unionByName(_merge_multiline_records(lines_df.filter("NOT whole")))
    )
    return records_df.withColumn(
        "record",
        F.expr(r"IF(endswith(record, '\r'), left(record, length(record) - 1), record)"),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge consecutive lines spanned by a quoted field into a single record.

    If a quote is never closed, the lines after it remain separate records.
    """
    window = "OVER (PARTITION BY path, opener)"
    is_one_record = f"min(ends_inside) {window} = 0 AND sum(octet_length(record)) {window} <= {_MAX_RECORD_BYTES}"
    fragments_df = _with_record_starts(lines_df).selectExpr(
        "path",
        "opener",
        "struct(block, line, record) AS piece",
        f"IF({is_one_record}, NULL, line) AS lone_line",
    )
    records_df = fragments_df.groupBy("path", "opener", "lone_line").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    return records_df.selectExpr(
        "path",
        "pieces[0].block AS block",
        "pieces[0].line AS line",
        r"array_join(pieces.record, '\n') AS record",
    )


def _with_record_starts(lines_df: DataFrame) -> DataFrame:
    """Add `ends_inside` (1 if the line ends in quotes, else 0) and `opener` (record start position).

    Each block is evaluated for both possible initial quote states. One summary row per block then
    resolves the actual state, so no task has to process more than a block.
    """
    lines_df = _track_quote_state(lines_df)
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_blocks = f"OVER (PARTITION BY path ORDER BY block {window_frame})"
    block_states_df = (
        lines_df.groupBy("path", "block")
        .agg(F.expr("max_by(struct(flips, base, opener_0, opener_1), line) AS last"))
        .selectExpr("*", f"coalesce(sum(last.flips) {prior_blocks}, 0) AS flipped")
        .selectExpr(
            "*",
            f"last(last.base - flipped) IGNORE NULLS {prior_blocks} AS carried_base",
        )
        .selectExpr("*", "pmod(coalesce(carried_base, 0) + flipped, 2) AS entry")
        .selectExpr(
            "path",
            "block",
            "entry",
            f"max(IF(entry = 0, last.opener_0, last.opener_1)) {prior_blocks} AS carried_opener",
        )
    )
    return lines_df.join(block_states_df, ["path", "block"]).selectExpr(
        "path",
        "block",
        "line",
        "record",
        "pmod(coalesce(base, entry) + flips, 2) AS ends_inside",
        "coalesce(IF(entry = 0, opener_0, opener_1), carried_opener) AS opener",
    )


def _track_quote_state(lines_df: DataFrame) -> DataFrame:
    """Track the quote state (1 inside quotes, 0 outside) within each block.

    Each line sets, toggles or preserves the state. The state after a line is therefore the parity
    of `base + flips`, where `base` defaults to the block's initial state until a line sets it.
    """
    window = Window.partitionBy("path", "block").orderBy("line")
    follows_whole_record = F.col("line") > F.lag("line").over(window) + 1
    is_record_start = F.coalesce(follows_whole_record, F.lit(False)) | F.col(
        "record"
    ).rlike(_RECORD_START)
    state_df = (
        lines_df.withColumns(
            {
                "starts": is_record_start,
                "opens": F.col("record").rlike(_ENDS_IN_QUOTES),
                "stays": F.concat(F.lit('"'), "record").rlike(_ENDS_IN_QUOTES),
            }
        )
        .withColumn("flips", F.expr("count_if(opens AND NOT stays)").over(window))
        .withColumn(
            "base", F.expr("IF(starts OR opens = stays, int(opens) - flips, NULL)")
        )
        .withColumn("base", F.last("base", ignorenulls=True).over(window))
    )
    prev_base = F.lag("base").over(window)
    prev_flips = F.lag("flips", 1, 0).over(window)
    start_columns = {}
    for initial_state in (0, 1):
        is_outside_quotes = (
            F.coalesce(prev_base, F.lit(initial_state)) + prev_flips
        ) % 2 == 0
        start_position = F.when(
            F.col("starts") | is_outside_quotes, F.struct("block", "line")
        )
        start_columns[f"opener_{initial_state}"] = start_position
    return state_df.withColumns(start_columns).withColumns(
        {name: F.max(name).over(window) for name in start_columns}
    )
