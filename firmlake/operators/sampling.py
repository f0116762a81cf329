"""Deterministic sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def take_first_rows(
    df: DataFrame, block_col: str, line_col: str, size: int
) -> DataFrame:
    """Return the first `size` rows by `block_col` and `line_col`, with a 1-based `sample_position`.

    Rows are numbered within each block and offset by the row count of the preceding blocks, so no
    single task has to hold all rows.
    """
    offset = F.sum("count").over(Window.orderBy(block_col)) - F.col("count")
    offsets_df = (
        df.groupBy(block_col).count().select(block_col, offset.alias("rows_before"))
    )
    row_number = F.row_number().over(Window.partitionBy(block_col).orderBy(line_col))
    numbered_df = df.join(
        offsets_df.filter(F.col("rows_before") < size), block_col
    ).select((F.col("rows_before") + row_number).alias("sample_position"), *df.columns)
    return numbered_df.filter(F.col("sample_position") <= size)


def take_smallest_distinct(df: DataFrame, column: str, size: int) -> DataFrame:
    """Return the `size` smallest distinct non-null values of a column."""
    return df.select(column).dropna().distinct().orderBy(column).limit(size)
