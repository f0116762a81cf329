"""Small corpora that are made up for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label score count key text_key tokens block node hash weight spans row masked domain rate"
    " document word tie_break _place"
).split()


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows) if rows else [], schema)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and extra conflicting columns."""
    return with_conflicting_columns(make_df(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list:
    """Generate random words of three to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def ascii_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
