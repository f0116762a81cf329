"""Readers for the inputs in a data directory, and fixed dates that make queries reproducible."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.models.history import build_history_from_deliveries
from firmlake.models.registry import Models
from firmlake.operators.frames import union_all
from firmlake.run import AUDIT_COLUMNS, Run
from firmlake.sources.dumps import PACKED_SCHEMA
from firmlake.sources.landed import Timeline, make_raw_reader, read_table
from firmlake.sources.layouts import COMPANIES, Layout
from firmlake.sources.lookup_service import CALLS_SCHEMA
from firmlake.storage.table import Table

# The reporting date and the delivery date of the packed dump files.
AS_OF = date(2024, 6, 30)
NEXT_DELIVERY = date(2024, 7, 8)

REGISTRY_DUMP = "dump_cadastro"
LOOKUP_DUMP = "dump_dominios"


def make_reporting_run() -> Run:
    """Create a run for the reporting date."""
    return Run.of_delivery(AS_OF, AS_OF)


def make_next_delivery_run() -> Run:
    """Create the run that loads the packed dump files."""
    return Run.of_delivery(NEXT_DELIVERY, AS_OF)


def read_landed_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a raw table across all deliveries."""
    return make_raw_reader(spark, data_dir)(layout.name)


def read_timeline(
    spark: SparkSession, data_dir: str, layouts: Iterable[Layout]
) -> Timeline:
    """Return the delivery timeline for the given raw tables."""
    return Timeline(make_raw_reader(spark, data_dir), layouts)


def models(spark: SparkSession, data_dir: str) -> Models:
    """Return the model registry over all deliveries."""
    return Models(make_raw_reader(spark, data_dir), AS_OF)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of company capital and size from all deliveries."""
    return build_history_from_deliveries(read_landed_table(spark, data_dir, COMPANIES))


def read_packed_records(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Read and union the packed dump records from the given tables."""
    return union_all(
        read_table(spark, data_dir, name, PACKED_SCHEMA) for name in table_names
    )


def read_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded lookup API calls."""
    return read_table(spark, data_dir, "api_respostas", CALLS_SCHEMA)


def drop_audit_columns(table: Table) -> DataFrame:
    """Read a published table without its audit columns, which vary between runs."""
    return table.read().drop(*AUDIT_COLUMNS)
