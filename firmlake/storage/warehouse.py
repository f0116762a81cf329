"""The jobs' output directory: one subdirectory per layer, one table per model."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.frames import create_empty_df
from firmlake.sources.layouts import LAYOUTS
from firmlake.storage.files import Folder, escape_glob
from firmlake.storage.scratch import Scratch, scratch_path
from firmlake.storage.table import CsvTable, Table

INTAKE = "intake"
EXPORTS = "exports"
LANDING = "landing"
RAW = "raw"
STAGING = "staging"
MARTS = "marts"
SNAPSHOTS = "snapshots"
SERVING = "serving"
RESTRICTED = "restricted"
LIVE = "live"
REPORTS = "reports"

LAYERS = (
    INTAKE,
    EXPORTS,
    LANDING,
    RAW,
    STAGING,
    MARTS,
    SNAPSHOTS,
    SERVING,
    RESTRICTED,
    LIVE,
    REPORTS,
)


class Warehouse:
    """The tables under a root directory. Create a new instance to see commits from other runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        if escape_glob(self.path) != self.path:
            raise ValueError(
                f"Spark's catalog would take the folder {self.path} for a pattern"
            )
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, scratch_path(spark))

    @classmethod
    @contextmanager
    def passing(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a temporary warehouse, like `in_scratch`, and delete it on context exit."""
        with Scratch(spark) as scratch:
            yield cls(spark, scratch.new_path())

    def table(self, layer: str, name: str) -> Table:
        """Return a table, which may not exist yet. Exports use CSV; other layers use Parquet."""
        if (layer, name) not in self._tables:
            table_cls = CsvTable if layer == EXPORTS else Table
            self._tables.setdefault(
                (layer, name), table_cls(self.spark, f"{self.path}/{layer}/{name}")
            )
        return self._tables[layer, name]

    @property
    def sites(self) -> Table:
        """The incremental staging table of sites."""
        return self.table(STAGING, "stg_sites")

    @property
    def fact(self) -> Table:
        """The incremental fact table of active companies."""
        return self.table(MARTS, "fct_active_companies")

    @property
    def history(self) -> Table:
        """The history table of company capital and size."""
        return self.table(SNAPSHOTS, "capital_history")

    def read_raw(self, name: str) -> DataFrame:
        """Read a raw table, returning an empty DataFrame if it has never been loaded."""
        table = self.table(RAW, name)
        return (
            table.read()
            if table.exists
            else create_empty_df(self.spark, LAYOUTS[name].raw_schema)
        )

    def superseded_folders(self) -> list[str]:
        """List directories that no table references, for a retention job to delete."""
        tables = [
            self.table(layer, name)
            for layer in LAYERS
            for name in self._root.names(layer)
        ]
        return [folder for table in tables for folder in table.superseded_folders()]

    def discard_own_superseded(self) -> None:
        """Delete superseded table versions written by this instance."""
        for table in list(self._tables.values()):
            table.discard_own_superseded()
