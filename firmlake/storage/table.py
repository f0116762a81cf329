"""Parquet and CSV tables that can be overwritten while they are being read.

Spark cannot overwrite a directory that the same job reads, and an interrupted overwrite corrupts
the table. Each write therefore goes to a new directory, and a small commit file then lists the
directories that make up the table:

    <table>/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/_commits/00000001.json

A failed write is never committed, so readers continue to see the previous version.
"""

import json
import uuid
from collections.abc import Callable, Container, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.operators.frames import create_empty_df
from firmlake.storage.buckets import Buckets
from firmlake.storage.files import Folder, escape_glob

_COMMITS = "_commits"
_WRITE = "write"
_BUCKETED_SUFFIX = "-buckets"
_HIDDEN_PARTITION = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, Any]


class MissingTableError(LookupError):
    """Raised when a table is read before its first commit."""


@dataclass(frozen=True)
class RejectSink:
    """Diverts rejected rows during a write, avoiding a second pass to find them.

    Rows with a non-null struct in `column` are excluded from the table. Those structs are passed
    to `receive` before the commit.
    """

    column: str
    receive: Callable[[DataFrame], object]


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict
    folders: list[str]
    notes: dict[str, Any]

    @property
    def writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _stored_schema(rows: DataFrame, sieve: RejectSink | None) -> StructType:
    return rows.drop(sieve.column).schema if sieve else rows.schema


class Table:
    """A versioned table that supports one writer at a time.

    An instance sees a snapshot taken on first access, plus its own writes. Every write accepts
    `notes`, metadata committed atomically with the data: literal values, such as the last applied
    batch ID, or aggregate expressions, such as a row count, that are evaluated during the write.
    A table can be partitioned by a column or hidden expression of date or numeric type, or
    bucketed with a `Buckets`.
    """

    file_format = "parquet"
    options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._own_folders: frozenset[str] = frozenset()
        self._all_rows: DataFrame | None = None

    @cached_property
    def _current(self) -> _Commit:
        commit_files = [
            name for name in self._root.names(_COMMITS) if name.endswith(".json")
        ]
        if not commit_files:
            return _Commit(0, StructType().jsonValue(), [], {})
        return _Commit(
            **json.loads(self._root.read_text(f"{_COMMITS}/{commit_files[-1]}"))
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._current.number > 0

    @property
    def notes(self) -> CommitMetadata:
        """The metadata of the latest commit."""
        return self._current.notes

    @property
    def schema(self) -> StructType:
        """The current table schema."""
        return StructType.fromJson(self._current.schema)

    @property
    def location(self) -> str:
        """The directory or glob pattern that external tools can use to read the current files."""
        folders = self._current.folders or ["empty"]
        if len(self._current.writes) == 1 and not self._unused_partitions():
            folders = list(self._current.writes)
        return f"{self.path}/" + (
            folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        )

    @property
    def partitions(self) -> dict[str | None, str]:
        """The path of each non-empty partition, keyed by its value as a string."""
        return {
            _parse_partition_value(name): f"{self.path}/{name}"
            for name in self._current.folders
        }

    def has_applied(self, position: int) -> bool:
        """Return whether the latest commit is at or past `position` (a run time or batch ID)."""
        return "position" in self.notes and self.notes["position"] >= position

    def read(
        self, partition_filter: Callable[[str | None], bool] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning partitions.

        `partition_filter` is called with each partition value as a string. Partitions that do not
        match are pruned before file listing.
        """
        if not self.exists:
            raise MissingTableError(f"no table has been written to {self._root.path}")
        folders = self._current.folders
        if partition_filter is not None:
            return self._load(
                [
                    name
                    for name in folders
                    if partition_filter(_parse_partition_value(name))
                ]
            )
        if self._all_rows is None:
            self._all_rows = self._load(folders)
        return self._all_rows

    def reading_buckets(
        self, bucket_spec: Buckets, bucket_ids: Container[str]
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that reads `bucket_ids` with one partition per bucket.

        A shuffle is needed only if some of the directories were written as unbucketed partitions.
        """
        bucket_paths = {
            value: path
            for value, path in self.partitions.items()
            if value in bucket_ids
        }
        write_dirs = {path.rpartition("/")[0] for path in bucket_paths.values()}
        if write_dirs and all(
            write_dir.endswith(_BUCKETED_SUFFIX) for write_dir in write_dirs
        ):
            return bucket_spec.reading(self.spark, self.schema, self.path, bucket_paths)
        return nullcontext(bucket_spec.arrange(self.read(bucket_paths.__contains__)))

    def _load(self, folders: list[str]) -> DataFrame:
        paths = [escape_glob(f"{self._root.path}/{folder}") for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(**self.options)
        df = reader.load(paths, self.file_format, basePath=self._root.path)
        return df.selectExpr(*self.schema.names)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | Column | Buckets | None = None,
        notes: CommitMetadata | None = None,
        sieve: RejectSink | None = None,
    ) -> "Table":
        """Overwrite the entire table with `rows`, which may be derived from the table itself."""
        folders, notes = self._write(rows, partition_by, notes, sieve)
        return self._commit(_stored_schema(rows, sieve), folders, notes)

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        sieve: RejectSink | None = None,
    ) -> "Table":
        """Append `rows` without rewriting existing files. New columns are null in existing rows."""
        schema = self._widened(_stored_schema(rows, sieve))
        folders, notes = self._write(rows, None, notes, sieve)
        return self._commit(schema, self._current.folders + folders, notes)

    def merge_appends(self, num_compacted: int) -> int:
        """Compact the appended directories after the first `num_compacted` into one.

        Preserves the commit metadata and returns the table's resulting directory count.
        """
        retained = self._current.folders[:num_compacted]
        to_compact = self._current.folders[num_compacted:]
        if len(to_compact) > 1:
            folders, metadata = self._write(
                self._load(to_compact), None, self.notes, None
            )
            self._commit(self.schema, retained + folders, metadata)
        return len(self._current.folders)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str | Column | Buckets,
        cleared: Iterable[object] = (),
        notes: CommitMetadata | None = None,
        sieve: RejectSink | None = None,
    ) -> "Table":
        """Overwrite the partitions present in `rows`. New columns are null in other partitions.

        Partitions listed in `cleared` have their existing rows dropped even if absent from `rows`.
        """
        schema = self._widened(_stored_schema(rows, sieve))
        folders, notes = self._write(rows, partition_by, notes, sieve)
        replaced_values = {None if value is None else str(value) for value in cleared}
        replaced_values.update(map(_parse_partition_value, folders))
        retained = [
            folder
            for folder in self._current.folders
            if _parse_partition_value(folder) not in replaced_values
        ]
        return self._commit(schema, retained + folders, notes)

    def annotate(self, notes: CommitMetadata, schema: StructType) -> "Table":
        """Merge literal `notes` and any new columns in `schema` in a metadata-only commit."""
        return self._commit(
            self._widened(schema), self._current.folders, {**self.notes, **notes}
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories: superseded or uncommitted writes and partitions."""
        write_dirs = {
            name for name in self._root.names("") if name.startswith(f"{_WRITE}=")
        }
        unreferenced = (write_dirs - self._current.writes) | self._unused_partitions()
        return [f"{self.path}/{name}" for name in sorted(unreferenced)]

    def discard_own_superseded(self) -> None:
        """Delete superseded directories written by this instance, never pre-existing ones."""
        superseded = self._own_folders - set(self._current.folders)
        active_dirs = self._current.writes
        write_dirs = {folder: folder.partition("/")[0] for folder in superseded}
        for name in {
            folder if write_dir in active_dirs else write_dir
            for folder, write_dir in write_dirs.items()
        }:
            self._root.remove(name)
        self._own_folders -= superseded

    def _partitions_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in self._root.names(write_dir) if "=" in name
        ]

    def _unused_partitions(self) -> set[str]:
        partition_dirs = {
            name
            for write_dir in self._current.writes
            for name in self._partitions_of(write_dir)
        }
        return partition_dirs - set(self._current.folders)

    def _widened(self, incoming_schema: StructType) -> StructType:
        fields = {field.name: field for field in self.schema}
        for field in incoming_schema:
            stored_type = fields.setdefault(field.name, field).dataType.simpleString()
            if stored_type != field.dataType.simpleString():
                raise TypeError(
                    f"column {field.name} is stored as {stored_type} and cannot change type"
                )
        return StructType(list(fields.values()))

    def _write(
        self,
        rows: DataFrame,
        partition_by: str | Column | Buckets | None,
        notes: CommitMetadata | None,
        sieve: RejectSink | None,
    ) -> tuple[list[str], CommitMetadata]:
        notes = dict(notes or {})
        metric_exprs = [
            value.alias(key)
            for key, value in notes.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        if metric_exprs:
            rows = rows.observe(observation, *metric_exprs)
        if isinstance(partition_by, Column):
            rows = rows.withColumn(_HIDDEN_PARTITION, partition_by)
            partition_by = _HIDDEN_PARTITION

        write_id = str(uuid.uuid4())
        partition_columns = [partition_by] if partition_by else []
        write_dir = f"{_WRITE}={write_id}"
        if sieve:
            self._write_sifting(rows, write_id, partition_columns, sieve)
        elif isinstance(partition_by, Buckets):
            write_dir += _BUCKETED_SUFFIX
            partition_by.write(rows, f"{self.path}/{write_dir}", _HIDDEN_PARTITION)
        else:
            writer = rows.write.options(**self.options).partitionBy(partition_columns)
            writer.save(f"{self.path}/{write_dir}", self.file_format)
        if metric_exprs:
            notes.update(observation.get)
        if partition_columns or (sieve and not self._root.names(write_dir)):
            return self._partitions_of(write_dir), notes
        return [write_dir], notes

    def _write_sifting(
        self,
        rows: DataFrame,
        write_id: str,
        partition_columns: list[str],
        sieve: RejectSink,
    ) -> None:
        """Write `rows`, routing rejected rows to the sink via a temporary sibling directory."""
        rejected_dir = f"{_WRITE}={write_id}-aside"
        write_partition = F.when(F.isnull(sieve.column), write_id).otherwise(
            f"{write_id}-aside"
        )
        writer = rows.withColumn(_WRITE, write_partition).write.partitionBy(
            _WRITE, *partition_columns
        )
        writer.parquet(self.path, mode="append")
        schema = rows.select(sieve.column).schema
        rejected_df = create_empty_df(self.spark, schema)
        if self._root.names(rejected_dir):
            rejected_df = self.spark.read.schema(schema).parquet(
                escape_glob(f"{self.path}/{rejected_dir}")
            )
        sieve.receive(rejected_df.select(f"{sieve.column}.*"))
        self._root.remove(rejected_dir)

    def _commit(
        self, schema: StructType, folders: list[str], notes: CommitMetadata
    ) -> "Table":
        commit = _Commit(
            self._current.number + 1, schema.jsonValue(), folders, dict(notes)
        )
        self._root.create_text(
            f"{_COMMITS}/{commit.number:08d}.json", json.dumps(asdict(commit))
        )
        new_folders = set(folders) - set(self._current.folders)
        self._current, self._all_rows = commit, None
        self._own_folders |= new_folders
        return self


class CsvTable(Table):
    """A table of string columns exported as UTF-8 CSV with a header.

    All values round-trip unchanged, except that empty strings are read back as null.
    """

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        # The default is the NUL character, which would be stripped from values.
        "charToEscapeQuoteEscaping": "\ufffe",
        "quoteAll": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable across tasks, so keep them small.
        "multiLine": "true",
        "maxRecordsPerFile": "1000000",
    }
