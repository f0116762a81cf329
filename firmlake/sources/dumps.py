"""Readers for a delivery's dump files: Latin-1, semicolon-delimited, quoted CSV with no header."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions import is_in, literal
from firmlake.operators.frames import create_empty_df
from firmlake.sources.layouts import (
    DUMP_LAYOUTS,
    LOOKUPS,
    Layout,
    layout_name_sql,
    find_layout,
)
from firmlake.sources.quoted_lines import read_records
from firmlake.storage.files import File, Folder, file_name_sql, read_lines
from firmlake.storage.scratch import Scratch

ENCODING = "ISO-8859-1"
PACKED_SCHEMA = "arquivo STRING, linha BIGINT, registro BINARY"

_RECORD_SCHEMA = "arquivo STRING, block BIGINT, line BIGINT, record STRING"
_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    # The default, NUL, occurs in the dumps, so use a character outside Latin-1.
    "charToEscapeQuoteEscaping": "\ufffe",
    "columnNameOfCorruptRecord": "rejected_record",
}
_LINES_PER_BLOCK = 1 << 16
_TYPICAL_RECORD_BYTES = 400
_GROWTH_FACTOR = 8
_PART_FILE_SUFFIX = r"/part-[0-9]+-[0-9a-f-]{36}[-.]c[0-9]+\.txt$"


class MissingDumpError(FileNotFoundError):
    """Raised when a required file is missing from a delivery."""


class UnreadableDumpError(OSError):
    """Raised when a file matches a dump pattern but cannot be opened."""


def _parse_fields(layout: Layout) -> Column:
    schema = ", ".join(
        f"{column} STRING" for column in (*layout.columns, "rejected_record")
    )
    # Reject empty lines explicitly; the parser would accept them as all-null records.
    null_fields = ", ".join(f"string(NULL) AS {column}" for column in layout.columns)
    rejected = F.expr(f"struct({null_fields}, '' AS rejected_record)")
    parsed = F.from_csv("record", schema, _CSV_OPTIONS)
    return F.when(F.expr("record = ''"), rejected).otherwise(parsed)


class Delivery(ABC):
    """Storage-independent interface to the dump files of one delivery."""

    spark: SparkSession

    @abstractmethod
    def first_file(self, layout: Layout) -> str | None:
        """Return the lexicographically first relative path matching `layout`, or None."""

    @abstractmethod
    def records(self, layouts: Sequence[Layout], file: str | None = None) -> DataFrame:
        """Return unparsed records from all files matching `layouts`, or only from `file`.

        Columns: `arquivo` (relative file path), `block` (a file split small enough for one task),
        `line` (sort order within the block) and `record`.
        """

    @abstractmethod
    def starts_of(
        self, file: str, num_records: int, scratch: Scratch
    ) -> Iterator["Delivery"]:
        """Yield deliveries whose first file is a growing prefix of `file`, then the full file.

        The first prefix is likely to hold more than `num_records` records. The last record of a
        prefix may be truncated.
        """

    def require_first_file(self, layout: Layout) -> str:
        """Like `first_file`, but raise `MissingDumpError` if no file matches."""
        file = self.first_file(layout)
        if file is None:
            raise MissingDumpError(
                f"the delivery has no file named {layout.file_pattern}"
            )
        return file

    def layouts(self) -> list[Layout]:
        """Return the layouts with at least one file in this delivery."""
        return [
            layout for layout in DUMP_LAYOUTS if self.first_file(layout) is not None
        ]

    def verdicts(self) -> DataFrame:
        """Return `arquivo`, `entity` and `rejected_record` for each record in recognised files."""
        entity = F.col("entity")
        rejected_exprs = [
            F.when(entity == layout.name, _parse_fields(layout)["rejected_record"])
            for layout in DUMP_LAYOUTS
        ]
        records_df = self.records(DUMP_LAYOUTS).withColumn(
            "entity", F.expr(layout_name_sql("arquivo"))
        )
        return records_df.select(
            "arquivo", entity, F.coalesce(*rejected_exprs).alias("rejected_record")
        )

    def parsed(self, layout: Layout, file: str | None = None) -> DataFrame:
        """Parse a layout's records into untrimmed columns, reading empty fields as null.

        Records with the wrong field count are preserved in `rejected_record`, which is otherwise
        null. All shards are read, except for lookups: each lookup file is a full snapshot, so only
        the first is read.
        """
        if layout in LOOKUPS and file is None:
            file = self.require_first_file(layout)
        # Unlike `struct.*`, a generator stops Spark from reparsing for each filter on a field.
        fields = F.inline(F.array(_parse_fields(layout)))
        return self.records([layout], file).select("*", fields).drop("record")

    def accepted(self, layout: Layout, file: str | None = None) -> DataFrame:
        """Return the parsed records that conform to `layout`."""
        return (
            self.parsed(layout, file)
            .filter("rejected_record IS NULL")
            .drop("rejected_record")
        )


class DumpFolder(Delivery):
    """Dump files discovered recursively in a directory, including hidden paths.

    A large file may also be stored as a directory of the same name containing the `part-*` files
    of a Spark text write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)

    @cached_property
    def _files(self) -> dict[Layout | None, dict[str, list[File]]]:
        """The sorted parts of each file, indexed by layout and relative path."""
        files_by_layout: dict[Layout | None, dict[str, list[File]]] = {}
        for part in sorted(self._root.walk(), key=lambda file: file.name):
            name = re.sub(_PART_FILE_SUFFIX, "", part.name)
            files_by_layout.setdefault(find_layout(name), {}).setdefault(
                name, []
            ).append(part)
        return files_by_layout

    def file_names(self, layout: Layout) -> list[str]:
        """Return the relative paths of the files that `parsed` reads, including empty files."""
        names = sorted(self._files.get(layout, {}))
        return names[:1] if layout in LOOKUPS else names

    def first_file(self, layout: Layout) -> str | None:
        return min(self._files.get(layout, {}), default=None)

    def records(self, layouts: Sequence[Layout], file: str | None = None) -> DataFrame:
        files = [
            item for layout in layouts for item in self._files.get(layout, {}).items()
        ]
        selected_files = [
            (name, parts) for name, parts in files if file in (None, name)
        ]
        part_files = [(name, part) for name, parts in selected_files for part in parts]
        if not part_files:
            return create_empty_df(self.spark, StructType.fromDDL(_RECORD_SCHEMA))
        for _, part in part_files:
            if not self._root.can_read(part):
                raise UnreadableDumpError(f"the dump file {part.name} cannot be read")
        input_files = [replace(part, name=name) for name, part in part_files]
        return read_records(
            read_lines(self.spark, input_files, lineSep="\n"), ENCODING
        ).selectExpr(
            f"{file_name_sql('path')} AS arquivo",
            "struct(path, block) AS block",
            "line",
            "record",
        )

    def starts_of(
        self, file: str, num_records: int, scratch: Scratch
    ) -> Iterator[Delivery]:
        # Spark cannot limit a text scan to the first blocks, so copy the prefix to scratch space.
        parts = self._files[find_layout(file)][file]
        prefix_bytes = (num_records + 1) * _TYPICAL_RECORD_BYTES
        while prefix_bytes < sum(part.size for part in parts):
            temp_dir = scratch.new_path()
            name = find_layout(file).file_pattern.replace("*", "start")
            # The appended line closes any quoted field left open by the truncation.
            self._root.copy_start(parts, prefix_bytes, b'\n"\n', f"{temp_dir}/{name}")
            yield DumpFolder(self.spark, temp_dir)
            prefix_bytes *= _GROWTH_FACTOR
        yield self


class PackedDump(Delivery):
    """Dump files stored in a `PACKED_SCHEMA` table: file path, line position and record bytes."""

    def __init__(self, packed_df: DataFrame) -> None:
        self.spark = packed_df.sparkSession
        self._packed = packed_df

    @cached_property
    def _first_files(self) -> dict[str | None, str]:
        files_df = self._packed.select("arquivo").distinct()
        return dict(
            files_df.groupBy(F.expr(layout_name_sql("arquivo")))
            .agg(F.min("arquivo"))
            .collect()
        )

    def first_file(self, layout: Layout) -> str | None:
        return self._first_files.get(layout.name)

    def records(self, layouts: Sequence[Layout], file: str | None = None) -> DataFrame:
        if file is None:
            # The LIKE prefilter is logically redundant, but it can be pushed down to Parquet.
            prefilter = " OR ".join(
                f"arquivo LIKE '{layout.like_pattern}'" for layout in layouts
            )
            exact_filter = is_in(
                layout_name_sql("arquivo"), [layout.name for layout in layouts]
            )
            packed_df = self._packed.filter(prefilter).filter(exact_filter)
        else:
            packed_df = self._packed.filter(f"arquivo = {literal(file)}")
        return packed_df.selectExpr(
            "arquivo",
            f"linha DIV {_LINES_PER_BLOCK} AS block",
            "linha AS line",
            f"decode(registro, '{ENCODING}') AS record",
        )

    def starts_of(
        self, file: str, num_records: int, scratch: Scratch
    ) -> Iterator[Delivery]:
        file_df = self._packed.filter(f"arquivo = {literal(file)}")
        min_line, max_line, count = file_df.select(
            F.min("linha"), F.max("linha"), F.count("*")
        ).first()
        # Allow for gaps in the line positions and for a few rejected records.
        span = (max_line - min_line + 1) * (num_records + 1) * 9 // (8 * count) + 1
        while min_line + span <= max_line:
            yield PackedDump(file_df.filter(f"linha < {literal(min_line + span)}"))
            span *= _GROWTH_FACTOR
        yield self
