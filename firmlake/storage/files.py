"""File system operations not provided by Spark's readers and writers."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class File:
    """File metadata: `name` relative to the listed directory, `uri` and `size` in bytes."""

    name: str
    uri: str
    size: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_lines(
    spark: SparkSession,
    files: Sequence[File],
    codecs: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read one or more arbitrarily named files as text; see `file_name_sql`.

    Spark's readers skip names starting with `_` or `.` and fail on colons, so a ViewFS mount table
    maps safe names to the real files without copying data. Files with the same `name` sort in
    input order. `codecs` maps a file extension to the extension of the Hadoop codec used to read
    it; other files are read without decompression.
    """
    mount_table = f"firmlake{uuid.uuid4().hex}"
    paths = []
    for index, file in enumerate(files):
        codec = (codecs or {}).get(f".{file.name.rpartition('.')[2]}", "")
        # Hex-encode the name: the link is part of an option key, which is lowercased on executors.
        path = f"/-{file.name.encode().hex()}/{index:09d}{codec}"
        options[f"fs.viewfs.mounttable.{mount_table}.link.{path}"] = file.uri
        paths.append(f"viewfs://{mount_table}{path}")
    options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    return spark.read.load(paths, "text", **options)


def file_name_sql(path: str) -> str:
    """Return SQL that decodes the file `name` from a `read_lines` scan's `_metadata.file_path`."""
    return f"string(unhex(substring(split_part({path}, '/', -2), 2)))"


class Folder:
    """A directory on any Hadoop-compatible file system: HDFS, object store or local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def is_directory(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in `subdir`, or an empty list if it does not exist."""
        directory = self._child(subdir)
        if not self._files.exists(directory):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(directory)
        )

    def walk(self) -> Iterator[File]:
        """Yield all files recursively, including hidden files."""
        stack = [("", self._root)]
        while stack:
            prefix, directory = stack.pop()
            for status in self._files.listStatus(directory):
                path = status.getPath()
                if status.isDirectory():
                    stack.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield File(
                        prefix + path.getName(),
                        path.toUri().toString(),
                        status.getLen(),
                    )

    def can_read(self, file: File) -> bool:
        """Return whether a file listed by `walk` can be opened."""
        try:
            self._open(file).close()
        except Py4JJavaError:
            return False
        return True

    def copy_start(
        self, files: Sequence[File], num_bytes: int, suffix: bytes, target: str
    ) -> None:
        """Write the first `num_bytes` of the concatenated `files`, plus `suffix`, to a new file."""
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        limit_stream = getattr(
            self._spark._jvm, "org.apache.hadoop.util.LimitInputStream"
        )
        destination = Folder(self._spark, target)
        with closing(destination._files.create(destination._root, False)) as output:
            for file in files:
                if num_bytes > 0:
                    with closing(self._open(file)) as stream:
                        copy_bytes(limit_stream(stream, num_bytes), output, 1 << 16)
                num_bytes -= file.size
            output.write(bytearray(suffix))

    def _open(self, file: File):
        # The checksum layer of the local file system cannot handle a colon in a name.
        fs = (
            self._files.getRawFileSystem()
            if self.path.startswith("file:")
            else self._files
        )
        return fs.open(self._child(file.name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(old_name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def remove(self, subdir: str) -> None:
        """Delete `subdir` recursively. Callers must pass only paths they generated and wrote."""
        self._files.delete(self._child(subdir), True)
