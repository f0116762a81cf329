"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import uuid

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlake.storage.files import Folder, escape_glob

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession) -> str:
    """An unused path in the folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out. It gets a path in Spark's own
    working folder, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = f"file:{SparkFiles.getRootDirectory()}"
    return f"{checkpoint_dir.rstrip('/')}/firmlake-{uuid.uuid4().hex}"


class Scratch:
    """Materializes DataFrames for reuse or to truncate their lineage.

    They are written as Parquet, so downstream joins are planned with accurate size statistics. As
    a context manager, it deletes the files on exit; otherwise they remain for later reads.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = Folder(spark, scratch_path(spark))
        self._stored: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._stored.clear()
        self._root.remove("")

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and return a DataFrame backed by the written files."""
        name = uuid.uuid4().hex
        path = f"{self._root.path}/{name}"
        rows.write.parquet(path, compression="zstd")
        stored_df = self._spark.read.schema(rows.schema).parquet(escape_glob(path))
        self._stored[stored_df] = name
        return stored_df

    def store_counting(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize `rows` and count those matching `condition` in the same pass."""
        stored_df, metrics = self.store_measuring(
            rows, matches=F.expr(f"count_if({condition})")
        )
        return stored_df, metrics["matches"]

    def store_measuring(
        self, rows: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` and collect bounded-size aggregate metrics in the same pass."""
        observation = Observation()
        metric_exprs = [expr.alias(name) for name, expr in measures.items()]
        return self.store(rows.observe(observation, *metric_exprs)), observation.get

    def new_path(self) -> str:
        """Return a unique path for other temporary files, also deleted on context exit."""
        return f"{self._root.path}/{uuid.uuid4().hex}"

    def finish(self, result_df: DataFrame) -> DataFrame:
        """Materialize a job's result separately so that it survives this instance's cleanup."""
        return type(self)(self._spark).store(result_df)

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing `dfs`, ignoring any DataFrame this instance did not store."""
        for df in dfs:
            if df in self._stored:
                self._root.remove(self._stored.pop(df))
