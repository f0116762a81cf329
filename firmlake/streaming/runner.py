"""Streaming file sources and `foreachBatch` sinks that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firmlake.operators.frames import create_empty_df
from firmlake.storage.files import Folder, escape_glob
from firmlake.storage.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a directory."""
    source = Folder(spark, path)
    pattern = escape_glob(source.path)
    if not source.is_directory():
        # Spark streams only from directories and globs, so express a single file as a glob.
        parent, _, filename = pattern.rpartition("/")
        pattern = f"{parent}/{{{filename}}}"
    # The default maxFileAge would skip late files over a week older than the newest one.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def start_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    The checkpoint is stored in the warehouse because the tables record batch IDs tied to it.
    `trigger_interval` is a duration such as `5 minutes`; if omitted, the query stops after
    processing all available data. Superseded table versions are retained for one more batch for
    in-flight readers. A new query first processes an empty batch, so its tables are readable
    before any file arrives.
    """
    checkpoint_path = f"{warehouse.path}/checkpoints/{name}"
    if not Folder(warehouse.spark, checkpoint_path).is_directory():
        process_batch(create_empty_df(warehouse.spark, stream_df.schema), -1)

    def clean_up_and_process(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.discard_own_superseded()
        process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(clean_up_and_process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
