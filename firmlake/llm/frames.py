"""Shared helpers for materialising intermediate results and sampling training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import deterministic_uniform
from firmlake.operators.dedup import get_first_per_key
from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that also deletes a step's shuffle files as soon as its result is stored.

    These files are as large as the corpus, and Spark would otherwise keep them until the next
    garbage collection.
    """

    def store(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().store(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int, balanced: bool = False
) -> DataFrame:
    """Sample at most `sample_size` documents, each with its `label`, for classifier training.

    Ids are sampled by hash, so the result is independent of partitioning, and `sample_size` bounds
    the broadcast of sampled ids. Null labels are ignored; an id with several labels gets the
    maximum. Rows are deduplicated by id, so the limit holds even with duplicate ids.

    Args:
        documents: Must have a `doc_id` column and no `label` column.
        labels: Must have `doc_id` and `label` columns.
        sample_size: Maximum number of documents to return.
        balanced: Whether to sample equally from each label, as far as its row count allows.
    """
    doc_labels = labels.select("doc_id", "label").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.withColumn(
        "stratum", F.col("label") if balanced else F.isnotnull("label")
    )
    # Expected rank of a row within its stratum. Filtering on it keeps the top-N input small.
    rank = deterministic_uniform(F.lit("sample"), "doc_id") * F.col("count")
    candidates = lookup_join(
        doc_labels, doc_labels.groupBy("stratum").count(), ["stratum"]
    ).filter(rank < sample_size)
    sampled_labels = (
        candidates.orderBy(rank, "doc_id").limit(sample_size).select("doc_id", "label")
    )
    sampled_docs = documents.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "_row_key", F.xxhash64("*")
    )
    return get_first_per_key(sampled_docs, ["doc_id"], ["_row_key"]).drop("_row_key")
