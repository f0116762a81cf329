"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables, and fits its models on its input documents. Null and empty texts pass through
every stage, long texts are not truncated, extra columns are preserved, and empty input yields empty
output. Duplicate rows are treated identically until the second stage deduplicates them. Rows with a
shared or null id are evaluated independently on their own text.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.decontamination import drop_contaminated
from firmlake.llm.frames import Workspace
from firmlake.llm.jaccard import drop_near_duplicates
from firmlake.llm.mixing import apply_mixture
from firmlake.llm.queries import fit_balanced_mixture, read_corpus_table
from firmlake.llm.randomness import generate_training_samples, fit_randomness
from firmlake.llm.secret_scan import redact_secrets
from firmlake.llm.toxicity import drop_toxic, fit_lexicon
from firmlake.session import build_session

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Idle workers retain the memory of their largest batch."""
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more, using a lexicon fitted on the labels."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, fit_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest id."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, without dropping any documents."""
    return redact_secrets(docs, fit_randomness(generate_training_samples(docs)))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the domain weights, adding `domain`, `rate` and `copy`."""
    return apply_mixture(
        docs, fit_balanced_mixture(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    workspace = Workspace(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mixture as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
