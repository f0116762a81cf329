"""Cluster companies by capital, age, active site count and partner count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.learning.evaluation import MAX_ITERATIONS, warn_unless_converged
from firmlake.sources.layouts import COMPANY_KEY
from firmlake.storage.scratch import Scratch

MEASURES = (
    "capital_social",
    "anos_atividade",
    "qtd_estabelecimentos_ativos",
    "qtd_socios",
)

# Standard deviations up to this threshold are treated as floating-point error.
_EPSILON = 1e-12


def segment_companies(
    fact_df: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return each company's k-means `segment` and its `distance` to the segment centroid.

    The measures are long-tailed, so they are log-transformed and scaled to unit variance.
    """
    log_exprs = [f"log1p(greatest({name}, 0)) AS {name}" for name in MEASURES]
    with Scratch(fact_df.sparkSession) as scratch:
        log_measures = scratch.store(fact_df.selectExpr(COMPANY_KEY, *log_exprs))
        return scratch.finish(_assign_clusters(log_measures, num_segments, seed))


def _assign_clusters(
    log_measures: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    scaled_cols = _standardise_measures(log_measures)
    if not scaled_cols:
        return log_measures.selectExpr(COMPANY_KEY, "0 AS segment", "0D AS distance")

    points = log_measures.withColumns(
        {name: scaled_cols.get(name, F.lit(0.0)) for name in MEASURES}
    )
    assembler = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    # Many companies have identical measures, so train on deduplicated points weighted by count.
    weighted_points = assembler.transform(points.groupBy(*MEASURES).count())
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01, weightCol="count"
    )
    model = kmeans.fit(weighted_points)
    warn_unless_converged("the segmentation", model.summary.numIter)
    assignments = model.transform(assembler.transform(points))

    centroids = assignments.groupBy("prediction").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in MEASURES)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in MEASURES)
    # Safe to broadcast because there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "prediction").selectExpr(
        COMPANY_KEY, "prediction AS segment", f"sqrt({squared_distance}) AS distance"
    )


def _standardise_measures(points: DataFrame) -> dict[str, Column]:
    """Return a z-score column for each non-constant measure."""
    stats = points.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in MEASURES)
    )
    return {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(MEASURES, stats.first(), strict=True)
        if stddev is not None and stddev > _EPSILON
    }
