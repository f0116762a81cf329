"""Machine learning queries: scoring, classification, imputation and segmentation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.learning import classifiers, inactivity, segments
from firmlake.learning.evaluation import accuracy, ranking_quality, store_with_metrics
from firmlake.models.fact import with_partner_counts
from firmlake.queries.inputs import models
from firmlake.storage.warehouse import Warehouse


def predict_inactive_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's probability of having no active site from its profile."""
    scores = inactivity.score_inactivity(models(spark, data_dir).company_profiles())
    metrics_fn = partial(ranking_quality, label="inactive", score="score")
    return store_with_metrics(
        Warehouse.in_scratch(spark), "inactivity_scores", scores, metrics_fn
    )


def infer_activity_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity section from the trade name for each site that has one."""
    sites = models(spark, data_dir).staged("stg_sites", up_to="cod_cnae_principal")
    sections = classifiers.infer_sections(sites)
    metrics_fn = partial(accuracy, label="cod_secao", predicted="predicted_secao")
    return store_with_metrics(
        Warehouse.in_scratch(spark), "inferred_sections", sections, metrics_fn
    )


def impute_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's size class, imputing missing values from capital and legal form."""
    companies = models(spark, data_dir).staged("stg_companies", up_to="cod_porte")
    sizes = classifiers.impute_sizes(companies)
    metrics_fn = partial(accuracy, label="known_porte", predicted="predicted_porte")
    return store_with_metrics(
        Warehouse.in_scratch(spark), "imputed_sizes", sizes, metrics_fn
    )


def segment_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active companies into eight segments by capital, age, and site and partner counts."""
    registry = models(spark, data_dir)
    companies = with_partner_counts(
        registry.active_companies(), registry.partner_counts()
    )
    return segments.segment_companies(companies)
