"""Test model quality on the holdout set and check for label leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.learning.classifiers import impute_sizes, infer_sections
from firmlake.learning.evaluation import accuracy, ranking_quality
from firmlake.learning.inactivity import score_inactivity
from firmlake.learning.segments import MEASURES, segment_companies
from firmlake.models.registry import FACT, Models
from firmlake.queries import learning
from firmlake.queries.inputs import models
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.tables import AS_OF, company, make_df, make_in_memory_reader, site


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def overwrite_held_out(df, column: str, value_sql: str):
    return df.withColumn(
        column, F.expr(f"IF(cnpj_basico RLIKE '[05]$', {value_sql}, {column})")
    )


def test_evaluation_metrics(spark):
    rows = [
        (True, True, 0.9),
        (True, True, 0.4),
        (True, False, 0.4),
        (True, False, 0.1),
    ]
    rows.append((False, True, 0.0))
    scores_df = make_df(spark, "held_out BOOLEAN, label BOOLEAN, score DOUBLE", rows)
    assert_rows_equal(
        ranking_quality(scores_df, "label", "score"), [(4, 0.875, 0.45, 0.5)]
    )
    assert_rows_equal(accuracy(scores_df, "label", "(score > 0.5)"), [(4, 0.75, 0.5)])


def test_inactivity_scores(spark, data_dir):
    scores_df = learning.predict_inactive_companies(spark, data_dir)
    metrics = ranking_quality(scores_df, "inactive", "score").first()
    assert (
        metrics.roc_auc >= 0.72 and abs(metrics.mean_score - metrics.true_share) <= 0.06
    )

    profiles_df = models(spark, data_dir).company_profiles()
    rerun_df = score_inactivity(
        overwrite_held_out(profiles_df, "qtd_estabelecimentos_ativos", "0")
    )
    baseline_scores = dict(scores_df.select("cnpj_basico", "score").collect())
    rerun_scores = dict(rerun_df.select("cnpj_basico", "score").collect())
    assert len(
        baseline_scores
    ) == profiles_df.count() and baseline_scores == pytest.approx(
        rerun_scores, abs=1e-7
    )


def test_section_predictions(spark, data_dir):
    sections_df = learning.infer_activity_section(spark, data_dir)
    assert accuracy(sections_df, "cod_secao", "predicted_secao").first().accuracy >= 0.6

    sites_df = models(spark, data_dir)["stg_sites"]
    rerun_df = infer_sections(
        overwrite_held_out(sites_df, "cod_cnae_principal", "'9900800'")
    )
    assert_tables_equal(rerun_df.drop("cod_secao"), sections_df.drop("cod_secao"))


def test_size_imputation(spark, data_dir):
    sizes_df = learning.impute_company_size(spark, data_dir)
    metrics = accuracy(sizes_df, "known_porte", "predicted_porte").first()
    assert metrics.accuracy >= metrics.majority_share + 0.15
    assert_rows_equal(
        sizes_df.filter("filled_porte IS NULL OR filled_porte != known_porte"), []
    )

    companies_df = models(spark, data_dir)["stg_companies"]
    rerun_df = impute_sizes(overwrite_held_out(companies_df, "cod_porte", "'03'"))
    columns = ("cnpj_basico", "predicted_porte")
    assert_tables_equal(rerun_df.select(*columns), sizes_df.select(*columns))


def test_segments_against_numpy(spark, data_dir):
    fact_df = models(spark, data_dir)[FACT]
    rows = fact_df.join(
        learning.segment_companies(spark, data_dir), "cnpj_basico"
    ).collect()
    assert len(rows) == fact_df.count()
    log_features = np.log1p(
        [[max(float(row[name] or 0), 0) for name in MEASURES] for row in rows]
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95 and (
        assigned_distances**2
    ).mean() <= 1.7


@pytest.mark.parametrize(
    "keys", [[], ["5"], ["1", "5"]], ids=["no rows", "untrained", "one class"]
)
def test_models_handle_degenerate_inputs(spark, keys):
    read_raw = make_in_memory_reader(
        spark,
        empresas=[company(key, capital_social=None) for key in keys],
        estabelecimentos=[
            site(key, nome_fantasia="?", data_inicio_atividade="0") for key in keys
        ],
    )
    registry = Models(read_raw, AS_OF)
    scores_df = score_inactivity(registry.company_profiles())
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == len(keys)
    sizes_df = impute_sizes(registry["stg_companies"])
    assert_rows_equal(sizes_df.select("predicted_porte"), [("01",)] * len(keys))
    sections_df = infer_sections(registry["stg_sites"])
    assert_rows_equal(
        sections_df.select("predicted_secao"),
        [("I" if "1" in keys else None,)] * len(keys),
    )
    assert_rows_equal(
        segment_companies(registry[FACT]), [(key, 0, 0.0) for key in keys]
    )


@pytest.mark.parametrize(
    ("query", "answered"),
    [
        (learning.predict_inactive_companies, "score BETWEEN 0 AND 1"),
        (learning.infer_activity_section, "predicted_secao IN ('A', 'G', 'I', 'U')"),
        (learning.impute_company_size, "predicted_porte IN ('01', '03', '05')"),
        (learning.segment_companies, "segment BETWEEN 0 AND 7 AND distance >= 0"),
    ],
)
def test_every_dirty_row_gets_a_valid_prediction(spark, dirty_dir, query, answered):
    assert_rows_equal(
        query(spark, str(dirty_dir)).selectExpr(answered).distinct(), [(True,)]
    )
