"""Predict the probability that a company has no active sites."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import activity_section, aliased
from firmlake.learning.evaluation import HELD_OUT, MAX_ITERATIONS, warn_unless_converged
from firmlake.sources.layouts import COMPANY_KEY
from firmlake.storage.scratch import Scratch

# Numeric features are on a similar scale. Strings and booleans are categorical; nulls are ignored.
_FEATURES = {
    "age": "least(greatest(anos_atividade, 0), 100) / 10",
    "log_age": "log1p(greatest(anos_atividade, 0))",
    "undated": "anos_atividade IS NULL",
    "log_sites": "ln(qtd_estabelecimentos)",
    "single_site": "qtd_estabelecimentos = 1",
    "log_capital": "log1p(greatest(capital_social, 0)) / 4",
    "state": "uf",
    "section": activity_section("cod_cnae_principal"),
    "legal_form": "cod_natureza_juridica",
    "size": "porte",
}
_NUM_HASHED_FEATURES = 1 << 12
# L2 regularisation shrinks the weights of rare categories; its effect decreases with more rows.
_SHRINKAGE = 20


def score_inactivity(profiles: DataFrame) -> DataFrame:
    """Return each company's `inactive` label and logistic regression `score`.

    Held-out companies are scored but not trained on. Without training rows every score is 0.5.
    """
    label_expr = "qtd_estabelecimentos_ativos = 0 AS inactive"
    features_df = profiles.selectExpr(
        COMPANY_KEY, HELD_OUT, label_expr, *aliased(_FEATURES)
    )
    with Scratch(features_df.sparkSession) as scratch:
        return scratch.finish(_fit_and_score(features_df, scratch))


def _fit_and_score(df: DataFrame, scratch: Scratch) -> DataFrame:
    output_cols = (COMPANY_KEY, "held_out", "inactive")
    df, train_count = scratch.store_counting(df, "NOT held_out")
    if not train_count:
        return df.selectExpr(*output_cols, "0.5D AS score")

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    df = hasher.transform(df).withColumn("label", F.col("inactive").cast("double"))
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        regParam=_SHRINKAGE / train_count,
        standardization=False,
    )
    fitted_model = estimator.fit(df.filter("NOT held_out"))
    warn_unless_converged("the inactivity model", fitted_model.summary.totalIterations)
    # Reload to drop the training summary, whose SparkSession cannot be serialised to executors.
    model_path = scratch.new_path()
    fitted_model.save(model_path)
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(F.col("probability"))[1]
    # Round because the last digits depend on the order in which tasks aggregate the gradient.
    return model.transform(df).select(
        *output_cols, F.round(probability, 8).alias("score")
    )
