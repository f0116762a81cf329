"""Predict missing activity sections and size classes with naive Bayes.

Training is a single count aggregation, so it is fast and deterministic.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.domains import DECLARED_SIZES
from firmlake.functions import activity_section, is_in, literal, without_accents
from firmlake.learning.evaluation import HELD_OUT
from firmlake.sources.layouts import COMPANY_KEY
from firmlake.storage.scratch import Scratch

_SMOOTHING = 0.01
_CAPITAL_BANDS_PER_DECADE = 8


def infer_sections(sites: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Predict each site's activity section from its trade name, skipping sites without one."""
    tokens_expr = rf"regexp_extract_all({without_accents('nome_fantasia')}, r'[\p{{L}}\p{{N}}]+', 0)"
    tokens_df = sites.dropna(subset=["cnpj", "nome_fantasia"]).selectExpr(
        "cnpj",
        HELD_OUT,
        f"{activity_section('cod_cnae_principal')} AS cod_secao",
        f"{tokens_expr} AS tokens",
    )
    return _classify(tokens_df, "cod_secao", "predicted_secao", num_features)


def impute_sizes(companies: DataFrame) -> DataFrame:
    """Predict each company's size class from its capital and legal form.

    `filled_porte` holds the declared class, falling back to the prediction.
    """
    band = f"floor(log10(1 + abs(capital_social)) * {_CAPITAL_BANDS_PER_DECADE})"
    tokens_df = companies.selectExpr(
        COMPANY_KEY,
        HELD_OUT,
        f"IF({is_in('cod_porte', DECLARED_SIZES)}, cod_porte, NULL) AS known_porte",
        f"array(concat_ws(' ', 'capital', {band}), concat_ws(' ', 'form', cod_natureza_juridica))"
        " AS tokens",
    )
    predictions = _classify(
        tokens_df, "known_porte", "predicted_porte", 1 << 14, default=DECLARED_SIZES[0]
    )
    return predictions.selectExpr(
        "*", "coalesce(known_porte, predicted_porte) AS filled_porte"
    )


def _classify(
    df: DataFrame,
    label: str,
    predicted: str,
    num_features: int,
    default: str | None = None,
) -> DataFrame:
    """Train on the `tokens` array of rows that are not held out, and predict `label` for all rows.

    Tokens are hashed into `num_features` features to bound the size of the model sent to executors.
    If there are no training rows, the prediction is `default`.
    """
    output_cols = [column for column in df.columns if column != "tokens"]
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    with Scratch(df.sparkSession) as scratch:
        df = hasher.transform(scratch.store(df))
        train_df = df.filter(f"NOT held_out AND {label} IS NOT NULL")
        # Safe to collect because labels come from a fixed code list.
        classes = sorted(
            value for (value,) in train_df.select(label).distinct().collect()
        )
        prediction_expr = f"string({literal(default)})"
        if classes:
            class_array = f"array({', '.join(map(literal, classes))})"
            label_index = F.expr(f"array_position({class_array}, {label}) - 1")
            model = NaiveBayes(smoothing=_SMOOTHING).fit(
                train_df.withColumn("label", label_index)
            )
            df, prediction_expr = (
                model.transform(df),
                f"get({class_array}, int(prediction))",
            )
        return scratch.finish(
            df.selectExpr(*output_cols, f"{prediction_expr} AS {predicted}")
        )
