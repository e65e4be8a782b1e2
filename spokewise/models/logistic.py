"""Train, save and apply logistic regression models on named feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import null_to_zero
from spokewise.operators.reshape import union_by_name

# Predicted probabilities are clipped so that they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6


def train(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    model_dir: str,
    prior: float = 1.0,
) -> None:
    """Fit a model for the boolean ``label_col`` and save it to ``model_dir``, which must not already exist.

    Features should be numeric and roughly unit scale; nulls are treated as 0. ``prior`` is the precision of the
    Gaussian prior on each coefficient. One all-zero pseudo-observation is added per class, so empty training data
    predicts 0.5 and single-class data predicts a probability strictly between 0 and 1.
    """
    pseudo_rows = df.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("boolean").alias(label_col)
    )
    train_df = _add_feature_vector(
        union_by_name(df, pseudo_rows), feature_cols
    ).withColumn("label", F.col(label_col).cast("double"))
    estimator = LogisticRegression(
        regParam=prior / train_df.count(),
        standardization=False,
        probabilityCol="chances",
    )
    estimator.setTol(1e-5).fit(train_df).save(model_dir)


def score(
    df: DataFrame, feature_cols: Sequence[str], model_dir: str, output_col: str
) -> DataFrame:
    """Add the positive-class probability as ``output_col``, using the model that ``train`` saved to ``model_dir``."""
    probability = vector_to_array(F.col("chances"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _add_feature_vector(df, feature_cols)
    )
    return predictions.select(*df.columns, clipped.alias(output_col))


def _add_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    feature_array = F.array(
        *[null_to_zero(F.col(name).cast("double")) for name in feature_cols]
    )
    return df.withColumn("features", array_to_vector(feature_array))
