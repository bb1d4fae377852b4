"""Logistic regression training, persistence and scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.sources.scratch import materialise

# Round scores for reproducibility: further digits vary with task completion order.
_SCORE_DIGITS = 7


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a logistic regression on the boolean ``label_col`` and save the model to ``path``.

    One all-zero example per class is added as a prior, so training succeeds even if the input is
    empty or contains only one class.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0.0).alias(name) for name in feature_cols),
        (F.col("id") == 1).alias(label_col)
    )
    rows = materialise(examples.select(*feature_cols, label_col)).unionByName(prior)
    training = rows.select(
        _assemble_features(feature_cols), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4).fit(training)
    model.write().overwrite().save(path)


def score_rows(df: DataFrame, feature_cols: Sequence[str], path: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability from the model at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        df.select("*", _assemble_features(feature_cols))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *df.columns, F.round(probability, _SCORE_DIGITS).alias("score")
    )


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )
