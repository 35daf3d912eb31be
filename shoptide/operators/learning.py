"""Logistic regression models trained with Spark ML, stored as a row of weights, scored in SQL."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr

from shoptide.frames import create_literal_df

# L2 regularization is a small constant plus a term that grows as the training set shrinks.
_BASE_PENALTY = 0.001
_PRIOR_PENALTY = 10
_TOLERANCE = 0.0001


def fit_weights(
    examples: DataFrame, features: Sequence[str], label: str
) -> dict[str, float]:
    """Fit a logistic regression on the boolean `label`; return feature weights and 'intercept'.

    If either class is missing, returns an intercept-only model of the smoothed positive rate.
    """
    positives, negatives = _count_labels(examples, label)
    if not positives or not negatives:
        odds = (positives + 1) / (negatives + 1)
        return {"intercept": math.log(odds), **dict.fromkeys(features, 0.0)}
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
    )
    penalty = _BASE_PENALTY + _PRIOR_PENALTY / (positives + negatives)
    model = LogisticRegression(regParam=penalty, tol=_TOLERANCE).fit(training_df)
    return {
        "intercept": model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def predict_probability(features: Sequence[str]) -> Column:
    """Compute the predicted probability, `score`, from a row's `features` and `weights` map."""
    terms = " + ".join(f"weights['{name}'] * {name}" for name in features)
    return expr(f"1 / (1 + exp(-(weights['intercept'] + {terms}))) AS score")


def evaluate_auc(predictions: DataFrame, label: str, *score_cols: str) -> DataFrame:
    """Compute the ROC AUC of each column in `score_cols` against the boolean `label`.

    The AUC is null unless both classes are present.
    """
    positives, negatives = _count_labels(predictions, label)
    labelled = predictions.where(col(label).isNotNull())

    def compute_auc(score_col: str) -> float | None:
        if not positives or not negatives:
            return None
        eval_df = labelled.selectExpr(
            f"double({score_col}) AS rank", f"double({label}) AS label"
        )
        return BinaryClassificationEvaluator(rawPredictionCol="rank").evaluate(eval_df)

    counts = {"positives": positives, "negatives": negatives}
    return create_literal_df(
        predictions.sparkSession,
        [
            {"ranked_by": name, **counts, "area_under_roc": compute_auc(name)}
            for name in score_cols
        ],
        "ranked_by string, positives bigint, negatives bigint, area_under_roc double",
    )


def _count_labels(examples: DataFrame, label: str) -> tuple[int, int]:
    return tuple(examples.agg(count_if(label), count_if(~col(label))).first())
