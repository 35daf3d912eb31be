"""Next-day purchase propensity model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
)

from shoptide.frames import create_literal_df
from shoptide.functions.time import local_day, local_hour
from shoptide.operators.learning import fit_weights, predict_probability, evaluate_auc
from shoptide.sinks.tables import replace_table
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import ACTIONS, read_log
from shoptide.workspace import materialize, new_folder

_EVENING_HOUR = 18

# Aggregates over a user's prior activity; `age` is the number of days before the target day.
_SIGNALS = {
    **{action: f"sum({action})" for action in ACTIONS},
    **{f"recent_{action}": f"sum({action} * pow(0.5, age - 1))" for action in ACTIONS},
    "active_days": "count(age)",
    "buying_days": "count_if(buys > 0)",
    "days_away": "min(age)",
    "buy_share": f"(sum(buys) + 0.25) / (sum({' + '.join(ACTIONS)}) + 10) * 100",
    "unbought_saves": "sum(if(age = 1, greatest(carts + favs - buys, 0), 0))",
    "evening_saves": "sum(if(age = 1, evening_saves, 0))",
}
FEATURES = [f"log_{signal}" for signal in _SIGNALS]


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count actions by type for each user and `local_day`."""
    action_counts = [
        count_if(col("behavior") == behavior).alias(name)
        for name, behavior in ACTIONS.items()
    ]
    is_evening_save = col("behavior").isin("cart", "fav") & (
        local_hour() >= _EVENING_HOUR
    )
    return events.groupBy("user_id", local_day()).agg(
        *action_counts, count_if(is_evening_save).alias("evening_saves")
    )


def build_shopper_features(
    activity: DataFrame, reference_day: date | None, days_back: Sequence[int] = (0,)
) -> DataFrame:
    """Build one feature row per `target_day` and user who was active before that day.

    Target days are `reference_day` minus each offset in `days_back`. `past_buys` and `FEATURES`
    use only activity before the target day; `bought` is the label.
    """
    target_days = array(*(date_sub(lit(reference_day), offset) for offset in days_back))
    prior_activity = (
        activity.withColumn("target_day", explode(target_days))
        .withColumn("age", datediff("target_day", "local_day"))
        .where("age > 0")
    )
    features = prior_activity.groupBy("user_id", "target_day").agg(
        F.sum("buys").alias("past_buys"),
        *(
            expr(f"log1p({agg_sql}) AS log_{name}")
            for name, agg_sql in _SIGNALS.items()
        ),
    )
    labels = activity.selectExpr(
        "user_id", "local_day AS target_day", "buys > 0 AS bought"
    )
    return features.join(labels, ["user_id", "target_day"], "left").fillna(
        {"bought": False}
    )


def score_shoppers(
    activity: DataFrame, target_day: date | None, model: DataFrame
) -> DataFrame:
    """Predict each previously active user's purchase probability on `target_day` using `model`."""
    weights = model.select("weights").scalar()
    features = build_shopper_features(activity, target_day).withColumn(
        "weights", weights
    )
    return features.select(
        "user_id", "past_buys", "bought", predict_probability(FEATURES)
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    label_days: int = 3,
) -> DataFrame:
    """Score each user's purchase probability on the latest day, using only prior activity.

    The model is trained on the preceding `label_days` days, with features from the full history
    before each one. Each day adds one example per user; more recent days have longer histories.
    Writes the model to the `model` table for `score_shoppers`, and its evaluation metrics for the
    latest day to `quality`.
    """
    output = output or new_folder(spark, "propensity")
    activity = materialize(
        aggregate_daily_activity(read_log(spark, data_dir, BEHAVIOR, "user_id", "ts"))
    )
    test_day = activity.agg(F.max("local_day")).first()[0]
    training_data = materialize(
        build_shopper_features(activity, test_day, range(1, label_days + 1))
    )
    weights = fit_weights(training_data, FEATURES, "bought")
    model = create_literal_df(
        spark, [{"weights": weights}], "weights map<string, double>"
    )
    model = replace_table(model, f"{output}/model")
    scores = replace_table(
        score_shoppers(activity, test_day, model), f"{output}/scores"
    )
    replace_table(
        evaluate_auc(scores, "bought", "score", "past_buys"), f"{output}/quality"
    )
    return scores
