"""A fraud model that scores every user with ad clicks, including those within the daily limit."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod, xxhash64

from shoptide.concurrency import run_concurrently
from shoptide.frames import create_literal_df
from shoptide.functions.time import HOUR, MINUTE
from shoptide.operators.learning import fit_weights, predict_probability, evaluate_auc
from shoptide.plans.ads.clicks import DAILY_CLICK_LIMIT, read_clicks
from shoptide.sinks.tables import replace_table
from shoptide.sources.tables import read_click_labels
from shoptide.workspace import materialize, new_folder

NUM_FOLDS = 3

# Dimensions for grouping a user's clicks. The group count and the largest group size are features.
_DIMENSIONS = {
    "daily_ad": "local_day || ad_id",
    "ad": "ad_id",
    "day": "string(local_day)",
    "hour": f"string(ts div {HOUR})",
    "minute": f"string(ts div {MINUTE})",
    "province": "province",
}
_COUNT_COLUMNS = [
    "all_clicks",
    *(
        f"{dimension}_{stat}"
        for dimension in _DIMENSIONS
        for stat in ("groups", "peak")
    ),
]
FEATURES = [f"log_{count_col}" for count_col in _COUNT_COLUMNS]


def build_user_click_features(clicks: DataFrame) -> DataFrame:
    """Compute `all_clicks`, the daily limit's `blacklisted` flag and the `FEATURES` per user."""
    group_counts = (
        clicks.selectExpr(
            "user_id",
            *(f"{expr} AS {dimension}" for dimension, expr in _DIMENSIONS.items()),
        )
        .unpivot("user_id", None, "facet", "value")
        .groupBy("user_id", "facet", "value")
        .count()
    )
    agg_exprs = [F.expr("sum(count) FILTER (WHERE facet = 'day') AS all_clicks")]
    for dimension in _DIMENSIONS:
        agg_exprs.append(
            F.expr(
                f"count(value) FILTER (WHERE facet = '{dimension}') AS {dimension}_groups"
            )
        )
        agg_exprs.append(
            F.expr(
                f"max(count) FILTER (WHERE facet = '{dimension}') AS {dimension}_peak"
            )
        )
    user_counts = group_counts.groupBy("user_id").agg(*agg_exprs)
    return user_counts.selectExpr(
        "user_id",
        "all_clicks",
        f"daily_ad_peak > {DAILY_CLICK_LIMIT} AS blacklisted",
        *(f"log1p({count_col}) AS log_{count_col}" for count_col in _COUNT_COLUMNS),
    )


def score_users(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add a `score` using a stored `model`, which has one row for each of the `NUM_FOLDS` folds."""
    joined_df = features.withColumn("fold", _fold_id()).join(broadcast(model), "fold")
    return joined_df.select(*features.columns, predict_probability(FEATURES)).drop(
        *FEATURES
    )


def click_fraud_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the fraud team's labels and score every user who clicked an ad.

    Users are assigned to folds by a hash of their ID, and each fold is scored with weights fitted
    on the other folds. This prevents label leakage, so the `quality` table reports out-of-fold
    metrics. The weights are written to the `model` table for use by `score_users`.
    """
    output = output or new_folder(spark, "click-fraud")
    features = build_user_click_features(read_clicks(spark, data_dir))
    users = materialize(
        features.join(read_click_labels(spark, data_dir), "user_id", "left")
    )
    labeled_users = users.where("is_fraud IS NOT NULL")
    fit_tasks = (
        partial(
            fit_weights, labeled_users.where(_fold_id() != fold), FEATURES, "is_fraud"
        )
        for fold in range(NUM_FOLDS)
    )
    model_rows = [
        {"fold": fold, "weights": weights}
        for fold, weights in enumerate(run_concurrently(spark, fit_tasks))
    ]
    model = create_literal_df(
        spark, model_rows, "fold bigint, weights map<string, double>"
    )
    scored_users = score_users(users, replace_table(model, f"{output}/model"))
    replace_table(
        evaluate_auc(scored_users, "is_fraud", "score", "blacklisted"),
        f"{output}/quality",
    )
    return scored_users


def _fold_id() -> Column:
    return pmod(xxhash64("user_id"), NUM_FOLDS)
