"""User segmentation by view, cart, favourite and purchase counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    log1p,
)

from shoptide.concurrency import run_concurrently
from shoptide.sinks.tables import replace_table
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import ACTIONS, read_log
from shoptide.workspace import materialize, new_folder

_MAX_ITERATIONS = 100


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    segments: int = 4,
    restarts: int = 4,
) -> DataFrame:
    """Assign each user a `segment` using k-means on ln(1 + count) of the four action types.

    k-means can converge to a poor local optimum, so the best of several `restarts` is kept.
    Overwrites the `segments` table with each segment's centroid and size.
    """
    action_counts = [
        count_if(col("behavior") == behavior).alias(name)
        for name, behavior in ACTIONS.items()
    ]
    events = read_log(spark, data_dir, BEHAVIOR, "user_id")
    users = materialize(events.groupBy("user_id").agg(*action_counts))
    segmented = users.withColumn(
        "segment", _nearest_segment(_fit_centres(users, segments, restarts))
    )
    centre_columns = [avg(log1p(name)).alias(f"log_{name}") for name in ACTIONS]
    summary = segmented.groupBy("segment").agg(
        count("*").alias("users"), *centre_columns
    )
    replace_table(summary, f"{output or new_folder(spark, 'segments')}/segments")
    return segmented


def _fit_centres(users: DataFrame, segments: int, restarts: int) -> list[list[float]]:
    """Fit cluster centres and return them from least to most active.

    Users with identical counts are deduplicated into one weighted point.
    """
    point = array(*map(log1p, ACTIONS)).alias("point")
    weighted_points = materialize(users.groupBy(*ACTIONS).count()).select(
        point, "count"
    )
    if weighted_points.count() <= segments:
        return sorted((row.point for row in weighted_points.collect()), key=sum) or [
            [0.0] * len(ACTIONS)
        ]
    training_data = weighted_points.withColumn("features", array_to_vector("point"))
    estimators = (
        KMeans(k=segments, seed=seed, weightCol="count", maxIter=_MAX_ITERATIONS)
        for seed in range(restarts)
    )
    models = run_concurrently(
        users.sparkSession,
        (partial(estimator.fit, training_data) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted((centre.tolist() for centre in best_model.clusterCenters()), key=sum)


def _nearest_segment(centres: list[list[float]]) -> Column:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(log1p({name}) - {coordinate!r}D, 2)"
            for name, coordinate in zip(ACTIONS, centre)
        )

    segment_distances = [
        expr(
            f"struct({squared_distance_sql(centre)} AS distance, {segment} AS segment)"
        )
        for segment, centre in enumerate(centres)
    ]
    return array_min(array(*segment_distances))["segment"]
