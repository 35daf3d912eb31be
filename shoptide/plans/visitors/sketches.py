"""Approximate visitor metrics computed from probabilistic sketches instead of user ID sets."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from shoptide.functions.hashing import bloom_mask, bloom_word_index
from shoptide.functions.time import hour_end_ms, local_day
from shoptide.plans.traffic.reports import roll_up_hours
from shoptide.session import get_parallelism
from shoptide.sinks.tables import replace_table
from shoptide.sources.tables import read_views
from shoptide.workspace import materialize, new_folder

# With 2^14 entries, both HyperLogLog and Theta sketches have a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14
# Three users per 64-bit word gives a Bloom filter false positive rate of about 0.2%.
_USERS_PER_WORD = 3


def unique_visitors_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate hourly, daily and total unique visitors from hourly HyperLogLog sketches.

    Overwrites the `hourly_sketches` table, then rolls up the daily and total estimates from it.
    """
    hourly_df = (
        read_views(spark, data_dir, "user_id", "ts")
        .groupBy(hour_end_ms())
        .agg(
            count("*").alias("views"),
            hll_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    sketches_df = replace_table(
        hourly_df, f"{output or new_folder(spark, 'visitors')}/hourly_sketches"
    )
    visitors = hll_sketch_estimate(hll_union_agg("sketch"))
    return roll_up_hours(
        sketches_df, F.sum("views").alias("views"), visitors.alias("visitors")
    )


def returning_visitors_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each day's visitors as new or returning using a Bloom filter of all earlier days.

    There are no false negatives. Overwrites the `seen_before` table with a filter for each day
    and for the day after the last, stored as one row per 64-bit word. All of a user's bits fall
    in one word, so a lookup is an equi-join and no filter has to fit on a single machine.
    """
    views_df = read_views(spark, data_dir, "user_id", "ts")
    visits_df = materialize(views_df.select(local_day(), "user_id").distinct())
    num_users, days = visits_df.agg(
        approx_count_distinct("user_id"), collect_set("local_day")
    ).first()
    days += [max(days) + timedelta(days=1)] if days else []
    num_words = max(1, math.ceil(num_users / _USERS_PER_WORD))
    probes_df = visits_df.withColumns(
        {
            "word_no": bloom_word_index("user_id", num_words),
            "mask": bloom_mask("user_id"),
        }
    )

    word_window = Window.partitionBy("word_no").orderBy("local_day")
    changes_df = (
        probes_df.groupBy("word_no", "local_day")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("bits", bit_or("mask").over(word_window))
        .withColumn("next_change", lead("local_day").over(word_window))
        .withColumn("days", lit(days).cast("array<date>"))
    )
    effective_days_sql = "filter(days, day -> day > local_day AND (day <= next_change OR next_change IS NULL))"
    filters_df = changes_df.selectExpr(
        f"explode({effective_days_sql}) AS local_day", "word_no", "bits"
    )
    path = f"{output or new_folder(spark, 'visitors')}/seen_before"
    seen_before_df = replace_table(filters_df, path, "local_day")
    return probes_df.join(seen_before_df, ["local_day", "word_no"], "left").selectExpr(
        "local_day", "user_id", "coalesce(bits & mask = mask, false) AS is_returning"
    )


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection of each category pair from Theta sketches.

    Views are aggregated into one bounded-size sketch per category, avoiding a user-level join.
    The category-by-category matrix is computed as a block self-join with one block per task, so
    each sketch is shuffled to a few tasks instead of once per pair.
    """
    num_partitions = get_parallelism(spark)
    num_bands = math.isqrt(2 * num_partitions) + 1
    audiences_df = materialize(
        read_views(spark, data_dir, "user_id", "category_id")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("sketch"))
        .withColumn("visitors", theta_sketch_estimate("sketch"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return audiences_df.selectExpr(
            f"category_id AS category_{suffix}",
            f"sketch AS sketch_{suffix}",
            f"visitors AS visitors_{suffix}",
            f"pmod(hash(category_id), {num_bands}) AS band_{suffix}",
            f"explode(sequence(0, {num_bands - 1})) AS band_{other_suffix}",
        ).repartition(num_partitions, "band_a", "band_b")

    shared_visitors = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["band_a", "band_b"])
        .where("category_a < category_b")
        .withColumn("shared_visitors", shared_visitors)
        .withColumn(
            "either_visitors", expr("visitors_a + visitors_b - shared_visitors")
        )
        .select("category_a", "category_b", "either_visitors", "shared_visitors")
    )
