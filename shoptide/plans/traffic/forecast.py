"""Day-ahead page view forecasts per category and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, datediff, expr, lit, percentile

from shoptide.functions.time import HOUR, day_start, local_day, local_hour
from shoptide.sinks.tables import replace_table
from shoptide.sources.tables import read_views
from shoptide.workspace import materialize, new_folder

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24
# A category's hourly profile outweighs the site-wide profile above this many time-decayed views.
_SITE_PROFILE_WEIGHT = 20_000
_HALF_LIFE_DAYS = 14


def traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the latest local day from all earlier days and return forecasts with actuals.

    The forecast is a category's median daily views, which is robust to flash sales, distributed
    over the hours by a blend of the category and site-wide hourly profiles. Both the median and the
    profiles weight days with a two-week half-life. `flat_forecast` is the previous week's hourly
    mean. Overwrites the `quality` table with the total absolute error of each forecast.
    """
    output = output or new_folder(spark, "forecast")
    hourly = materialize(
        read_views(spark, data_dir, "category_id", "ts")
        .groupBy("category_id", local_day(), local_hour())
        .agg(F.count("*").alias("views"))
    )
    test_day = lit(hourly.agg(F.max("local_day")).first()[0]).cast("date")
    hourly = hourly.withColumn("age", datediff(test_day, "local_day"))
    decayed_views = expr(f"if(age > 0, views * pow(0.5, age / {_HALF_LIFE_DAYS}), 0)")
    hourly = hourly.withColumn("faded", decayed_views)

    category_window = Window.partitionBy("category_id")
    category_hours = _build_category_hour_grid(hourly).select(
        "*",
        F.sum("week_views").over(category_window).alias("week_total"),
        F.sum("faded").over(category_window).alias("all_faded"),
    )
    hourly_share = (
        col("faded")
        + _SITE_PROFILE_WEIGHT
        * lit(_compute_site_hourly_profile(hourly))[col("local_hour")]
    ) / (col("all_faded") + _SITE_PROFILE_WEIGHT)
    forecast = category_hours.select(
        "category_id",
        ((day_start(test_day) + (col("local_hour") + 1) * HOUR) * 1000).alias(
            "window_end_ms"
        ),
        "views",
        (col("week_total") / (_DAYS_PER_WEEK * _HOURS_PER_DAY)).alias("flat_forecast"),
        (col("usual_day") * hourly_share).alias("forecast"),
    )
    forecast = replace_table(forecast, f"{output}/forecast")
    errors = forecast.selectExpr(
        "sum(views) AS views",
        "sum(abs(forecast - views)) AS forecast_error",
        "sum(abs(flat_forecast - views)) AS flat_forecast_error",
    )
    replace_table(errors, f"{output}/quality")
    return forecast


def _build_category_hour_grid(hourly: DataFrame) -> DataFrame:
    """Return all 24 hours for each category with history, with historical and test-day views."""
    all_hours = expr(f"explode(sequence(0, {_HOURS_PER_DAY - 1}))")
    grid = _compute_median_daily_views(hourly.where("age > 0")).withColumn(
        "local_hour", all_hours
    )
    observed = hourly.groupBy("category_id", "local_hour").agg(
        F.sum("faded").alias("faded"),
        expr(f"sum(if(age BETWEEN 1 AND {_DAYS_PER_WEEK}, views, 0)) AS week_views"),
        expr("sum(if(age = 0, views, 0)) AS views"),
    )
    return grid.join(observed, ["category_id", "local_hour"], "left").fillna(0)


def _compute_median_daily_views(history: DataFrame) -> DataFrame:
    """Compute each category's weighted median daily views as `usual_day`.

    Each day is weighted by its time-decayed site-wide views, so a day with only a few bad
    timestamps has negligible weight. Days on which a category is missing count as 0 views.
    """
    weights = history.groupBy("age").agg(
        ceil(F.round(F.sum("faded"), 3)).alias("weight")
    )
    total_weight = weights.agg(F.sum("weight")).first()[0] or 0
    daily = history.groupBy("category_id", "age").agg(F.sum("views").alias("views"))
    observed_days = daily.join(weights, "age").drop("age")
    missing_days = observed_days.groupBy("category_id").agg(
        lit(0).alias("views"), (total_weight - F.sum("weight")).alias("weight")
    )
    median = percentile("views", 0.5, col("weight"))
    return (
        observed_days.unionByName(missing_days)
        .groupBy("category_id")
        .agg(median.alias("usual_day"))
    )


def _compute_site_hourly_profile(hourly: DataFrame) -> list[float]:
    """Compute each hour's share of time-decayed site-wide views, with add-one smoothing."""
    views_by_hour = dict(hourly.groupBy("local_hour").sum("faded").collect())
    smoothed = [views_by_hour.get(hour, 0) + 1 for hour in range(_HOURS_PER_DAY)]
    return [count / sum(smoothed) for count in smoothed]
