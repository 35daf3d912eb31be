"""Anomaly scoring of logins against each account's historical baseline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, ln

from shoptide.functions.time import local_day, local_hour
from shoptide.operators.skew import Salting, salted_join
from shoptide.plans.logins.patterns import IS_FAILURE, read_logins
from shoptide.sinks.tables import replace_table
from shoptide.workspace import new_folder

_HOURS_PER_BAND = 4
_BANDS_PER_DAY = 24 // _HOURS_PER_BAND
# Smoothing pseudo-count: each account starts with this many logins that follow site-wide rates.
_PRIOR_LOGINS = 2
_KNOWN_IP_PRIOR = 0.5
# Prior for an IP address's daily failure rate, weighted by the same pseudo-count.
_BASELINE_FAILURE_RATE = 0.1
_OUTCOME_WEIGHT = 2


def login_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each login's deviation from its account's usual hours, IP addresses and failure rate.

    Baselines use prior days only, so an attack cannot contaminate that day's baseline. They
    overwrite the tables under `habits` and are smoothed towards site-wide priors, which are the
    only baseline for a new account. `score` is the sum of three components:

    - `hour_surprise` and `address_surprise`: negative log of the feature's baseline frequency.
    - `outcome_surprise`: twice the log ratio of the IP's failure rate that day, across all
      accounts, to the account's baseline failure rate. Negative if the IP's rate is lower.
    """
    baselines_dir = f"{output or new_folder(spark, 'logins')}/habits"
    logins = read_logins(spark, data_dir).select(
        "*",
        local_day(),
        floor(local_hour() / _HOURS_PER_BAND).alias("band"),
        expr("coalesce(ip, '') AS address"),
    )
    baseline_keys = {
        "account": ["user_id"],
        "hour": ["user_id", "band"],
        "address": ["user_id", "address"],
        "site": [],
        "site_hour": ["band"],
    }
    daily_ip_counts = _count_daily_logins(logins, ["address"]).toDF(
        "address", "local_day", "day_logins", "day_failures"
    )
    enriched = salted_join(logins, daily_ip_counts, ["address", "local_day"])
    for name, keys in baseline_keys.items():
        baseline = replace_table(
            _count_historical_logins(logins, keys, name), f"{baselines_dir}/{name}"
        )
        enriched = (
            Salting.of(logins, [*keys, "local_day"]).applied_to(enriched).join(baseline)
        )

    site_hour_share = expr(f"(site_hour_logins + 1) / (site_logins + {_BANDS_PER_DAY})")
    account_failure_rate = _smoothed_share(
        "account_failures", expr("(site_failures + 1) / (site_logins + 2)")
    )
    ip_failure_rate = _smoothed_share(
        "day_failures", lit(_BASELINE_FAILURE_RATE), among="day_logins"
    )
    score_components = {
        "hour_surprise": -ln(_smoothed_share("hour_logins", site_hour_share)),
        "address_surprise": -ln(
            _smoothed_share("address_logins", lit(_KNOWN_IP_PRIOR))
        ),
        "outcome_surprise": _OUTCOME_WEIGHT
        * ln(ip_failure_rate / account_failure_rate),
    }
    return enriched.withColumns(score_components).selectExpr(
        *("seq", "user_id", "ts", "ip", "status"),
        "account_logins AS earlier_logins",
        *score_components,
        f"{' + '.join(score_components)} AS score",
    )


def _count_daily_logins(logins: DataFrame, keys: list[str]) -> DataFrame:
    failures = count_if(expr(IS_FAILURE)).alias("failures")
    return logins.groupBy(*keys, "local_day").agg(count("*").alias("logins"), failures)


def _count_historical_logins(
    logins: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Return cumulative login and failure counts over prior days, with one row per key and day."""
    cumulative_window = Window.partitionBy(*keys).orderBy("local_day")
    historical_counts = (
        (F.sum(count_col).over(cumulative_window) - col(count_col)).alias(
            f"{prefix}_{count_col}"
        )
        for count_col in ("logins", "failures")
    )
    return _count_daily_logins(logins, keys).select(
        *keys, "local_day", *historical_counts
    )


def _smoothed_share(
    count_col: str, prior_share: Column, among: str = "account_logins"
) -> Column:
    return (col(count_col) + _PRIOR_LOGINS * prior_share) / (col(among) + _PRIOR_LOGINS)
