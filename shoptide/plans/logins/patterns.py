"""Detection rules for suspicious login sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from shoptide.operators.patterns import find_bursts, label_runs
from shoptide.sources.feeds import LOGIN
from shoptide.sources.tables import read_log

FAILURE_THRESHOLD = 3
FAILURE_WINDOW_SECONDS = 5
TAKEOVER_WINDOW_SECONDS = 60

IS_FAILURE = "status = 'fail'"


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored logins that have a user id and a timestamp."""
    return read_log(spark, data_dir, LOGIN, "user_id", "ts")


def detect_failure_bursts(
    logins: DataFrame,
    rules: Sequence[tuple[int, int]] = ((FAILURE_THRESHOLD, FAILURE_WINDOW_SECONDS),),
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """For each rule `(n_fail, limit)`, find `n_fail` consecutive failures within `limit` seconds."""
    return find_bursts(logins, keys, expr(IS_FAILURE), rules).withColumnRenamed(
        "size", "n_fail"
    )


def to_attempts(logins: DataFrame) -> DataFrame:
    """Convert logins to the `find_failure_runs` input schema, where one row can represent a run."""
    return logins.selectExpr(
        "user_id",
        "ts",
        "seq",
        "ip",
        "status",
        f"if({IS_FAILURE}, 1L, 0L) AS failures",
        "ts AS first_fail_ts",
    )


def find_failure_runs(attempts: DataFrame) -> DataFrame:
    """Return each user's runs of consecutive failures, with the terminating login as `ending`."""
    is_failure = col("failures") > 0
    return (
        label_runs(attempts, ["user_id"], is_failure)
        .groupBy("user_id", "run")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first_fail_ts").alias("first_fail_ts"),
            F.max(when(is_failure, struct("ts", "seq"))).alias("last_fail"),
            F.max(when(~is_failure, struct("ts", "seq", "ip", "status"))).alias(
                "ending"
            ),
        )
        .where("failures > 0")
    )


def get_open_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with no terminating login yet, each as a single attempt row."""
    return runs.where("ending IS NULL").selectExpr(
        "user_id",
        "last_fail.*",
        "string(NULL) AS ip",
        "'fail' AS status",
        "failures",
        "first_fail_ts",
    )


def detect_takeovers(runs: DataFrame, min_failures: int, limit: int) -> DataFrame:
    """Return successful logins that end a run of at least `min_failures` failures.

    The success must occur less than `limit` seconds after the last failure.
    """
    return runs.where(
        f"failures >= {min_failures} AND ending.status = 'success' "
        f"AND ending.ts - last_fail.ts < {limit}"
    ).selectExpr(
        "ending.seq AS success_seq",
        "user_id",
        "ending.ip",
        "ending.ts AS success_ts",
        "failures",
        "first_fail_ts",
    )
