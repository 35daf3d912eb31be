"""Streaming jobs that raise alerts from the login feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.functions.time import DAY, MAX_EPOCH_SECONDS
from shoptide.plans.logins.patterns import (
    FAILURE_WINDOW_SECONDS,
    FAILURE_THRESHOLD,
    TAKEOVER_WINDOW_SECONDS,
    to_attempts,
    detect_failure_bursts,
    find_failure_runs,
    get_open_runs,
    detect_takeovers,
)
from shoptide.sources.feeds import LOGIN
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.event_order import Patience, process_in_event_order
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step, process_in_arrival_order
from shoptide.workspace import new_folder

MAX_OUT_OF_ORDERNESS = 3

TAKEOVER_SCHEMA = (
    "success_seq bigint, user_id string, ip string, success_ts bigint, failures bigint, "
    "first_fail_ts bigint"
)


def login_failure_alerts_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    keys: Sequence[str] = ("user_id",),
    failures: int = FAILURE_THRESHOLD,
    limit: int = FAILURE_WINDOW_SECONDS,
    disorder: int = MAX_OUT_OF_ORDERNESS,
) -> StreamJob:
    """Append an alert to the `alerts` table for every `failures` consecutive failed logins.

    The failures must share the same `keys` and span less than `limit` seconds. Logins arriving
    `disorder` seconds or more behind the maximum event time are excluded and routed to the `late`
    table. State holds only the last few seconds of logins.
    """
    job = StreamJob(spark, output)
    key_schema = ", ".join(f"{key} {LOGIN.fields[key]}" for key in keys)
    alerts = job.log_table(
        "alerts",
        f"{key_schema}, first_seq bigint, last_seq bigint, first_ts bigint, last_ts bigint, "
        "n_fail int",
    )
    return monitor_login_failures(
        job,
        source,
        lambda step, bursts: step.append(alerts, bursts),
        keys,
        failures,
        limit,
        disorder,
    )


def monitor_login_failures(
    job: StreamJob,
    source: Source,
    publish: Callable[[Step, DataFrame], None],
    keys: Sequence[str],
    failures: int,
    limit: int,
    disorder: int,
) -> StreamJob:
    """Configure `job` to `publish` each failure burst once no on-time login can interrupt it."""
    late_table = job.log_table(job.own("late"), f"{LOGIN.schema}, clock_ts bigint")

    def process_step(step: Step) -> None:
        previous_watermark = step.since - disorder
        watermark = step.until - disorder
        is_late = col("ts") <= col("clock_ts") - disorder
        on_time_logins = step.divert(late_table, step.cache(step.clocked()), is_late)
        recent_logins = step.with_carried(on_time_logins.drop("clock_ts", "feed"))
        bursts = detect_failure_bursts(recent_logins, [(failures, limit)], keys)
        publish(
            step,
            bursts.where(col("last_ts").between(previous_watermark + 1, watermark)),
        )
        step.carry(recent_logins.where(col("ts") > watermark - limit))

    return process_in_arrival_order(
        job, _read_login_feed(job, source, keys), process_step
    )


def login_takeover_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    failures: int = FAILURE_THRESHOLD,
    limit: int = TAKEOVER_WINDOW_SECONDS,
    max_delay: int | None = None,
    max_jump: int = DAY,
) -> StreamJob:
    """Append an alert to the `alerts` table when a login succeeds right after a run of failures.

    Logins are buffered for `max_delay` seconds and processed in event-time order. Each open run
    uses one state row, regardless of its length. A login more than `max_jump` seconds ahead of the
    others does not cause them to be treated as late.
    """
    job = StreamJob(spark, output)
    logins = _read_login_feed(job, source, ["user_id"])
    alerts = job.log_table("alerts", TAKEOVER_SCHEMA)

    def process_step(step: Step) -> None:
        runs = step.cache(find_failure_runs(step.with_carried(to_attempts(step.rows))))
        step.append(alerts, detect_takeovers(runs, failures, limit))
        step.carry(get_open_runs(runs))

    return process_in_event_order(
        job, logins, process_step, Patience(max_delay, max_jump)
    )


def _read_login_feed(
    job: StreamJob, source: Source, keys: Sequence[str]
) -> dict[str, DataFrame]:
    required_cols = [*keys, "ts"]
    optional_cols = [name for name in LOGIN.fields if name not in required_cols]
    return {
        "logins": job.intake(
            source,
            LOGIN,
            required_cols,
            keeps=optional_cols,
            furthest=MAX_EPOCH_SECONDS,
        )
    }


def login_failure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log through `login_failure_alerts_job` and return its alerts."""
    replay = Replay(spark, data_dir, LOGIN)
    job = login_failure_alerts_job(
        spark, *replay.sources, new_folder(spark, "login-alerts")
    )
    return replay.through(job).read("alerts")


def login_takeover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log through `login_takeover_job` and return its alerts."""
    replay = Replay(spark, data_dir, LOGIN)
    job = login_takeover_job(
        spark, *replay.sources, new_folder(spark, "login-takeovers")
    )
    return replay.through(job).read("alerts")
