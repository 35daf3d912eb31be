"""Combined alert stream for logins, ad clicks and orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from shoptide.functions.time import SHOP_ZONE
from shoptide.plans.ads.clicks import DAILY_CLICK_LIMIT
from shoptide.plans.ads.live import filter_clicks
from shoptide.plans.logins.live import MAX_OUT_OF_ORDERNESS, monitor_login_failures
from shoptide.plans.logins.patterns import FAILURE_WINDOW_SECONDS, FAILURE_THRESHOLD
from shoptide.plans.orders.events import MAX_DELAY, PAYMENT_TIMEOUT
from shoptide.plans.orders.live import resolve_order_outcomes, read_order_feed
from shoptide.sources.feeds import AD_CLICK, LOGIN, ORDER
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.event_order import Patience, process_in_event_order
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step
from shoptide.workspace import new_folder

ALERT_SCHEMA = (
    "kind string, seq bigint, ts bigint, user_id string, ad_id string, order_id string, "
    "message string"
)

# Message template per alert kind. The placeholders are, respectively, the failed login count, the
# click limit and the order's timeout in epoch milliseconds.
_MESSAGE_TEMPLATES = {
    "login_failure": "连续%s登陆失败",
    "click_fraud": "click over %stimes.",
    "order_timeout": "timeout%s",
}
_SUBJECT_COLUMNS = ("user_id", "ad_id", "order_id")


def alert_messages_job(
    spark: SparkSession,
    logins: Source,
    clicks: Source,
    orders: Source,
    output: str,
    *,
    failures: int = FAILURE_THRESHOLD,
    failure_limit: int = FAILURE_WINDOW_SECONDS,
    login_disorder: int = MAX_OUT_OF_ORDERNESS,
    click_bound: int = DAILY_CLICK_LIMIT,
    zone: str = SHOP_ZONE,
    pay_limit: int = PAYMENT_TIMEOUT,
    order_delay: int = MAX_DELAY,
) -> StreamJob:
    """Append formatted login-failure, click-fraud and order-timeout alerts to the `alerts` table.

    Each rule matches its standalone job and processes its stream independently, so an idle feed
    does not delay other alerts. Late records go to the `late_logins` and `late_orders` tables.
    """
    job = StreamJob(spark, output)
    alerts_table = job.log_table("alerts", ALERT_SCHEMA)

    def write_login_alerts(step: Step, bursts: DataFrame) -> None:
        last_failures = bursts.selectExpr("last_seq AS seq", "last_ts AS ts", "user_id")
        step.append(
            alerts_table.section("logins"),
            _format_alerts(last_failures, "login_failure", lit(failures)),
        )

    def write_fraud_alerts(fraud_clicks: DataFrame, batch_id: int) -> None:
        fraud_alerts = _format_alerts(fraud_clicks, "click_fraud", lit(click_bound))
        alerts_table.section("clicks").append(fraud_alerts, batch_id)

    def write_timeout_alerts(step: Step) -> None:
        timeouts = resolve_order_outcomes(step, pay_limit).where("outcome = 'timeout'")
        timeout_ms = col("timeout_ts").cast("decimal(20)") * 1000
        step.append(
            alerts_table.section("orders"),
            _format_alerts(timeouts, "order_timeout", timeout_ms),
        )

    login_rule_args = (failures, failure_limit, login_disorder)
    monitor_login_failures(
        job.strand("logins"), logins, write_login_alerts, ["user_id"], *login_rule_args
    )
    filter_clicks(
        job.strand("clicks"),
        clicks,
        {"blacklist": write_fraud_alerts},
        click_bound,
        zone,
    )
    order_events = read_order_feed(job, orders)
    process_in_event_order(
        job.strand("orders"),
        order_events,
        write_timeout_alerts,
        Patience.strict(order_delay),
    )
    return job


def alert_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login, click and order logs through `alert_messages_job` and return the alerts."""
    replay = Replay(spark, data_dir, LOGIN, AD_CLICK, ORDER)
    job = alert_messages_job(spark, *replay.sources, new_folder(spark, "alerts"))
    return replay.through(job).read("alerts")


def _format_alerts(df: DataFrame, kind: str, template_arg: Column) -> DataFrame:
    missing_cols = {
        name: lit(None).cast("string")
        for name in _SUBJECT_COLUMNS
        if name not in df.columns
    }
    message = format_string(_MESSAGE_TEMPLATES[kind], template_arg.cast("string"))
    return df.withColumns({"kind": lit(kind), "message": message, **missing_cols})
