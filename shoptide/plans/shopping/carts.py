"""Cart abandonment detection on the behaviour stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.functions.time import DAY, MAX_EPOCH_SECONDS, MINUTE
from shoptide.operators.patterns import match_followed_by, followed_within
from shoptide.sources.feeds import BEHAVIOR
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.event_order import Patience, process_in_event_order
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step
from shoptide.workspace import new_folder

CART_SCHEMA = (
    "cart_seq bigint, user_id bigint, item_id bigint, cart_ts bigint, timeout_ts bigint"
)

_CART_KEY = ("user_id", "item_id")


def cart_abandonment_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: int = 15 * MINUTE,
    max_delay: int | None = None,
    max_jump: int = DAY,
) -> StreamJob:
    """Append cart items that are not purchased before the timeout to the `abandoned` table.

    The purchase must occur less than `limit` seconds after the add-to-cart event. Events are
    buffered for `max_delay` seconds for reordering; after that, only pending carts are kept in
    state. An event more than `max_jump` seconds ahead of the others does not advance the watermark.
    """
    job = StreamJob(spark, output)
    required_columns = [*_CART_KEY, "ts"]
    event_filter = "behavior IN ('cart', 'buy')"
    events = job.intake(
        source,
        BEHAVIOR,
        required_columns,
        keeps=["behavior"],
        wanted=event_filter,
        furthest=MAX_EPOCH_SECONDS,
    )
    abandoned_table = job.log_table("abandoned", CART_SCHEMA)

    def process_step(step: Step) -> None:
        behavior = col("behavior")
        carts = match_followed_by(
            step.with_carried(step.rows),
            _CART_KEY,
            behavior == "cart",
            behavior == "buy",
        )
        is_expired = col("ts") + limit <= step.until
        unpurchased = step.cache(carts.where(~followed_within(limit)).drop("follower"))
        abandoned_carts = unpurchased.where(is_expired).selectExpr(
            "seq AS cart_seq",
            *_CART_KEY,
            "ts AS cart_ts",
            f"ts + {limit} AS timeout_ts",
        )
        step.append(abandoned_table, abandoned_carts)
        step.carry(unpurchased.where(~is_expired))

    return process_in_event_order(
        job, {"behavior": events}, process_step, Patience(max_delay, max_jump)
    )


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behaviour log through `cart_abandonment_job` and return the abandoned carts."""
    replay = Replay(spark, data_dir, BEHAVIOR)
    job = cart_abandonment_job(spark, *replay.sources, new_folder(spark, "carts"))
    return replay.through(job).read("abandoned")
