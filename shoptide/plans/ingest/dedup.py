"""Deduplication of the behaviour stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptide.functions.time import DAY
from shoptide.sources.feeds import BEHAVIOR
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.horizon import foreach_on_time_batch
from shoptide.streaming.replay import get_stored_source
from shoptide.workspace import new_folder


def behavior_dedup_job(
    spark: SparkSession, source: Source, output: str, *, max_delay: int | None = None
) -> StreamJob:
    """Deduplicate behaviour records and append them to the `records` table.

    Records are compared on all fields with null-safe equality. The table is the job's only state:
    each micro-batch is checked against the stored records for the days it covers, so duplicates
    are detected however late they arrive. If `max_delay` (in seconds) is set, records that exceed
    it go to the `late` table instead, and older days are never read again.
    """
    job = StreamJob(spark, output)
    fields = list(BEHAVIOR.fields)
    payload_fields = [name for name in fields if name != "ts"]
    events = job.intake(source, BEHAVIOR, ["ts"], keeps=payload_fields, furthest=None)
    records = job.growing_table(
        "records", events.select(fields).schema, expr(f"ts div {DAY}")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        records.append_new(batch_df.select(fields), fields)

    return foreach_on_time_batch(job, events, append_batch, max_delay)


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `behavior_dedup_job` over the stored log and return the deduplicated records."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    return (
        behavior_dedup_job(spark, source, new_folder(spark, "behavior"))
        .finish()
        .read("records")
    )
