"""Late-data handling for jobs that keep their state in a table rather than Spark's state store."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptide import files
from shoptide.streaming.job import BatchHandler, StreamJob

_MIN_TIMESTAMP = -(2**63)


def foreach_on_time_batch(
    job: StreamJob, records: DataFrame, handler: BatchHandler, max_delay: int | None
) -> StreamJob:
    """Call `handler` on each micro-batch of a job's input, excluding late records.

    A record is late if it is more than `max_delay` seconds behind a record from an earlier
    micro-batch. Late records go to the `late` table. If `max_delay` is None, no record is late.
    """
    if max_delay is None:
        return job.each_batch(records, handler)
    late_table = job.log_table(job.own("late"), job.usable(records).schema)
    (rejected_col,) = job.side_columns(records)

    def get_watermark_path(batch_id: int) -> str:
        return f"{job.output}/{job.own('_state')}/horizon-{batch_id % 2}"

    def process_batch(batch_df: DataFrame, batch_id: int, metrics: Row) -> None:
        watermark = (
            int(files.read_text_file(job.spark, get_watermark_path(batch_id - 1)))
            if batch_id
            else _MIN_TIMESTAMP
        )
        if metrics.earliest is not None and metrics.earliest < watermark:
            late_table.append(batch_df.where(col("ts") < watermark), batch_id)
        handler(batch_df.where(col("ts") >= watermark), batch_id)
        if metrics.latest is not None:
            watermark = max(watermark, metrics.latest - max_delay)
        files.write_text_file(job.spark, get_watermark_path(batch_id), str(watermark))

    valid_ts = when(col(rejected_col).isNull(), col("ts"))
    ts_bounds = [F.min(valid_ts).alias("earliest"), F.max(valid_ts).alias("latest")]
    return job.each_measured_batch(records, ts_bounds, process_batch)
