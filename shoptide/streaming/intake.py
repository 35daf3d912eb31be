"""Read a feed as a stream and validate its records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import DataStreamReader

from shoptide.functions.evaluation import single_partition_key
from shoptide.sources.access_log import parse_requests
from shoptide.sources.csv_lines import parse_lines
from shoptide.sources.feeds import ACCESS, Feed
from shoptide.sources.landing import ORIGIN_COLUMNS, number_lines, scan_lines
from shoptide.sources.tables import LINE_KEY, has_value

_SEQS_PER_BATCH = 2**40


@dataclass(frozen=True)
class Source:
    """A landing directory that continuously receives a feed's files.

    Attributes:
        path: The directory. Jobs that depend on arrival order expect files to land in that order.
        raw: True for headerless CSV files or access-log text, False for the feed's Parquet table.
        max_batch_bytes: A soft limit on the input size of one micro-batch.
    """

    path: str
    raw: bool = False
    max_batch_bytes: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that applies the batch size limit and never skips old files."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.max_batch_bytes is None:
            return reader
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes)


def open_feed(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read `feed` as a stream of typed records, with any parse error in the `reason` column."""
    reader = source.reader(spark)
    if source.raw:
        df = scan_lines(reader, source.path)
    else:
        df = reader.schema(feed.schema).parquet(source.path)
    if feed is ACCESS:
        return parse_requests(df)
    if source.raw:
        return parse_lines(df, feed)
    return df.withColumn("reason", lit(None).cast("string"))


def filter_and_validate(
    records: DataFrame, needs: Sequence[str], predicate: str, furthest: int | None
) -> DataFrame:
    """Drop parsed records for which `predicate` is false, and set `reason` on invalid records."""
    reasons = [when(~has_value(records, field), f"no_{field}") for field in needs]
    if "ts" in needs and furthest is not None:
        reasons.append(when(~col("ts").between(-furthest, furthest), "impossible_ts"))
    reasons.append(when(expr(predicate).isNull(), "no_kind"))
    candidates = records.where(f"reason IS NOT NULL OR ({predicate}) IS NOT FALSE")
    return candidates.withColumn("reason", coalesce("reason", *reasons))


def get_arrival_columns(records: DataFrame) -> list[str]:
    """Return the columns that `with_seq` uses to determine arrival order."""
    return [name for name in ("seq", *ORIGIN_COLUMNS) if name in records.columns]


def with_seq(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign a sequence number, `seq`, to records from raw files that lack one.

    Lines are numbered consecutively across all files in a micro-batch, in file arrival order.
    """
    if not set(ORIGIN_COLUMNS) <= set(batch_df.columns):
        return batch_df
    seq = col("line_no") + batch_id * _SEQS_PER_BATCH
    if "seq" in batch_df.columns:
        seq = coalesce("seq", seq)
    numbered_df = number_lines(
        batch_df, file_name=single_partition_key("split_start"), order=ORIGIN_COLUMNS
    )
    return numbered_df.withColumn("seq", seq).drop(*LINE_KEY, *ORIGIN_COLUMNS)
