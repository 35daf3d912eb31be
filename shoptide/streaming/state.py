"""Windowed counts backed by Spark's state store.

Everything here is a streaming aggregation in update mode. Map-side partial aggregation means that
a hot key sends only one row per task to its state partition, and a micro-batch touches only the
state of its own keys. Window bounds are integers, so they can exceed Spark's timestamp range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    current_timestamp,
    explode_outer,
    expr,
    from_json,
    input_file_name,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shoptide.frames import union_by_name
from shoptide.functions.time import to_clamped_timestamp
from shoptide.operators.windows import SlidingWindows
from shoptide.sinks.tables import build_partition_filter
from shoptide.streaming.job import BatchHandler, StreamJob

# Grouping keys for every aggregation: the end of a state row's last window in epoch seconds, and
# the same value as a timestamp, which Spark uses to evict that row.
PERIOD_KEYS = ("period_end", "expiry")

# Grouping key that passes a rejected record through an aggregation. Empty for valid records.
_REJECT = "reject"

_WINDOWS_PER_STATE_ROW = 12


@dataclass(frozen=True)
class PackedWindows:
    """SQL for windowed counts that packs up to 12 consecutive windows (a period) per state row.

    With a one-hour window sliding every five minutes, an event updates two rows instead of twelve.
    For tumbling windows, each period is a single window.
    """

    windows: SlidingWindows

    @classmethod
    def tumbling(cls, length: int) -> "PackedWindows":
        """Create non-overlapping windows of `length` seconds."""
        return cls(SlidingWindows(length, length))

    @property
    def span(self) -> int:
        """The seconds from the start of a period's first window to the end of its last."""
        return self.windows.length + self._offsets[-1]

    @property
    def period_ends(self) -> str:
        """SQL expression for the end of each period that contains `ts`, one row per period."""
        stride = self._offsets.stop
        last_end = f"ts - pmod(ts, {stride}) + {self.span}"
        return (
            last_end
            if self.span == stride
            else f"explode(sequence({last_end}, ts + 1, -{stride}L))"
        )

    @property
    def counters(self) -> str:
        """SQL aggregate for an array of row counts by `ts`, one per window in the period."""
        elapsed = f"ts - period_end + {self.span}"
        counters = (
            f"count_if({elapsed} BETWEEN {offset} AND {offset + self.windows.length - 1})"
            for offset in self._offsets
        )
        return f"array({', '.join(counters)})"

    @property
    def end_ms(self) -> str:
        """SQL expression for the end, in epoch milliseconds, of the window at index `place`."""
        return (
            f"(period_end - {self._offsets[-1]} + place * {self.windows.slide}L) * 1000"
        )

    @property
    def _offsets(self) -> range:
        num_windows = min(self.windows.per_row, _WINDOWS_PER_STATE_ROW)
        return range(0, num_windows * self.windows.slide, self.windows.slide)


def get_single_scan_keys(max_delay: int | None) -> Sequence[str]:
    """Return keys to use instead of `PERIOD_KEYS` so that a job without a `max_delay` scans once.

    Rejected records then pass through the aggregation, which must keep rows with a non-empty
    `reject` and output the packed `counters`. Each occupies a state row permanently, so this suits
    jobs whose state already grows with the input. With a `max_delay`, late records require a
    second scan.
    """
    return ("period_end", _REJECT) if max_delay is None else PERIOD_KEYS


def count_in_state(
    job: StreamJob,
    records: DataFrame,
    windows: PackedWindows,
    aggregate: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
    max_delay: int | None,
    group_keys: Sequence[str] = PERIOD_KEYS,
) -> StreamJob:
    """Count a job's input by `PERIOD_KEYS` using `aggregate`, and pass updated rows to `handler`.

    Without a `max_delay`, records are counted however late they are. With one, a period's state is
    evicted when records arrive for a period that begins `max_delay` seconds after it. A record for
    an evicted period goes to the `late` table, with the `period_end` that it missed.

    Rejected records are collected by a second scan of the source, unless the `group_keys` used by
    `aggregate` come from `get_single_scan_keys`.
    """
    windowed_df = job.usable(records).withColumn(
        "period_end", expr(windows.period_ends)
    )
    expiry = to_clamped_timestamp(col("period_end"))
    keyed_df = windowed_df.withColumns({"expiry": expiry, _REJECT: lit("")})
    (rejected_col,) = job.side_columns(records)
    if max_delay is None:
        if _REJECT in group_keys:
            scans = [_aggregate_with_rejects(records, rejected_col, windows, aggregate)]
        else:
            scans = [
                aggregate(keyed_df),
                records.select(rejected_col).where(col(rejected_col).isNotNull()),
            ]
        return job.each_batch(union_by_name(scans).drop("expiry"), handler)

    late_table = job.log_table("late", windowed_df.schema)
    counts_df = aggregate(
        keyed_df.withWatermark("expiry", f"{windows.span + max_delay} seconds")
    )
    passthrough_df = records.select(
        rejected_col, struct(*job.usable(records).columns).alias("record")
    )

    def write_updates_and_late_records(batch_df: DataFrame, batch_id: int) -> None:
        # Spark drops all of a period's records or none, so late periods have no updated counts.
        updated_df = batch_df.where("record IS NULL").drop("record")
        input_df = batch_df.where("record IS NOT NULL").select("record.*")
        candidates_df = input_df.withColumn("period_end", expr(windows.period_ends))
        late_table.append(
            candidates_df.where(~build_partition_filter(updated_df, "period_end")),
            batch_id,
        )
        handler(updated_df, batch_id)

    return job.each_batch(
        union_by_name([counts_df.drop("expiry"), passthrough_df]),
        write_updates_and_late_records,
    )


def _aggregate_with_rejects(
    records: DataFrame,
    rejected_col: str,
    windows: PackedWindows,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate all `records`, with a separate group for each distinct rejected record per file.

    A file belongs to exactly one micro-batch, so each such group is emitted once. Its key is JSON,
    because a struct or null grouping key would disable Spark's fast hash map for all rows.
    """
    schema = records.schema[rejected_col].dataType.toNullable()
    binary_schema = _strings_to_binary(schema)
    reject_json = to_json(
        col(rejected_col).cast(binary_schema).withField("file", input_file_name())
    )
    is_valid = col(rejected_col).isNull()
    # Count rejected records in the first window of one fixed period, regardless of timestamp.
    windowed_df = (
        records.withColumn(_REJECT, when(is_valid, "").otherwise(reject_json))
        .withColumn("ts", when(is_valid, col("ts")).otherwise(0))
        .withColumn("period_end", expr(windows.period_ends))
        .where((col(_REJECT) == "") | (col("period_end") == windows.span))
    )
    record = from_json(_REJECT, binary_schema).cast(schema)
    copies = when(col(_REJECT) != "", array_repeat(record, expr("int(counters[0])")))
    counts_df = aggregate(windowed_df.drop(rejected_col))
    return counts_df.withColumn(rejected_col, explode_outer(copies)).drop(_REJECT)


def _strings_to_binary(schema: StructType) -> StructType:
    """Convert string fields to binary so that JSON preserves invalid UTF-8 in corrupt lines."""
    return StructType(
        [
            (
                StructField(field.name, BinaryType())
                if field.dataType == StringType()
                else field
            )
            for field in schema
        ]
    )


def window_end_ms() -> Column:
    """Return the `window_end_ms` column: the end of a tumbling window in epoch milliseconds."""
    return (col("period_end") * 1000).alias("window_end_ms")


def sightings(stream: DataFrame, *keys: Column | str) -> DataFrame:
    """Return a running count (`sightings`) and an `is_new` flag per period and value of `keys`.

    The state holds the timestamps of the first and last micro-batch that contained the value, which
    are equal only while it is new. Spark logs these timestamps and reuses them on a retry. Unlike
    `dropDuplicates`, this deduplicates before the shuffle.
    """
    timestamped_df = stream.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped_df.groupBy(*PERIOD_KEYS, *keys).agg(
        count("*").alias("sightings"), is_new
    )
