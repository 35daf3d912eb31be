"""Sliding window aggregations whose cost does not grow with the number of windows per row.

Spark's `window` copies each row into every window: 1,200 times for a one-hour window with a
three-second slide. Here each row is a *span* instead: the range of window ends it belongs to, from
`first_end` to `last_end` in epoch seconds. A span adds a positive delta at its start and a negative
one after its end, so a running sum per key yields *span totals*: window ranges with a constant
total. Only those a result needs are exploded into windows, after the last large shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from shoptide.functions.time import floor_to
from shoptide.operators.ranking import top_n
from shoptide.session import get_parallelism

SPAN_COLUMNS = ("first_end", "last_end")

_WINDOWS_PER_BLOCK = 4096
_WINDOWS_PER_PERIOD = 12


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of `length` seconds with an exclusive end at every multiple of `slide` seconds."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "A window's length must be a positive multiple of its slide."
            )

    @property
    def per_row(self) -> int:
        """The number of windows containing any given timestamp."""
        return self.length // self.slide

    def first_end(self, ts: Column) -> Column:
        """Return the end of the first window containing `ts`."""
        return floor_to(ts, self.slide) + self.slide

    def last_end(self, ts: Column) -> Column:
        """Return the end of the last window containing `ts`."""
        return floor_to(ts, self.slide) + self.length


def with_window_span(
    df: DataFrame, windows: SlidingWindows, watermark: Column | None = None
) -> DataFrame:
    """Add the span of windows containing `ts`, excluding those ending at or before `watermark`.

    A row that is too late for all of its windows gets a `first_end` after its `last_end`.
    """
    ts = col("ts")
    effective_ts = ts if watermark is None else greatest(ts, watermark)
    return df.withColumns(
        {"first_end": windows.first_end(effective_ts), "last_end": windows.last_end(ts)}
    )


def distinct_key_spans(
    df: DataFrame, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    """Return non-overlapping spans per key that cover every window in which the key appears.

    Counting them gives a distinct key count. `is_first` marks the span of a key's earliest row.
    Rows are first deduplicated per key and slide, so even a hot key sends few rows to its task.
    """
    spans = with_window_span(df, windows).select(*keys, *SPAN_COLUMNS).distinct()
    previous_end = lag("last_end").over(Window.partitionBy(*keys).orderBy("last_end"))
    return spans.select(
        *keys,
        greatest("first_end", previous_end + windows.slide).alias("first_end"),
        "last_end",
        previous_end.isNull().alias("is_first"),
    )


def sum_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` per key and span, dropping empty spans."""
    sums = [F.sum(name).alias(name) for name in measures]
    return spans.where("first_end <= last_end").groupBy(*keys, *SPAN_COLUMNS).agg(*sums)


def compute_span_totals(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    summed: bool = False,
) -> DataFrame:
    """Return disjoint spans per key, each with the totals of `measures` shared by its windows.

    Measures are counts, and spans where all are 0 are dropped. The running sum restarts every few
    thousand windows, so the work per task is bounded by the window length and slide, not by a
    key's traffic or the length of the history. To keep that bound, identical spans are
    pre-aggregated, unless `summed` indicates that the caller has already applied `sum_spans`.
    """
    if not summed:
        spans = sum_spans(spans, keys, measures)
    block_seconds = max(windows.per_row, _WINDOWS_PER_BLOCK) * windows.slide
    stop_sql = f"last_end + {windows.slide}"
    boundary_sql = f"{stop_sql} - pmod({stop_sql}, {block_seconds})"
    deltas_sql = f"stack(3, first_end, 1, {boundary_sql}, int({boundary_sql} > first_end), {stop_sql}, -1)"
    deltas = (
        spans.selectExpr(*keys, *measures, f"{deltas_sql} AS (first_end, sign)")
        .where("sign != 0")
        .withColumn("block", floor_to(col("first_end"), block_seconds))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("first_end")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_change = coalesce(
        lead("first_end").over(block_window), col("block") + block_seconds
    )
    running_totals = deltas.select(
        *keys,
        "first_end",
        (next_change - windows.slide).alias("last_end"),
        *(
            expr(f"sum(sign * {name})").over(cumulative_window).alias(name)
            for name in measures
        ),
    )
    return running_totals.where(f"first_end <= last_end AND {' + '.join(measures)} > 0")


def clip_spans(
    spans: DataFrame, windows: SlidingWindows, after: int, until: int
) -> DataFrame:
    """Clip spans to the windows that end in the interval `(after, until]`."""
    slide = windows.slide
    return spans.withColumns(
        {
            "first_end": greatest("first_end", lit(after - after % slide + slide)),
            "last_end": least("last_end", lit(until - until % slide)),
        }
    )


def explode_windows(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each span into one row per window, identified by `window_end_ms`."""
    window_ends = expr(
        f"sequence(first_end * 1000, last_end * 1000, {windows.slide * 1000}L)"
    )
    exploded_df = spans.where("first_end <= last_end").withColumn(
        "window_end_ms", explode(window_ends)
    )
    return exploded_df.drop(*SPAN_COLUMNS)


def sliding_totals(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum `measures` for every window and key covered by a span."""
    exploded_df = explode_windows(
        compute_span_totals(spans, windows, keys, measures), windows
    )
    return exploded_df.select("window_end_ms", *keys, *measures)


def lookup_window_totals(
    span_totals: DataFrame, lookup_keys: DataFrame, windows: SlidingWindows, key: str
) -> DataFrame:
    """Look up the totals for only the `window_end_ms` and `key` pairs in `lookup_keys`."""
    window_end = expr("window_end_ms div 1000")
    keys_by_period = lookup_keys.select(
        "window_end_ms", key, floor_to(window_end, windows.length).alias("period")
    )
    periods = array_distinct(
        array(*(floor_to(col(name), windows.length) for name in SPAN_COLUMNS))
    )
    totals_by_period = span_totals.withColumn("period", explode(periods))
    joined_df = keys_by_period.distinct().join(totals_by_period, [key, "period"])
    return joined_df.where(window_end.between(col("first_end"), col("last_end"))).drop(
        *SPAN_COLUMNS, "period"
    )


def sliding_top_n(
    spans: DataFrame,
    windows: SlidingWindows,
    key: str,
    n: int,
    *,
    also: Sequence[str] = (),
    ending: tuple[int, int] | None = None,
    summed: bool = False,
) -> DataFrame:
    """Return the top `n` keys per window by total `views`, breaking ties by ascending key.

    Totals with the same span are ranked in the same windows, so only their top `n` are kept. This
    bounds the candidates per window despite a long tail of rarely viewed keys. Splitting into short
    periods makes many more spans identical, and only the top `n` of those are exploded.

    Args:
        also: Additional measures to sum for the ranked keys.
        ending: Timestamps `(after, until)`; only windows that end between them are ranked.
        summed: Whether the spans are already aggregated by `sum_spans`, so that step is skipped.
    """
    measures = ["views", *also]
    span_totals = compute_span_totals(
        spans, windows, [key], measures, summed=summed
    ).where("views > 0")
    if ending is not None:
        span_totals = clip_spans(span_totals, windows, *ending)
    order_cols = [desc("views"), key]
    period_spans = _partition_by_period(
        top_n(span_totals, SPAN_COLUMNS, order_cols, n), windows
    )
    candidates = top_n(period_spans, [*SPAN_COLUMNS, "period"], order_cols, n)
    ranked_df = top_n(
        explode_windows(candidates, windows), ["window_end_ms", "period"], order_cols, n
    )
    return ranked_df.select("window_end_ms", "rank_no", key, *measures)


def _partition_by_period(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Split spans at the boundaries of short periods and repartition by `period`.

    The partition count is fixed because Spark would size partitions by input, ignoring the fan-out.
    """
    period_seconds = _WINDOWS_PER_PERIOD * windows.slide
    periods = sequence(
        floor_to(col("first_end"), period_seconds), "last_end", lit(period_seconds)
    )
    return (
        spans.where("first_end <= last_end")
        .withColumn("period", explode(periods))
        .withColumn("first_end", greatest("first_end", "period"))
        .withColumn(
            "last_end",
            least("last_end", col("period") + (period_seconds - windows.slide)),
        )
        .repartition(get_parallelism(spans.sparkSession), "period")
    )
