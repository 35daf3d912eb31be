"""Skew-resistant window functions over each key's ordered rows.

A plain window partitioned by user sorts all of a bot's rows in a single task. Here a hot key's
rows are split into consecutive slices, and the window runs per slice. Results are merged across
slices using a summary of a few rows per slice. There are at most `2 * MAX_SPLIT_POINTS` slices
regardless of the input size, so the summary is safe to broadcast. Other keys are not split and
cost one ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from shoptide.functions.evaluation import single_partition_key
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import (
    count_preceding_split_points,
    find_split_points,
    is_hot_key,
    key_hash,
)
from shoptide.session import get_parallelism
from shoptide.workspace import materialize

_SLICE_COLUMN = "slice_no"
_OUTSIDE_SLICE_COLUMN = "outside_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be combined. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a max aggregate. A struct starting with the order columns gives the latest row."""
    return MergeableAggregate(value, F.max, greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build a min aggregate. A struct starting with the order columns gives the earliest row."""
    return MergeableAggregate(value, F.min, least)


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key. Chained operations share one shuffle; `rows` returns the result.

    Attributes:
        tasks: If set, the next step assigns slices to this many tasks round-robin, not by hash.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    busy: Column | None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str] = ("ts", "seq"),
    ) -> Timeline:
        """Build a timeline of `df` ordered within `keys`, or globally if `keys` is empty.

        `keys` must be non-null. `order_cols` must be non-null integers that together are unique
        within a key. Hot key summaries need extra passes, so `df` is materialized if it has any.
        """
        split_points = find_split_points(df, keys, order_cols)
        return cls.cut_at(
            split_points, materialize(df) if split_points else df, keys, order_cols
        )

    @classmethod
    def cut_at(
        cls,
        split_points: list[list[int]],
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
    ) -> Timeline:
        """Build a timeline from points in `find_split_points` format; `df` must be cheap to read."""
        if not split_points:
            return cls(
                df.withColumn(_SLICE_COLUMN, single_partition_key(order_cols[0])),
                keys,
                order_cols,
                None,
            )
        is_hot = is_hot_key(keys, split_points)
        slice_no = when(
            is_hot,
            count_preceding_split_points(
                split_points, array(key_hash(keys), *order_cols)
            ),
        ).otherwise(0)
        return cls(df.withColumn(_SLICE_COLUMN, slice_no), keys, order_cols, is_hot)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows by `condition`; later operations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def before(self, **aggregates: MergeableAggregate) -> Timeline:
        """Add each aggregate over the key's preceding rows; null if they have no non-null value."""
        return self._scan(aggregates, asc)

    def after(self, **aggregates: MergeableAggregate) -> Timeline:
        """Add each aggregate over the key's following rows; null if they have no non-null value."""
        return self._scan(aggregates, desc)

    def neighbours(self, columns: Sequence[str], back: int, ahead: int = 0) -> Timeline:
        """Add lags `previous_1` to `previous_<back>` and leads `next_1` to `next_<ahead>`.

        Each is a struct of `columns` from the row at that offset, or null if there is no such row.
        """
        offsets = {f"previous_{offset}": offset for offset in range(1, back + 1)}
        offsets |= {f"next_{offset}": -offset for offset in range(1, ahead + 1)}

        def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
            value = struct(*columns)
            ordered_window = window.orderBy(*self.order)
            return {
                name: lag(value, offset).over(ordered_window)
                for name, offset in offsets.items()
            }

        within_slice = self._over_slices(build_offset_columns(self._per_slice()))
        if self.busy is None or not offsets:
            return within_slice
        # When a lag or lead crosses slices, both rows are near the boundaries of their slices.
        join_keys = [*self.keys, *self.order]
        boundary_rows = self._edge_rows(
            list(dict.fromkeys([*join_keys, *columns])), max(back, ahead)
        )
        cross_slice_df = boundary_rows.select(
            *join_keys, _pack_struct(build_offset_columns(self._per_key()))
        )
        return within_slice._complete(
            cross_slice_df, join_keys, dict.fromkeys(offsets, coalesce)
        )

    def _scan(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> Timeline:
        def build_preceding_frame(
            window: WindowSpec, order_cols: Sequence[str]
        ) -> WindowSpec:
            ordered_window = window.orderBy(*map(direction, order_cols))
            return ordered_window.rowsBetween(Window.unboundedPreceding, -1)

        partial_aggs = {
            name: agg.aggregate(agg.value) for name, agg in aggregates.items()
        }
        preceding_rows = build_preceding_frame(self._per_slice(), self.order)
        within_slice = self._over_slices(
            {name: partial_aggs[name].over(preceding_rows) for name in aggregates}
        )
        if self.busy is None:
            return within_slice
        join_keys = [*self.keys, _SLICE_COLUMN]
        summaries = (
            self.sliced.where(self.busy)
            .groupBy(join_keys)
            .agg(_pack_struct(partial_aggs))
        )
        preceding_slices = build_preceding_frame(self._per_key(), [_SLICE_COLUMN])
        cross_slice_aggs = {
            name: agg.aggregate(col(f"{_OUTSIDE_SLICE_COLUMN}.{name}")).over(
                preceding_slices
            )
            for name, agg in aggregates.items()
        }
        cross_slice_df = summaries.select(*join_keys, _pack_struct(cross_slice_aggs))
        return within_slice._complete(
            cross_slice_df,
            join_keys,
            {name: aggregates[name].combine for name in aggregates},
        )

    def _over_slices(self, window_exprs: dict[str, Column]) -> Timeline:
        partitioned_df = (
            self.sliced.repartitionById(self.tasks, _SLICE_COLUMN)
            if self.tasks
            else self.sliced
        )
        return replace(
            self, sliced=partitioned_df.withColumns(window_exprs), tasks=None
        )

    def _edge_rows(self, columns: Sequence[str], max_offset: int) -> DataFrame:
        hot_key_rows = self.sliced.where(self.busy).select(*columns, _SLICE_COLUMN)
        first, last = (
            top_n(
                hot_key_rows,
                [*self.keys, _SLICE_COLUMN],
                [direction(name) for name in self.order],
                max_offset,
            )
            for direction in (asc, desc)
        )
        return first.unionByName(last).drop("rank_no").distinct()

    def _complete(
        self,
        cross_slice_df: DataFrame,
        join_keys: list[str],
        combiners: dict[str, Callable[[Column, Column], Column]],
    ) -> Timeline:
        combined = {
            name: combine(col(name), col(f"{_OUTSIDE_SLICE_COLUMN}.{name}"))
            for name, combine in combiners.items()
        }
        joined_df = self.sliced.join(broadcast(cross_slice_df), join_keys, "left")
        return replace(
            self, sliced=joined_df.withColumns(combined).select(self.sliced.columns)
        )

    def _per_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN)

    def _per_key(self) -> WindowSpec:
        """Return a window over a whole key, applied only to the bounded slice summaries."""
        return Window.partitionBy(*self.keys, single_partition_key(_SLICE_COLUMN))


def _pack_struct(columns: dict[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items())).alias(
        _OUTSIDE_SLICE_COLUMN
    )


def with_event_time_clock(
    df: DataFrame, initial_ts: int | None = None, seq_cuts: Sequence[int] | None = None
) -> DataFrame:
    """Add `clock_ts`, the maximum `ts` of all preceding rows in arrival (`seq`) order.

    This is a consumer's event time when it receives the row. `initial_ts` is the clock value before
    the first row. To skip sampling, pass `seq_cuts`: sorted split points that divide `df` evenly.
    """
    split_points = (
        find_split_points(df, [], ["seq"])
        if seq_cuts is None
        else [[0, seq] for seq in seq_cuts]
    )
    timeline = Timeline.cut_at(split_points, df, [], ["seq"])
    if seq_cuts:
        # With about one slice per task, hashing would give some tasks several and leave a third idle.
        timeline = replace(timeline, tasks=get_parallelism(df.sparkSession))
    clock_df = timeline.before(clock_ts=max_aggregate(col("ts"))).rows
    return clock_df.withColumn(
        "clock_ts", greatest("clock_ts", lit(initial_ts).cast("bigint"))
    )
