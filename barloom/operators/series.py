"""Ordered series with a bounded number of rows per task.

`Window.partitionBy("symbol")` sends a symbol's whole history to one task, and one symbol may hold
a third of a table. To handle this skew, oversized series are split into consecutive *segments*,
and windows are partitioned by series and segment:

* trailing windows work across segment boundaries because each segment starts with *warm-up*
  copies of the preceding rows;
* running totals work across segment boundaries by adding the totals of the preceding segments.

A series that fits in one segment is neither split nor copied. When every series fits, the plan is
one shuffle followed by ordinary windows. Bucketed series need no shuffle unless they must be
split. The number of tasks scales with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from barloom.functions.columns import alias_columns
from barloom.operators import skew, slots
from barloom.operators.shuffles import repartition_by_keys, estimate_num_partitions
from barloom.settings import require, segment_rows
from barloom.sources.folders import materialize


@dataclass(frozen=True)
class StorageLayout:
    """The bucketing layout of stored series, used to avoid shuffles.

    `short` holds the series that fit in a segment, bucketed by key into `buckets` buckets.
    `long` holds the oversized series, if any. `by_time` holds the rows of both, bucketed by time.
    """

    short: DataFrame
    long: DataFrame | None
    by_time: DataFrame | None
    buckets: int

    def mapped(self, operator: Callable[[DataFrame], DataFrame]) -> StorageLayout:
        tables = (self.short, self.long, self.by_time)
        return StorageLayout(
            *(None if df is None else operator(df) for df in tables), self.buckets
        )


@dataclass(frozen=True)
class Series:
    """A table of ordered series: `keys` identify a series, and `order` is unique within it.

    The key and order columns must not contain nulls. `oversized` lists the series that may exceed
    one segment, and is None if there are none. `layout` is set for series read from a store.
    `size` is an approximate upper bound on the row count, used only to choose the number of tasks.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    oversized: skew.HotKeys | None
    layout: StorageLayout | None = None
    size: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "ts"
    ) -> Series:
        """Wrap a DataFrame. This triggers a row count and a scan of the key and order columns."""
        oversized = slots.find_oversized_series(df, keys, order)
        return cls(df, tuple(keys), order, oversized, size=df.count())

    @property
    def tasks(self) -> int | None:
        """The number of shuffle partitions for these rows, or None to let Spark choose."""
        return estimate_num_partitions(self.rows.sparkSession, self.size)

    def grown_to(self, size: int) -> Series:
        """Return a copy whose estimated row count is at least `size`."""
        return replace(self, size=max(self.size, size))

    def with_rows(self, df: DataFrame, *extra_keys: str) -> Series:
        """Wrap a derived DataFrame without recounting it. No series may exceed its source's length."""
        return replace(self, rows=df, keys=(*self.keys, *extra_keys), layout=None)

    def transform(self, operator: Callable[..., DataFrame], *args) -> Series:
        """Apply a DataFrame operator that does not increase the length of any series."""
        return self.with_rows(operator(self.rows, *args))

    def row_by_row(self, operator: Callable[..., DataFrame], *args) -> Series:
        """Apply an operator that only filters and projects, preserving the storage layout."""
        layout = self.layout and self.layout.mapped(lambda df: operator(df, *args))
        return replace(self.transform(operator, *args), layout=layout)

    def stored(self) -> Series:
        """Materialize the series to a scratch table for reuse, unless they have a storage layout."""
        return self.transform(materialize) if self.layout is None else self

    def stored_if_long(self) -> Series:
        """Materialize expensive series only if any need splitting, which takes multiple passes."""
        return self if self.oversized is None else self.stored()

    def where(self, condition: str | Column) -> Series:
        return self.row_by_row(lambda df: df.where(condition))

    def select(self, *columns: str) -> Series:
        """Select `columns` along with the key and order columns."""
        return self.row_by_row(lambda df: df.select(*self.keys, self.order, *columns))

    def by_length(self) -> tuple[DataFrame, DataFrame | None]:
        """Return single-segment series partitioned by key, and any oversized ones as they are."""
        if self.layout is not None:
            return self.layout.short, self.layout.long
        if self.oversized is None:
            return repartition_by_keys(self.rows, self.tasks, *self.keys), None
        short_df = repartition_by_keys(
            self.oversized.without(self.rows), self.tasks, *self.keys
        )
        return short_df, self.oversized.only(self.rows)

    @property
    def most_segments(self) -> int:
        """An upper bound on the number of segments per series."""
        return 1 if self.oversized is None else self.oversized.most_parts

    @property
    def most_rows(self) -> int:
        """An upper bound on the number of rows per series."""
        return self.most_segments * segment_rows(self.rows.sparkSession)

    def lookup(self, lookup_df: DataFrame, how: str = "inner") -> Series:
        """Join a narrow lookup of at most one row per series, salting oversized series as needed."""
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        joined = skew.salted_join(
            self.rows, lookup_df, join_keys, self.oversized, how, self.tasks
        )
        return self.with_rows(joined)

    def fan_out(self, lookup_df: DataFrame, *extra_keys: str) -> Series:
        """Replicate each series per matching row of `lookup_df`, joining on all common columns."""
        join_keys = [name for name in lookup_df.columns if name in self.rows.columns]
        resized = self.grown_to(self._copied_size(lookup_df, join_keys))
        joined = skew.fan_out_join(
            self.rows, lookup_df, join_keys, self.oversized, resized.tasks
        )
        return resized.with_rows(joined, *extra_keys)

    def _copied_size(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> int:
        """Estimate `fan_out` rows from the mean match count, plus per-key counts for hot keys."""
        counts = lookup_df.groupBy(*join_keys).agg(count("*").alias("copies"))
        hot_keys = self.oversized
        hot_parts = lit(0)
        if hot_keys is not None:
            max_counts = counts.groupBy(*hot_keys.keys).agg(
                F.max("copies").alias("copies")
            )
            counts = hot_keys.attach(max_counts, "parts")
            hot_parts = expr("copies * zeroifnull(parts)")
        mean_copies, total_parts = counts.agg(avg("copies"), F.sum(hot_parts)).first()
        hot_row_count = (total_parts or 0) * segment_rows(self.rows.sparkSession)
        return math.ceil(self.size * (mean_copies or 0)) + hot_row_count

    def segmented(self, lookback: int | Column = 0) -> Segments:
        """Split the series so that each row's segment includes its `lookback` preceding rows.

        `lookback` may be a column that is constant within a series. A segment is at least that
        long, so use `wide_windows.segment_for_windows` for windows of unknown width.
        """
        is_split = self.oversized is not None
        has_lanes = False
        lookback_col = lit(lookback)
        tasks = self.tasks

        def add_segment_columns(df: DataFrame) -> DataFrame:
            if not is_split:
                return slots.with_default_segment(df)
            return slots.assign_segments(
                df, self.keys, self.order, self.oversized, lookback_col, tasks
            )

        if is_split and self.layout is None:
            df = repartition_by_keys(
                add_segment_columns(self.rows), tasks, *self.keys, "segment"
            )
        else:
            short_df, long_df = self.by_length()
            df = slots.with_default_segment(short_df)
            if has_lanes := long_df is not None:
                df = _union_copartitioned(
                    df, add_segment_columns(long_df), *self.keys, self.layout.buckets
                )
        has_warm_up = isinstance(lookback, Column) or lookback > 0
        segments = Segments(
            df, self.keys, self.order, is_split, has_warm_up, has_lanes=has_lanes
        )
        row_no = col("first_row") + row_number().over(segments.window) - 1
        return segments.with_columns({"row_no": row_no}).drop("first_row")


def _union_copartitioned(
    bucketed_df: DataFrame, segmented_df: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Union segmented rows with bucketed rows without shuffling the bucketed side.

    A union preserves a partitioning shared by all its inputs, so both sides are hash-partitioned
    on `lane`: the key for bucketed rows, and the key plus the segment for segmented rows.
    """
    # Wrap the key in an expression so that Spark tracks the partitioning by `lane` alone.
    unshuffled = bucketed_df.withColumns({"lane": col(key), key: concat_ws("", key)})
    shuffled = segmented_df.withColumn(
        "lane", concat_ws("/", key, "segment")
    ).repartition(num_buckets, "lane")
    return unshuffled.unionByName(shuffled)


@dataclass(frozen=True)
class Segments:
    """Series partitioned for window functions.

    Each row has `row_no`, its zero-based index in the whole series; `segment`, which is null for
    unsplit series; and `warm_up`, which marks rows copied from an earlier segment.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_split: bool
    is_warm: bool
    is_tiled: bool = False
    has_lanes: bool = False

    @property
    def segment_keys(self) -> list[str]:
        """The columns that identify a segment. Grouping by them needs no additional shuffle."""
        return [*(["lane"] if self.has_lanes else []), *self.keys, "segment"]

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by segment and sorted in series order."""
        # Tiles follow the series order, and ordering by them lets Spark reuse their sort.
        return self.partition().orderBy(
            *(["tile"] if self.is_tiled else []), self.order
        )

    @property
    def so_far(self) -> WindowSpec:
        """A cumulative window from the start of the segment to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    def partition(self, *extra_keys: str | Column) -> WindowSpec:
        """Return a window partitioned by segment and `extra_keys`, with no additional shuffle."""
        return Window.partitionBy(*self.segment_keys, *extra_keys)

    def previous(self, column: str | Column, offset: int | Column = 1) -> Column:
        """Lag `column` by `offset` rows, returning null before the start of the series."""
        require(
            self.is_warm,
            "looking back needs segments that still have their warm-up rows",
        )
        if isinstance(offset, int):
            return lag(column, offset).over(self.window)
        # `lag` only takes constant offsets, so partition by `row_no % offset` and lag by one.
        return lag(column).over(
            self.partition(col("row_no") % offset).orderBy(self.order)
        )

    def tiled(self, size: int | Column) -> Segments:
        """Add `tile`, the index of each consecutive block of `size` rows in a series."""
        return replace(
            self.with_columns({"tile": floor(col("row_no") / size)}), is_tiled=True
        )

    def with_rows(self, df: DataFrame) -> Segments:
        return replace(self, rows=df)

    def with_columns(self, columns: Mapping[str, Column]) -> Segments:
        return self.with_rows(self.rows.withColumns(dict(columns)))

    def drop(self, *columns: str) -> Segments:
        return self.with_rows(self.rows.drop(*columns))

    def own_rows(self) -> DataFrame:
        """Filter out warm-up copies, so that each row of a series appears exactly once."""
        return self.rows.where("NOT warm_up")

    def apart(self) -> Segments:
        """Return a copy that computes running and overall aggregates separately per segment."""
        return replace(self, is_split=False)

    def with_running_sum(self, columns: Mapping[str, Column]) -> Segments:
        return self.with_running(sums=columns, maxima={})

    def with_running_max(self, columns: Mapping[str, Column]) -> Segments:
        return self.with_running(sums={}, maxima=columns)

    def with_running(
        self, sums: Mapping[str, Column], maxima: Mapping[str, Column]
    ) -> Segments:
        """Drop warm-up rows and add per-series running sums (of non-null values) and maxima."""
        agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
        aggregates = {
            name: agg_funcs[name](column) for name, column in {**sums, **maxima}.items()
        }
        partials = replace(self, rows=self.own_rows(), is_warm=False).with_columns(
            {name: agg.over(self.so_far) for name, agg in aggregates.items()}
        )
        if not self.is_split:
            return partials
        series_window = Window.partitionBy(*self.keys).orderBy("segment")
        preceding = series_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            self._split_rows()
            .groupBy(*self.keys, "segment")
            .agg(*alias_columns(aggregates))
            .withColumns(
                {name: func(name).over(preceding) for name, func in agg_funcs.items()}
            )
        )
        merge_exprs = {name: col(name) + zeroifnull(f"outside.{name}") for name in sums}
        merge_exprs |= {name: greatest(name, f"outside.{name}") for name in maxima}
        return partials.combined_with(prefix_aggs, merge_exprs)

    def with_overall(self, aggregates: Mapping[str, Column]) -> Segments:
        """Add aggregates of the whole series to each of its rows."""
        window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partials = self.with_columns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if not self.is_split:
            return partials
        series_aggs = (
            self._split_rows()
            .groupBy(*self.keys)
            .agg(F.max("segment").alias("segment"), *alias_columns(aggregates))
            .withColumn("segment", explode(sequence(lit(0), "segment")))
        )
        merge_exprs = {
            name: expr(f"IF(segment IS NULL, {name}, outside.{name})")
            for name in aggregates
        }
        return partials.combined_with(series_aggs, merge_exprs)

    def _split_rows(self) -> DataFrame:
        """Return the rows of split series. Spark pushes this filter below the windows."""
        return self.own_rows().where(col("segment").isNotNull())

    def combined_with(
        self, segment_df: DataFrame, merge_exprs: Mapping[str, Column]
    ) -> Segments:
        """Join a table of one row per segment as the struct `outside`, then apply `merge_exprs`.

        The table derives from these rows, so it is materialized to avoid doubling the query plan.
        """
        join_keys = [*self.keys, "segment"]
        lookup_df = materialize(
            segment_df.select(*join_keys, struct(*merge_exprs).alias("outside"))
        )
        joined = self.with_rows(self.rows.join(lookup_df, join_keys, "left"))
        return joined.with_columns(merge_exprs).drop("outside")
