"""Trailing window aggregates for when both the window and the series exceed the segment size.

Duplicating warm-up rows would make each segment as large as the window. Instead, the series is
split into window-sized tiles, so every window is a suffix of one tile plus a prefix of the next.
Each part combines a running aggregate within a segment with one partial aggregate per other
segment of the tile. The previous tile's suffix is then attached by a join on the row number.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    first,
    floor,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from barloom.functions.columns import (
    split_by_magnitude,
    moments_struct,
    moments_over,
    pooled_moments,
)
from barloom.operators.series import Segments, Series
from barloom.settings import segment_rows
from barloom.sources.folders import materialize

WindowSize = int | Column

# Windows up to this size always use duplicated warm-up rows, regardless of the segment size.
NARROW_ROWS = 4096


@dataclass(frozen=True)
class _WindowAggregator:
    """A mergeable aggregate whose state is a struct column.

    `of_values` aggregates raw values over a frame, `of_summaries` merges partial aggregates over a
    frame, and `joined` merges two partial aggregates.
    """

    of_values: Callable[[str, WindowSpec], Column]
    of_summaries: Callable[[Column, WindowSpec], Column]
    joined: Callable[[Column, Column], Column]


def segment_for_windows(
    series: Series,
    mean_windows: Mapping[str, tuple[str, WindowSize]],
    zscore_windows: Mapping[str, WindowSize],
    spare: int = 0,
) -> Segments:
    """Build bounded segments for trailing means and z-scores, with `spare` extra warm-up rows.

    `mean_windows` maps output names to (input column, window size), and `zscore_windows` maps input
    columns to window sizes. Rows whose windows are too wide carry precomputed aggregates in
    `<name>_wide_sums` and `<column>_wide_moments`.
    """
    windows = {
        f"{name}_wide_sums": (*window, _SUMS) for name, window in mean_windows.items()
    }
    windows |= {
        f"{name}_wide_moments": (name, size, _MOMENTS)
        for name, size in zscore_windows.items()
    }
    sizes = [size for _, size, _ in windows.values()]
    limit = max(segment_rows(series.rows.sparkSession), NARROW_ROWS)
    hot_keys = series.oversized
    if all(isinstance(size, int) and size <= limit for size in sizes):
        return series.segmented(max(sizes, default=0) + spare)

    max_size = greatest(lit(0), *map(lit, sizes))
    if (
        hot_keys is not None
        and not hot_keys.only(series.rows).where(max_size > limit).isEmpty()
    ):
        long_series = series.with_rows(materialize(hot_keys.only(series.rows)))
        wide_rows = long_series.where(max_size > limit).segmented().rows
        for name, window in windows.items():
            wide_rows = _with_window_summary(
                materialize(wide_rows), series.keys, name, *window
            )
        narrow_rows = hot_keys.without(series.rows).unionByName(
            long_series.rows.where(max_size <= limit)
        )
        wide_rows = materialize(wide_rows.drop("segment", "warm_up", "row_no"))
        series = series.with_rows(
            narrow_rows.unionByName(wide_rows, allowMissingColumns=True)
        )
    return series.segmented(when(max_size > limit, 0).otherwise(max_size) + spare)


def _with_window_summary(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    size: WindowSize,
    summary: _WindowAggregator,
) -> DataFrame:
    """Add column `name` with the aggregate of `value` over the trailing `size` rows.

    `rows` must be materialized and include `segment` and `row_no`.
    """
    tile_keys = [*keys, "tile"]
    start = Window.unboundedPreceding
    segment_window = Window.partitionBy(*tile_keys, "segment")
    tile_window = Window.partitionBy(*tile_keys)
    prefix_frame = segment_window.orderBy("row_no").rowsBetween(start, 0)
    suffix_frame = segment_window.orderBy(desc("row_no")).rowsBetween(start, -1)
    local_aggs = materialize(
        rows.withColumn("tile", floor(col("row_no") / size)).withColumns(
            {
                "so_far": summary.of_values(value, prefix_frame),
                "rest": summary.of_values(value, suffix_frame),
            }
        )
    )
    segment_totals = local_aggs.groupBy(*tile_keys, "segment").agg(
        max_by("so_far", "row_no").alias("whole")
    )
    segment_total = col("whole")
    sort_orders = {"earlier": asc("segment"), "later": desc("segment")}
    cross_segment_aggs = {
        side: summary.of_summaries(
            segment_total, tile_window.orderBy(order).rowsBetween(start, -1)
        )
        for side, order in sort_orders.items()
    }
    partial_aggs = local_aggs.join(
        materialize(segment_totals.withColumns(cross_segment_aggs)),
        [*tile_keys, "segment"],
    )
    suffix_aggs = partial_aggs.select(
        *keys,
        (col("row_no") + size).alias("row_no"),
        summary.joined(col("rest"), col("later")).alias("older"),
    )
    window_agg = summary.joined(col("older"), col("newer"))
    return (
        partial_aggs.withColumn("newer", summary.joined(col("earlier"), col("so_far")))
        .join(suffix_aggs, [*keys, "row_no"], "left")
        .select(*rows.columns, window_agg.alias(name))
    )


def _build_magnitude_struct(part: Callable[[str], Column]) -> Column:
    return struct(*(part(name).alias(name) for name in split_by_magnitude(lit(0.0))))


def _pooled_moments_over(sample: Column, frame: WindowSpec) -> Column:
    """Pool moments over a frame, centering on the first mean to limit floating-point cancellation."""
    origin = first(when(sample["n"] > 0, sample["mean"]), ignorenulls=True)
    offset = sample["mean"] - origin.over(
        frame.rowsBetween(Window.unboundedPreceding, 0)
    )
    terms = (1, offset, sample["variance"] + offset**2)
    n, sum_offsets, sum_squares = (
        F.sum(sample["n"] * term).over(frame) for term in terms
    )
    mean_offset = try_divide(sum_offsets, n)
    variance = greatest(try_divide(sum_squares, n) - mean_offset**2, lit(0.0))
    return moments_struct(n, origin.over(frame) + mean_offset, variance)


_SUMS = _WindowAggregator(
    lambda value, frame: _build_magnitude_struct(
        lambda p: F.sum(split_by_magnitude(col(value))[p]).over(frame)
    ),
    lambda sums, frame: _build_magnitude_struct(lambda p: F.sum(sums[p]).over(frame)),
    lambda left, right: _build_magnitude_struct(
        lambda p: zeroifnull(left[p]) + zeroifnull(right[p])
    ),
)
_MOMENTS = _WindowAggregator(moments_over, _pooled_moments_over, pooled_moments)
