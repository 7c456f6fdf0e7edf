"""Split oversized series into consecutive segments using row counts instead of a sort.

The range of an oversized series is divided into equal-width bins called *slots*. Oversized slots
are subdivided recursively to handle bursts and outliers. Cumulative slot counts then determine
each slot's segment and each segment's starting row number.

All slot counts for a series are still processed by one task. To keep that task small, the segment
size grows with the square root of the longest series' length beyond about a billion rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType, TimestampType

from barloom.functions.columns import to_epoch_micros
from barloom.operators.skew import HotKeys, salted_join
from barloom.settings import segment_rows
from barloom.sources.folders import materialize

SLOTS_PER_SEGMENT = 16


def find_oversized_series(
    df: DataFrame, keys: Sequence[str], order: str
) -> HotKeys | None:
    """Find the series longer than one segment, along with the range of `order` in each."""
    return find_oversized_from_stats(_compute_group_stats(df, keys, order), keys, order)


def find_oversized_from_stats(
    stats: DataFrame, keys: Sequence[str], order: str
) -> HotKeys | None:
    """Find oversized series from precomputed `size`, `low` and `high` statistics."""
    return _find_oversized_groups(stats, keys, order, segment_rows(stats.sparkSession))


def assign_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    oversized: HotKeys,
    lookback: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Add `segment` and `first_row`, and copy lookback rows into later segments as `warm_up`.

    Only oversized series are materialized, counted and joined. All others get a null segment.
    """
    base_limit = segment_rows(df.sparkSession)
    limit = max(base_limit, 2 * math.isqrt(oversized.most_parts * base_limit))
    split_levels = [oversized]
    long_df = materialize(oversized.only(df))
    max_lookback = F.max(lookback).cast("long").alias("lookback")
    while True:
        slotted_df, slot_cols = _assign_slots(long_df, split_levels, order, limit)
        stats = materialize(
            _compute_group_stats(slotted_df, [*keys, *slot_cols], order, max_lookback)
        )
        oversized_slots = _find_oversized_groups(
            stats, [*keys, *slot_cols], order, limit
        )
        if oversized_slots is None:
            break
        split_levels.append(oversized_slots)
    mapping_df = _map_slots_to_segments(stats, keys, slot_cols, limit)
    segmented_df = salted_join(
        slotted_df, mapping_df, [*keys, *slot_cols], None, tasks=tasks
    ).drop(*slot_cols)
    return with_default_segment(oversized.without(df)).unionByName(segmented_df)


def with_default_segment(df: DataFrame) -> DataFrame:
    """Add the `assign_segments` columns with default values, for series that need no splitting."""
    return df.selectExpr(
        "*", "bigint(NULL) AS segment", "false AS warm_up", "0L AS first_row"
    )


def _to_numeric(df: DataFrame, column: str) -> Column:
    """Map a numeric or time column to a number, preserving order in any session time zone."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        # Halve the value so that the difference between two extreme doubles cannot overflow.
        return col(column).cast("double") / 2
    if isinstance(data_type, TimestampType):
        return unix_micros(column)
    return to_epoch_micros(col(column))


def _compute_group_stats(
    df: DataFrame, group_keys: Sequence[str], order: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's row count, minimum and maximum `order`, and any `extra_aggs`."""
    return df.groupBy(*group_keys).agg(
        count("*").alias("size"),
        F.min(order).alias("low"),
        F.max(order).alias("high"),
        *extra_aggs,
    )


def _find_oversized_groups(
    stats: DataFrame, group_keys: Sequence[str], order: str, limit: int
) -> HotKeys | None:
    """Find groups with more than `limit` rows and a nonzero range, along with their `extent`."""
    stats = stats.withColumns(
        {bound: _to_numeric(stats, bound) for bound in ("low", "high")}
    )
    parts = ceil(col("size") / limit).alias("parts")
    extent = struct("size", "low", "high").alias("extent")
    splittable = stats.where("low < high").select(*group_keys, parts, extent)
    return HotKeys.of(splittable, group_keys, spread_by=[order])


def _assign_slots(
    df: DataFrame, split_levels: Sequence[HotKeys], order: str, limit: int
) -> tuple[DataFrame, list[str]]:
    """Add one slot column per split level, and return the DataFrame and the new column names."""
    position = (_to_numeric(df, order) - col("extent.low")) / expr(
        "extent.high - extent.low"
    )
    slot = floor(position * col("extent.size") * SLOTS_PER_SEGMENT / limit)
    slot = when(col("extent").isNotNull(), slot).otherwise(0)
    slot_cols = [f"slot_{level}" for level in range(len(split_levels))]
    for slot_col, hot_keys in zip(slot_cols, split_levels):
        df = hot_keys.attach(df, "extent").withColumn(slot_col, slot).drop("extent")
    return df, slot_cols


def _map_slots_to_segments(
    stats: DataFrame, keys: Sequence[str], slot_cols: Sequence[str], limit: int
) -> DataFrame:
    """Map each slot to its own segment and to any later segments that need it for warm-up."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*slot_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Make segments at least as long as the lookback, so there are fewer copies than original rows.
    stride = greatest(lit(limit), "lookback")
    last_dependent_row = col("start") + col("size") - 1 + col("lookback")
    last_segment = least(
        when(col("lookback") > 0, floor(last_dependent_row / stride)).otherwise(
            col("owner")
        ),
        F.max("owner").over(Window.partitionBy(*keys)),
    )
    return (
        stats.withColumn("start", F.sum("size").over(window) - col("size"))
        .withColumn("owner", floor(col("start") / stride))
        .withColumn("last_segment", last_segment)
        .withColumn("segment", explode(sequence("owner", "last_segment")))
        .select(
            *keys,
            *slot_cols,
            "segment",
            (col("segment") != col("owner")).alias("warm_up"),
            F.min("start")
            .over(Window.partitionBy(*keys, "segment"))
            .alias("first_row"),
        )
    )
