"""Rolling and exponentially weighted statistics with a per-row cost independent of window size.

Spark recomputes a sliding frame for every row, which costs O(rows * width), and requires a
constant width. This module uses cumulative frames and `lag` instead, so a window size can also be
a column that is constant within a series. Windows are measured in rows rather than days, include
the current row, and are partial at the start of a series.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exp,
    expm1,
    expr,
    floor,
    lead,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from barloom.functions.columns import (
    TOLERANCE,
    split_by_magnitude,
    moments_over,
    pooled_moments,
    sample_stddev,
)
from barloom.operators.series import Segments, Series
from barloom.operators.wide_windows import WindowSize, segment_for_windows

# A weight of exp(-UNDERFLOW_EXPONENT) underflows to zero in double precision.
UNDERFLOW_EXPONENT = 746.0


def with_trailing_means(
    segments: Segments, value_col: str, sizes: Mapping[str, WindowSize]
) -> Segments:
    """Add one rolling mean of the non-null `value_col` per entry in `sizes`, named by its key.

    Each window sum is the difference of two running sums. A naive running sum accumulates rounding
    error, which triggers spurious trades on a flat price, so values are summed in parts (see
    `split_by_magnitude`). Requires a lookback of the largest size, or segments from
    `segment_for_windows`.
    """
    parts = split_by_magnitude(col(value_col))
    running_sums = struct(
        *(F.sum(part).over(segments.so_far).alias(part) for part in parts)
    )
    lagged_sums = {
        f"{name}_before": segments.previous("sums", size)
        for name, size in sizes.items()
    }

    def window_sum(name: str, part: str) -> Column:
        local_sum = expr(f"sums.{part} - zeroifnull({name}_before.{part})")
        is_wide = f"{name}_wide_sums" in segments.rows.columns
        return coalesce(f"{name}_wide_sums.{part}", local_sum) if is_wide else local_sum

    def window_mean(name: str, size: WindowSize) -> Column:
        n = least(col("row_no") + 1, lit(size))
        return (
            col(value_col)
            + sum(window_sum(name, part) - n * col(part) for part in parts) / n
        )

    return (
        segments.with_columns(parts)
        .with_columns({"sums": running_sums})
        .with_columns(lagged_sums)
        .with_columns({name: window_mean(name, size) for name, size in sizes.items()})
        .drop(*parts, "sums", *lagged_sums)
    )


def with_trailing_scores(
    segments: Segments, value_cols: Sequence[str], size: WindowSize
) -> Segments:
    """Add `<col>_avg`, `<col>_stdev` and `<col>_z` over the last `size` rows.

    Nulls occupy a row in the window but are excluded from the statistics. The sample standard
    deviation is exactly 0 in a constant window, where the z-score is null.

    The series is split into tiles of `size` rows, so each window is a suffix of one tile plus a
    prefix of the next. Both are cumulative frames and nothing is subtracted, so an outlier causes
    no residual error after it leaves the window. Requires a lookback of `size`, or segments from
    `segment_for_windows`.
    """
    segments = segments.tiled(size)
    tile_window = segments.partition("tile")
    frame_start = Window.unboundedPreceding
    suffix_window = tile_window.orderBy(desc(segments.order)).rowsBetween(
        frame_start, -1
    )
    prefix_window = tile_window.orderBy(segments.order).rowsBetween(frame_start, 0)
    suffix_moments = {
        f"{value_col}_older": moments_over(value_col, suffix_window)
        for value_col in value_cols
    }
    prefix_moments = {
        f"{value_col}_newer": moments_over(value_col, prefix_window)
        for value_col in value_cols
    }
    window_moments, statistics, z_scores = {}, {}, {}
    for value_col in value_cols:
        moments_col = f"{value_col}_window"
        avg_col = f"{value_col}_avg"
        stdev_col = f"{value_col}_stdev"
        window_moments[moments_col] = pooled_moments(
            col(f"{value_col}_older"), col(f"{value_col}_newer")
        )
        if f"{value_col}_wide_moments" in segments.rows.columns:
            window_moments[moments_col] = coalesce(
                f"{value_col}_wide_moments", window_moments[moments_col]
            )
        stddev = sample_stddev(col(moments_col))
        statistics[avg_col] = col(moments_col)["mean"]
        statistics[stdev_col] = when(stddev <= TOLERANCE, 0.0).otherwise(stddev)
        z_scores[f"{value_col}_z"] = try_divide(
            col(value_col) - col(avg_col), stdev_col
        )
    return (
        segments.with_columns(suffix_moments)
        .with_columns(prefix_moments)
        .with_columns({name: segments.previous(name, size) for name in suffix_moments})
        .with_columns(window_moments)
        .with_columns(statistics)
        .with_columns(z_scores)
        .drop(*suffix_moments, *prefix_moments, *window_moments)
    )


def with_exponential_mean(
    segments: Segments,
    value_col: str,
    span: WindowSize,
    output_col: str,
    initial_mean: Column | None = None,
) -> Segments:
    """Add the exponentially weighted mean of all history, with normalised weight `r**i` at lag `i`.

    Here `r = 1 - 2 / (span + 1)`. The value's deviation from its mean is computed as a decaying sum
    of past *changes*, so a constant series equals its mean exactly. That sum is carried into each
    segment's first row from all earlier segments, so a lookback of 1 is enough for any span.

    `initial_mean` is the mean on the first row, used to resume a series without its earlier rows.
    """
    # `log_r` is null for a span of 1, so the deviation is null and the mean equals the value.
    log_r = log1p(-2 / (lit(span) + 1.0))
    prev_weight, weight = (
        -expm1((col("row_no") + offset) * log_r) for offset in (0, 1)
    )
    impulse = (col(value_col) - segments.previous(value_col)) * exp(log_r) * prev_weight
    if initial_mean is not None:
        initial_impulse = when(
            zeroifnull("segment") == 0, (col(value_col) - initial_mean) * weight
        )
        impulse = coalesce(impulse, initial_impulse)
    segments = segments.with_columns({"impulse": impulse, "log_r": log_r})
    if segments.is_split:
        carry_in_cols = {"impulse": coalesce("impulse", "outside.impulse")}
        segments = segments.combined_with(
            _compute_carry_in_sums(segments), carry_in_cols
        )
    segments = segments.tiled(_rows_per_tile(log_r))
    df = _with_decayed_sum(segments.rows, segments.segment_keys, segments.order, log_r)
    mean = col(value_col) - zeroifnull(col("decayed") / weight)
    return segments.with_rows(
        df.withColumn(output_col, mean).drop("impulse", "log_r", "decayed")
    )


def _rows_per_tile(log_r: Column) -> Column:
    return ceil(-UNDERFLOW_EXPONENT / log_r)


def _with_decayed_sum(
    df: DataFrame, partition_cols: Sequence[str], order_col: str, log_r: Column
) -> DataFrame:
    """Add `decayed`, the running sum of `impulse` decayed by a factor of `r` per `row_no` step.

    Terms are scaled by `r**-offset`, with the scale centred in each `tile` to avoid overflow. Tiles
    are long enough that the weights of rows before the previous tile underflow to zero.
    """
    tile_size = _rows_per_tile(log_r)
    scaled_impulse = col("impulse") / col("fade")
    offset = col("row_no") % tile_size
    tile_window = Window.partitionBy(*partition_cols, "tile").orderBy(order_col)
    prev_tile_window = (
        Window.partitionBy(*partition_cols).orderBy("tile").rangeBetween(-1, -1)
    )
    tile_sum = F.sum(scaled_impulse).over(
        tile_window.rowsBetween(Window.unboundedPreceding, 0)
    ) * col("fade")
    prev_tile_sum = (
        F.sum(scaled_impulse).over(prev_tile_window)
        * exp(tile_size / 2 * log_r)
        * exp(offset * log_r)
    )
    return (
        df.withColumn("fade", exp((offset - tile_size / 2) * log_r))
        .withColumn("decayed", zeroifnull(tile_sum))
        .withColumn("decayed", col("decayed") + zeroifnull(prev_tile_sum))
        .drop("fade")
    )


def _compute_carry_in_sums(segments: Segments) -> DataFrame:
    """Return the decayed sum at the first row of each segment after the first, as `impulse`."""
    keys, log_r = segments.keys, col("log_r")
    df = segments.rows.where("segment IS NOT NULL")
    by_segment = Window.partitionBy(*keys).orderBy("segment")
    next_start = lead(struct("segment", "row_no")).over(by_segment)
    segment_starts = df.groupBy(*keys, "segment").agg(F.min("row_no").alias("row_no"))
    decayed_impulse = col("impulse") * exp((col("next.row_no") - col("row_no")) * log_r)
    segment_sums = (
        df.join(
            segment_starts.select(*keys, "segment", next_start.alias("next")),
            [*keys, "segment"],
        )
        .where("row_no <= next.row_no")
        .groupBy(*keys, "next", "log_r")
        .agg(F.sum(decayed_impulse).alias("impulse"))
        .select(*keys, "next.*", "log_r", "impulse")
        .withColumn("tile", floor(col("row_no") / _rows_per_tile(log_r)))
    )
    return _with_decayed_sum(segment_sums, keys, "segment", log_r).withColumn(
        "impulse", col("decayed")
    )


def first_difference(segments: Segments, value: Column) -> Column:
    """Return `value` minus its previous value, or null on the first row. Requires a lookback of 1."""
    return value - segments.previous(value)


def with_lag_min_fill(
    segments: Segments, value_col: str, output_col: str, **aggregates: Column
) -> Segments:
    """Add the lag of `value_col`, filling the first row with the series' minimum lagged value.

    Requires a lookback of 1. Any series-level `aggregates` are added in the same pass.
    """
    return (
        segments.with_columns({output_col: segments.previous(value_col)})
        .with_overall({"lowest": F.min(output_col), **aggregates})
        .with_columns({output_col: coalesce(output_col, "lowest")})
        .drop("lowest")
    )


def window_sweep(prices: Series, sizes: Sequence[int]) -> DataFrame:
    """Return the price as `actual`, with one rolling mean `window_<size>` per size."""
    sizes_by_name = {f"window_{size}": size for size in sizes}
    segments = segment_for_windows(
        prices, {name: ("price", size) for name, size in sizes_by_name.items()}, {}
    )
    smoothed = with_trailing_means(segments, "price", sizes_by_name)
    return smoothed.own_rows().select(
        *prices.keys, "ts", col("price").alias("actual"), *sizes_by_name
    )


def rolling_mean(series: Series, value_col: str, size: WindowSize) -> DataFrame:
    """Return each value with the `avg` of the last `size` rows."""
    segments = segment_for_windows(series, {"avg": (value_col, size)}, {})
    smoothed = with_trailing_means(segments, value_col, {"avg": size})
    return smoothed.own_rows().select(*series.keys, "ts", value_col, "avg")


def rolling_zscore(series: Series, value_col: str, size: WindowSize) -> DataFrame:
    """Return each value with its `avg`, `stdev` and `z_score` over the last `size` rows."""
    segments = segment_for_windows(series, {}, {value_col: size})
    scored_df = with_trailing_scores(segments, [value_col], size).own_rows()
    renames = {
        f"{value_col}_avg": "avg",
        f"{value_col}_stdev": "stdev",
        f"{value_col}_z": "z_score",
    }
    return scored_df.select(*series.keys, "ts", value_col, *renames).withColumnsRenamed(
        renames
    )


def ewm_mean(prices: Series, spans: Sequence[int]) -> DataFrame:
    """Return the price with one exponentially weighted mean `ewm_<span>` per span."""
    segments = prices.segmented(lookback=1)
    spans_by_name = {f"ewm_{span}": span for span in spans}
    for name, span in spans_by_name.items():
        segments = with_exponential_mean(segments, "price", span, name)
    return segments.own_rows().select(*prices.keys, "ts", "price", *spans_by_name)


def period_returns(prices: Series) -> DataFrame:
    """Return each price with its change and simple return relative to the previous row."""
    segments = prices.segmented(lookback=1)
    df = segments.with_columns({"before": segments.previous("price")}).own_rows()
    return df.selectExpr(
        *prices.keys,
        "ts",
        "price",
        "price - before AS price_change",
        "try_divide(price, before) - 1 AS returns",
    )
