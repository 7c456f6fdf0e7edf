"""Column expressions shared by several operators."""

import datetime
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    lit,
    rint,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

# Differences up to this size are rounding noise and must not trigger a trade.
TOLERANCE = 1e-9
TRADING_DAYS_PER_YEAR = 252
# The Sharpe ratio is null when the standard deviation of returns is at or below this value.
MIN_RETURN_STDDEV = 1e-12
# Round to this many decimals before ranking so that floating-point noise does not break ties.
RANKING_DECIMALS = 6


def is_finite(value: str | Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    value = col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, and this form of predicate is pushed down to Parquet.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def all_finite(col_names: Sequence[str]) -> Column:
    return reduce(lambda left, right: left & right, map(is_finite, col_names))


def finite_or_null(col_name: str) -> Column:
    return when(is_finite(col_name), col(col_name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def case_when(selector: Column, cases: Mapping[object, object]) -> Column:
    """Return the value in `cases` whose key equals `selector`, or null if none matches."""
    (key, value), *remaining_cases = cases.items()
    expr = when(selector == key, value)
    for key, value in remaining_cases:
        expr = expr.when(selector == key, value)
    return expr


def within_dates(start: datetime.date | Column, end: datetime.date | Column) -> Column:
    """Check whether `ts` falls on a date from `start` to `end`, inclusive.

    Casting the bounds rather than `ts` lets the scan skip row groups.
    """
    start_ts, end_ts = (
        lit(day if isinstance(day, Column) else day.isoformat()).cast("timestamp_ntz")
        for day in (start, end)
    )
    return col("ts").between(
        start_ts, end_ts + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a date or naive timestamp to epoch microseconds, ignoring the session time zone."""
    since_epoch = timestamp.cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return call_function("div", since_epoch, F.expr("INTERVAL '0.000001' SECOND"))


def crossover_signal(fast: Column, slow: Column) -> Column:
    """Return 1 while `fast` is above `slow`, else 0. This is a state, not a crossover event."""
    return when(fast - slow > TOLERANCE, 1).otherwise(0)


def threshold_signal(score: Column, threshold: float = 1.0) -> Column:
    """Return 1 while `score` is at or above `threshold`, and 0 if it is lower or null."""
    return when(score >= threshold - TOLERANCE, 1).otherwise(0)


def sharpe_from_moments(mean: Column, stddev: Column) -> Column:
    """Compute the annualised Sharpe ratio of daily returns, assuming a zero risk-free rate."""
    return when(
        stddev > MIN_RETURN_STDDEV, math.sqrt(TRADING_DAYS_PER_YEAR) * mean / stddev
    )


def sharpe_ratio(returns_col: str = "returns") -> Column:
    """Aggregate returns into an annualised Sharpe ratio, null if they are too few or constant."""
    return sharpe_from_moments(avg(returns_col), stddev_samp(returns_col))


def round_for_ranking(value: str | Column) -> Column:
    return F.round(value, RANKING_DECIMALS)


def split_by_magnitude(value: Column) -> dict[str, Column]:
    """Split `value` into three additive components to preserve precision in running sums.

    The two larger components are multiples of a power of two, so their sums are exact, and the
    third is tiny. Extreme outliers go into the largest one, which is zero for ordinary prices.
    """
    coarse = rint(value / 2.0**24) * 2.0**24
    middle = rint((value - coarse) * 2.0**10) / 2.0**10
    return {"coarse": coarse, "middle": middle, "fine": value - coarse - middle}


def moments_struct(n: Column, mean: Column, variance: Column) -> Column:
    """Build a struct of a sample's size, mean and population variance."""
    return struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))


def moments_over(value: str, frame: WindowSpec) -> Column:
    """Compute the `moments_struct` of the non-null values in a window frame."""
    n, mean, variance, maximum = (
        f(value).over(frame) for f in (count, avg, var_pop, F.max)
    )
    # Rounding error can make the mean of identical values inexact, so use their maximum instead.
    return moments_struct(n, when(variance == 0, maximum).otherwise(mean), variance)


def pooled_moments(older: Column, newer: Column) -> Column:
    """Merge the `moments_struct` values of two samples, either of which may be null or empty.

    Uses the update formula of Chan, Golub and LeVeque (1979). It only adds non-negative terms,
    which avoids the catastrophic cancellation of the sum-of-squares formula.
    """
    n = zeroifnull(older["n"]) + zeroifnull(newer["n"])
    weight = try_divide(zeroifnull(newer["n"]), n)
    delta = zeroifnull(newer["mean"] - older["mean"])
    variance = (
        zeroifnull(older["variance"]) * (1 - weight)
        + zeroifnull(newer["variance"]) * weight
        + delta * delta * weight * (1 - weight)
    )
    return moments_struct(
        n, coalesce(older["mean"], newer["mean"]) + delta * weight, variance
    )


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation of a `moments_struct`, or null if `n` is below two."""
    n = moments["n"]
    return when(n > 1, sqrt(moments["variance"] * n / (n - 1)))
