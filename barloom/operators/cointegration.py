"""The Engle-Granger (1987) cointegration test, run on many pairs at once.

Step one fits `price = intercept + slope * partner_price` over a pair's common timestamps. Step two
tests the residuals for a unit root. The order of the legs matters. The operators take *legs*:
series with `price` and a nullable `partner_price`.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    first,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
)

from barloom.functions import unit_root
from barloom.functions.blocks import merge_blocks, make_block_udf, make_group_udf
from barloom.functions.columns import (
    TOLERANCE,
    round_for_ranking,
    to_epoch_micros,
    alias_columns,
)
from barloom.functions.cross_products import CrossProducts
from barloom.operators.series import Segments, Series
from barloom.sources.folders import materialize

SIGNIFICANCE = 0.05
# Critical value of the test statistic at that significance level.
CRITICAL_TAU = -3.335786
# A pair needs more common timestamps than this to be tested.
INSUFFICIENT_ROWS_THRESHOLD = 20
# At or above this R-squared the fit is exact: the pair passes, as its residuals are rounding error.
PERFECT_FIT_R_SQUARED = 0.99999851

REGRESSION_COLUMNS = ("n", "slope", "intercept", "r_squared")
TEST_FIELDS = """
    n bigint, slope double, intercept double, r_squared double, lags int, tau double,
    p_value double"""
SUMMARY_TYPE = f"""struct<
    line: struct<n: bigint, slope: double, intercept: double, r_squared: double>,
    lagged: {unit_root.SUMMARY_TYPE}>"""
# How many bytes of one pair's summaries a task merges at a time.
MERGE_BYTES = 64 * 2**20


def fit_pair_regression(legs: Series) -> DataFrame:
    """Fit the hedge regression of each pair with common timestamps (null if a leg is constant)."""
    stats = (
        _filter_common_rows(legs)
        .rows.groupBy(*legs.keys)
        .agg(*alias_columns(_regression_aggregates()))
    )
    return stats.withColumns(_regression_columns()).select(
        *legs.keys, *REGRESSION_COLUMNS
    )


def with_residuals(legs: Series, lookback: int = 0) -> Segments:
    """Return each pair's common rows with its regression columns, `fitted` price and `residual`."""
    fitted = col("intercept") + col("slope") * col("partner_price")
    return (
        _filter_common_rows(legs)
        .segmented(lookback)
        .with_overall(_regression_aggregates())
        .with_columns(_regression_columns())
        .with_columns({"fitted": fitted, "residual": col("price") - fitted})
    )


def run_dickey_fuller_screen(legs: Series) -> DataFrame:
    """Run the Dickey-Fuller test without lags, which needs only three sums per pair."""
    segments = with_residuals(legs, lookback=1)
    level = col("level")
    diff = col("residual") - col("level")
    sums = (
        segments.with_columns({"level": segments.previous("residual")})
        .own_rows()
        .groupBy(*legs.keys)
        .agg(
            *(first(name).alias(name) for name in ("n", "r_squared")),
            F.sum(level * level).alias("levels"),
            F.sum(level * diff).alias("products"),
            F.sum(diff * diff).alias("changes"),
        )
    )
    gamma = try_divide("products", "levels")
    sse = col("changes") - gamma * col("products")
    is_defined = _is_testable() & (sse > col("changes") * 1e-14)
    tau = when(is_defined, gamma / sqrt(sse / (col("n") - 2) / col("levels")))
    is_cointegrated = coalesce(_is_perfect_fit() | (tau <= CRITICAL_TAU), lit(False))
    results = {
        "gamma": when(is_defined, gamma),
        "tau": tau,
        "cointegrated": is_cointegrated,
    }
    return sums.select(*legs.keys, "n", *alias_columns(results))


def cointegration_test(legs: Series) -> DataFrame:
    """Return the regression, `lags`, `tau`, `p_value` and `cointegrated` flag of each pair.

    Pairs without common timestamps are omitted. The lag count is selected by AIC. A pair that fits
    in one segment is tested by a single task, directly from its prices.
    """
    unsplit, oversized = (
        _filter_common_rows(legs).select("price", "partner_price").by_length()
    )
    ts_micros = to_epoch_micros(col(legs.order))
    test = make_group_udf(_test_unsegmented, f"struct<{TEST_FIELDS}>")(
        ts_micros, "price", "partner_price"
    )
    results = (
        unsplit.groupBy(*legs.keys).agg(test.alias("test")).select(*legs.keys, "test.*")
    )
    if oversized is not None:
        results = results.unionByName(_test_in_segments(legs.with_rows(oversized)))
    return with_cointegration_flag(results)


def compute_pair_test(stats: CrossProducts, prices: np.ndarray | None = None) -> dict:
    """Compute the `TEST_FIELDS` of one pair from its summary statistics.

    A nearly singular regression needs the actual residuals. If there are no `prices` to compute
    them from, the result is flagged as `unsettled`.
    """
    (s_yy, s_xy), (_, s_xx) = stats.scatter.tolist()
    if (stats.high - stats.low).min() <= TOLERANCE:
        return {"n": stats.n}
    slope = s_xy / s_xx
    r_squared = s_xy / s_xx * (s_xy / s_yy)
    intercept = stats.mean[0] - slope * stats.mean[1]
    regression = {
        "n": stats.n,
        "slope": slope,
        "intercept": intercept,
        "r_squared": r_squared,
    }
    if not (
        stats.n > INSUFFICIENT_ROWS_THRESHOLD and r_squared < PERFECT_FIT_R_SQUARED
    ):
        return regression
    if (
        summary := stats.residual_summary(slope, unit_root.schwert_max_lags(stats.n))
    ) is None:
        if prices is None:
            return regression | {"unsettled": True}
        residuals = prices[:, 0] - (intercept + slope * prices[:, 1])
        summary = unit_root.summarise_segment(np.arange(stats.n), residuals, 0, stats.n)
    return regression | (unit_root.solve_adf(summary, stats.n) or {})


def _test_unsegmented(times: np.ndarray, *legs: np.ndarray) -> dict:
    prices = np.column_stack(legs)[np.argsort(times)]
    return compute_pair_test(
        CrossProducts.of(prices, unit_root.schwert_max_lags(len(prices))), prices
    )


def _test_in_segments(legs: Series) -> DataFrame:
    """Reduce each segment of residuals to a small triangular matrix, then merge and test them."""
    max_lags = unit_root.schwert_max_lags(legs.most_rows)
    summary = make_group_udf(_summarise_segment, SUMMARY_TYPE)(
        "row_no", "warm_up", "residual", *REGRESSION_COLUMNS
    )
    partials = (
        with_residuals(legs, lookback=max_lags + 1)
        .rows.withColumn("residual", when(_is_testable(), col("residual")))
        .groupBy(*legs.keys, "segment")
        .agg(summary.alias("summary"))
        .withColumn("block", zeroifnull("segment"))
    )
    fan_in = max(2, MERGE_BYTES // (8 * (max_lags + 2) ** 2))
    summaries = merge_blocks(
        partials, legs.keys, _merge_summaries, legs.most_segments, fan_in
    )
    test = make_block_udf(_solve_unit_root, unit_root.RESULT_TYPE)("summary")
    results = summaries.select(*legs.keys, "summary.line", test.alias("test"))
    return results.select(*legs.keys, "line.*", "test.*")


def with_cointegration_flag(results: DataFrame) -> DataFrame:
    """Add the `cointegrated` flag. A perfect fit gets a `p_value` of 0."""
    results = results.withColumn(
        "p_value", when(_is_perfect_fit(), 0.0).otherwise(col("p_value"))
    )
    return results.withColumn(
        "cointegrated", (col("p_value") <= SIGNIFICANCE).eqNullSafe(True)
    )


def _summarise_segment(
    row_no: np.ndarray,
    warm_up: np.ndarray,
    residuals: np.ndarray,
    *line_columns: np.ndarray,
) -> dict:
    """Summarise one segment. The regression columns are constant and are only passed through."""
    values = (None if np.isnan(column[0]) else column[0] for column in line_columns)
    regression = dict(zip(REGRESSION_COLUMNS, values))
    if not np.isfinite(residuals).all():
        return {"line": regression, "lagged": None}
    first_row = row_no[~warm_up].min()
    return {
        "line": regression,
        "lagged": unit_root.summarise_segment(
            row_no, residuals, first_row, regression["n"]
        ),
    }


def _merge_summaries(summaries: list[dict]) -> dict:
    lagged = [summary["lagged"] for summary in summaries]
    return summaries[0] | {"lagged": unit_root.merge(lagged) if all(lagged) else None}


def _solve_unit_root(summary: dict) -> dict | None:
    if summary["lagged"] is None:
        return None
    return unit_root.solve_adf(summary["lagged"], summary["line"]["n"])


def fill_missing_pairs(pairs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results to `pairs`. Pairs without common timestamps fail the test, with `n` 0."""
    defaults = {"n": 0, "cointegrated": False}
    join_keys = [name for name in pairs.columns if name in results.columns]
    return pairs.join(results, join_keys, "left").fillna(
        {name: value for name, value in defaults.items() if name in results.columns}
    )


def attach_cointegration_results(legs: Series) -> tuple[Series, DataFrame]:
    """Test the pairs, and return the legs with a `cointegrated` flag along with the test results.

    The flag is null where `pair_symbol` is null. The legs are materialized first, because both the
    test and downstream operations read them.
    """
    legs = legs.stored()
    results = materialize(cointegration_test(legs))
    joined = legs.lookup(results.select(*legs.keys, "cointegrated"), "left").rows
    is_cointegrated = expr(
        "CASE WHEN pair_symbol IS NOT NULL THEN coalesce(cointegrated, false) END"
    )
    return legs.with_rows(joined.withColumn("cointegrated", is_cointegrated)), results


def run_yearly_tests(legs: Series) -> DataFrame:
    """Test each pair separately per calendar year, and add the `passed_year_before` flag."""
    yearly_legs = legs.with_rows(
        legs.rows.withColumn("calendar_year", year("ts")), "calendar_year"
    )
    prior_year_window = (
        Window.partitionBy(*legs.keys).orderBy("calendar_year").rangeBetween(-1, -1)
    )
    passed_prior_year = bool_or("cointegrated").over(prior_year_window)
    return cointegration_test(yearly_legs).withColumn(
        "passed_year_before", passed_prior_year
    )


def rank_partners(
    results: DataFrame, partition_keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Rank cointegrated pairs within `partition_keys` as `place`, strongest evidence first."""
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        round_for_ranking("tau"), "pair_symbol"
    )
    return results.where("cointegrated").withColumn(
        "place", row_number().over(rank_window)
    )


def _filter_common_rows(legs: Series) -> Series:
    return legs.where("partner_price IS NOT NULL")


def _regression_aggregates() -> dict[str, Column]:
    leg_aggregates = {"mean": avg, "var": var_pop, "min": F.min, "max": F.max}
    return {"n": count("*"), "covariance": covar_pop("price", "partner_price")} | {
        f"{leg}_{name}": agg_func(leg)
        for leg in ("price", "partner_price")
        for name, agg_func in leg_aggregates.items()
    }


def _regression_columns() -> dict[str, Column]:
    min_range = expr(
        "least(price_max - price_min, partner_price_max - partner_price_min)"
    )
    slope = when(min_range > TOLERANCE, try_divide("covariance", "partner_price_var"))
    return {
        "slope": slope,
        "intercept": col("price_mean") - slope * col("partner_price_mean"),
        "r_squared": slope * try_divide("covariance", "price_var"),
    }


def _is_perfect_fit() -> Column:
    return (col("n") > INSUFFICIENT_ROWS_THRESHOLD) & (
        col("r_squared") >= PERFECT_FIT_R_SQUARED
    )


def _is_testable() -> Column:
    return (col("n") > INSUFFICIENT_ROWS_THRESHOLD) & (
        col("r_squared") < PERFECT_FIT_R_SQUARED
    )
