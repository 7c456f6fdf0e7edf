"""Backtest performance reports and strategy rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from barloom.functions.columns import round_for_ranking, alias_columns, sharpe_ratio
from barloom.operators.profile import summary_stats
from barloom.operators.series import Series
from barloom.operators.strategies import strategy_ordinal
from barloom.settings import AccountConfig
from barloom.sources.folders import materialize

ACCOUNT_KEY = ("symbol", "strategy")
METRIC_COLUMNS = ("final_value", "max_value", "min_value", "sharpe")
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def trade_count(change_col: str = "traded") -> Column:
    """Return an aggregate that counts the rows on which an account traded."""
    return count_if(col(change_col) != 0)


def build_backtest_report(
    ledger: DataFrame, account_keys: Sequence[str] = ACCOUNT_KEY, **extra_aggs: Column
) -> DataFrame:
    """Return one row per account with its `METRIC_COLUMNS` and any `extra_aggs`."""
    metrics = {
        "final_value": max_by("total", "ts"),
        "max_value": F.max("total"),
        "min_value": F.min("total"),
        "sharpe": sharpe_ratio(),
    }
    return ledger.groupBy(*account_keys).agg(*alias_columns(metrics | extra_aggs))


def with_winners(
    report: DataFrame, group_keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add `best_by_value` and `best_by_sharpe` flags for the top strategy in each group.

    Ties are broken by strategy order. A group with only null Sharpe ratios has no Sharpe winner.
    """
    flags = {"best_by_value": "final_value", "best_by_sharpe": "sharpe"}
    return report.withColumns(
        {flag: is_best(metric, group_keys) for flag, metric in flags.items()}
    )


def is_best(metric: str, group_keys: Sequence[str]) -> Column:
    """Flag the highest non-null `metric` in each group, breaking ties by strategy order."""
    ordering = [round_for_ranking(metric).desc_nulls_last(), strategy_ordinal()]
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*ordering))
    return (rank == 1) & col(metric).isNotNull()


def get_top_by_sharpe(report: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` symbols per strategy. Spark pushes the limit below the shuffle."""
    window = Window.partitionBy("strategy").orderBy(
        round_for_ranking("sharpe").desc(), "symbol"
    )
    ranked = report.where("sharpe IS NOT NULL").withColumn(
        "place", row_number().over(window)
    )
    return ranked.where(col("place") <= top_n)


def build_leaderboard(report: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each strategy's wins, median final value and mean Sharpe, by sector and overall."""
    scopes = "stack(2, 'sector', coalesce(sector, 'unknown'), 'all', 'all') AS (scope, sector)"
    entries = materialize(
        report.join(listings.select("symbol", "sector"), "symbol", "left").selectExpr(
            scopes,
            "strategy",
            "final_value",
            "sharpe",
            "best_by_value",
            "best_by_sharpe",
        )
    )
    keys = ["scope", "sector", "strategy"]
    value_stats = summary_stats(
        Series.of(entries, keys, order="final_value"), ["final_value"]
    )
    counts = entries.groupBy(keys).agg(
        count("*").alias("symbols"),
        count_if("best_by_value").alias("value_wins"),
        count_if("best_by_sharpe").alias("sharpe_wins"),
        avg("sharpe").alias("mean_sharpe"),
    )
    return counts.join(value_stats, keys).selectExpr(
        *keys,
        "symbols",
        "value_wins",
        "sharpe_wins",
        "p50 AS median_final_value",
        "mean_sharpe",
    )


def compare_to_buy_and_hold(
    ledger: DataFrame, config: AccountConfig = AccountConfig()
) -> DataFrame:
    """Compare each account to buy-and-hold, after deducting the cost of any free initial shares."""
    final_value = max_by("total", "ts")
    price_change = max_by("price", "ts") - min_by("price", "ts")
    return (
        ledger.groupBy(*ACCOUNT_KEY)
        .agg(
            final_value.alias("final_value"),
            (final_value - min_by("holdings", "ts")).alias("paid_value"),
            (config.capital + config.order_size * price_change).alias("hold_value"),
        )
        .withColumn("excess", F.round(col("paid_value") - col("hold_value"), 4))
        .withColumn("beats_hold", col("excess") > 0)
    )


def compute_yearly_performance(
    ledger: DataFrame, config: AccountConfig = AccountConfig()
) -> DataFrame:
    """Compute account performance per calendar year. `start_value` is null in the first year."""
    yearly = ledger.groupBy(*ACCOUNT_KEY, year("ts").alias("calendar_year")).agg(
        count("*").alias("n"),
        max_by("total", "ts").alias("end_value"),
        trade_count().alias("trades"),
        sharpe_ratio().alias("sharpe"),
    )
    start_value = lag("end_value").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("calendar_year")
    )
    profit = col("end_value") - coalesce("start_value", lit(config.capital))
    return yearly.withColumn("start_value", start_value).withColumn("profit", profit)


def select_walk_forward_strategies(yearly: DataFrame) -> DataFrame:
    """Select the top strategies by starting value and by profit for each symbol and year.

    `yearly` is the output of `compute_yearly_performance`.
    """

    def top_strategy_by(metric: str) -> Column:
        ordering = struct(round_for_ranking(metric), -strategy_ordinal())
        return max_by(struct("strategy", "profit"), ordering)

    chosen = top_strategy_by("start_value")
    best = top_strategy_by("profit")
    return (
        yearly.where("start_value IS NOT NULL")
        .groupBy("symbol", "calendar_year")
        .agg(
            chosen["strategy"].alias("chosen"),
            chosen["profit"].alias("chosen_profit"),
            best["strategy"].alias("best"),
            best["profit"].alias("best_profit"),
        )
    )


def build_combined_equity_curve(
    ledger: DataFrame, config: AccountConfig = AccountConfig()
) -> DataFrame:
    """Build a daily equity curve per strategy, treating all symbols as one portfolio.

    Forward-filling every account would produce a row per symbol and day. Instead, account deltas
    are summed per day, so each cumulative sum runs over at most one row per calendar day.
    """
    is_first_row = col("shares_before").isNull()
    deltas = {
        "accounts": is_first_row.cast("long"),
        "long_accounts": expr(
            "bigint(shares != 0) - zeroifnull(bigint(shares_before != 0))"
        ),
        "total": when(is_first_row, col("total")).otherwise(col("gain")),
        "holdings": expr("holdings - zeroifnull(shares_before * price_before)"),
    }
    daily = ledger.groupBy("strategy", col("ts").cast("date").alias("bar_date")).agg(
        *(F.sum(delta).alias(name) for name, delta in deltas.items())
    )
    window = Window.partitionBy("strategy").orderBy("bar_date")
    return daily.withColumns(
        {name: F.sum(name).over(window) for name in deltas}
    ).withColumns(
        {
            "holdings": when(col("long_accounts") > 0, col("holdings")).otherwise(0.0),
            "profit": col("total") - config.capital * col("accounts"),
        }
    )


def approx_return_quantiles(ledger: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate bar return quantiles per strategy and year, with rank error up to `n / accuracy`."""
    quantiles = percentile_approx("returns", list(RETURN_QUANTILES.values()), accuracy)
    return (
        ledger.groupBy("strategy", year("ts").alias("calendar_year"))
        .agg(
            count("returns").alias("n"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
        .where("n > 0")
    )


def approx_traded_symbols(signals: DataFrame, precision: int = 14) -> DataFrame:
    """Count trades and estimate distinct traded symbols per strategy, by month, year and `all`.

    Each month gets a HyperLogLog sketch of `2**precision` registers. Longer periods merge those
    sketches instead of rescanning the trades.
    """
    monthly = (
        signals.where("position != 0")
        .groupBy("strategy", trunc(col("ts").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("trades"),
            hll_sketch_agg(xxhash64("symbol"), precision).alias("sketch"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("strategy", "period")
        .agg(
            F.sum("trades").alias("trades"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("symbols"),
        )
    )
