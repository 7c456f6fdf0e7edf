"""Out-of-sample evaluation of the networks on holdout bars, valued at actual prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from barloom.operators.comparison import compare
from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.pairs import with_partner_price
from barloom.operators.reports import build_backtest_report
from barloom.operators.series import Series
from barloom.operators.strategies import build_winner_panel
from barloom.settings import AccountConfig, WindowConfig
from barloom.sources.folders import materialize

# The price column each arm uses to generate its signal.
ARM_PRICE_COLUMNS = {"network": "predicted", "baseline": "adj_close"}


def select_pre_holdout_winners(
    prices: Series,
    holdout: DataFrame,
    pairs: DataFrame,
    windows: WindowConfig,
    account_config: AccountConfig,
) -> DataFrame:
    """Select each symbol's `winner` by final value, using only prices before its holdout.

    `first_ts` and `n` give the holdout's start and row count. Pairs that fail the cointegration
    test stay flat, so they cannot win through zero-cost initial holdings.
    """
    holdout_bounds = holdout.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"), count("*").alias("n")
    )
    holdout_bounds = materialize(holdout_bounds)
    pre_holdout_df = (
        prices.lookup(holdout_bounds)
        .rows.where("ts < first_ts")
        .select(prices.rows.columns)
    )
    comparison = compare(
        prices.with_rows(pre_holdout_df), pairs, windows, prices.rows, on_fail="flat"
    )
    winners = comparison.report(account_config).where("best_by_value")
    tests = comparison.tests.select("symbol", "pair_symbol", "cointegrated")
    winners_with_bounds = holdout_bounds.join(
        winners.selectExpr("symbol", "strategy AS winner"), "symbol"
    )
    return winners_with_bounds.join(tests, "symbol", "left")


def build_holdout_ledger(
    holdout: Series,
    winners: DataFrame,
    prices: DataFrame,
    windows: WindowConfig,
    account_config: AccountConfig,
) -> DataFrame:
    """Build one account per arm for each `select_pre_holdout_winners` row, at actual prices."""
    df = holdout.lookup(winners).rows
    df = with_partner_price(df, prices, tasks=holdout.tasks, pairs=winners)
    df = materialize(df, "winner")
    arms = (
        struct(lit(arm).alias("arm"), col(ARM_PRICE_COLUMNS[arm]).alias("price"))
        for arm in ARM_PRICE_COLUMNS
    )
    series = holdout.with_rows(df.select("*", inline(array(*arms))), "arm")
    panel = build_winner_panel(series, windows, on_fail="flat")
    return build_portfolio_ledger(
        panel.with_fields(price=lambda _: col("adj_close")), account_config
    )


def compare_holdout_arms(ledger: DataFrame, winners: DataFrame) -> DataFrame:
    """Report metrics per arm, signal mismatch counts and whether the network beats the baseline."""
    metrics = [
        F.max(when(col("arm") == arm, col(metric))).alias(f"{arm}_{name}")
        for arm in ARM_PRICE_COLUMNS
        for name, metric in {"value": "final_value", "sharpe": "sharpe"}.items()
    ]
    report = (
        build_backtest_report(ledger, ["symbol", "arm"]).groupBy("symbol").agg(*metrics)
    )
    mismatch_counts = (
        ledger.groupBy("symbol", "ts")
        .agg((F.sum("signal") == 1).alias("differs"))
        .groupBy("symbol")
        .agg(count_if("differs").alias("differing_rows"))
    )
    return (
        winners.selectExpr("symbol", "winner AS strategy", "first_ts", "n")
        .join(report, "symbol")
        .join(mismatch_counts, "symbol")
        .withColumn(
            "network_helps", expr("round(network_value - baseline_value, 4) > 0")
        )
    )
