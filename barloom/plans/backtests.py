"""Batch jobs that backtest trading signals."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, count, expr, row_number, stddev_samp

from barloom.functions.columns import round_for_ranking
from barloom.operators import balances, bars, ledger, reports
from barloom.operators.comparison import compare, build_ranked_report
from barloom.operators.luck import run_permutation_test
from barloom.operators.panel import Panel
from barloom.operators.reports import ACCOUNT_KEY
from barloom.operators.strategies import (
    delay_signals,
    build_strategy_panel,
    build_window_grid,
)
from barloom.operators.supplied import build_supplied_panel
from barloom.plans.market_data import read_bars, read_prices
from barloom.plans.strategies import read_comparison
from barloom.settings import DEFAULT_MEASURE, AccountConfig, TradingConfig, WindowConfig
from barloom.sources.folders import scratch_scope
from barloom.sources.history import open_pinned_history
from barloom.sources.runs import JobRun
from barloom.sources.tables import PRICE_MEASURES, read_table

GRID_SIZES = (90, 180, 365, 730, 1825, 4015)
TOP_N = 10

LEDGER_COLUMNS = (
    "price",
    "position",
    "shares",
    "traded",
    "holdings",
    "cash",
    "total",
    "returns",
)


def _build_single_symbol_panel(
    spark: SparkSession, data_dir: str, config: TradingConfig
) -> Panel:
    return build_strategy_panel(
        read_prices(spark, data_dir, config.measure), windows=config.windows
    )


def _build_single_symbol_ledger(
    spark: SparkSession, data_dir: str, config: TradingConfig
) -> DataFrame:
    return ledger.build_portfolio_ledger(
        _build_single_symbol_panel(spark, data_dir, config), config.money
    )


def _build_all_strategies_ledger(
    spark: SparkSession, data_dir: str, config: TradingConfig
) -> DataFrame:
    comparison = read_comparison(spark, data_dir, config.measure, config.windows)
    return ledger.build_portfolio_ledger(comparison.panel, config.money)


def _select_trade_events(ledger_df: DataFrame) -> DataFrame:
    return ledger.trade_events(ledger_df).select(
        *ACCOUNT_KEY, "ts", "side", "price", "avg", "total"
    )


@scratch_scope()
def compare_strategies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest all five strategies per symbol and flag the best by final value and Sharpe ratio.

    Writes `failed_pairs`, `equity_curves`, `trade_events` and `report`.
    """
    run = JobRun(
        spark, "compare_strategies", out_dir, arguments=(measure, windows, money)
    )
    history = open_pinned_history(run, data_dir)
    pairs = run.read_table(data_dir, "pairs")
    get_comparison = cache(lambda: compare(history.prices(measure), pairs, windows))

    def build_equity_curves() -> DataFrame:
        ledger_df = ledger.build_portfolio_ledger(get_comparison().panel, money)
        return ledger_df.select(
            *ACCOUNT_KEY, "ts", "price", "avg", "position", "total", "returns"
        )

    with run.aside("failed_pairs", lambda: get_comparison().failed_pairs()):
        equity_curves = run.stage("equity_curves", build_equity_curves)
    with run.aside("trade_events", lambda: _select_trade_events(equity_curves)):
        return run.stage("report", lambda: build_ranked_report(equity_curves))


def portfolio_ledger(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return per-bar shares, cash, holdings, equity and returns for every symbol and strategy."""
    return _build_all_strategies_ledger(spark, data_dir, config).select(
        *ACCOUNT_KEY, "ts", *LEDGER_COLUMNS
    )


def trade_events(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return all five strategies' buys and sells, with the indicator value and account equity."""
    return _select_trade_events(_build_all_strategies_ledger(spark, data_dir, config))


def backtest_report(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Report final, maximum and minimum equity and Sharpe ratio for every symbol and strategy."""
    return reports.build_backtest_report(
        _build_all_strategies_ledger(spark, data_dir, config)
    )


def equity_summary(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return the final, maximum and minimum equity of each single-symbol account."""
    return balances.equity_summary(
        _build_single_symbol_panel(spark, data_dir, config), config.money
    )


def sharpe_ratio(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Report the Sharpe ratio, mean and standard deviation of returns per single-symbol account."""
    return_stats = {"mean_return": avg("returns"), "std_return": stddev_samp("returns")}
    report = reports.build_backtest_report(
        _build_single_symbol_ledger(spark, data_dir, config), **return_stats
    )
    return report.select(*ACCOUNT_KEY, *return_stats, "sharpe")


def _select_winners(ledger_df: DataFrame, flag_column: str) -> DataFrame:
    return (
        build_ranked_report(ledger_df)
        .where(flag_column)
        .select(*ACCOUNT_KEY, "final_value", "sharpe")
    )


def best_by_value(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return each symbol's strategy with the highest final value, which enhancement jobs rerun."""
    return _select_winners(
        _build_all_strategies_ledger(spark, data_dir, config), "best_by_value"
    )


def best_by_sharpe(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return each symbol's strategy with the highest non-null Sharpe ratio, if any."""
    return _select_winners(
        _build_all_strategies_ledger(spark, data_dir, config), "best_by_sharpe"
    )


def dual_ma_backtest(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Backtest only the dual moving average crossover for every symbol."""
    panel = build_strategy_panel(
        read_prices(spark, data_dir, config.measure), ["dmac"], config.windows
    )
    return reports.build_backtest_report(
        ledger.build_portfolio_ledger(panel, config.money), ["symbol"]
    )


def strategy_leaderboard(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Summarize each strategy's win count and typical performance, by sector and overall."""
    report = build_ranked_report(_build_all_strategies_ledger(spark, data_dir, config))
    return reports.build_leaderboard(report, read_table(spark, data_dir, "listings"))


def top_symbols_by_sharpe(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return the top ten symbols by Sharpe ratio for each strategy."""
    report = reports.build_backtest_report(
        _build_all_strategies_ledger(spark, data_dir, config), n=count("*")
    )
    return reports.get_top_by_sharpe(report, TOP_N).select(
        "strategy", "place", "symbol", "sharpe", "final_value", "n"
    )


def buy_and_hold_comparison(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Compare each strategy with buy-and-hold, after charging for any zero-cost initial shares."""
    return reports.compare_to_buy_and_hold(
        _build_all_strategies_ledger(spark, data_dir, config), config.money
    )


def strategy_luck_test(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Run a permutation test, ranking each strategy's profit among all time shifts of its signal."""
    comparison = read_comparison(spark, data_dir, config.measure, config.windows)
    return run_permutation_test(comparison.panel, config.money.order_size)


def window_grid_search(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest `dmac` for every pair of `GRID_SIZES` and rank the results per symbol."""
    grid = build_window_grid(read_prices(spark, data_dir, measure), GRID_SIZES)
    ledger_df = ledger.build_portfolio_ledger(grid, money)
    report = reports.build_backtest_report(
        ledger_df, ["symbol", "short_window", "long_window"]
    )
    sort_order = [
        round_for_ranking("final_value").desc(),
        "long_window",
        "short_window",
    ]
    rank = row_number().over(Window.partitionBy("symbol").orderBy(*sort_order))
    return report.withColumn("place", rank)


def measure_sensitivity(
    spark: SparkSession,
    data_dir: str,
    windows: WindowConfig = WindowConfig(),
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest the four single-symbol strategies on each price column to assess sensitivity."""
    prices = bars.build_measure_series(
        read_bars(spark, data_dir), PRICE_MEASURES, "price"
    )
    ledger_df = ledger.build_portfolio_ledger(
        build_strategy_panel(prices, windows=windows), money
    )
    return reports.build_backtest_report(ledger_df, ["symbol", "measure", "strategy"])


def next_bar_fill_backtest(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Fill every trade one bar after its signal to measure the bias from same-bar fills."""
    money = config.money
    ledger_df = ledger.build_portfolio_ledger(
        delay_signals(_build_single_symbol_panel(spark, data_dir, config)), money
    )
    # On each bar, the delayed account's closing shares equal the same-bar account's opening shares.
    same_bar_pnl = expr("zeroifnull(sum(shares * (price - price_before)))")
    return reports.build_backtest_report(
        ledger_df, same_bar_value=money.capital + same_bar_pnl
    )


def _build_supplied_ledger(
    spark: SparkSession, data_dir: str, measure: str, money: AccountConfig
) -> DataFrame:
    supplied_signals = read_table(spark, data_dir, "supplied_signals")
    panel = build_supplied_panel(
        read_prices(spark, data_dir, measure), supplied_signals
    )
    return ledger.build_portfolio_ledger(panel, money)


def position_values(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Align user-supplied signals to prices and compute the value of holdings on every bar."""
    ledger_df = _build_supplied_ledger(spark, data_dir, measure, money)
    return ledger_df.select(*ACCOUNT_KEY, "ts", "price", "signal", "shares", "holdings")


def running_cash(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Return per-bar trades and the running cash balance for user-supplied strategies."""
    ledger_df = _build_supplied_ledger(spark, data_dir, measure, money)
    return ledger_df.select(*ACCOUNT_KEY, "ts", "price", "traded", "cash")


def backtest_supplied_signals(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest user-supplied signals and report the standard metrics plus a trade count."""
    ledger_df = _build_supplied_ledger(spark, data_dir, measure, money)
    return reports.build_backtest_report(ledger_df, trades=reports.trade_count())


def round_trips(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Match buys to sells for the single-symbol strategies, with profit and holding period."""
    return ledger.compute_round_trips(
        _build_single_symbol_panel(spark, data_dir, config), config.money
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return each single-symbol account's maximum drawdown and longest drawdown duration."""
    return balances.max_drawdown(
        _build_single_symbol_panel(spark, data_dir, config), config.money
    )


def yearly_performance(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Report each single-symbol account's performance by calendar year."""
    yearly_metrics = reports.compute_yearly_performance(
        _build_single_symbol_ledger(spark, data_dir, config), config.money
    )
    return yearly_metrics.select(
        *ACCOUNT_KEY, "calendar_year", "n", "end_value", "profit", "trades", "sharpe"
    )


def walk_forward_selection(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Select each symbol's best strategy at the start of each year to test whether winners persist."""
    yearly_metrics = reports.compute_yearly_performance(
        _build_single_symbol_ledger(spark, data_dir, config), config.money
    )
    return reports.select_walk_forward_strategies(yearly_metrics)


def combined_equity_curve(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Build each single-symbol strategy's daily equity curve, aggregated across all symbols."""
    return reports.build_combined_equity_curve(
        _build_single_symbol_ledger(spark, data_dir, config), config.money
    )


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Estimate each strategy's tail risk per year from the per-bar returns of all its accounts."""
    return reports.approx_return_quantiles(
        _build_single_symbol_ledger(spark, data_dir, config)
    )


def approx_traded_symbols(
    spark: SparkSession, data_dir: str, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Estimate how many distinct symbols each strategy trades per month, per year and overall."""
    return reports.approx_traded_symbols(
        _build_single_symbol_panel(spark, data_dir, config).stacked()
    )
