"""Walk-forward pairs trading: use the previous year's best partner to avoid look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, year, zeroifnull

from barloom.operators.cointegration import rank_partners
from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.pairs import PAIR_KEY, build_pair_legs
from barloom.operators.panel import Panel
from barloom.operators.peers import run_peer_tests
from barloom.operators.reports import build_backtest_report
from barloom.operators.series import Series
from barloom.operators.strategies import build_strategy_panel
from barloom.settings import AccountConfig, WindowConfig

SYMBOL_YEAR_KEY = ["symbol", "calendar_year"]


def select_yearly_partners(prices: Series, listings: DataFrame) -> DataFrame:
    """For each symbol and year, select the most strongly cointegrated peer of the previous year."""
    prior_year_prices = prices.rows.withColumn("calendar_year", year("ts") + 1)
    test_results = run_peer_tests(
        prices.with_rows(prior_year_prices, "calendar_year"), listings
    )
    best_partners = rank_partners(test_results, SYMBOL_YEAR_KEY).where("place = 1")
    return best_partners.select(*SYMBOL_YEAR_KEY, "pair_symbol", "tau")


def backtest_yearly_partners(
    prices: Series,
    partners: DataFrame,
    window: int,
    account_config: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest each stored `select_yearly_partners` row whose year has prices, in a new account.

    Signals use the full history of both legs, so earlier years warm up the window. Any position
    held on an account's first row is charged as a purchase.
    """
    legs = build_pair_legs(prices, partners.select(PAIR_KEY).distinct())
    cointegrated_legs = legs.with_rows(legs.rows.withColumn("cointegrated", lit(True)))
    signals = build_strategy_panel(
        cointegrated_legs, ["pt"], WindowConfig(long=window)
    ).stacked()
    signals_by_year = signals.select(
        *PAIR_KEY, year("ts").alias("calendar_year"), "ts", "price", "signal"
    )
    yearly_series = legs.with_rows(signals_by_year, "calendar_year").lookup(partners)
    panel = Panel.of(yearly_series)
    flat_start_panel = panel.with_fields(
        signal_before=lambda track: zeroifnull(panel.segments.previous(track["signal"]))
    )
    counts = {"n": count("*"), "long_rows": count_if(col("signal") == 1)}
    return build_backtest_report(
        build_portfolio_ledger(flat_start_panel, account_config),
        partners.columns,
        **counts
    )
