"""Build per-bar account ledgers from trading signals.

Trades fill at the signal bar's price with a fixed order size, no fees and no cash check, so cash
and total value can become negative. No trade is recorded on the first row, so any initial holdings
have zero cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, when, zeroifnull

from barloom.functions.columns import case_when
from barloom.operators.panel import Panel, Track
from barloom.settings import AccountConfig

# The return is null when the absolute account value is at or below this threshold.
EMPTY_ACCOUNT_TOLERANCE = 1e-6


def signal_to_shares(signal: Column, account_config: AccountConfig) -> Column:
    return signal * lit(account_config.order_size).cast("long")


def with_cumulative_cost(panel: Panel, account_config: AccountConfig) -> Panel:
    """Add the previous row's signal and price, and the cumulative trade cost as `spent`."""

    def trade_cost(track: Track) -> Column:
        traded_shares = signal_to_shares(
            track["signal"] - track["signal_before"], account_config
        )
        return zeroifnull(traded_shares * track["price"])

    panel = panel.with_previous("signal", "price")
    return panel.with_running_sum(spent=trade_cost)


def build_portfolio_ledger(
    panel: Panel, account_config: AccountConfig = AccountConfig()
) -> DataFrame:
    """Build one account per series and track, with one row per bar.

    Adds `shares`, `traded`, `holdings`, `cash`, `total`, the `gain` since the previous row, and
    the corresponding `returns`.
    """
    shares, prev_shares = (
        signal_to_shares(col(name), account_config)
        for name in ("signal", "signal_before")
    )
    holdings = shares * col("price")
    cash = lit(account_config.capital) - col("spent")
    columns = {
        "shares": shares,
        "shares_before": prev_shares,
        "traded": shares - prev_shares,
        "holdings": holdings,
        "cash": cash,
        "total": cash + holdings,
        "gain": prev_shares * (col("price") - col("price_before")),
    }
    prev_total = col("total") - col("gain")
    # Adding 0.0 normalises the negative zero that a flat account can produce.
    returns = when(
        F.abs(prev_total) > EMPTY_ACCOUNT_TOLERANCE, col("gain") / prev_total + 0.0
    )
    df = with_cumulative_cost(panel, account_config).stacked()
    return df.withColumns(columns).withColumn("returns", returns)


def trade_side() -> Column:
    """Return `buy` or `sell` for rows where a strategy trades, and null otherwise."""
    return case_when(col("position"), {1: "buy", -1: "sell"})


def trade_events(ledger: DataFrame) -> DataFrame:
    """Return the rows where a strategy buys or sells, with their `side`."""
    return ledger.where("position IN (1, -1)").withColumn("side", trade_side())


def compute_round_trips(
    panel: Panel, account_config: AccountConfig = AccountConfig()
) -> DataFrame:
    """Return one row per round-trip trade. Open positions are valued at the last price."""

    def entry_timestamp(track: Track) -> Column:
        return when(track["signal"] > zeroifnull(track["signal_before"]), col("ts"))

    df = (
        panel.with_previous("signal")
        .with_running_max(entry_ts=entry_timestamp)
        .stacked()
    )
    entry_price = min_by("price", "ts")
    exit_price = max_by("price", "ts")
    return (
        df.where("signal = 1 OR signal_before = 1")
        .groupBy(*panel.segments.keys, "strategy", "entry_ts")
        .agg(
            entry_price.alias("entry_price"),
            F.max(when(col("signal") == 0, col("ts"))).alias("exit_ts"),
            exit_price.alias("exit_price"),
            F.sum("signal").alias("rows_held"),
            (F.max(lit(account_config.order_size)) * (exit_price - entry_price)).alias(
                "profit"
            ),
        )
    )
