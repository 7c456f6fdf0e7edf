"""User-supplied strategies, defined by sparse signal events rather than a signal on every bar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, zeroifnull

from barloom.operators.as_of import locate_timestamps
from barloom.operators.bars import BAR_KEY
from barloom.operators.panel import Panel
from barloom.operators.reports import ACCOUNT_KEY
from barloom.operators.series import Series
from barloom.sources.folders import materialize


def filter_valid_signals(supplied_signals: DataFrame) -> DataFrame:
    """Keep rows with a non-null strategy and timestamp, and a signal of 0 or 1."""
    return supplied_signals.where(
        "strategy IS NOT NULL AND ts IS NOT NULL AND signal IN (0, 1)"
    )


def build_supplied_panel(
    prices: Series, supplied_signals: DataFrame, *extra_price_columns: str
) -> Panel:
    """As-of join supplied signals to prices for each symbol and strategy, defaulting to 0.

    The sparse signals are first converted to deltas at price timestamps. Only then are prices
    replicated per strategy, and the signal is rebuilt as the running sum of its deltas.
    `extra_price_columns` are alternative valuation prices; each also gets a lagged `<name>_before`.
    """
    valid_signals = filter_valid_signals(supplied_signals)
    accounts = prices.fan_out(valid_signals.select(*ACCOUNT_KEY).distinct(), "strategy")
    joined = accounts.rows.join(
        _find_signal_changes(prices.rows, valid_signals), [*ACCOUNT_KEY, "ts"], "left"
    )
    segments = accounts.with_rows(joined.fillna({"change": 0})).segmented(lookback=1)
    lagged_prices = {
        f"{name}_before": segments.previous(name)
        for name in ("price", *extra_price_columns)
    }
    segments = segments.with_columns(lagged_prices)
    track = {
        "price": col("price"),
        "price_before": col("price_before"),
        "signal": expr("int(called)"),
        "signal_before": expr("CASE WHEN row_no > 0 THEN int(called - change) END"),
        "position": expr("CASE WHEN row_no > 0 THEN int(change) END"),
    }
    return Panel(segments.with_running_sum({"called": col("change")}), [track])


def _find_signal_changes(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each account's non-zero signal deltas (`change`), aligned to price timestamps."""
    signals = signals.groupBy(*ACCOUNT_KEY, "ts").agg(
        max_by("signal", "signal_id").alias("signal")
    )
    aligned_signals = (
        signals.join(
            locate_timestamps(prices, signals).where("next_ts IS NOT NULL"), BAR_KEY
        )
        .groupBy(*ACCOUNT_KEY, "next_ts")
        .agg(max_by("signal", "ts").alias("signal"))
        .withColumnRenamed("next_ts", "ts")
    )
    segments = Series.of(materialize(aligned_signals), ACCOUNT_KEY).segmented(
        lookback=1
    )
    change = col("signal") - zeroifnull(segments.previous("signal"))
    changes = segments.with_columns({"change": change}).own_rows().where("change != 0")
    return materialize(changes.select(*ACCOUNT_KEY, "ts", "change"))
