"""Jobs that generate trading signals from prices."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import strategies
from barloom.operators.comparison import StrategyComparison, compare
from barloom.operators.series import Series
from barloom.plans.market_data import read_prices
from barloom.settings import DEFAULT_MEASURE, WindowConfig
from barloom.sources.tables import read_table


def read_comparison(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> StrategyComparison:
    """Compare the five strategies for each symbol, pairing the symbol with its main partner."""
    pairs = read_table(spark, data_dir, "pairs")
    return compare(read_prices(spark, data_dir, measure), pairs, windows)


def _compute_strategy_signals(
    prices: Series, windows: WindowConfig, strategy_code: str, *indicator_cols: str
) -> DataFrame:
    signals = strategies.build_strategy_panel(
        prices, [strategy_code], windows
    ).stacked()
    return signals.select(
        "symbol", "ts", "price", *indicator_cols, "signal", "position"
    )


def ma_crossover(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Signal a long position while the price is above its long-window moving average."""
    return _compute_strategy_signals(
        read_prices(spark, data_dir, measure), windows, "mac", "avg"
    )


def dual_ma_crossover(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Signal a long position while the short moving average `avg` exceeds the long one, `lavg`."""
    return _compute_strategy_signals(
        read_prices(spark, data_dir, measure), windows, "dmac", "avg", "lavg"
    )


def ema_crossover(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Signal a long position while the price is above its exponential moving average."""
    return _compute_strategy_signals(
        read_prices(spark, data_dir, measure), windows, "emac", "avg"
    )


def mean_reversion(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Signal a long position while the price's z-score over the long window is at least 1."""
    prices = read_prices(spark, data_dir, measure)
    return _compute_strategy_signals(prices, windows, "mr", "avg", "stdev", "z_score")


def strategy_panel(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Return all five strategies' signals per symbol in one table. Unused indicators are null."""
    signals = read_comparison(spark, data_dir, measure, windows).panel.stacked()
    return signals.select("symbol", "strategy", "ts", *strategies.SIGNAL_COLUMNS)


def indicator_series(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Unpivot the price and each strategy's indicators to long format for charting."""
    return strategies.unpivot_indicators(
        strategy_panel(spark, data_dir, measure, windows)
    )


def latest_signals(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Return the latest signal for each symbol and strategy, and when it took effect."""
    return strategies.get_latest_signals(
        read_comparison(spark, data_dir, measure, windows).panel
    )
