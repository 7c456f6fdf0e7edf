"""Jobs that compute moving averages, z-scores and other price indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.functions import columns
from barloom.operators import indicators
from barloom.operators.bars import build_measure_series
from barloom.operators.series import Series
from barloom.plans.market_data import read_bars, read_prices
from barloom.settings import DEFAULT_MEASURE, SWEEP_SIZES, WindowConfig
from barloom.sources.tables import MEASURES

EWM_SPANS = (90, 180, 365)


def _read_measure_series(spark: SparkSession, data_dir: str) -> Series:
    return build_measure_series(read_bars(spark, data_dir), MEASURES, "value")


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    sweep_sizes: Sequence[int] = SWEEP_SIZES,
) -> DataFrame:
    """Compute each symbol's moving average for several window sizes, one column per size."""
    return indicators.window_sweep(read_prices(spark, data_dir, measure), sweep_sizes)


def crossover_signal(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    sweep_sizes: Sequence[int] = SWEEP_SIZES,
) -> DataFrame:
    """Flag whether the price is above its moving average for each window size."""
    signals = {
        f"above_{size}": columns.crossover_signal(col("actual"), col(f"window_{size}"))
        for size in sweep_sizes
    }
    moving_averages = window_sweep(spark, data_dir, measure, sweep_sizes)
    return moving_averages.select("symbol", "ts", *columns.alias_columns(signals))


def rolling_mean(
    spark: SparkSession, data_dir: str, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute the rolling mean of all six measures over the long window."""
    return indicators.rolling_mean(
        _read_measure_series(spark, data_dir), "value", windows.long
    )


def rolling_std(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Compute the rolling sample standard deviation of prices over the long window."""
    rolling_stats = indicators.rolling_zscore(
        read_prices(spark, data_dir, measure), "price", windows.long
    )
    return rolling_stats.drop("avg", "z_score")


def rolling_zscore(
    spark: SparkSession, data_dir: str, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute each measure's rolling mean, standard deviation and z-score to detect outliers."""
    return indicators.rolling_zscore(
        _read_measure_series(spark, data_dir), "value", windows.long
    )


def threshold_signal(
    spark: SparkSession, data_dir: str, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Flag values at least one standard deviation above the rolling mean, for each measure."""
    z_scores = rolling_zscore(spark, data_dir, windows).select(
        "symbol", "measure", "ts", "z_score"
    )
    return z_scores.withColumn("signal", columns.threshold_signal(col("z_score")))


def ewm_mean(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    sweep_sizes: Sequence[int] = EWM_SPANS,
) -> DataFrame:
    """Compute exponentially weighted means over each symbol's full history for several spans."""
    return indicators.ewm_mean(read_prices(spark, data_dir, measure), sweep_sizes)


def period_returns(
    spark: SparkSession, data_dir: str, measure: str = DEFAULT_MEASURE
) -> DataFrame:
    """Compute the price change and simple return relative to the previous bar."""
    return indicators.period_returns(read_prices(spark, data_dir, measure))


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's change from its previous non-missing value."""
    segments = _read_measure_series(spark, data_dir).segmented(lookback=1)
    change = indicators.first_difference(segments, col("value"))
    rows = segments.with_columns({"change": change}).own_rows()
    return rows.select("symbol", "measure", "ts", "value", "change")


def lag_min_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous price, filling each symbol's first row with its minimum lagged price."""
    segments = read_prices(spark, data_dir).segmented(lookback=1)
    rows = indicators.with_lag_min_fill(segments, "price", "lagged").own_rows()
    return rows.select("symbol", "ts", "price", "lagged")
