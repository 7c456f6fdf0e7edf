"""Jobs that clean, validate and profile the price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.operators import bars, profile, quality
from barloom.operators.series import Series
from barloom.settings import DEFAULT_MEASURE
from barloom.sources.history import open_history
from barloom.sources.tables import read_table


def read_bars(spark: SparkSession, data_dir: str) -> Series:
    """Read each symbol's current bars as a `Series` for window operations."""
    return open_history(spark, data_dir).series()


def read_prices(
    spark: SparkSession, data_dir: str, measure: str = DEFAULT_MEASURE
) -> Series:
    """Read `measure` as each symbol's price `Series` for window operations."""
    return open_history(spark, data_dir).prices(measure)


def price_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite adjusted closes of the current bars, for order-independent operations."""
    return bars.price_column(open_history(spark, data_dir).current())


def price_series(
    spark: SparkSession, data_dir: str, measure: str = DEFAULT_MEASURE
) -> DataFrame:
    """Return the strategy input: one clean price per symbol and timestamp, numbered from 0."""
    prices = read_prices(spark, data_dir, measure)
    return prices.segmented().rows.select("symbol", "ts", "price", "row_no")


def audit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's duplicate, restated, unpriced and invalid bars."""
    return quality.audit_bars(read_table(spark, data_dir, "bars"))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive market days without a price, which row-based windows silently skip."""
    market_days = read_table(spark, data_dir, "market_days")
    return quality.find_calendar_gaps(price_column(spark, data_dir), market_days)


def date_bounds(
    spark: SparkSession, data_dir: str, measure: str = DEFAULT_MEASURE
) -> DataFrame:
    """Return each symbol's first and last timestamp and price, using the store catalogue if any."""
    return open_history(spark, data_dir).date_bounds(measure)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample intraday bars to the daily frequency that the annualised Sharpe ratio assumes."""
    current_bars = open_history(spark, data_dir).current()
    return bars.resample_bars(current_bars, col("ts").cast("date").alias("bar_date"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per symbol and measure, with exact quartiles."""
    return profile.summary_stats(read_bars(spark, data_dir))


def approx_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per symbol and measure in one pass, with approximate quartiles."""
    return profile.approx_quartiles(read_bars(spark, data_dir))
