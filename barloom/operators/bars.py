"""Deduplicate and clean raw bars into price series."""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from barloom.functions.columns import (
    finite_or_null,
    is_finite,
    alias_columns,
    within_dates,
)
from barloom.operators.series import Series
from barloom.operators.shuffles import (
    repartition_by_keys,
    stretch,
    estimate_num_partitions,
)
from barloom.operators.skew import BROADCAST_KEYS, FILTER_KEYS
from barloom.settings import DEFAULT_MEASURE
from barloom.sources.tables import MEASURES

BAR_KEY = ["symbol", "ts"]
HAS_BAR_KEY = "symbol IS NOT NULL AND ts IS NOT NULL"


class PriceHistory(ABC):
    """The price history that a job reads, either raw or prepared."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the latest version of every bar, for operations that need no ordering."""

    @abstractmethod
    def series(self) -> Series:
        """Return each symbol's current bars, ready for window functions."""

    @abstractmethod
    def only(self, symbols: Sequence[str]) -> PriceHistory:
        """Filter the history to the given symbols."""

    def times(self) -> DataFrame:
        """Return the symbol and timestamp of every bar, possibly with duplicates."""
        return self.current().select(BAR_KEY)

    def narrowed(self, wanted: DataFrame, *columns: str) -> PriceHistory:
        """Filter to the symbols in `columns` of `wanted`, if they are few enough to broadcast."""
        symbols = collect_broadcastable_symbols(wanted, *columns)
        return self if symbols is None else self.only(symbols)

    def prices(self, measure: str = DEFAULT_MEASURE) -> Series:
        """Return each symbol's `measure` as its price, ready for window functions."""
        return self.series().row_by_row(price_column, measure)

    def date_bounds(self, measure: str = DEFAULT_MEASURE) -> DataFrame:
        """Return each symbol's first and last timestamp and price, and its price count."""
        return date_bounds(price_column(self.current(), measure))


@dataclass(frozen=True)
class RawBars(PriceHistory):
    """Raw fetched bars, which each job counts and deduplicates on read."""

    versions: DataFrame

    def current(self) -> DataFrame:
        num_partitions = estimate_num_partitions(
            self.versions.sparkSession, self.versions.count()
        )
        return current_bars(self.versions, num_partitions)

    def series(self) -> Series:
        return build_bar_series(self.versions)

    def only(self, symbols: Sequence[str]) -> RawBars:
        return RawBars(filter_by_symbols(self.versions, symbols))

    def times(self) -> DataFrame:
        return self.versions.select(BAR_KEY)


def filter_bars(
    bars: DataFrame,
    symbols: Sequence[str] | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Filter bars by symbol and inclusive date range. None disables the corresponding filter."""
    if symbols is not None:
        bars = bars.where(col("symbol").isin(list(symbols)))
    if start or end:
        bars = bars.where(
            within_dates(start or datetime.date.min, end or datetime.date.max)
        )
    return bars


def narrowed(bars: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """Filter bars to the symbols in `columns` of `wanted`, if they are few enough to broadcast.

    This is only a pre-shuffle optimization. With too many symbols, all bars are returned.
    """
    symbols = collect_broadcastable_symbols(wanted, *columns)
    return bars if symbols is None else filter_by_symbols(bars, symbols)


def collect_broadcastable_symbols(wanted: DataFrame, *columns: str) -> list[str] | None:
    """Collect the distinct symbols in `columns`. Return None if there are too many to broadcast."""
    symbols = (
        wanted.select(explode(array(*columns)).alias("symbol")).dropna().distinct()
    )
    collected = symbols.limit(BROADCAST_KEYS + 1).toArrow()
    return (
        None if collected.num_rows > BROADCAST_KEYS else collected["symbol"].to_pylist()
    )


def filter_by_symbols(
    df: DataFrame, symbols: Sequence[str], spell_out: int = 0
) -> DataFrame:
    """Filter rows to the given symbols.

    Up to `max(FILTER_KEYS, spell_out)` symbols use a predicate that can be pushed down to the scan.
    Longer lists use a broadcast semi join.
    """
    if len(symbols) <= max(FILTER_KEYS, spell_out):
        return filter_bars(df, symbols)
    symbols_df = df.sparkSession.createDataFrame(pa.table({"symbol": list(symbols)}))
    return df.join(broadcast(symbols_df), "symbol", "left_semi")


def current_bars(bars: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the latest fetched version of every bar with a non-null symbol and timestamp.

    Unlike a ranking window, an aggregate buffers one row however many duplicates a bar has, and
    lets Spark prune unused measures. For large inputs, pass a partition count as `tasks`.
    """
    bars = bars.where(HAS_BAR_KEY)
    if tasks is None:
        return get_latest_versions(bars, BAR_KEY)
    bars = repartition_by_keys(
        bars.withColumn("stretch", stretch()), tasks, "symbol", "stretch"
    )
    return get_latest_versions(bars, [*BAR_KEY, "stretch"]).drop("stretch")


def get_latest_versions(versions: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `key_columns`, keeping the row with the highest `fetch_id`."""
    value_columns = [
        name for name in versions.columns if name not in (*key_columns, "fetch_id")
    ]
    latest = [max_by(name, "fetch_id").alias(name) for name in value_columns]
    return versions.groupBy(*key_columns).agg(
        *latest, F.max("fetch_id").alias("fetch_id")
    )


def find_bar_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming bars that are new or fetched later, with any stored row as `replaces`."""
    existing = stored.select(*BAR_KEY, struct("*").alias("replaces"))
    return incoming.join(existing, BAR_KEY, "left").where(
        "replaces.fetch_id IS NULL OR fetch_id > replaces.fetch_id"
    )


def merged_bars(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert a feed into the stored bars. A stored bar is replaced only by a later fetch."""
    versions = stored.withColumn("is_stored", lit(True))
    versions = versions.unionByName(
        feed.select(*stored.columns, lit(False).alias("is_stored"))
    )
    old, new = (
        when(col("is_stored") == side, col("fetch_id")) for side in (True, False)
    )
    keep_stored = F.max(new).isNull() | (F.max(old) >= F.max(new))
    merged = {
        name: when(keep_stored, max_by(name, old)).otherwise(max_by(name, new))
        for name in stored.drop(*BAR_KEY).columns
    }
    return versions.where(HAS_BAR_KEY).groupBy(BAR_KEY).agg(*alias_columns(merged))


def build_bar_series(bars: DataFrame) -> Series:
    """Build each symbol's series of current bars, detecting oversized series by scanning raw rows.

    If none is oversized, deduplication and window functions share a single shuffle by symbol.
    """
    versions = Series.of(bars)
    if versions.oversized is None:
        return versions.with_rows(
            current_bars(repartition_by_keys(bars, versions.tasks, "symbol"))
        )
    return versions.transform(current_bars, versions.tasks)


def price_column(bars: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Select `measure` as the `price` of current bars, dropping null and non-finite values."""
    return bars.where(is_finite(measure)).select(*BAR_KEY, col(measure).alias("price"))


def build_price_series(bars: DataFrame, measure: str = DEFAULT_MEASURE) -> Series:
    """Build each symbol's clean price series. Missing prices never fall back to older versions."""
    return RawBars(bars).prices(measure)


def unpivot_finite_values(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot `measures` to one row per finite value, with the source column name as `measure`."""
    return df.unpivot(list(id_columns), list(measures), "measure", value_col).where(
        is_finite(value_col)
    )


def build_measure_series(
    bars: Series, measures: Sequence[str], value_col: str
) -> Series:
    """Build a separate series from the finite values of each measure."""
    unpivoted = unpivot_finite_values(
        bars.rows, [*bars.keys, "ts"], measures, value_col
    )
    return bars.with_rows(unpivoted, "measure").grown_to(bars.size * len(measures))


def resample_bars(bars: DataFrame, period: Column) -> DataFrame:
    """Resample current bars to one per symbol and period, skipping missing values per measure."""

    def get_boundary_value(agg_func, measure: str) -> Column:
        return agg_func(measure, when(is_finite(measure), col("ts")))

    aggregates = {
        "high": F.max(finite_or_null("high")),
        "low": F.min(finite_or_null("low")),
        "open": get_boundary_value(min_by, "open"),
        "close": get_boundary_value(max_by, "close"),
        "volume": F.sum(finite_or_null("volume")),
        "adj_close": get_boundary_value(max_by, "adj_close"),
    }
    return bars.groupBy("symbol", period).agg(
        *(aggregates[name].alias(name) for name in MEASURES), count("*").alias("n")
    )


def date_bounds(prices: DataFrame) -> DataFrame:
    """Return each symbol's first and last timestamp and price, and its row count."""
    return prices.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        min_by("price", "ts").alias("first_price"),
        max_by("price", "ts").alias("last_price"),
        count("*").alias("n"),
    )
