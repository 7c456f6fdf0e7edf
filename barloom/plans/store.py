"""Jobs that build and incrementally refresh the bar store used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from barloom.operators.comparison import compare
from barloom.operators.profile import summary_stats
from barloom.settings import DEFAULT_MEASURE, TradingConfig, require
from barloom.sources.bar_store import BarStore
from barloom.sources.folders import Folder
from barloom.sources.history import is_up_to_date, describe_raw_files, refreshed
from barloom.sources.runs import resolve_output_folder
from barloom.sources.tables import read_table, get_table_name


def prepare_bar_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trading: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Build the bar store and catalogue, then profile prices, test pairs and compare strategies.

    Writes `bar_store` and copies `pairs` if it is missing. Other jobs can then use `out_dir` as
    their data directory and skip counting and cleaning the bars. `out_dir` may be the same as
    `data_dir`. Later runs reuse the existing store and do not need the raw bars.

    Returns each symbol's catalogue entry, median price, best strategy by value, and whether
    it is cointegrated with its main partner.
    """
    folder = resolve_output_folder(spark, "prepare_bar_store", out_dir)
    store = _get_or_create_store(folder, data_dir)
    pairs = read_table(spark, data_dir, "pairs")
    if not (folder / get_table_name("pairs")).exists():
        folder.publish(get_table_name("pairs"), pairs)

    prices = store.prices(trading.measure)
    medians = summary_stats(prices, ["price"]).selectExpr(
        "symbol", "p50 AS median_price"
    )
    comparison = compare(prices, pairs, trading.windows)
    best_strategies = comparison.winners(trading.money).withColumnRenamed(
        "strategy", "best_by_value"
    )
    catalogue_entries = store.catalogue.selectExpr(
        "symbol",
        "stored_bars",
        "first_ts",
        "last_ts",
        "last_fetch_id",
        f"{trading.measure}.n AS priced_bars",
    )
    return (
        catalogue_entries.join(medians, "symbol", "left")
        .join(best_strategies, "symbol", "left")
        .join(
            comparison.tests.select("symbol", "pair_symbol", "cointegrated"),
            "symbol",
            "left",
        )
    )


def refresh_bar_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measure: str = DEFAULT_MEASURE,
) -> DataFrame:
    """Upsert new, late and corrected bars into a bar store without rebuilding it.

    Reads only the `bars` and `bar_feed` files not yet ingested into the `bar_store` in `out_dir`
    and writes a new store version. Writes nothing if there are no new files. If the store does
    not exist, it is created from the raw bars.

    Returns each symbol's catalogue entry, the first and last price of `measure`, and the number
    of bars `inserted` and `updated` in the latest version.
    """
    folder = resolve_output_folder(spark, "refresh_bar_store", out_dir)
    if (store := BarStore.within(folder)) is None:
        source_files = describe_raw_files(spark, data_dir)
        store = BarStore.write(
            read_table(spark, data_dir, "bars"), folder, source_files
        )
    store = refreshed(store, data_dir)
    is_insert = col("replaces").isNull()
    count_exprs = count_if(is_insert).alias("inserted"), count_if(~is_insert).alias(
        "updated"
    )
    change_counts = store.changes().groupBy("symbol").agg(*count_exprs)
    return store.catalogue.join(change_counts, "symbol", "left").selectExpr(
        "symbol",
        "stored_bars",
        "first_ts",
        "last_ts",
        "last_fetch_id",
        f"{measure}.n AS priced_bars",
        f"{measure}.first_price",
        f"{measure}.last_price",
        "zeroifnull(inserted) AS inserted",
        "zeroifnull(updated) AS updated",
    )


def _get_or_create_store(folder: Folder, data_dir: str) -> BarStore:
    """Open or create the store in `folder`. Without raw bars, fall back to the `data_dir` store."""
    spark = folder.spark
    if (store := BarStore.within(folder)) is not None:
        error_message = (
            f"{store.folder.path} holds other bars than {data_dir}; refresh it first"
        )
        require(is_up_to_date(store, data_dir), error_message)
        return store
    source_files = describe_raw_files(spark, data_dir)
    if (
        not source_files
        and (store := BarStore.within(Folder(spark, data_dir))) is not None
    ):
        return store
    return BarStore.write(read_table(spark, data_dir, "bars"), folder, source_files)
