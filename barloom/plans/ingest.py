"""Jobs that build and incrementally update the stored price history and its backtest report.

`load_quote_downloads`, `merge_bar_feed` and `refresh_backtests` persist their tables across runs:
rerun the job with the same `out_dir` to process new downloads or messages.
"""

import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from barloom.operators.bars import (
    BAR_KEY,
    HAS_BAR_KEY,
    RawBars,
    merged_bars,
    narrowed,
    find_bar_upserts,
    price_column,
)
from barloom.operators.comparison import compare
from barloom.operators.download_plan import plan_downloads
from barloom.operators.pairs import select_main_pairs
from barloom.operators.series import Series
from barloom.operators.skew import possible_matches
from barloom.settings import DEFAULT_MEASURE
from barloom.sources.bar_files import (
    FILE_FORMATS,
    repartition_by_year,
    read_bar_files,
    write_bar_files,
)
from barloom.sources.downloads import extract_latest_bars, get_rejected_lines
from barloom.sources.folders import Folder, materialize, scratch_scope, temporary_table
from barloom.sources.history import open_history, open_pinned_history
from barloom.sources.runs import JobRun, resolve_output_folder
from barloom.sources.stores import KeyedTable
from barloom.sources.tables import MEASURES, SCHEMAS, read_table

SCAN_START = datetime.date(2010, 10, 1)
SCAN_END = datetime.date(2021, 1, 1)

REJECT_SCHEMA = (
    "fetch_id bigint, line_no int, symbol string, reason string, line string"
)
HISTORY_SCHEMA = f"{SCHEMAS['bars']}, outcome string, merge_no bigint"
REPORT_SCHEMA = """
    symbol string, strategy string, final_value double, max_value double, min_value double,
    sharpe double, best_by_value boolean, best_by_sharpe boolean, refreshed boolean"""


def scan_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write current bars as `csv`, `json` and `parquet`, and aggregate a date range from each."""
    run = JobRun(spark, "scan_bar_files", out_dir)
    current_bars = repartition_by_year(open_pinned_history(run, data_dir).current())

    def write_if_missing(bars: DataFrame, file_format: str) -> str:
        if not (run.folder / file_format).exists():
            write_bar_files(bars, run.folder, file_format, file_format)
        return (run.folder / file_format).path

    # Write the text formats from the Parquet files to avoid another shuffle.
    parquet_bars = read_bar_files(
        spark, write_if_missing(current_bars, "parquet"), "parquet"
    )
    scans = []
    for file_format in FILE_FORMATS:
        scan = read_bar_files(
            spark,
            write_if_missing(parquet_bars, file_format),
            file_format,
            SCAN_START,
            SCAN_END,
        )
        scans.append(scan.withColumn("file_format", lit(file_format)))
    return (
        reduce(lambda acc, df: acc.unionByName(df), scans)
        .groupBy("file_format", "symbol")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            sum(count_if(col(name).isNull()) for name in MEASURES).alias("null_values"),
            F.sum("adj_close").alias("sum_adj_close"),
            F.sum("volume").alias("sum_volume"),
        )
    )


def download_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed downloads and malformed lines so they can be retried."""
    return get_rejected_lines(read_table(spark, data_dir, "downloads"))


def load_quote_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw quote responses, upsert valid rows into `bars`, and write the rest to `rejects`."""
    folder = resolve_output_folder(spark, "load_quote_downloads", out_dir)
    downloads = read_table(spark, data_dir, "downloads")
    rejects_table = KeyedTable(
        folder / "rejects", REJECT_SCHEMA, ["fetch_id", "line_no"]
    )
    rejects_table.add_missing(get_rejected_lines(downloads))
    bars_table = KeyedTable(folder / "bars", SCHEMAS["bars"], BAR_KEY)
    bars_table.add(find_bar_upserts(extract_latest_bars(downloads), bars_table.read()))
    return bars_table.read()


def merge_bar_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected bars from the feed into the `bars` history table.

    `outcome` records whether a bar was `kept`, `updated` or `inserted` since the initial load.
    Messages missing a symbol or timestamp are written to `quarantine`.
    """
    folder = resolve_output_folder(spark, "merge_bar_feed", out_dir)
    history = _init_history(folder, data_dir)
    _merge_feed(folder, history, read_table(spark, data_dir, "bar_feed"))
    return history.read().drop("merge_no")


@scratch_scope()
def plan_quote_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measure: str = DEFAULT_MEASURE,
) -> DataFrame:
    """Plan non-overlapping `requests` to backfill the missing market days that studies need.

    A day is covered if it has a price in a download or in the history after merging the feed.
    """
    run = JobRun(spark, "plan_quote_downloads", out_dir, measure)
    table_names = ("studies", "bar_feed", "downloads", "market_days")
    studies, feed, downloads, market_days = (
        run.read_table(data_dir, name) for name in table_names
    )
    history = open_pinned_history(run, data_dir)

    def build_requests() -> DataFrame:
        stored_bars = history.narrowed(studies, "symbol", "pair_symbol").current()
        available_bars = merged_bars(stored_bars, feed).unionByName(
            extract_latest_bars(downloads)
        )
        return plan_downloads(studies, available_bars, downloads, market_days, measure)

    return run.stage("requests", build_requests)


@scratch_scope()
def refresh_backtests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed and recompute the stored strategy `report` for affected symbols only.

    A symbol is affected if it or its main partner has a changed bar. The report has one version
    per version of the bars, so if a run fails after the merge, the next run catches up.
    """
    run = JobRun(spark, "refresh_backtests", out_dir)
    pairs = run.read_table(data_dir, "pairs")
    history = _init_history(run.folder, data_dir)
    report = KeyedTable(run.folder / "report", REPORT_SCHEMA, ["symbol"])

    def build_initial_report() -> DataFrame:
        prices = Series.of(price_column(history.read(before=1)))
        return compare(prices, pairs).report().withColumn("refreshed", lit(False))

    with scratch_scope():
        report.commit(0, build_initial_report)
    _merge_feed(run.folder, history, read_table(spark, data_dir, "bar_feed"))
    for version in range(report.next_version(), history.next_version()):
        report.commit(version, partial(_recompute_report_rows, history, pairs, version))
    return report.read().where("strategy IS NOT NULL")


def _init_history(folder: Folder, data_dir: str) -> KeyedTable:
    history = KeyedTable(folder / "bars", HISTORY_SCHEMA, BAR_KEY)
    initial_metadata = {"outcome": lit("kept"), "merge_no": lit(0)}
    history.commit(
        0,
        lambda: open_history(folder.spark, data_dir)
        .current()
        .withColumns(initial_metadata),
    )
    return history


def _merge_feed(folder: Folder, history: KeyedTable, feed: DataFrame) -> None:
    quarantine = KeyedTable(folder / "quarantine", SCHEMAS["bar_feed"], ["fetch_id"])
    quarantine.add_missing(
        feed.where(f"NOT ({HAS_BAR_KEY})").dropDuplicates(["fetch_id"])
    )
    in_initial_load = col("replaces.outcome").isin("kept", "updated")
    outcome = when(in_initial_load, "updated").otherwise("inserted")
    merge_no = lit(history.next_version())
    with temporary_table(RawBars(feed.drop("fetched_at")).current()) as incoming_bars:
        key_prefilter = partial(possible_matches, wanted=incoming_bars, keys=BAR_KEY)
        stored_bars = history.read(
            where=col("ts") >= _min_timestamp(incoming_bars), thinned=key_prefilter
        )
        upserts = find_bar_upserts(incoming_bars, stored_bars)
        history.add(upserts.withColumns({"outcome": outcome, "merge_no": merge_no}))


def _min_timestamp(bars: DataFrame) -> Column:
    """Return the earliest timestamp as a literal column, which is null if `bars` is empty."""
    return lit(bars.agg(F.min("ts").cast("string")).first()[0]).cast("timestamp_ntz")


def _read_bars_as_of_merge(history: KeyedTable, merge_no: int) -> DataFrame:
    """Read the bars as of `merge_no`. Bars older than the earliest changed bar skip the join."""
    min_changed_ts = _min_timestamp(history.versions(range(1, merge_no + 1)))
    unchanged_bars = history.read(
        before=1, where=min_changed_ts.isNull() | (col("ts") < min_changed_ts)
    )
    return unchanged_bars.unionByName(
        history.read(before=merge_no + 1, where=col("ts") >= min_changed_ts)
    )


def _recompute_report_rows(
    history: KeyedTable, pairs: DataFrame, merge_no: int
) -> DataFrame:
    """Recompute the report rows for the symbols affected by a merge.

    A symbol with no remaining prices gets a tombstone row (null strategy) to replace its old rows.
    """
    bars = _read_bars_as_of_merge(history, merge_no)
    version_rows = history.versions([merge_no])
    changed_symbols = (
        version_rows.where(col("merge_no") == merge_no).select("symbol").distinct()
    )
    main_pairs = select_main_pairs(pairs)
    dependent_pairs = main_pairs.join(
        changed_symbols.toDF("pair_symbol"), "pair_symbol", "left_semi"
    )
    affected_symbols = materialize(
        changed_symbols.union(dependent_pairs.select("symbol")).distinct()
    )
    affected_pairs = affected_symbols.join(main_pairs, "symbol", "left")
    prices = materialize(
        price_column(narrowed(bars, affected_pairs, "symbol", "pair_symbol"))
    )
    report = compare(
        Series.of(prices).lookup(affected_symbols), pairs, partner_prices=prices
    ).report()
    return affected_symbols.join(report, "symbol", "left").withColumn(
        "refreshed", lit(True)
    )
