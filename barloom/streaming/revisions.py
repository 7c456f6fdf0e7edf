"""A streaming job that keeps trades up to date as arbitrarily late bars and corrections arrive.

A bar affects every later indicator value, so a revision must recompute its symbol's series from
that bar onward, but can skip earlier rows. To allow this, each series is stored in chunks (the
`chapters` table) that are longer than the widest window. A chunk holds its trades plus its first
and last rows, which carry the exponential mean and each strategy's cash. A revision uses the last
unaffected chunk as warm-up and rewrites only the chunks after it.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from barloom.functions.columns import finite_or_null
from barloom.operators.bars import BAR_KEY, HAS_BAR_KEY, current_bars, find_bar_upserts
from barloom.operators.ledger import build_portfolio_ledger, trade_side
from barloom.operators.reports import ACCOUNT_KEY
from barloom.operators.series import Series
from barloom.operators.strategies import build_strategy_panel
from barloom.settings import TradingConfig
from barloom.sources.folders import Folder, materialize, scratch_scope
from barloom.sources.history import open_history
from barloom.sources.runs import JobRun
from barloom.sources.stores import KeyedTable
from barloom.sources.tables import SCHEMAS
from barloom.streaming.feed import TriggerConfig, follow, read_feed
from barloom.streaming.tails import build_incremental_ledger, build_incremental_panel

# Bars without a price are stored with a null, so that an older version cannot overwrite them.
PRICE_SCHEMA = (
    "symbol string, ts timestamp_ntz, price double, fetch_id bigint, year int"
)
TRADE_CHUNK_SCHEMA = """
    symbol string, chapter bigint, strategy string, ts timestamp_ntz, side string, price double,
    total double, cash double, ewm double, is_last boolean"""
MIN_CHUNK_ROWS = 128


def stream_trade_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    trading: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Revise the trades of the four single-symbol strategies as bars arrive, and return the diff.

    Maintains the `prices` and `chapters` tables of a `TradeStore`, and writes messages without a key
    to `quarantine`. Returns every initial or current trade with its `outcome`: `added`, `withdrawn`,
    `changed` (side or price) or `kept`. The result does not depend on message arrival order.
    """
    folder = JobRun(spark, "stream_trade_revisions", out_dir, trading).folder
    trades = TradeStore(folder, trading)
    quarantine = KeyedTable(folder / "quarantine", SCHEMAS["bar_feed"], ["fetch_id"])

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        quarantine.commit(batch_id, messages.where(f"NOT ({HAS_BAR_KEY})").distinct)
        trades.revise(messages, version=batch_id + 1)

    trades.start(data_dir)
    follow(read_feed(spark, data_dir, trigger), folder, process_batch, trigger)
    return diff_trades(trades.read(before=1), trades.read())


def diff_trades(old_trades: DataFrame, new_trades: DataFrame) -> DataFrame:
    """Return every trade in either input with its previous side and price and its `outcome`."""
    outcome = (
        when(col("old_side").isNull(), "added")
        .when(col("side").isNull(), "withdrawn")
        .when(expr("side != old_side OR price != old_price"), "changed")
        .otherwise("kept")
    )
    baseline = old_trades.selectExpr(
        *ACCOUNT_KEY, "ts", "side AS old_side", "price AS old_price"
    )
    return baseline.join(new_trades, [*ACCOUNT_KEY, "ts"], "full").withColumn(
        "outcome", outcome
    )


class TradeStore:
    """Versioned trade storage in an output folder. Version 0 holds the initial trades."""

    def __init__(self, folder: Folder, trading: TradingConfig = TradingConfig()):
        self._spark, self._trading = folder.spark, trading
        self._prices = KeyedTable(
            folder / "prices", PRICE_SCHEMA, BAR_KEY, partitions=["year"]
        )
        self._chapters = KeyedTable(
            folder / "chapters", TRADE_CHUNK_SCHEMA, ["symbol", "chapter"]
        )
        self._length = max(
            trading.windows.long + 1, trading.windows.short + 1, MIN_CHUNK_ROWS
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current trades, or the snapshot preceding version `before`."""
        rows = self._chapters.read(before).where("side IS NOT NULL")
        return rows.select(*ACCOUNT_KEY, "ts", "side", "price", "total")

    @scratch_scope()
    def start(self, data_dir: str) -> None:
        """Initialize prices and trades from the history in `data_dir`, unless already written."""

        def build_initial_chunks() -> DataFrame:
            prices = Series.of(self._prices.read(1).where("price IS NOT NULL")).select(
                "price"
            )
            panel = build_strategy_panel(prices, windows=self._trading.windows)
            return self._as_chapters(build_portfolio_ledger(panel, self._trading.money))

        self._prices.commit(
            0, lambda: self._priced(open_history(self._spark, data_dir).current())
        )
        self._chapters.commit(0, build_initial_chunks)

    def revise(self, messages: DataFrame, version: int) -> None:
        """Upsert prices from `messages` and recompute the chunks whose trades may be affected."""

        @cache
        def get_upserts() -> DataFrame:
            incoming = materialize(self._priced(current_bars(messages)))
            years = [year for (year,) in incoming.select("year").distinct().collect()]
            existing = self._prices.read(
                version, incoming.select(BAR_KEY), col("year").isin(years)
            )
            upserts = find_bar_upserts(incoming, existing)
            return materialize(
                upserts.withColumn("is_same", expr("price <=> replaces.price"))
            )

        self._prices.commit(version, get_upserts)
        self._chapters.commit(version, lambda: self._redone(get_upserts(), version))

    def _priced(self, bars: DataFrame) -> DataFrame:
        price = finite_or_null(self._trading.measure).alias("price")
        return bars.select(*BAR_KEY, price, "fetch_id", F.year("ts").alias("year"))

    def _as_chapters(self, ledger: DataFrame) -> DataFrame:
        chunk_offset = col("row_no") % self._length
        columns = {
            "chapter": expr(f"row_no DIV {self._length}"),
            "side": trade_side(),
            "is_last": chunk_offset == self._length - 1,
        }
        is_trade_or_boundary = expr("side IS NOT NULL OR is_last") | (chunk_offset == 0)
        return (
            ledger.withColumns(columns)
            .where(is_trade_or_boundary)
            .select(self._chapters.schema.names)
        )

    def _redone(self, changes: DataFrame, version: int) -> DataFrame:
        """Recompute the chunks after each changed symbol's warm-up chunk."""
        restart_points = materialize(
            self._starts(changes.where("NOT is_same"), version)
        )
        first_year = restart_points.agg(
            F.min(coalesce(F.year("first_ts"), lit(-(2**31))))
        ).first()[0]
        year_filter = col("year") >= lit(first_year)
        prices = self._prices.read(
            version + 1, restart_points.select("symbol"), year_filter
        )
        rows = prices.where("price IS NOT NULL").join(restart_points, "symbol")
        series = Series.of(
            materialize(rows.where("first_ts IS NULL OR ts >= first_ts"))
        )
        panel = build_incremental_panel(
            series, self._trading.windows, expr("(ts <= last_ts) IS TRUE")
        )
        recomputed = self._as_chapters(
            build_incremental_ledger(panel, self._trading.money)
        )
        # Write a tombstone row for each old chunk, in case the series no longer extends that far.
        stale_chunks = "explode(sequence(first_redone, greatest(first_redone, last_chapter))) AS chapter"
        return recomputed.unionByName(
            restart_points.selectExpr("symbol", stale_chunks), allowMissingColumns=True
        )

    def _starts(self, changes: DataFrame, version: int) -> DataFrame:
        """Find each changed symbol's last complete chunk before its earliest change, if any."""
        first_changes = materialize(
            changes.groupBy("symbol").agg(F.min("ts").alias("since"))
        )
        closing_balances = collect_list(
            when(col("is_last"), struct("strategy", "cash"))
        )
        summary = struct(
            F.min("ts").alias("first_ts"),
            F.max(when(col("is_last"), col("ts"))).alias("last_ts"),
            min_by("ewm", "ts").alias("known_ewm"),
            map_from_entries(closing_balances).alias("balances"),
        )
        rows = self._chapters.read(version, among=first_changes.select("symbol"))
        chunks = rows.groupBy("symbol", "chapter").agg(summary.alias("summary"))
        unaffected_chunk = expr("IF(summary.last_ts < since, chapter, NULL)")
        restart_points = (
            first_changes.join(chunks, "symbol", "left")
            .groupBy("symbol")
            .agg(
                max_by("summary", unaffected_chunk).alias("start"),
                zeroifnull(F.max(unaffected_chunk) * self._length).alias("rows_gone"),
                zeroifnull(F.max(unaffected_chunk) + 1).alias("first_redone"),
                F.max("chapter").alias("last_chapter"),
            )
        )
        return restart_points.select(
            "symbol", "start.*", "rows_gone", "first_redone", "last_chapter"
        )
