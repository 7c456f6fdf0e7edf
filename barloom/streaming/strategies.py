"""Streaming jobs that run the four single-symbol strategies incrementally as new bars arrive.

Messages are processed in `fetch_id` order and accepted only if their timestamp is later than every
row in their symbol's series. Corrections and late bars therefore never revise a signal; for that,
see `stream_trade_revisions`. Messages that are only *delivered* out of order are reordered.

The only history retained per symbol is its tail (its most recent rows) after each step. A tail is
valid only for the settings that produced it, so an output folder rejects different settings.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    map_from_entries,
    max_by,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from barloom.functions.columns import (
    is_finite,
    moments_struct,
    pooled_moments,
    sample_stddev,
    sharpe_from_moments,
)
from barloom.operators import indicators
from barloom.operators.bars import HAS_BAR_KEY, PriceHistory
from barloom.operators.panel import Panel
from barloom.operators.reports import ACCOUNT_KEY, METRIC_COLUMNS, build_backtest_report
from barloom.operators.series import Segments, Series
from barloom.settings import DEFAULT_MEASURE, TradingConfig, WindowConfig
from barloom.sources.folders import Folder, materialize
from barloom.sources.history import open_history
from barloom.sources.runs import JobRun
from barloom.sources.stores import AppendTable, KeyedTable
from barloom.sources.tables import SCHEMAS
from barloom.streaming.feed import TriggerConfig, select_valid_quotes
from barloom.streaming.in_order import OrderedFeed, FeedStep
from barloom.streaming.tails import (
    build_incremental_ledger,
    build_incremental_panel,
    renumber_segment_rows,
)

TAIL_SCHEMA = "symbol string, ts timestamp_ntz, price double, row_no bigint, ewm double"
SIGNAL_SCHEMA = """
    symbol string, strategy string, ts timestamp_ntz, price double, avg double, signal int,
    position int"""
REJECTED_SCHEMA = f"{SCHEMAS['bar_feed']}, reason string"
ACCOUNT_SCHEMA = """
    symbol string, strategy string, n bigint, last_ts timestamp_ntz, shares bigint,
    final_value double, max_value double, min_value double, sharpe double,
    cash double, returns struct<n: bigint, mean: double, variance: double>"""


def stream_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Resume each symbol from its stored history and append its new signals to `signals`.

    Rejected messages are written to `refused` with a reason. A rewind supersedes rows in both
    tables, so read them with `read_signals` and `read_rejected`.
    """
    trading = TradingConfig(measure, windows)
    folder = JobRun(spark, "stream_signals", out_dir, (measure, windows)).folder
    signals = AppendTable(folder / "signals", SIGNAL_SCHEMA)
    rejected = AppendTable(folder / "refused", REJECTED_SCHEMA)
    tails = KeyedTable(folder / "tails", TAIL_SCHEMA, ["symbol"])
    tails.commit(
        0, lambda: _build_history_tails(open_history(spark, data_dir), trading)
    )

    def process_step(step: FeedStep) -> None:
        processor = _StepProcessor(step, trading, tails, first_version=1)
        step_number = step.number
        rejected.commit(step_number, processor.refused)
        signals.commit(step_number, lambda: processor.stored_signals.stacked())
        tails.commit(
            step_number + 1,
            lambda: processor.stored_signals.segments.rows.where("in_tail"),
        )

    OrderedFeed(folder).follow(data_dir, measure, process_step, trigger)
    return read_signals(folder)


def read_signals(folder: Folder) -> DataFrame:
    """Read the signals from a `stream_signals` output folder, excluding superseded rows."""
    return OrderedFeed(folder).standing(AppendTable(folder / "signals", SIGNAL_SCHEMA))


def read_rejected(folder: Folder) -> DataFrame:
    """Read the rejected messages from a `stream_signals` output folder, excluding superseded rows."""
    return OrderedFeed(folder).standing(
        AppendTable(folder / "refused", REJECTED_SCHEMA)
    )


def stream_portfolio_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    trading: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Maintain each live account's value, min/max and Sharpe ratio in `accounts`, from the feed only."""
    folder = JobRun(spark, "stream_portfolio_value", out_dir, trading).folder
    accounts = KeyedTable(folder / "accounts", ACCOUNT_SCHEMA, ACCOUNT_KEY)
    tails = KeyedTable(folder / "tails", TAIL_SCHEMA, ["symbol"])

    def process_step(step: FeedStep) -> None:
        processor = _StepProcessor(step, trading, tails, first_version=0)
        step_number = step.number
        accounts.commit(
            step_number,
            lambda: processor.updated_accounts(step.state(accounts, processor.symbols)),
        )
        tails.commit(step_number, processor.new_tails)

    OrderedFeed(folder).follow(data_dir, trading.measure, process_step, trigger)
    return accounts.read().select(
        *ACCOUNT_KEY, "n", "last_ts", "shares", *METRIC_COLUMNS
    )


@dataclass
class _StepProcessor:
    """Computes the outputs of one feed step. Step 0 writes version `first_version` of `tails`."""

    taken: FeedStep
    trading: TradingConfig
    tails: KeyedTable
    first_version: int

    @property
    def quotes(self) -> DataFrame:
        return select_valid_quotes(self.taken.messages, self.trading.measure)

    @cached_property
    def symbols(self) -> DataFrame:
        return materialize(self.quotes.select("symbol").distinct())

    @cached_property
    def extended(self) -> Series:
        """The stored tails of this step's symbols, followed by the accepted messages.

        Tail rows have a `known_ewm` and new rows have a `fetch_id`. `rows_gone` is the number of
        rows in the series that precede the tail.
        """
        quotes = self.quotes
        tails = self.taken.state(self.tails, self.symbols, self.first_version)
        tail_bounds = tails.groupBy("symbol").agg(
            F.max("ts").alias("last_ts"), F.min("row_no").alias("rows_gone")
        )
        # Accept a message only if it sets a new maximum timestamp; ties go to the lowest fetch_id.
        sort_key = struct("ts", bitwise_not("fetch_id").alias("earliest"))
        accepted = (
            Series.of(quotes, order="fetch_id")
            .lookup(tail_bounds, "left")
            .where("last_ts IS NULL OR ts > last_ts")
            .segmented()
            .with_running_max({"leader": sort_key})
            .rows.where(col("leader") == sort_key)
            .selectExpr(
                "symbol",
                "ts",
                "price",
                "fetch_id",
                "zeroifnull(rows_gone) AS rows_gone",
            )
        )
        tail_rows = tails.join(tail_bounds, "symbol").selectExpr(
            "symbol", "ts", "price", "ewm AS known_ewm", "rows_gone"
        )
        return Series.of(
            materialize(accepted.unionByName(tail_rows, allowMissingColumns=True))
        )

    def refused(self) -> DataFrame:
        reason = (
            when(~expr(HAS_BAR_KEY), "no_key")
            .when(~is_finite(self.trading.measure), "no_price")
            .otherwise("not_later")
        )
        accepted = self.extended.rows.where("fetch_id IS NOT NULL")
        rejected = self.taken.messages.join(accepted, "fetch_id", "left_anti")
        return rejected.withColumn("reason", reason)

    def new_signals(self, series: Series | None = None) -> Panel:
        """Run the strategies on the extended series, using the stored tails as warm-up."""
        is_processed = col("fetch_id").isNull()
        return build_incremental_panel(
            series or self.extended, self.trading.windows, is_processed
        )

    @cached_property
    def stored_signals(self) -> Panel:
        """`new_signals` materialized with the `in_tail` rows, so both share one window pass."""
        panel = self.new_signals()
        flag_columns = {"warm_up": col("is_copy"), "is_old": col("warm_up")}
        rows = _flag_tail_rows(
            panel.segments.with_columns(flag_columns), self.trading.windows
        )
        rows = rows.where("in_tail OR NOT is_old").withColumn("warm_up", col("is_old"))
        return Panel(panel.segments.with_rows(materialize(rows)), panel.tracks)

    def new_tails(self) -> DataFrame:
        segments = renumber_segment_rows(self.extended.segmented(lookback=1))
        return _select_tail_rows(segments, self.trading.windows, col("known_ewm"))

    def updated_accounts(self, accounts: DataFrame) -> DataFrame:
        """Backtest the new rows from each account's cash balance and merge with its prior metrics."""
        balances = accounts.groupBy("symbol").agg(
            map_from_entries(collect_list(struct("strategy", "cash"))).alias("balances")
        )
        signals = self.new_signals(self.extended.lookup(balances, "left"))
        step_metrics = build_backtest_report(
            build_incremental_ledger(signals, self.trading.money),
            n=count("*"),
            last_ts=F.max("ts"),
            shares=max_by("shares", "ts"),
            cash=max_by("cash", "ts"),
            returns=moments_struct(
                count("returns"), avg("returns"), var_pop("returns")
            ),
        )
        prior_metrics = accounts.select(*ACCOUNT_KEY, struct("*").alias("earlier"))
        cumulative_columns = {
            "n": col("n") + zeroifnull("earlier.n"),
            "max_value": greatest("max_value", "earlier.max_value"),
            "min_value": least("min_value", "earlier.min_value"),
            "returns": pooled_moments(col("earlier.returns"), col("returns")),
        }
        sharpe = sharpe_from_moments(col("returns.mean"), sample_stddev(col("returns")))
        merged = step_metrics.join(
            prior_metrics, list(ACCOUNT_KEY), "left"
        ).withColumns(cumulative_columns)
        return merged.withColumn("sharpe", sharpe)


def _build_history_tails(history: PriceHistory, trading: TradingConfig) -> DataFrame:
    return _select_tail_rows(
        history.prices(trading.measure).segmented(lookback=1), trading.windows
    )


def _select_tail_rows(
    segments: Segments, windows: WindowConfig, known_ewm: Column | None = None
) -> DataFrame:
    segments = indicators.with_exponential_mean(
        segments, "price", windows.long, "ewm", known_ewm
    )
    return _flag_tail_rows(segments, windows).where("in_tail")


def _flag_tail_rows(segments: Segments, windows: WindowConfig) -> DataFrame:
    """Return each row of the series once, with an `in_tail` flag."""
    rows = segments.with_overall({"last_row": F.max("row_no")}).own_rows()
    tail_start = col("last_row") - max(windows.long, windows.short)
    return rows.withColumn("in_tail", col("row_no") >= tail_start)
