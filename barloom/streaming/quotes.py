"""Streaming jobs that treat each message as a separate quote and ignore duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    stddev_samp,
    struct,
)

from barloom.functions.columns import all_finite
from barloom.operators.bars import HAS_BAR_KEY
from barloom.operators.features import FEATURES
from barloom.operators.pairs import deduplicate_pairs
from barloom.operators.scoring import with_predictions
from barloom.operators.series import Series
from barloom.sources.folders import materialize
from barloom.sources.runs import resolve_output_folder
from barloom.sources.stores import AppendTable, KeyedTable
from barloom.sources.tables import read_table
from barloom.streaming.feed import (
    TriggerConfig,
    deduplicate_messages,
    follow,
    build_week_filter,
    select_valid_quotes,
    read_feed,
    week_start,
)

QUOTE_SCHEMA = """
    fetch_id bigint, symbol string, ts timestamp_ntz, price double, batch bigint, week_start date"""
STATS_SCHEMA = """
    symbol string, n bigint, mean double, std double, min double, max double,
    last_ts timestamp_ntz, last_price double"""
SCORE_SCHEMA = """
    fetch_id bigint, symbol string, ts timestamp_ntz, adj_close double, predicted double"""
SPREAD_SCHEMA = """
    fetch_id bigint, pair_fetch_id bigint, symbol string, pair_symbol string, ts timestamp_ntz,
    spread double"""


def stream_quote_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each symbol's latest price and running price statistics in `stats`."""
    folder = resolve_output_folder(spark, "stream_quote_stats", out_dir)
    stats = KeyedTable(folder / "stats", STATS_SCHEMA, ["symbol"])
    latest_quote = F.max(struct("ts", "fetch_id", "price"))
    running_stats = (
        deduplicate_messages(select_valid_quotes(read_feed(spark, data_dir, trigger)))
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            avg("price").alias("mean"),
            stddev_samp("price").alias("std"),
            F.min("price").alias("min"),
            F.max("price").alias("max"),
            latest_quote["ts"].alias("last_ts"),
            latest_quote["price"].alias("last_price"),
        )
    )

    def process_batch(updated_stats: DataFrame, batch_id: int) -> None:
        # Always evaluate the batch, even on replay; otherwise the state store does not advance.
        updated_stats = materialize(updated_stats)
        stats.commit(batch_id, lambda: updated_stats)

    follow(running_stats, folder, process_batch, trigger, output_mode="update")
    return stats.read()


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each incoming bar with its symbol's stored network and append the result to `scores`."""
    folder = resolve_output_folder(spark, "stream_model_scores", out_dir)
    scores = AppendTable(folder / "scores", SCORE_SCHEMA)
    networks = read_table(spark, data_dir, "networks")
    valid_bars = (
        read_feed(spark, data_dir, trigger)
        .where(expr(HAS_BAR_KEY) & all_finite(FEATURES))
        .select("fetch_id", "symbol", "ts", *FEATURES)
    )

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        series = Series.of(materialize(bars), order="fetch_id")
        batch_networks = networks.join(
            series.rows.select("symbol").distinct(), "symbol", "left_semi"
        )
        scores.commit(batch_id, lambda: with_predictions(series, batch_networks).rows)

    follow(deduplicate_messages(valid_bars), folder, process_batch, trigger)
    return scores.read()


def stream_pair_spread(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a pair's spread to `spreads` once both legs have a quote for the same timestamp.

    The legs can arrive in either order with unbounded delay, so all quotes are retained in `quotes`.
    A correction is treated as another quote: it appends spreads without retracting earlier ones.
    """
    folder = resolve_output_folder(spark, "stream_pair_spread", out_dir)
    quotes = KeyedTable(
        folder / "quotes", QUOTE_SCHEMA, ["fetch_id"], partitions=["week_start"]
    )
    spreads = AppendTable(folder / "spreads", SPREAD_SCHEMA)
    pairs = deduplicate_pairs(read_table(spark, data_dir, "pairs"))

    def select_new_quotes(
        batch_df: DataFrame, timestamps: DataFrame, batch_id: int
    ) -> DataFrame:
        existing_quotes = quotes.read(
            batch_id, among=timestamps, where=build_week_filter(timestamps)
        )
        new_quotes = batch_df.distinct().join(existing_quotes, "fetch_id", "left_anti")
        return new_quotes.select("*", lit(batch_id).alias("batch"), week_start())

    def compute_new_spreads(timestamps: DataFrame, batch_id: int) -> DataFrame:
        legs = quotes.read(
            batch_id + 1, among=timestamps, where=build_week_filter(timestamps)
        ).drop("week_start")
        pair_legs = legs.toDF(
            "pair_fetch_id", "pair_symbol", "ts", "partner_price", "partner_batch"
        )
        return (
            Series.of(legs, order="fetch_id")
            .fan_out(pairs, "pair_symbol")
            .rows.join(pair_legs, ["pair_symbol", "ts"])
            .where(greatest("batch", "partner_batch") == batch_id)
            .withColumn("spread", col("partner_price") - col("price"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamps = materialize(batch_df.select("ts").distinct())
        quotes.commit(
            batch_id, lambda: select_new_quotes(batch_df, timestamps, batch_id)
        )
        spreads.commit(batch_id, lambda: compute_new_spreads(timestamps, batch_id))

    follow(
        select_valid_quotes(read_feed(spark, data_dir, trigger)),
        folder,
        process_batch,
        trigger,
    )
    return spreads.read()
