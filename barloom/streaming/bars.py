"""Streaming jobs that maintain bar tables, handling duplicates, corrections and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from barloom.operators.bars import BAR_KEY, HAS_BAR_KEY, resample_bars
from barloom.sources.folders import Folder, materialize
from barloom.sources.runs import resolve_output_folder
from barloom.sources.stores import KeyedTable
from barloom.sources.tables import MEASURES, SCHEMAS
from barloom.streaming.feed import (
    TriggerConfig,
    follow,
    build_week_filter,
    read_feed,
    week_start,
)

STORE_SCHEMA = f"""
    {SCHEMAS["bars"]}, fetched_at timestamp_ntz, first_fetch_id bigint, week_start date"""
WEEK_SCHEMA = """
    symbol string, week_start date, high double, low double, open double, close double,
    volume double, adj_close double, n bigint"""


def stream_bar_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each bar's latest version into `bars`, and route null-key messages to `quarantine`.

    `first_fetch_id` differs from `fetch_id` if and only if the bar was corrected.
    """
    folder = resolve_output_folder(spark, "stream_bar_store", out_dir)
    store = _open_bar_store(folder)
    quarantine = KeyedTable(folder / "quarantine", SCHEMAS["bar_feed"], ["fetch_id"])

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        invalid_messages = messages.where(f"NOT ({HAS_BAR_KEY})")
        quarantine.commit(
            batch_id, lambda: invalid_messages.dropDuplicates(["fetch_id"])
        )
        _upsert(store, messages.where(HAS_BAR_KEY), batch_id)

    follow(read_feed(spark, data_dir, trigger), folder, process_batch, trigger)
    return store.read().drop("week_start")


def stream_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain one bar per symbol and week (Monday to Sunday) in `weeks`.

    A correction can lower a week's high, which a running aggregate cannot retract. The current
    bars are therefore stored in `bars`, and each week affected by a batch is re-aggregated.
    """
    folder = resolve_output_folder(spark, "stream_weekly_bars", out_dir)
    store = _open_bar_store(folder)
    weekly_table = KeyedTable(folder / "weeks", WEEK_SCHEMA, ["symbol", "week_start"])

    def recompute_weeks(messages: DataFrame, batch_id: int) -> DataFrame:
        affected_weeks = materialize(messages.select("symbol", week_start()).distinct())
        bars = store.read(
            batch_id + 1, among=affected_weeks, where=build_week_filter(messages)
        )
        return resample_bars(bars, col("week_start"))

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        _upsert(store, messages, batch_id)
        weekly_table.commit(batch_id, lambda: recompute_weeks(messages, batch_id))

    follow(
        read_feed(spark, data_dir, trigger).where(HAS_BAR_KEY),
        folder,
        process_batch,
        trigger,
    )
    return weekly_table.read()


def _open_bar_store(folder: Folder) -> KeyedTable:
    return KeyedTable(folder / "bars", STORE_SCHEMA, BAR_KEY, partitions=["week_start"])


def _upsert(store: KeyedTable, messages: DataFrame, batch_id: int) -> None:
    def merge_bars() -> DataFrame:
        batch_keys = materialize(messages.select(BAR_KEY).distinct())
        existing = store.read(
            batch_id, among=batch_keys, where=build_week_filter(batch_keys)
        ).drop("week_start")
        versions = messages.withColumn("first_fetch_id", col("fetch_id")).unionByName(
            existing
        )
        return versions.groupBy(*BAR_KEY, week_start()).agg(
            *(
                max_by(name, "fetch_id").alias(name)
                for name in (*MEASURES, "fetched_at")
            ),
            F.max("fetch_id").alias("fetch_id"),
            F.min("first_fetch_id").alias("first_fetch_id"),
        )

    store.commit(batch_id, merge_bars)
