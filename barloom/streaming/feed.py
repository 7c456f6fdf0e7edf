"""Structured Streaming helpers for reading the bar feed in micro-batches.

Messages can arrive arbitrarily late, so a watermark could never evict state. Jobs that need to
retain full bars therefore use their own Parquet tables instead of the state store, and process each
micro-batch with the same skew-resistant operators as the batch jobs. A micro-batch writes one
version of each table and reads only earlier versions, so replaying it after a failure is idempotent.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, unix_date

from barloom.functions.columns import is_finite
from barloom.operators.bars import HAS_BAR_KEY
from barloom.settings import DEFAULT_MEASURE, is_positive_int, require
from barloom.sources.folders import Folder, scratch_scope
from barloom.sources.tables import SCHEMAS, get_table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate-limit settings for a streaming query.

    With an `interval` such as `"1 minute"`, the job keeps running; without one, it processes the
    available data and stops. `max_files` limits how many files' worth of messages it reads at a time.
    """

    interval: str | None = None
    max_files: int | None = None

    def __post_init__(self):
        require(
            self.max_files is None or is_positive_int(self.max_files),
            "max_files must be at least 1",
        )


def read_feed(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Read the `bar_feed` table as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["bar_feed"])
    if trigger.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    # The file source requires a directory or a glob. Using a glob also supports a single file.
    path = get_table_path(data_dir, "bar_feed")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def select_valid_quotes(feed: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Select messages with a symbol, a timestamp and a finite `measure`, aliased as `price`."""
    valid_df = feed.where(HAS_BAR_KEY).where(is_finite(measure))
    return valid_df.select("fetch_id", "symbol", "ts", col(measure).alias("price"))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by `fetch_id`. The state store retains every id indefinitely.

    Unlike an aggregation, streaming deduplication has no map-side combine. Duplicates are therefore
    dropped locally before the shuffle, so that a heavily repeated message cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["fetch_id"], return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["fetch_id"]
    )


def follow(
    stream: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its id, resuming from the folder's checkpoint."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .foreachBatch(scratch_scope()(process_batch))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def week_start() -> Column:
    """Return the Monday of the week containing `ts`, used to partition the streaming tables."""
    return trunc(col("ts").cast("date"), "week").alias("week_start")


def build_week_filter(batch_df: DataFrame) -> Column:
    """Build a `week_start` filter for the weeks in a batch, which are few enough to collect."""
    weeks = batch_df.select(unix_date(week_start())).distinct().collect()
    return unix_date("week_start").isin([week for (week,) in weeks])
