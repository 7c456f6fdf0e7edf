"""Load a data folder's price history from its bar store, falling back to the raw table."""

import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.bars import PriceHistory, RawBars
from barloom.settings import require
from barloom.sources.bar_store import BarStore
from barloom.sources.folders import Folder
from barloom.sources.runs import JobRun
from barloom.sources.tables import SCHEMAS, read_table, get_table_name, get_table_path

log = logging.getLogger(__name__)


def open_history(spark: SparkSession, data_dir: str) -> PriceHistory:
    """Open a data folder's bar store, or its raw bars if the store is missing or stale."""
    store = BarStore.within(Folder(spark, data_dir))
    if store is not None:
        if is_up_to_date(store, data_dir):
            return store
        log.warning(
            "%s is behind the raw bars, and unused until refreshed", store.folder.path
        )
    return RawBars(read_table(spark, data_dir, "bars"))


def open_pinned_history(run: JobRun, data_dir: str) -> PriceHistory:
    """Open the history and pin it to `run`. Store version 0 has the same pin as its raw files."""
    history = open_history(run.spark, data_dir)
    if isinstance(history, BarStore):
        manifest = history.manifest
        suffix = (
            f"\n{manifest.feed}\nedition {manifest.edition}" if manifest.edition else ""
        )
        run.pin("bars", manifest.source + suffix)
    else:
        run.pin("bars", describe_raw_files(run.spark, data_dir))
    return history


def refreshed(store: BarStore, data_dir: str) -> BarStore:
    """Ingest new files from a data folder's `bars` and `bar_feed`, and return the updated store.

    Either table may be absent, and feed files may be added or removed. The store does not support
    deletes, so a raw table is rejected if a previously ingested file was modified or removed.
    """
    spark = store.folder.spark
    manifest = store.manifest
    source = describe_raw_files(spark, data_dir) or manifest.source
    feed = Folder(spark, get_table_path(data_dir, "bar_feed")).describe()
    error_msg = f"{store.folder.path} holds bars that {data_dir} no longer has; use a new folder"
    require(_parse_data_files(manifest.source) <= _parse_data_files(source), error_msg)
    new_files = {
        "bars": _parse_data_files(source) - _parse_data_files(manifest.source),
        "bar_feed": _parse_data_files(feed) - _parse_data_files(manifest.feed),
    }
    incoming_dfs = [
        _read_bars_from_files(spark, data_dir, name, files)
        for name, files in new_files.items()
        if files
    ]
    if not incoming_dfs:
        return store
    return store.updated(
        reduce(DataFrame.unionByName, incoming_dfs), source=source, feed=feed
    )


def describe_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Return the file listing of the raw bars table, or an empty string if it has no files."""
    return Folder(spark, get_table_path(data_dir, "bars")).describe()


def is_up_to_date(store: BarStore, data_dir: str) -> bool:
    """Return whether the raw bar files match those the store ingested, or are absent entirely."""
    source = describe_raw_files(store.folder.spark, data_dir)
    return not source or _parse_data_files(source) == _parse_data_files(
        store.manifest.source
    )


def _parse_data_files(listing: str) -> set[str]:
    """Return a file listing's lines, excluding the marker and staging files that Spark ignores."""
    hidden_pattern = re.compile(r"/(\.|_[^/=]*(/|$))")
    return {line for line in listing.splitlines() if not hidden_pattern.search(line)}


def _read_bars_from_files(
    spark: SparkSession, data_dir: str, table: str, files: set[str]
) -> DataFrame:
    """Read bars from a subset of a table's files, given as entries from `_parse_data_files`."""
    # Escape special characters, since Spark interprets paths as glob patterns.
    paths = sorted(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", line.rsplit(" ", 2)[0]) for line in files
    )
    reader = spark.read.schema(SCHEMAS["bars"])
    if paths != [get_table_name(table)]:
        reader = reader.option("basePath", get_table_path(data_dir, table))
    return reader.parquet(*(f"{str(data_dir).rstrip('/')}/{path}" for path in paths))
