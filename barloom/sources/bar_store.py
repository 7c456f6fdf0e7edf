"""Storage for current bars, cleaned once and laid out for the jobs' query patterns.

A store is a folder containing four Parquet tables and a manifest, and is published atomically.

* `short` holds the symbols that fit in one segment, bucketed by symbol and sorted by time. Symbol
  filters prune buckets, and window functions need no shuffle.
* `long` holds the remaining symbols, range-partitioned by symbol and time across files and tasks.
* `by_time` holds a copy of all bars bucketed by time, which co-locates both legs of every pair.
* `catalogue` holds per-symbol counts and bounds, so jobs need not scan the bars to compute them.

Each update creates a new *version* in `editions/<n>`, including the `changes` that produced it. Its
tables are usually an *overlay*: only the bars that differ from the last full snapshot, with the
same bucketing, so readers can merge the two without a shuffle. Versions are immutable and never
deleted, so a running job can keep reading the version it opened.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.operators import slots
from barloom.operators.bars import (
    BAR_KEY,
    PriceHistory,
    RawBars,
    current_bars,
    collect_broadcastable_symbols,
    filter_by_symbols,
    get_latest_versions,
    find_bar_upserts,
)
from barloom.operators.catalogue import build_catalogue, update_catalogue
from barloom.operators.series import StorageLayout, Series
from barloom.operators.skew import BROADCAST_KEYS, HotKeys, possible_matches
from barloom.settings import DEFAULT_MEASURE, require, segment_rows, get_rows_per_task
from barloom.sources.buckets import BucketSpec
from barloom.sources.folders import Folder, materialize, scratch_scope, temporary_table
from barloom.sources.tables import SCHEMAS

STORE_NAME = "bar_store"
MANIFEST_NAME = "manifest.json"
VERSIONS_DIR_NAME = "editions"
# Each bucket is one file and one task. It targets the rows per task, capped at this many segments.
SEGMENTS_PER_BUCKET = 64
# Maximum fraction of all bars in an overlay. Above this, a full snapshot is written instead.
MAX_OVERLAY_FRACTION = 0.2


@dataclass(frozen=True)
class Manifest:
    """The inputs of a store version and the settings that its layout depends on.

    `source` and `feed` list the ingested files. `base` is the version of the last full snapshot.
    `outgrown` lists the symbols that have since moved to `long`; the overlay holds all their bars.
    `bars` is the total bar count; if absent, it is computed from the catalogue.
    """

    source: str
    buckets: int
    segment_rows: int
    feed: str = ""
    edition: int = 0
    base: int = 0
    outgrown: Sequence[str] = ()
    bars: int | None = None


@dataclass(frozen=True)
class BarStore(PriceHistory):
    """One version of a bar store, optionally filtered to `symbols`."""

    folder: Folder
    manifest: Manifest
    symbols: frozenset[str] | None = None

    @classmethod
    def within(cls, parent: Folder, version: int | None = None) -> BarStore | None:
        """Open a data folder's store at `version` (default: latest), or return None if it has none.

        Only the manifest is read.
        """
        folder = parent / STORE_NAME
        if not folder.exists():
            return None
        versions = [
            0,
            *(
                int(name)
                for name in (folder / VERSIONS_DIR_NAME).names()
                if name.isdigit()
            ),
        ]
        version = max(versions) if version is None else version
        require(version in versions, f"{folder.path} has no edition {version}")
        manifest_json = _get_version_folder(folder, version).read_text(MANIFEST_NAME)
        return cls(folder, Manifest(**json.loads(manifest_json)))

    @classmethod
    def write(cls, raw_bars: DataFrame, parent: Folder, source: str = "") -> BarStore:
        """Read and clean `raw_bars` once, and write them to a new store in the data folder.

        `source` is the raw file listing, which readers use to detect a stale store.
        """
        cleaned_bars = RawBars(raw_bars).current()
        with parent.drafting(STORE_NAME) as staging, temporary_table(
            cleaned_bars
        ) as bars:
            catalogue, total_bars = _write_catalogue(build_catalogue(bars), staging)
            num_buckets = _bucket_count(bars, total_bars)
            manifest = Manifest(
                source, num_buckets, segment_rows(parent.spark), bars=total_bars
            )
            _write_tables(bars, catalogue, total_bars, staging, manifest)
        return cls(parent / STORE_NAME, manifest)

    def updated(self, incoming: DataFrame, **file_listings: str) -> BarStore:
        """Write the next version, upserting the `incoming` bars that are new or were fetched later.

        `file_listings` may override the manifest's `source` and `feed`. Incoming bars may be
        duplicated, out of order or already stored. Bars with a null symbol or time are dropped.
        """
        require(self.symbols is None, "only a whole store can take in bars")
        version = self.manifest.edition + 1
        with scratch_scope(), (self.folder / VERSIONS_DIR_NAME).drafting(
            str(version)
        ) as staging:
            staging.publish("changes", self._changes_by(incoming))
            changes = staging.table("changes")
            updated_catalogue = update_catalogue(self.catalogue, self, changes)
            catalogue, total_bars = _write_catalogue(updated_catalogue, staging)
            manifest = replace(
                self.manifest, edition=version, bars=total_bars, **file_listings
            )
            bars, manifest = self._next_tables(
                changes.drop("replaces"), catalogue, total_bars, manifest
            )
            _write_tables(
                materialize(current_bars(bars)),
                catalogue,
                total_bars,
                staging,
                manifest,
            )
        return BarStore(self.folder, manifest)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The stored per-symbol statistics, as computed by `build_catalogue`."""
        return self._own(self._layers[-1].table("catalogue"))

    def changes(self) -> DataFrame:
        """Return the bars upserted in this version, each with the bar it `replaces`, if any."""
        if self.manifest.edition == 0:
            empty_df = self.folder.spark.createDataFrame([], SCHEMAS["bars"]).limit(0)
            return find_bar_upserts(empty_df, empty_df)
        return self._own(self._layers[-1].table("changes"))

    def only(self, symbols: Sequence[str]) -> BarStore:
        selected = frozenset(symbols)
        return replace(
            self, symbols=selected if self.symbols is None else selected & self.symbols
        )

    def current(self) -> DataFrame:
        short, long = self._by_symbol
        return short if long is None else short.unionByName(long)

    def series(self) -> Series:
        (short, long), oversized = self._by_symbol, _find_oversized_symbols(
            self.catalogue
        )
        if (
            oversized is not None
            and segment_rows(self.folder.spark) < self.manifest.segment_rows
        ):
            oversized_bars = oversized.only(short)
            short = oversized.without(short)
            long = oversized_bars if long is None else long.unionByName(oversized_bars)
        # Every time bucket contains every symbol, so `by_time` is too costly for a symbol subset.
        by_time = None
        if self.symbols is None and all(
            (layer / "by_time").exists() for layer in self._layers
        ):
            by_time = self._merged("by_time", _bucket_by_time(self.manifest.buckets))
        layout = StorageLayout(short, long, by_time, self.manifest.buckets)
        has_bar_count = self.symbols is None and self.manifest.bars is not None
        bar_count = self.manifest.bars if has_bar_count else _count_bars(self.catalogue)
        return Series(self.current(), ("symbol",), "ts", oversized, layout, bar_count)

    def date_bounds(self, measure: str = DEFAULT_MEASURE) -> DataFrame:
        return self.catalogue.select("symbol", f"{measure}.*").where("n > 0")

    @cached_property
    def _layers(self) -> list[Folder]:
        """The folder of the last full snapshot, followed by the overlay folder, if any."""
        versions = sorted({self.manifest.base, self.manifest.edition})
        return [_get_version_folder(self.folder, version) for version in versions]

    @cached_property
    def _by_symbol(self) -> tuple[DataFrame, DataFrame | None]:
        """The `short` and `long` bars. The latter is None if no selected symbol is long."""
        short = self._merged("short", _bucket_by_symbol(self.manifest.buckets))
        if self.manifest.outgrown:
            short = short.where(~col("symbol").isin(list(self.manifest.outgrown)))
        long_dfs = [
            df
            for layer in self._layers
            for df in _read_unbucketed_tables(layer, "long")
        ]
        is_long = col("stored_bars") > self.manifest.segment_rows
        if not long_dfs or (
            self.symbols is not None and self.catalogue.where(is_long).isEmpty()
        ):
            return self._own(short), None
        return self._own(short), self._own(reduce(_apply_overlay, long_dfs))

    def _merged(self, name: str, bucket_spec: BucketSpec) -> DataFrame:
        """Return a bucketed table's current bars, merging its layers without a shuffle."""
        layers = [
            bucket_spec.read(layer / name, SCHEMAS["bars"]) for layer in self._layers
        ]
        if len(layers) == 1:
            return layers[0]
        # Spark preserves bucketing across a union of filtered scans only if the key is aliased.
        base, overlay = (df.withColumnRenamed(bucket_spec.key, "lane") for df in layers)
        merged = get_latest_versions(
            base.unionByName(overlay), ["lane", bucket_spec.then_by]
        )
        return merged.withColumnRenamed("lane", bucket_spec.key).select(
            layers[0].columns
        )

    def _changes_by(self, incoming: DataFrame) -> DataFrame:
        """Find the upserts in `incoming`. Appending to a series reads none of its stored bars."""
        incoming = materialize(current_bars(incoming.select(self.current().columns)))
        starts = incoming.groupBy("symbol").agg(F.min("ts").alias("since"))
        overlaps = materialize(
            starts.join(self.catalogue, "symbol")
            .where("since <= last_ts")
            .select(starts.columns)
        )
        min_ts = lit(overlaps.agg(F.min("since").cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
        existing = (
            self.narrowed(overlaps, "symbol").current().where(col("ts") >= min_ts)
        )
        return find_bar_upserts(incoming, possible_matches(existing, incoming, BAR_KEY))

    def _next_tables(
        self,
        upserts: DataFrame,
        catalogue: DataFrame,
        total_bars: int,
        manifest: Manifest,
    ) -> tuple[DataFrame, Manifest]:
        """Return the bars (before deduplication) and manifest for the next overlay or snapshot."""
        segment_size = segment_rows(self.folder.spark)
        is_long = col("stored_bars") > segment_size
        newly_long = catalogue.where(is_long).join(
            self.catalogue.where(~is_long), "symbol", "left_semi"
        )
        to_migrate = collect_broadcastable_symbols(newly_long, "symbol")
        can_broadcast = (
            to_migrate is not None
            and len(to_migrate) + len(manifest.outgrown) <= BROADCAST_KEYS
        )
        if can_broadcast and segment_size == manifest.segment_rows:
            prev_overlay_dfs = [
                df
                for layer in self._layers[1:]
                for df in _read_unbucketed_tables(layer, "short", "long")
            ]
            migrated_dfs = [self.only(to_migrate).current()] if to_migrate else []
            overlay = reduce(
                DataFrame.unionByName, [upserts, *prev_overlay_dfs, *migrated_dfs]
            )
            if overlay.count() <= MAX_OVERLAY_FRACTION * total_bars:
                return overlay, replace(
                    manifest, outgrown=sorted([*manifest.outgrown, *to_migrate])
                )
        snapshot_fields = {
            "buckets": _bucket_count(upserts, total_bars),
            "segment_rows": segment_size,
            "outgrown": (),
        }
        manifest = replace(manifest, base=manifest.edition, **snapshot_fields)
        return self.current().unionByName(upserts), manifest

    def _own(self, df: DataFrame) -> DataFrame:
        if self.symbols is None:
            return df
        # Bucket pruning requires literal symbols, and only helps with fewer symbols than buckets.
        return filter_by_symbols(
            df, sorted(self.symbols), spell_out=self.manifest.buckets
        )


def _bucket_by_symbol(num_buckets: int) -> BucketSpec:
    return BucketSpec("symbol", "ts", num_buckets)


def _bucket_by_time(num_buckets: int) -> BucketSpec:
    return BucketSpec("ts", "symbol", num_buckets)


def _get_version_folder(store_folder: Folder, version: int) -> Folder:
    return store_folder / VERSIONS_DIR_NAME / str(version) if version else store_folder


def _read_unbucketed_tables(layer: Folder, *names: str) -> list[DataFrame]:
    """Read the named tables that exist in `layer` as plain Parquet, ignoring bucketing."""
    reader = layer.spark.read.schema(SCHEMAS["bars"])
    return [
        reader.parquet((layer / name).path) for name in names if (layer / name).exists()
    ]


def _apply_overlay(base: DataFrame, overlay: DataFrame) -> DataFrame:
    return base.join(overlay, BAR_KEY, "left_anti").unionByName(overlay)


def _find_oversized_symbols(catalogue: DataFrame) -> HotKeys | None:
    stats = catalogue.selectExpr(
        "symbol", "stored_bars size", "first_ts low", "last_ts high"
    )
    return slots.find_oversized_from_stats(stats, ["symbol"], "ts")


def _bucket_count(bars: DataFrame, num_rows: int) -> int:
    """Return a bucket count that keeps buckets small and uses every core, up to Spark's limit."""
    spark = bars.sparkSession
    min_buckets = math.ceil(
        num_rows
        / min(SEGMENTS_PER_BUCKET * segment_rows(spark), get_rows_per_task(spark))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(min_buckets, spark.sparkContext.defaultParallelism), max_buckets)


def _write_catalogue(entries: DataFrame, staging: Folder) -> tuple[DataFrame, int]:
    """Write the catalogue, and return the stored table and its total bar count."""
    staging.publish("catalogue", entries)
    catalogue = staging.table("catalogue")
    return catalogue, _count_bars(catalogue)


def _count_bars(catalogue: DataFrame) -> int:
    return catalogue.agg(F.sum("stored_bars")).first()[0] or 0


def _write_tables(
    bars: DataFrame,
    catalogue: DataFrame,
    total_bars: int,
    staging: Folder,
    manifest: Manifest,
) -> None:
    _write_by_symbol(bars, catalogue, staging, manifest.buckets)
    _write_by_time(bars, total_bars, staging, manifest.buckets)
    staging.write_text(MANIFEST_NAME, json.dumps(asdict(manifest)))


def _write_by_symbol(
    bars: DataFrame, catalogue: DataFrame, staging: Folder, num_buckets: int
) -> None:
    if (oversized := _find_oversized_symbols(catalogue)) is not None:
        num_rows = oversized.table.agg(F.sum("extent.size")).first()[0]
        long = oversized.only(bars).repartitionByRange(
            _bucket_count(bars, num_rows), "symbol", "ts"
        )
        staging.publish("long", long.sortWithinPartitions("symbol", "ts"))
        bars = oversized.without(bars)
    _bucket_by_symbol(num_buckets).write(bars, staging / "short")


def _write_by_time(
    bars: DataFrame, total_bars: int, staging: Folder, num_buckets: int
) -> None:
    """Write `by_time` unless a timestamp would skew its bucket. Pairs then use a regular join."""
    skew_threshold = max(
        total_bars / num_buckets, SEGMENTS_PER_BUCKET * segment_rows(bars.sparkSession)
    )
    if bars.groupBy("ts").count().where(col("count") > skew_threshold).isEmpty():
        _bucket_by_time(num_buckets).write(bars, staging / "by_time")
