"""Versioned Parquet tables with idempotent commits.

Each commit atomically adds one `version=<n>` folder. Files are never rewritten or deleted, so write
cost scales with the change rather than the table, concurrent readers are unaffected, and a step
replayed after a failure sees the same snapshot as its first attempt.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barloom.sources.folders import Folder


class AppendTable:
    """An append-only table: the union of its versions, optionally partitioned by `partitions`."""

    def __init__(self, folder: Folder, schema: str, partitions: Sequence[str] = ()):
        self.folder = folder
        self.partitions = list(partitions)
        self.schema = StructType.fromDDL(schema)

    def next_version(self) -> int:
        return sum(name.startswith("version=") for name in self.folder.names())

    def commit(self, version: int, build_df: Callable[[], DataFrame]) -> None:
        """Commit the result of `build_df` as `version`, unless that version already exists."""
        name = f"version={version}"
        if (self.folder / name).exists():
            return
        if version > 0 and not (self.folder / f"version={version - 1}").exists():
            raise ValueError(f"{self.folder.path} lacks the versions before {version}")
        df = self._to_store(version, build_df().to(self.schema))
        if self.partitions:
            df = df.hint("rebalance", *self.partitions)
        self.folder.publish(name, df, partitionBy=self.partitions or None)

    def add(self, df: DataFrame) -> None:
        """Commit `df` as the next version."""
        self.commit(self.next_version(), lambda: df)

    def read(self, before: int | None = None, *, since: int = 0) -> DataFrame:
        """Read versions from `since` (inclusive) to `before` (exclusive), defaulting to all."""
        end = self.next_version() if before is None else before
        return self.versions(range(since, end)).drop("version")

    def _to_store(self, version: int, df: DataFrame) -> DataFrame:
        return df

    def versions(self, version_numbers: Iterable[int]) -> DataFrame:
        """Read the rows stored in the given versions, including the `version` column."""
        spark = self.folder.spark
        schema = StructType([*self.schema]).add("version", "long")
        paths = [f"{self.folder.path}/version={version}" for version in version_numbers]
        if not paths:
            return (
                spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table in which each version replaces all earlier rows with the same keys.

    Version 0 is the base, which may be very large and is never copied. Every 8th version compacts
    the previous 7, every 64th the previous 63, and so on. This keeps both the number of folders
    read and the write amplification logarithmic in the number of versions.
    """

    FOLD = 8

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        partitions: Sequence[str] = (),
    ):
        super().__init__(folder, schema, partitions)
        self.keys = list(keys)

    def add_missing(self, df: DataFrame) -> None:
        """Insert the rows of `df` whose keys are not already in the table."""
        self.add(df.join(self.read(), self.keys, "left_anti"))

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
        thinned: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version `before`.

        `among`, `where` and `thinned` filter rows before versions are merged, so they must only
        use columns determined by the key. `where` also prunes partitions.
        """

        def read_filtered(version_numbers: Iterable[int]) -> DataFrame:
            df = thinned(
                self.versions(version_numbers).where(
                    lit(True) if where is None else where
                )
            )
            return df if among is None else df.join(among, among.columns, "left_semi")

        end = self.next_version() if before is None else before
        df = read_filtered(range(min(end, 1)))
        if end > 1:
            changes = read_filtered(self._covering(1, end - 1))
            df = df.join(changes, self.keys, "left_anti").unionByName(
                self._newest(changes)
            )
        return df.select(self.schema.names)

    def read_each_before(self, cutoffs: DataFrame) -> DataFrame:
        """Read the matches for each `cutoffs` row from the snapshot preceding its `before`."""
        version_numbers = {
            version
            for (end,) in cutoffs.select("before").distinct().collect()
            for version in (*range(min(end, 1)), *self._covering(1, end - 1))
        }
        df = self.versions(sorted(version_numbers)).join(
            cutoffs, cutoffs.drop("before").columns
        )
        return self._newest(df.where("version < before")).select(self.schema.names)

    def _to_store(self, version: int, df: DataFrame) -> DataFrame:
        if self._span(version) == 1:
            return df
        to_compact = self.versions(
            self._covering(version - self._span(version) + 1, version - 1)
        )
        changes = to_compact.unionByName(df.withColumn("version", lit(version)))
        return self._newest(changes).drop("version")

    def _span(self, version: int) -> int:
        """Return the number of versions compacted into `version`, including itself."""
        span = 1
        while version > 0 and version % (span * self.FOLD) == 0:
            span *= self.FOLD
        return span

    def _covering(self, first: int, last: int) -> Iterator[int]:
        """Yield the versions whose folders cover all changes from `first` through `last`."""
        while last >= first:
            yield last
            last -= self._span(last)

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(self.keys))
        return (
            changes.withColumn("newest", latest_version)
            .where("version = newest")
            .drop("newest")
        )
