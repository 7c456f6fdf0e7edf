"""Utilities for folders and scratch tables on the cluster's shared file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Folder:
    """A folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def unused(self, prefix: str) -> Folder:
        """Return a child folder with a unique name that starts with `prefix`."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def describe(self) -> str:
        """List the name, size and modification time of each file under this path, one per line.

        The path may be a file or a glob. Names are relative, so a moved table has the same listing.
        """
        lines = []
        for match in self._files.globStatus(self._location) or []:
            parent = match.getPath().getParent().toUri()
            files = self._files.listFiles(match.getPath(), True)
            while files.hasNext():
                file = files.next()
                relative_path = parent.relativize(file.getPath().toUri()).getPath()
                lines.append(
                    f"{relative_path} {file.getLen()} {file.getModificationTime()}"
                )
        return "\n".join(sorted(lines))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file written by `write_text`."""
        stream = self._files.open((self / name)._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def table(self, name: str) -> DataFrame:
        """Read the Parquet table published as `name`."""
        return self.spark.read.parquet((self / name).path)

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options
    ) -> None:
        """Atomically write `rows` to the new child folder `name`."""
        with self.drafting(name) as staging:
            rows.write.save(staging.path, format=file_format, **options)

    @contextmanager
    def drafting(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging folder, and rename it to the new child `name` on success.

        Existing data is never overwritten, and Spark readers ignore any partial output left by
        an interrupted attempt.
        """
        staging = self.unused("_draft")
        target = self / name
        yield staging
        if target.exists() or not self._files.rename(
            staging._location, target._location
        ):
            raise FileExistsError(f"another run has written {target.path}")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then uses its warehouse folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = spark.conf.get("spark.sql.warehouse.dir")
    return Folder(spark, f"{path}/barloom")


class _ScratchFolder(Folder):
    """A temporary folder under the shared folder. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        super().__init__(spark, get_shared_folder(spark).unused(prefix).path)

    def fill(self, rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
        rows.write.parquet(self.path, partitionBy=list(partitions) or None)
        self._files.deleteOnExit(self._location)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def create(self) -> None:
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty folder under the shared folder, to be deleted when the application exits."""
    scratch = _ScratchFolder(spark, prefix)
    scratch.create()
    return Folder(spark, scratch.path)


def materialize(rows: DataFrame, *partitions: str) -> DataFrame:
    """Write `rows` to a scratch table, optionally partitioned by `partitions`, and read it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the table only if it is small, and can otherwise split
    skewed keys. The table is deleted when the application or the current `scratch_scope` exits.
    """
    scratch = _ScratchFolder(rows.sparkSession)
    materialized = scratch.fill(rows, partitions)
    if (scope := _scoped_scratch.get()) is not None:
        scope.append(scratch)
    return materialized


@contextmanager
def temporary_table(rows: DataFrame, *partitions: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table as soon as the context exits."""
    scratch = _ScratchFolder(rows.sparkSession)
    try:
        yield scratch.fill(rows, partitions)
    finally:
        scratch.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch tables on exit. All results must be written out by then."""
    scratch_folders: list[_ScratchFolder] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for scratch in scratch_folders:
            scratch.remove()
