"""Resumable batch job runs that write each stage to an output folder."""

import hashlib
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder, create_scratch_folder
from barloom.sources.tables import SCHEMAS, get_table_path

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, job: str, out_dir: str | None) -> Folder:
    """Return `out_dir`, defaulting to a scratch folder that is deleted on application exit."""
    folder = (
        create_scratch_folder(spark, job) if out_dir is None else Folder(spark, out_dir)
    )
    log.info("%s writes to %s", job, folder.path)
    return folder


@contextmanager
def meanwhile(spark: SparkSession, step: Callable, *args) -> Iterator[Future]:
    """Run `step` in a background thread, so its Spark jobs run concurrently with the caller's.

    Exiting the context waits for the step and propagates any failure. The step inherits the
    caller's job group and `scratch_scope`.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step), *args
        )
        yield future
    future.result()


class JobRun:
    """A single job run. Each stage is a Parquet table that is written once, atomically.

    Rerunning the job in the same folder resumes it: completed stages are read back instead of
    recomputed. Inputs and arguments are recorded in the folder, and a rerun with different ones
    is rejected to avoid mixing old and new results.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        out_dir: str | None = None,
        arguments: object = None,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, job, out_dir)
        self.pin("job", job)
        self.pin("arguments", repr(arguments))

    def pin(self, name: str, value: str) -> None:
        """Record a value that the results depend on, or verify that it has not changed."""
        pin_folder = self.folder / "_pinned" / name
        digest = hashlib.sha256(value.encode()).hexdigest()[:16]
        if not pin_folder.names():
            pin_folder.write_text(digest, value)
        elif digest not in pin_folder.names():
            raise ValueError(
                f"{self.folder.path} holds a run with other {name}; use a new folder"
            )

    def read(self, name: str, path: str) -> DataFrame:
        """Read the input table `name` from `path` with its declared schema, and pin its files."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        self.pin(name, Folder(self.spark, path).describe())
        return df

    def read_table(self, data_dir: str, name: str) -> DataFrame:
        return self.read(name, get_table_path(data_dir, name))

    def has(self, *stages: str) -> bool:
        """Return whether all the given stages have been written."""
        return all((self.folder / name).exists() for name in stages)

    def stage(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage table `name`, calling `build_df` to create it only if it is missing."""
        stage_folder = self.folder / name
        reader = self.spark.read
        if not stage_folder.exists():
            df = build_df()
            self.folder.publish(name, df)
            reader = reader.schema(df.schema)
        return reader.parquet(stage_folder.path)

    @contextmanager
    def aside(self, name: str, build_df: Callable[[], DataFrame]) -> Iterator[None]:
        """Write the stage `name` in the background. It must not be read inside the context.

        A side output rarely saturates the cluster, so the main work can run concurrently. Exiting
        the context waits for the write and propagates any failure.
        """
        if self.has(name):
            yield
            return
        with meanwhile(self.spark, self.folder.publish, name, build_df()):
            yield
