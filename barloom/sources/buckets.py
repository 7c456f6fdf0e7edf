"""Read and write bucketed, sorted Parquet folders whose bucketing is reusable across sessions."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` files, hash-bucketed by `key` and each sorted by `key` and `then_by`.

    This lets Spark prune buckets when filtering on the key, and run aggregations and window
    functions over that key without a shuffle.
    """

    key: str
    then_by: str
    count: int

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write `df` as bucketed Parquet to the new `folder`."""
        writer = df.repartition(self.count, self.key).write
        writer = writer.bucketBy(self.count, self.key).sortBy(self.key, self.then_by)
        with _temp_external_table(folder.spark) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder.address)

    def read(self, folder: Folder, schema: str) -> DataFrame:
        """Read the output of `write` as a bucketed table, even if the folder has since moved."""
        escaped_path = folder.address.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_external_table(folder.spark) as table_name:
            folder.spark.sql(f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}, {self.then_by})
                INTO {self.count} BUCKETS LOCATION '{escaped_path}'""")
            return folder.spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only reads bucketing metadata from its catalog.

    The table is dropped on exit. As it is external, its files and DataFrames remain usable.
    """
    table_name = f"barloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
