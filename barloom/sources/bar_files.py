"""Read and write bars as CSV, JSON Lines or Parquet, partitioned by year."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from barloom.functions.columns import finite_or_null, within_dates
from barloom.sources.folders import Folder
from barloom.sources.tables import BAR_SCHEMA, MEASURES

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Options that let symbols and timestamps round-trip losslessly. By default, Spark trims CSV fields
# and writes timestamps with only millisecond precision.
FILE_FORMATS = {
    "parquet": {},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _TIMESTAMP_OPTIONS,
}
# Cap the file size: multiline CSV files are not splittable, so each is read by a single task.
ROWS_PER_FILE = 1_000_000


def repartition_by_year(bars: DataFrame) -> DataFrame:
    """Rebalance bars by year into evenly sized partitions to reduce the number of output files."""
    return bars.withColumn("year", year("ts")).hint("rebalance", "year").drop("year")


def write_bar_files(
    bars: DataFrame, parent: Folder, name: str, file_format: str
) -> None:
    """Write bars to the new folder `name`, replacing non-finite values with null."""
    measure_cols = [finite_or_null(measure).alias(measure) for measure in MEASURES]
    parent.publish(
        name,
        bars.select("symbol", "ts", *measure_cols, year("ts").alias("year")),
        file_format,
        partitionBy="year",
        maxRecordsPerFile=ROWS_PER_FILE,
        **FILE_FORMATS[file_format],
    )


def read_bar_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    start: datetime.date = datetime.date.min,
    end: datetime.date = datetime.date.max,
) -> DataFrame:
    """Read the bars dated `start` to `end` inclusive, pruning partitions for other years."""
    reader = spark.read.schema(f"{BAR_SCHEMA}, year int").options(
        **FILE_FORMATS[file_format]
    )
    return (
        reader.load(path, format=file_format)
        .where(col("year").between(start.year, end.year) & within_dates(start, end))
        .drop("year")
        # CSV reads an empty symbol as null. Symbols are never null, so restore the empty string.
        .fillna({"symbol": ""})
    )
