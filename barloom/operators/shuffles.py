"""Repartitioning helpers that scale the number of tasks with the row count.

Spark sizes tasks by compressed bytes and never exceeds the session's number of shuffle partitions.
Prices compress to a few bytes per row, but windows widen each row and buffer it in several sorts
at once, so large shuffles are sized by row count instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod

from barloom.functions.columns import to_epoch_micros
from barloom.settings import get_rows_per_task

TIME_BUCKET_DAYS = 32
DAY_MICROSECONDS = 86_400 * 10**6


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return a partition count rounded up to a multiple of the cores, or None if one is enough."""
    min_tasks = math.ceil(num_rows / get_rows_per_task(spark))
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / cores) * cores if min_tasks > 1 else None


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, letting Spark choose the number if None."""
    return df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)


def repartition_if_needed(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of a join or aggregation, unless `tasks` is None."""
    return df if tasks is None else df.repartition(tasks, *keys)


def stretch(time_col: str = "ts", days: int = TIME_BUCKET_DAYS) -> Column:
    """Return a bucket key shared by the same time of day across `days` consecutive days.

    Each key covers at most `days` timestamps, so it distributes a long series much like the
    timestamp itself. Daily bars stay in consecutive runs, which compress about equally well
    regardless of the number of tasks.
    """
    micros = to_epoch_micros(col(time_col))
    offset = pmod(micros, lit(days * DAY_MICROSECONDS))
    # A nullable key would add a filter to one side of a join, preventing shuffle reuse.
    return coalesce(micros - offset + offset % DAY_MICROSECONDS, lit(0))
