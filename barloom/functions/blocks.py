"""Helpers for applying NumPy functions to blocks: size-bounded groups of rows built by Spark."""

import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    floor,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

TASKS_PER_CORE = 2


def get_task_count(df: DataFrame) -> int:
    """Return the task count for blocks. They are CPU-heavy per byte, so Spark would use too few."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * cores
    )


def make_group_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an aggregate UDF that passes a bounded group's columns to `func` as NumPy arrays.

    Nulls are passed as NaN. `func` must return the result struct as a dictionary.
    """

    def aggregate_group(*columns: pa.Array) -> dict:
        return func(*(column.to_numpy(zero_copy_only=False) for column in columns))

    return arrow_udf(aggregate_group, result_type)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    extra_keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Group by `keys` and `extra_keys`, and apply `func` to each size-bounded group.

    The output has the `keys` columns followed by the fields of the records that `func` returns.
    """
    record_schema, keys = StructType.fromDDL(schema), list(keys)
    record_type = to_arrow_type(record_schema)

    def process_group(group: pa.Table) -> pa.Table:
        records = pa.array(list(func(group)), record_type)
        key_table = group.select(keys).take(pa.repeat(0, len(records)))
        return pa.table(
            [*key_table.columns, *records.flatten()], [*keys, *record_schema.names]
        )

    output_schema = StructType([*df.select(keys).schema.toNullable(), *record_schema])
    return df.groupBy(*keys, *extra_keys).applyInArrow(process_group, output_schema)


def pack_columns(
    columns: Sequence[str | Column], where: Column | None = None
) -> Column:
    """Aggregate a group's numeric columns into a flat row-major array. Row order is undefined."""
    row = array(*columns).cast("array<double>")
    return flatten(collect_list(row if where is None else when(where, row)))


def make_block_udf(
    func: Callable, result_type: str | DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row, where each row holds a packed block.

    Arrays of doubles are passed as zero-copy NumPy arrays, and structs as dictionaries.
    """
    return make_batch_udf(
        lambda blocks: [func(*block) for block in blocks], result_type
    )


def make_batch_udf(
    func: Callable, result_type: str | DataType
) -> Callable[..., Column]:
    """Like `make_block_udf`, but `func` maps an Arrow batch's argument lists to a result list."""
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = [[_unpack(scalar) for scalar in row] for row in zip(*columns)]
        return pa.array(func(blocks), arrow_type)

    # The UDF is deterministic; the flag only stops Spark from duplicating the call into a filter.
    return arrow_udf(process_batch, spark_type).asNondeterministic()


def _unpack(scalar: pa.Scalar):
    if not scalar.is_valid:
        return None
    if isinstance(scalar, pa.StructScalar):
        return {name: _unpack(field) for name, field in scalar.items()}
    if isinstance(scalar, pa.ListScalar):
        is_vector = pa.types.is_floating(scalar.values.type)
        return (
            scalar.values.to_numpy()
            if is_vector
            else [_unpack(item) for item in scalar.values]
        )
    return scalar.as_py()


def merge_blocks(
    df: DataFrame,
    keys: Sequence[str],
    merge_func: Callable,
    max_blocks: int,
    fan_in: int = 64,
) -> DataFrame:
    """Merge the `summary` values of all numbered blocks into one per key.

    Uses a tree reduction, so no task receives more than `fan_in` summaries per key. Summaries are
    merged in `block` order, so floating-point rounding does not depend on arrival order.
    """
    merge_udf = make_block_udf(merge_func, df.schema["summary"].dataType)
    sorted_summaries = sort_array(collect_list(struct("block", "summary")))["summary"]
    while max_blocks > 1:
        df = (
            df.groupBy(*keys, floor(col("block") / fan_in).alias("parent"))
            .agg(sorted_summaries.alias("summaries"))
            .select(
                *keys,
                col("parent").alias("block"),
                merge_udf("summaries").alias("summary")
            )
        )
        max_blocks = math.ceil(max_blocks / fan_in)
    return df.drop("block")
