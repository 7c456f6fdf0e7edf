"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key is assigned
to the highest-scoring shard. A shard's scores do not depend on the other shards, so adding, removing
or reweighting one moves records only into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_distinct,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from barloom.llm.frames import make_temp_names
from barloom.settings import require, segment_rows
from barloom.sources.folders import Folder


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for `key`. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so their type does not matter, and null is a valid key. A weight of
    zero disables a shard without renumbering the others. Ties go to the lower shard index.
    """
    require(
        all(0 <= weight < math.inf for weight in weights),
        "weights must be finite and >= 0",
    )
    require(any(weights), "at least one shard must have weight")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return -weight / log(uniform)

    scores = transform(
        lit([float(weight) for weight in weights]),
        lambda weight, shard: struct(
            score_shard(weight, shard).alias("bid"), (-shard).alias("rank")
        ),
    )
    return -array_max(scores)["rank"]


def with_shards(
    docs: DataFrame, weights: Sequence[float], key: Column | None = None
) -> DataFrame:
    """Add `shard` and `slot`, a gapless zero-based index per shard in deterministic shuffled order.

    `key` defaults to `doc_id`; use the text to co-locate identical texts. Slots are numbered in
    buckets of about `spark.barloom.segmentRows` rows, so no task has to hold an entire shard.

    Rows with equal or null keys share a shard. Rows are ordered by a hash of the id, which includes
    the text if any id is null or duplicated. Rows with the same id and text get consecutive slots
    in one task. Texts may be null, empty or long. Existing `shard` and `slot` columns are replaced,
    and empty input gives an empty result.
    """
    shard = rendezvous_shard(col("doc_id") if key is None else key, weights)
    sharded = docs.withColumn("shard", shard)
    counts = (count("*").alias("rows"), count_distinct("doc_id").alias("ids"))
    shard_stats = sharded.groupBy("shard").agg(*counts)
    max_rows, has_invalid_ids = shard_stats.selectExpr(
        "zeroifnull(max(rows))", "bool_or(ids < rows)"
    ).first()
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_shard = math.ceil(
        max(max_rows / segment_rows(spark), 2 * shuffle_partitions / len(weights))
    )

    # When every row has a unique id, bucket sizes can be counted without reading the text column.
    hash_cols = [col("doc_id").cast("string"), *(["text"] if has_invalid_ids else [])]
    # Buckets are ranges of the sort hash, so slots do not depend on the number of buckets.
    sort_hash = shiftrightunsigned(xxhash64(lit("slot"), *hash_cols), 32)
    bucket_col, join_col, offset_col = make_temp_names(
        sharded, "part", "counted_part", "offset"
    )
    bucket_id = col("shard").cast("long") * buckets_per_shard + shiftright(
        sort_hash * buckets_per_shard, 32
    )
    sharded = sharded.withColumn(bucket_col, bucket_id)
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    sizes = sharded.groupBy("shard", bucket_col).count()
    offsets = sizes.select(
        col(bucket_col).alias(join_col),
        (running_count - col("count")).alias(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(sort_hash, "doc_id", "text")
    )
    return (
        sharded.join(offsets, col(bucket_col) == col(join_col), "left")
        .withColumn("slot", col(offset_col) + row_number - 1)
        .drop(bucket_col, join_col, offset_col)
    )


def write_shards(sharded: DataFrame, folder: Folder, name: str = "shards") -> DataFrame:
    """Write the output of `with_shards` to the new table `name`, and return that table.

    Each shard is a `shard=<n>` partition directory of Parquet files whose rows are sorted by slot.
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    folder.publish(name, sorted_df, partitionBy="shard", compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(
        (folder / name).path
    )
