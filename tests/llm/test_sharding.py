"""Sharding respects weights, moves few rows when a shard is added, and assigns each row once."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id
from xxhash import xxh64_intdigest

from barloom.llm import queries
from barloom.llm.sharding import rendezvous_shard, with_shards, write_shards
from barloom.settings import SEGMENT_ROWS_SETTING
from barloom.sources.folders import Folder
from tests.llm.support import collect_sorted, documents, read_input_table, table
from tests.support import stored


def compute_shard_assignments(spark, *weight_lists):
    columns = [
        rendezvous_shard(col("id"), w).alias(str(n)) for n, w in enumerate(weight_lists)
    ]
    return spark.range(40_000).select(*columns).toPandas().to_numpy().T


def has_contiguous_slots(rows) -> bool:
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    (shards,) = compute_shard_assignments(spark, [1, 2, 0, 5])
    np.testing.assert_allclose(
        8 * np.bincount(shards) / len(shards), [1, 2, 0, 5], atol=0.08
    )


def test_rows_move_only_into_or_out_of_changed_shard(spark):
    base, added, removed, reweighted = compute_shard_assignments(
        spark, [1, 1, 1, 1], [1, 1, 1, 1, 1], [1, 0, 1, 1], [1, 1, 3, 1]
    )
    assert set(added[added != base]) == {4}
    assert (added != base).mean() == pytest.approx(0.2, abs=0.01)
    assert set(base[removed != base]) == {1} and 1 not in removed
    assert set(reweighted[reweighted != base]) == {2}


def test_hot_key_slots_are_independent_of_partition_size(spark, split_spark):
    texts = ["hot" if n % 3 else str(n) for n in range(1500)]
    default_result, split_result = (
        with_shards(documents(session, texts), [1, 1, 2], key=col("text"))
        for session in (spark, split_spark)
    )
    rows = split_result.toPandas()
    assert collect_sorted(default_result) == collect_sorted(
        split_result
    ) and has_contiguous_slots(rows)
    assert rows[rows.text == "hot"].shard.nunique() == 1


def test_slot_assignment_distributes_null_ids_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = table(session, "documents", [(None, str(n)) for n in range(1500)])
    rows = with_shards(docs, [1]).withColumn("task", spark_partition_id()).toPandas()
    assert has_contiguous_slots(rows) and rows.task.value_counts().max() < len(rows) / 2


def test_edge_case_rows_round_trip_through_shard_files(spark, odd_docs, tmp_path):
    written = write_shards(with_shards(odd_docs, [1, 1]), Folder(spark, tmp_path))
    assert collect_sorted(written.drop("shard", "slot")) == collect_sorted(odd_docs)
    assert has_contiguous_slots(written.select("shard", "slot").toPandas())
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert files and all(stored(file).slot.is_monotonic_increasing for file in files)


def test_empty_input_writes_no_rows(spark, no_docs, tmp_path):
    assert write_shards(with_shards(no_docs, [1]), Folder(spark, tmp_path)).count() == 0


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), weights)


def test_manifest_lists_size_and_checksum_of_every_document(spark, small_dir):
    rows = queries.shard_manifest(spark, small_dir).orderBy("doc_id").toPandas()
    texts = [text.encode() for text in read_input_table(small_dir, "documents").text]
    assert rows["size"].tolist() == [len(text) + 16 for text in texts]
    assert rows.text_crc32.tolist() == [zlib.crc32(text) for text in texts]
    assert rows.shard.between(0, 39).all() and has_contiguous_slots(rows)
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) <= {40}


def spark_hash(*values: bytes) -> int:
    """Return Spark's XXH64 of the values as an unsigned integer. Each hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return seed


def test_shards_and_slots_match_reference_rendezvous_hashing(split_spark):
    weights, docs_by_shard = [1.0, 3.0, 0.0, 0.5], {}
    for doc_id in range(700):
        key = str(doc_id).encode()
        hashes = (
            spark_hash(key, shard.to_bytes(4, "little")) >> 12 for shard in range(4)
        )
        scores = [
            -weight / math.log((h + 0.5) / 2**52) for weight, h in zip(weights, hashes)
        ]
        docs_by_shard.setdefault(scores.index(max(scores)), []).append(
            (spark_hash(b"slot", key), doc_id)
        )
    expected = [
        (doc_id, shard, slot)
        for shard, shard_docs in docs_by_shard.items()
        for slot, (_, doc_id) in enumerate(sorted(shard_docs))
    ]
    actual = with_shards(documents(split_spark, ["text"] * 700), weights)
    assert sorted(actual.select("doc_id", "shard", "slot").collect()) == sorted(
        expected
    )


def test_slot_assignment_distributes_duplicate_ids_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = table(session, "documents", [(7, f"text {n}") for n in range(3000)])
    rows = (
        with_shards(docs, [1.0, 1.0])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(rows.slot) == list(range(3000)) and rows.task.value_counts().max() < 1500
    )
