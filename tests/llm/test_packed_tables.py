"""Packed table counts and lookups match a dictionary for any routing depth and head size."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import packed_tables
from barloom.llm.frames import SHUFFLE_CLEANUP_SETTING, materialize_with_shuffle_cleanup
from barloom.llm.packed_tables import (
    PACKET_SCHEMA,
    Aggregation,
    lookup_join,
    map_blocks,
    stable_argsort,
    store_table,
    routing_strides,
)
from tests.llm.support import column


@pytest.mark.parametrize("count", [0, 1, 2, 4096, 50_000])
@pytest.mark.parametrize("bits", [1, 20, 52, 63])
def test_stable_argsort_matches_numpy_for_any_bit_width(count, bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(rng.integers(0, 2**bits, count // 2 + 1), count)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))


@pytest.mark.parametrize("parts", [1, 128, 2048, 2049, 7500, 25_000_000])
def test_fan_out_is_bounded_for_any_partition_count(parts):
    keys = np.arange(200_000)[:, None]
    assert len(Aggregation(parts, 1).packets(keys, keys)) <= packed_tables.FAN_OUT
    strides = np.array([parts, *routing_strides(parts)])
    assert (
        strides[-1] == 1 and (strides[:-1] <= packed_tables.FAN_OUT * strides[1:]).all()
    )


@pytest.mark.parametrize(
    "fan_out, head, lanes", [(64, 0, 1), (5, 30, 2), (3, 7, 1), (5, 9999, 1)]
)
def test_aggregation_and_lookup_join_match_counter(
    split_spark, monkeypatch, fan_out, head, lanes
):
    monkeypatch.setattr(packed_tables, "FAN_OUT", fan_out)
    monkeypatch.setattr(packed_tables, "HEAD_ENTRIES", head)
    blocks = split_spark.range(0, 30, 1, 5).toDF("block")
    aggregation = Aggregation(23, key_width=2)

    def make_input_keys(block_id):
        random_keys = np.random.default_rng(block_id).integers(20, size=(40, 2))
        return [(0, 0), (0, 0), *map(tuple, random_keys)]

    def make_lookup_keys(block_id):
        return make_input_keys(block_id) + [(99, 2**62)] * (block_id % 2)

    def build_packets(block):
        keys = np.array(make_input_keys(block["block"][0].as_py()))
        return aggregation.packets(keys, np.ones((len(keys), 1), np.int64))

    def get_join_keys(block):
        return [np.array(make_lookup_keys(block["block"][0].as_py()))]

    def build_output(block, lookup_results):
        return pa.table({"block": block["block"], "found": [lookup_results[0].ravel()]})

    counts = store_table(map_blocks(blocks, build_packets, PACKET_SCHEMA), aggregation)
    joined = lookup_join(
        blocks,
        [counts],
        get_join_keys,
        build_output,
        "block long, found array<long>",
        lanes,
    )
    expected = Counter(
        key for block_id in range(30) for key in make_input_keys(block_id)
    )
    assert column(joined, "found", "block") == [
        [expected[key] for key in make_lookup_keys(n)] for n in range(30)
    ]
    head_keys = counts.head.value[0].tolist()
    assert len(head_keys) <= head and ([0, 0] in head_keys) == (head > 0)


def test_materialize_cleans_up_shuffles_and_preserves_session_config(split_spark):
    def get_shuffle_ids():
        tracker = split_spark.sparkContext._jsc.sc().env().mapOutputTracker()
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    initial_conf = split_spark.conf.getAll
    initial_shuffle_ids = get_shuffle_ids()
    df = (
        split_spark.range(100)
        .repartition(3)
        .selectExpr("id", "current_timezone() AS zone")
    )
    materialized = materialize_with_shuffle_cleanup(df)
    assert get_shuffle_ids() <= initial_shuffle_ids
    assert (
        materialized.sparkSession is split_spark
        and split_spark.conf.getAll == initial_conf
    )
    assert split_spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    assert sorted(materialized.collect()) == sorted(df.collect())
