"""SimHash fingerprints match the reference, and pigeonring groups match an all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size
from xxhash import xxh64_intdigest

from barloom.llm import queries
from barloom.llm.components import connected_components
from barloom.llm.pigeonring import RingConfig, candidate_buckets, find_similarity_links
from barloom.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
)
from tests.llm.support import collect_sorted, read_input_table, generate_prose, table


def compute_reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a\x0bB",
        "É a b\u00a0c",
        "a b c d",
        "a " * 9,
        generate_prose(1, 70_000),
    ],
    ids=len,
)
def test_fingerprints_match_reference(text):
    assert compute_simhash(text.encode()) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pigeonring_finds_exactly_the_pairs_within_hamming_distance(distance):
    ring, rng = RingConfig(distance), random.Random(0)
    flips = [
        bits for n in range(min(distance, 2) + 1) for bits in combinations(range(64), n)
    ]
    flips += [
        rng.sample(range(64), n) for n in (distance, distance + 1) for _ in range(2000)
    ]
    xor_masks = {sum(1 << bit for bit in bits) for bits in flips}
    actual = set()
    for start in range(ring.segments):
        candidates = [
            (0, mask) for mask in xor_masks if not mask & ring.chain(start, 2)
        ]
        buckets = pa.array(np.array(candidates, np.uint64).view(np.int64).tolist())
        _, matches = ring.close_pairs(np.full(len(candidates), start), buckets)
        actual.update(matches.view(np.uint64).tolist())
    assert actual == {mask for mask in xor_masks if mask.bit_count() <= distance}


def test_splitting_oversized_buckets_preserves_connected_components(split_spark):
    rng = random.Random(1)
    ring = RingConfig(bucket_size=24)
    centres = [rng.getrandbits(64) for _ in range(40)]
    sample_specs = [(centres[0], 5)] * 900 + [(centre, 2) for centre in centres] * 5
    flips = (
        (centre, rng.sample(range(64), rng.randint(0, max_flips)))
        for centre, max_flips in sample_specs
    )
    values = sorted({centre ^ sum(1 << bit for bit in bits) for centre, bits in flips})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints = table(split_spark, "fingerprint long", zip(signed))

    assert (
        candidate_buckets(fingerprints, ring).agg(F.max(size("members"))).first()[0]
        <= 24
    )
    edges = [
        tuple(map(signed.index, edge))
        for edge in find_similarity_links(fingerprints, ring).collect()
    ]
    nodes = range(len(values))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(values, 2)
    )


def test_connected_components_contracts_long_chains_and_stars(split_spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, -leaf) for leaf in range(2, 300)]
    edges = table(
        split_spark,
        "node long, neighbour long",
        [*chain, *star, (900, 901), (901, 900)],
    )
    components = (
        connected_components(edges).groupBy("root").agg(F.min("node"), count("*"))
    )
    assert sorted(row[1:] for row in components.collect()) == [
        (-299, 299),
        (0, 301),
        (900, 2),
    ]


def test_deduplicates_edge_case_rows(odd_docs):
    deduplicated = collect_sorted(drop_near_duplicates(odd_docs))
    assert [row[0] for row in deduplicated] == [1, 3, 6, 7, 7, None]
    assert set(deduplicated) < set(collect_sorted(odd_docs))


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    docs = read_input_table(medium_dir, "documents")
    fingerprints = [compute_reference_fingerprint(text) for text in docs.text]
    components = find_connected_components(
        range(len(docs)), find_near_duplicate_pairs(fingerprints, 2)
    )
    rows = queries.near_duplicates(spark, medium_dir).orderBy("doc_id").toPandas()
    assert rows.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert rows.component_id.tolist() == docs.doc_id[list(components.values())].tolist()
    assert rows.kept.equals(rows.doc_id == rows.component_id)
    assert rows.group_size.equals(rows.groupby("component_id").doc_id.transform("size"))
