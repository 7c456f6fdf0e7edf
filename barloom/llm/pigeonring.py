"""Hamming-distance similarity join of fingerprints, using pigeonring filtering (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is
a start segment from which every chain of l consecutive segments differs in at most l * d / m bits.
Chains with an error budget below one bit must match exactly, so they serve as the blocking key.
Longer chains then prune the candidate pairs, and only the rest get a full Hamming distance check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    struct,
)

from barloom.functions.columns import case_when
from barloom.llm.components import LINK_SCHEMA, spanning_links
from barloom.llm.frames import with_lookup
from barloom.llm.texts import positions_in_runs, slice_by_size
from barloom.settings import require
from barloom.sources.folders import materialize

BITS = 64
# Number of candidate pairs a task processes before reducing their links to a spanning forest.
SLICE_PAIRS = 1 << 21


@dataclass(frozen=True)
class RingConfig:
    """Fingerprints within `max_distance` bits are linked. Buckets over `bucket_size` are split."""

    max_distance: int = 2
    bucket_size: int = 512

    def __post_init__(self):
        require(0 <= self.max_distance <= 8, "max_distance must be from 0 to 8")
        require(self.bucket_size >= 2**self.max_distance, "bucket_size is too small")

    @property
    def segments(self) -> int:
        """The minimum number of segments for which a two-segment chain must match exactly."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of `length` consecutive segments beginning at `start`."""
        segment_ids = {(start + offset) % self.segments for offset in range(length)}
        return sum(
            1 << bit
            for bit in range(BITS)
            if bit * self.segments // BITS in segment_ids
        )

    def refinements(self, mask: int) -> list[int]:
        """Return wider masks such that any linked pair matching on `mask` matches on at least one."""
        unmasked_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        num_splits = self.max_distance + 1
        return [mask | sum(unmasked_bits[i::num_splits]) for i in range(num_splits)]

    def close_pairs(self, starts: np.ndarray, buckets: pa.ListArray) -> np.ndarray:
        """Return the linked pairs within buckets whose chains begin at `starts`, as a 2 x n array."""
        sizes = buckets.value_lengths().to_numpy()
        members = buckets.flatten().to_numpy()
        starts = np.repeat(starts, sizes)
        max_offsets = np.repeat(sizes, sizes) - positions_in_runs(sizes) - 1
        chain_masks = {
            length: np.array(
                [self.chain(start, length) for start in range(self.segments)], np.uint64
            )
            for length in range(3, self.segments)
        }
        pairs = [np.empty((2, 0), np.int64)]
        indices = np.arange(len(members))
        for offset in range(1, sizes.max()):
            candidates = indices = indices[max_offsets[indices] >= offset]
            diff_bits = (members[candidates] ^ members[candidates + offset]).view(
                np.uint64
            )
            for length, masks in chain_masks.items():
                within_budget = np.bitwise_count(
                    diff_bits & masks[starts[candidates]]
                ) <= self.budget(length)
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            candidates = candidates[np.bitwise_count(diff_bits) <= self.max_distance]
            pairs.append(np.stack([members[candidates], members[candidates + offset]]))
        return np.concatenate(pairs, axis=1)


def find_similarity_links(fingerprints: DataFrame, config: RingConfig) -> DataFrame:
    """Return links that span exactly the connected components of the similarity graph.

    The input must be materialized and have distinct `fingerprint` values. Each task reduces its
    pairs to a spanning forest, so a dense cluster yields no more links than it has bucket entries.
    The links are materialized because a retried task may choose a different forest.
    """

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["start"].to_numpy()
            buckets = batch["members"]
            sizes = buckets.value_lengths().to_numpy().astype(np.int64)
            for chunk in slice_by_size(sizes**2 // 2, SLICE_PAIRS):
                yield spanning_links(*config.close_pairs(starts[chunk], buckets[chunk]))

    return materialize(
        candidate_buckets(fingerprints, config).mapInArrow(link_batches, LINK_SCHEMA)
    )


def candidate_buckets(fingerprints: DataFrame, config: RingConfig) -> DataFrame:
    """Return buckets of at most `bucket_size` `members` that match on the two segments from `start`.

    An oversized bucket is split by widening its key in `max_distance + 1` disjoint ways, and every
    linked pair still matches on at least one. Splitting always terminates, since distinct members
    cannot match on all bits.
    """
    masks = [config.chain(start, 2) for start in range(config.segments)]
    entries = fingerprints.select(
        "fingerprint", posexplode(_to_signed_longs(masks)).alias("start", "mask")
    )
    bucket_key = struct(
        "start", "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    )
    finalized_entries = []
    while True:
        bucket_sizes = entries.groupBy(bucket_key.alias("key")).agg(
            count("*").alias("rows")
        )
        oversized_buckets = materialize(
            bucket_sizes.where(col("rows") > config.bucket_size)
        )
        # The collect is bounded by the number of ways to widen the initial masks.
        masks = [
            row.mask
            for row in oversized_buckets.select("key.mask").distinct().collect()
        ]
        if not masks:
            break
        entries = with_lookup(
            entries, "crowd", bucket_key, oversized_buckets, col("fingerprint")
        )
        finalized_entries.append(entries.where("crowd IS NULL").drop("crowd"))
        refined_masks = {
            mask: _to_signed_longs(config.refinements(mask % 2**BITS)) for mask in masks
        }
        entries = materialize(entries.where("crowd IS NOT NULL").drop("crowd"))
        entries = entries.withColumn(
            "mask", explode(case_when(col("mask"), refined_masks))
        )
    return (
        reduce(DataFrame.unionByName, finalized_entries, entries)
        .groupBy(bucket_key.alias("key"))
        .agg(collect_list("fingerprint").alias("members"))
        .where(size("members") > 1)
        .select("key.start", "members")
    )


def _to_signed_longs(masks: list[int]) -> Column:
    """Reinterpret unsigned masks as an array literal of Spark's signed longs."""
    return lit(np.array(masks, np.uint64).view(np.int64))
