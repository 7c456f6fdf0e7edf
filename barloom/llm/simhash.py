"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from barloom.llm.components import connected_components
from barloom.llm.frames import filter_by_decisions, row_key, with_lookup
from barloom.llm.pigeonring import BITS, RingConfig, find_similarity_links
from barloom.llm.texts import map_text_batches
from barloom.settings import is_positive_int, require
from barloom.sources.folders import materialize

HASH_SEED = 42
# Maximum number of shingles per batch, so that per-bit counts fit in a uint16.
VOTES_PER_BATCH = 60_000


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text; see `fingerprint`."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count
    each time. Text shorter than `shingle_words` forms one shingle; blank or null text hashes to 0.
    """
    require(is_positive_int(shingle_words), "shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(fingerprint_batch, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, ring: RingConfig = RingConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size`, `kept`, `row_key` per document.

    A group is a connected component of similar fingerprints. Its `component_id` is its smallest
    `doc_id`, whose row is marked `kept`. Fingerprints are deduplicated before the similarity
    search, and no links are missed.

    Null and empty texts share the fingerprint 0, and long texts are read in full. Null ids sort
    last, so `component_id` is null only if every id in the group is null. Duplicate rows get
    identical results. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(
        docs.select(
            row_key().alias("row_key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    agg_exprs = (count("*").alias("rows"), F.min("row_key").alias("first"))
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    components = connected_components(find_similarity_links(nodes, ring))

    linked_nodes = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    groups = linked_nodes.groupBy(col("root").alias("key"))
    groups = materialize(
        groups.agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))
    )
    linked_nodes = with_lookup(
        linked_nodes, "group", col("root"), groups, col("fingerprint")
    )
    group_lookup = nodes.join(
        linked_nodes.select("fingerprint", "group"), "fingerprint", "left"
    ).select(
        col("fingerprint").alias("key"),
        "rows",
        coalesce("group.first", "first").alias("first"),
        coalesce("group.rows", "rows").alias("size"),
    )

    duplicates = materialize(group_lookup.where("size > 1"))
    canonical_key = coalesce("group.first", "row_key")
    return with_lookup(
        fingerprints, "group", col("fingerprint"), duplicates, col("row_key")
    ).select(
        col("row_key.doc_id"),
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("group.size", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`."""
    return filter_by_decisions(docs, near_duplicate_groups(docs, **options))
