"""Hash-partitioned integer tables, aggregated and joined as binary packets instead of rows.

A corpus has about as many n-grams as words, so one Spark row per n-gram would shuffle many times
the size of the text. Instead, each task combines its block map-side, then sends each table
partition one packet of a few bytes per key. A hot key therefore costs one entry per block. Spark
shuffles the packets, and every group is one partition or one block, both of bounded size.

A table has about as many partitions as its corpus has blocks, so an all-to-all exchange would grow
quadratically with the corpus. Above `FAN_OUT` partitions, packets are routed through *relays*. A
relay serves a subset of senders and a range of partitions: it combines their keys, about a block's
worth, and forwards them to narrower ranges. Each hop then has at most `FAN_OUT` packets per sender.

The most frequent entries of a table, its *head*, are broadcast, so blocks look them up locally.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from barloom.llm.frames import materialize_with_shuffle_cleanup
from barloom.llm.varints import pack, unpack
from barloom.settings import require

PACKET_SCHEMA = "part long, entries binary"
PART_SCHEMA = f"{PACKET_SCHEMA}, head binary"
# A lookup request from `block` to a table partition or partition range (`part`), or its response.
MESSAGE_SCHEMA = "block long, table long, part long, packet binary"
# Maximum number of packets that a block or a relay sends to one table.
FAN_OUT = 1 << 11
# Maximum number of entries in a table's broadcast head.
HEAD_ENTRIES = 1 << 18
# Fibonacci hashing multiplier: the golden ratio as a 64-bit fraction.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Content = TypeVar("Content")
Entries = tuple[np.ndarray, np.ndarray]


def routing_strides(num_partitions: int) -> list[int]:
    """Return the number of partitions per receiver at each hop. The last stride is always 1."""
    num_hops = next(n for n in count(1) if FAN_OUT**n >= num_partitions)
    fan_out = next(n for n in count(1) if n**num_hops >= num_partitions)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))]


@dataclass(frozen=True)
class TableLayout:
    """The number of partitions, key columns and value columns of a table."""

    parts: int
    key_width: int
    value_width: int

    def entries(
        self, packets: pa.Table | pa.RecordBatch, column: str = "entries"
    ) -> Entries:
        """Decode packets or materialized partitions into keys and values."""
        rows, _ = unpack(
            packets[column], self.key_width + self.value_width, ascending=True
        )
        return rows[:, : self.key_width], rows[:, self.key_width :]


@dataclass(frozen=True)
class PackedTable:
    """A materialized table with one row per partition, whose `entries` are sorted by key."""

    rows: DataFrame
    layout: TableLayout

    def as_blocks(self) -> DataFrame:
        return self.rows.selectExpr("part AS block", "entries")

    @cached_property
    def head(self) -> Broadcast:
        """A broadcast of each partition's most frequent entries, sorted by key, up to `HEAD_ENTRIES` in total."""
        packed_heads = self.rows.select("head").where("length(head) > 0").toArrow()
        keys, values = self.layout.entries(packed_heads, "head")
        order, _ = _sorted_runs(keys)
        return self.rows.sparkSession.sparkContext.broadcast(
            (keys[order], values[order])
        )


@dataclass(frozen=True)
class Aggregation:
    """A reduce-by-key aggregation that builds a table, with one reducer per value column.

    The first value column holds the key's frequency.
    """

    parts: int
    key_width: int
    reducers: Sequence[np.ufunc] = (np.add,)

    def packets(self, keys: np.ndarray, values: np.ndarray, hop: int = 0) -> pa.Table:
        """Combine one block's entries map-side and encode one packet per receiver."""
        keys, values = self.reduced(keys, values)
        order, receivers, sizes = _group_by_receiver(keys, self.parts, hop)
        entries = np.hstack([keys, values]).take(order, axis=0)
        return pa.table(
            {"part": receivers, "entries": pack(entries, sizes, ascending=True)}
        )

    def reduced(self, keys: np.ndarray, values: np.ndarray) -> Entries:
        """Return the distinct keys in ascending order, with their reduced values."""
        order, is_first = _sorted_runs(keys)
        run_starts = np.flatnonzero(is_first)
        columns = [
            f.reduceat(column[order], run_starts)
            for f, column in zip(self.reducers, values.T)
        ]
        return keys.take(order[run_starts], axis=0), np.column_stack(columns)


def store_table(
    packets: DataFrame,
    aggregation: Aggregation,
    finalize: Callable[
        [int, np.ndarray], np.ndarray
    ] = lambda partition_id, values: values,
    value_width: int = 1,
) -> PackedTable:
    """Reduce packets into a table. `finalize` maps a partition's reduced values to stored values."""
    input_layout = TableLayout(
        aggregation.parts, aggregation.key_width, len(aggregation.reducers)
    )

    def relay_packets(packets: DataFrame, hop: int, num_relays: int) -> DataFrame:
        def combine_and_forward(group: pa.Table) -> pa.Table:
            return aggregation.packets(*input_layout.entries(group), hop + 1)

        relay_id = pmod(xxhash64(spark_partition_id(), "entries"), lit(num_relays))
        grouped_packets = packets.withColumn("relay", relay_id).groupBy("part", "relay")
        return grouped_packets.applyInArrow(combine_and_forward, PACKET_SCHEMA)

    def reduce_partition(group: pa.Table) -> pa.Table:
        partition_id = group["part"][0].as_py()
        keys, values = aggregation.reduced(*input_layout.entries(group))
        entries = np.hstack([keys, finalize(partition_id, values)])
        head = entries[
            _top_k_indices(
                values[:, 0], len(range(partition_id, HEAD_ENTRIES, aggregation.parts))
            )
        ]
        packed = {
            "entries": pack(entries, ascending=True),
            "head": pack(head, ascending=True),
        }
        return pa.table({"part": [partition_id]} | packed)

    for hop, stride in enumerate(routing_strides(aggregation.parts)[:-1]):
        packets = relay_packets(packets, hop, num_relays=stride)
    rows = materialize_with_shuffle_cleanup(
        packets.groupBy("part").applyInArrow(reduce_partition, PART_SCHEMA)
    )
    return PackedTable(rows, replace(input_layout, value_width=value_width))


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to one row at a time. Each row is a whole block, so there are few calls."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from func(batch.slice(row_index, 1)).to_batches()

    return blocks.mapInArrow(map_batches, schema)


def lookup_join(
    blocks: DataFrame,
    tables: Sequence[PackedTable],
    get_join_keys: Callable[[Content], Iterable[np.ndarray]],
    build_output: Callable[[Content, list[np.ndarray]], pa.Table],
    schema: str,
    num_salts: int = 1,
    read: Callable[[pa.RecordBatch], Content] = lambda row: row,
) -> DataFrame:
    """Join materialized blocks to tables, applying `build_output` to each block and its values.

    Each block has a unique ID in `block`, and `read` decodes its row. `get_join_keys` returns its
    keys for every table, and `build_output` receives one row of values per key, with zeros for a
    missing key. If lookups far outnumber table entries, set `num_salts` to spread the requests over
    that many replicas of each partition. Responses are materialized eagerly, so their shuffle files
    are cleaned up before the blocks are shuffled.
    """
    layouts = [table.layout for table in tables]
    heads = [table.head for table in tables]
    require(
        len({layout.parts for layout in layouts}) == 1,
        "the tables must have the same parts",
    )

    def build_routings(content: Content) -> Iterator[_Routing]:
        for table_id, (layout, head, keys) in enumerate(
            zip(layouts, heads, get_join_keys(content))
        ):
            yield _Routing(keys, table_id, layout, hop=0, head=head.value)

    def build_requests(block: pa.RecordBatch) -> pa.Table:
        sender = block["block"][0].as_py()
        return pa.concat_tables(
            routing.requests(sender) for routing in build_routings(read(block))
        )

    def join_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = group.combine_chunks().to_batches()
        content = read(block)
        return build_output(
            content, [routing.values(responses) for routing in build_routings(content)]
        )

    responses = _resolve_requests(
        map_blocks(blocks, build_requests, MESSAGE_SCHEMA), tables, num_salts, hop=0
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(join_responses, schema)
    )


def _resolve_requests(
    requests: DataFrame, tables: Sequence[PackedTable], num_salts: int, hop: int
) -> DataFrame:
    """Resolve one hop's requests, directly or through relays, and materialize the responses."""
    layouts = [table.layout for table in tables]
    stride = routing_strides(layouts[0].parts)[hop]
    salt = pmod(xxhash64("block"), lit(stride * num_salts))
    if stride == 1:
        responses = _lookup_in_partitions(
            requests.withColumn("lane", salt), tables, num_salts
        )
        return materialize_with_shuffle_cleanup(responses)

    def combine_requests(group: pa.Table) -> tuple[_Routing, np.ndarray]:
        table_id = group["table"][0].as_py()
        lookup_keys, sizes = unpack(
            group["packet"], layouts[table_id].key_width, ascending=True
        )
        return _Routing(lookup_keys, table_id, layouts[table_id], hop + 1), sizes

    def forward_requests(group: pa.Table) -> pa.Table:
        return combine_requests(group)[0].requests(sender=group["relay"][0].as_py())

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        routing, sizes = combine_requests(group)
        return _build_responses(group, pack(routing.values(responses), sizes))

    routed_requests = requests.withColumn(
        "relay", col("part") * (stride * num_salts) + salt
    )
    by_relay = materialize_with_shuffle_cleanup(routed_requests).groupBy(
        "table", "relay"
    )
    next_hop_responses = _resolve_requests(
        by_relay.applyInArrow(forward_requests, MESSAGE_SCHEMA),
        tables,
        num_salts,
        hop + 1,
    )
    cogrouped = by_relay.cogroup(next_hop_responses.groupBy("table", "block"))
    return materialize_with_shuffle_cleanup(
        cogrouped.applyInArrow(relay_responses, MESSAGE_SCHEMA)
    )


def _lookup_in_partitions(
    requests: DataFrame, tables: Sequence[PackedTable], num_salts: int
) -> DataFrame:
    layouts = [table.layout for table in tables]
    group_cols = ("table", "part", "lane")

    def lookup_values(group: pa.Table, partition: pa.Table) -> pa.Table:
        if group.num_rows == 0:
            return _build_responses(group, group["packet"])
        layout = layouts[group["table"][0].as_py()]
        lookup_keys, sizes = unpack(group["packet"], layout.key_width, ascending=True)
        values, _ = _lookup_sorted(
            *layout.entries(partition), lookup_keys, is_sorted=False
        )
        return _build_responses(group, pack(values, sizes))

    all_salts = explode(sequence(lit(0).cast("long"), lit(num_salts - 1))).alias("lane")
    salted_tables = (
        table.rows.select(
            "part", "entries", lit(table_id).cast("long").alias("table"), all_salts
        )
        for table_id, table in enumerate(tables)
    )
    partitions = reduce(DataFrame.union, salted_tables).groupBy(*group_cols)
    return (
        requests.groupBy(*group_cols)
        .cogroup(partitions)
        .applyInArrow(lookup_values, MESSAGE_SCHEMA)
    )


def _build_responses(requests: pa.Table, packets: pa.Array) -> pa.Table:
    return requests.select(["block", "table", "part"]).append_column("packet", packets)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit integers.

    NumPy's sort is far faster than its argsort, so each value is tagged with its index in the low
    bits. Values too wide for that are radix sorted, least significant digit first.
    """
    index_bits = len(values).bit_length()
    indices = np.arange(len(values), dtype=np.uint64)

    def argsort_low_digit(numbers: np.ndarray) -> np.ndarray:
        tagged = numbers.view(np.uint64) << index_bits
        tagged |= indices
        tagged.sort()
        tagged &= (1 << index_bits) - 1
        return tagged.view(np.int64)

    order = argsort_low_digit(values)
    digit_bits = 64 - index_bits
    for shift in range(digit_bits, int(values.max(initial=0)).bit_length(), digit_bits):
        order = order[argsort_low_digit(values[order] >> shift)]
    return order


def _folded(keys: np.ndarray) -> np.ndarray:
    """Encode each non-negative composite key as a single integer, preserving sort order."""
    encoded = keys[:, 0]
    for column in keys.T[1:]:
        if (int(encoded.max(initial=0)) + 1) * (
            int(column.max(initial=0)) + 1
        ) >= 2**63:
            encoded, column = (
                np.unique(x, return_inverse=True)[1] for x in (encoded, column)
            )
        encoded = encoded * (column.max(initial=0) + 1) + column
    return np.ascontiguousarray(encoded)


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and a mask marking the start of each run of equal keys."""
    encoded = _folded(keys)
    order = stable_argsort(encoded)
    encoded = encoded.take(order)
    is_first = np.ones(len(keys), bool)
    np.not_equal(encoded[1:], encoded[:-1], out=is_first[1:])
    return order, is_first


def _group_by_receiver(
    keys: np.ndarray, num_partitions: int, hop: int
) -> tuple[np.ndarray, ...]:
    """Return a stable argsort of the keys by receiver, the distinct receivers and their key counts."""
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes += column.view(np.uint64)
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    for factor in (HASH_MULTIPLIER, np.uint64(num_partitions)):
        hashes *= factor
        hashes >>= 32
    hashes //= routing_strides(num_partitions)[hop]
    sizes = np.bincount(
        hashes.view(np.int64)
        - (min_receiver := int(hashes.min(initial=num_partitions)))
    )
    order = np.argsort(
        (hashes - min_receiver).astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    return order, min_receiver + np.flatnonzero(sizes), sizes[sizes > 0]


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` largest values, dropping ties that span the cutoff."""
    if len(values) <= k:
        return np.arange(len(values))
    return np.flatnonzero(values > np.partition(values, -k - 1)[-k - 1])


class _Routing:
    """Routes a block's or relay's table lookups, deduplicating keys and skipping those in the head."""

    def __init__(
        self,
        keys: np.ndarray,
        table: int,
        layout: TableLayout,
        hop: int,
        head: Entries | None = None,
    ):
        self._table, self._layout = table, layout
        self._order, self._is_first = _sorted_runs(keys)
        distinct_keys = keys.take(self._order.compress(self._is_first), axis=0)
        head = head or (distinct_keys[:0], np.zeros((0, layout.value_width), np.int64))
        self._values, is_in_head = _lookup_sorted(*head, distinct_keys, is_sorted=True)
        self._missing = np.flatnonzero(~is_in_head)
        self._asked = distinct_keys.take(self._missing, axis=0)
        self._sent, self._receivers, self._sizes = _group_by_receiver(
            self._asked, layout.parts, hop
        )

    def requests(self, sender: int) -> pa.Table:
        packets = pack(
            self._asked.take(self._sent, axis=0), self._sizes, ascending=True
        )
        header = {"block": sender, "table": self._table}
        columns = {name: np.full(len(packets), value) for name, value in header.items()}
        return pa.table(columns | {"part": self._receivers, "packet": packets})

    def values(self, responses: pa.Table) -> np.ndarray:
        """Return the values of all keys in input order, given the responses to `requests`."""
        table_responses = responses.filter(
            responses["table"].to_numpy() == self._table
        ).sort_by("part")
        fetched_values, _ = unpack(table_responses["packet"], self._layout.value_width)
        self._values[self._missing.take(self._sent)] = fetched_values
        inverse_indices = np.empty(len(self._order), np.int32)
        inverse_indices[self._order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        return self._values.take(inverse_indices, axis=0)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, is_sorted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `wanted` in sorted `keys`, returning the values (zero if missing) and a match mask.

    Searching in ascending order improves CPU cache locality, which outweighs the cost of a sort.
    """
    if len(keys) == 0:
        return np.zeros((len(wanted), values.shape[1]), np.int64), np.zeros(
            len(wanted), bool
        )
    table_keys, lookup_keys = np.split(
        _folded(np.concatenate([keys, wanted])), [len(keys)]
    )
    order = slice(None) if is_sorted else stable_argsort(lookup_keys)
    indices = np.empty(len(lookup_keys), np.int64)
    indices[order] = np.searchsorted(table_keys[:-1], lookup_keys[order])
    is_match = table_keys.take(indices) == lookup_keys
    return values.take(indices, axis=0) * is_match[:, None], is_match
