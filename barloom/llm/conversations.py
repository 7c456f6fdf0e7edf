"""Detect faults in conversations and repair their structure with minimum-cost edits.

Each turn is labelled with the first fault that applies: *blank* if it is empty or only ASCII
whitespace, *duplicate* if an earlier turn in the conversation has the same role and text, or
*truncated* if its last non-whitespace character is not one of `.!?`. The edits are: keep a turn
(cost 0), reassign its role (2), delete it (3, mandatory for blanks and duplicates), and insert an
empty turn (2). Retaining a truncated turn costs 1 extra. Among the minimum-cost edit sequences that
give a valid role order, the one whose initials sort first is chosen. Those initials are the *audit*.

A conversation too large for one task is split into chunks, identified by the `piece` column. Each
chunk is solved for every pair of entry and exit states, one task combines these small summaries,
and the chunks are then repaired in parallel. Chunking does not change the cost or the audit.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    get,
    lag,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from barloom.functions.columns import case_when, alias_columns
from barloom.llm.frames import with_lookup
from barloom.llm.role_edits import (
    CROSSINGS_TYPE,
    EDITS_TYPE,
    SOUND,
    STAYING_COSTS,
    TRUNCATED,
    WORTHLESS,
    RoleOrder,
)
from barloom.llm.texts import valid_utf8_text
from barloom.operators.skew import HotKeys
from barloom.settings import segment_rows
from barloom.sources.folders import materialize

# An optional system turn, then alternating user and assistant turns, ending with the assistant.
CHAT = RoleOrder(
    opening=("system", "user"),
    following={"system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    closing=("assistant",),
    assignable=("user", "assistant"),
)
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
WHITE_SPACE, STOPS = " \t\n\v\f\r", ".!?"
# In bytes: the estimated overhead per turn, and the approximate chunk size per segment row.
TURN_WEIGHT, PIECE_WEIGHT = 256, 64
# Turns with the same number and role are range-partitioned by a text prefix of this length,
# then sorted by the full text within each partition.
DISTRIBUTION_PREFIX_LENGTH = 256
SENTINEL_CHUNK_ID = 2**63 - 1


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: unsplit ones in `whole`, and any materialized chunks in `cut`.

    Each row has the `COUNTS` columns, an `audit`, and a `repaired` array of structs with `role`,
    `text`, `source_turn` and `edit` (K for keep, R for reassign or I for insert).
    """

    whole: DataFrame
    cut: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns, with `turn` renumbered from 0. Inserts have a null source."""
        chunks = self.whole.withColumn("offset", lit(0).cast("long"))
        if self.cut is not None:
            sizes = self.cut.select(
                "conversation", "piece", size("repaired").alias("size")
            )
            offsets = sizes.withColumn(
                "offset", F.sum("size").over(_chunk_window()) - F.col("size")
            )
            chunked_df = self.cut.join(offsets, ["conversation", "piece"])
            chunks = chunks.unionByName(chunked_df.select(chunks.columns))
        exploded_df = chunks.select(
            "conversation.conv_id", "offset", posexplode("repaired")
        )
        return exploded_df.selectExpr("conv_id", "offset + pos AS turn", "col.*")

    def report(self) -> DataFrame:
        """Return the `COUNTS`, `audit` and `repaired_sha256` digest of each conversation.

        `gaps` counts skipped turn numbers, and `illegal` counts invalid role transitions between
        adjacent turns. The digest covers the `role:text` lines. Partial digests cannot be merged,
        so a single task streams through the chunks of a split conversation in batches.
        """
        lines = transform(
            "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
        )
        transcript = array_join(lines, "\n")
        digest = sha2(transcript, 256).alias("repaired_sha256")
        df = self.whole.select("conversation", *COUNTS, "audit", digest)
        if self.cut is not None:
            audits = sort_array(collect_list(struct("piece", "audit")))["audit"]
            aggs = {name: F.sum(name) for name in COUNTS} | {
                "audit": array_join(audits, "")
            }
            totals = self.cut.groupBy("conversation").agg(*alias_columns(aggs))
            df = df.unionByName(
                totals.join(_compute_digests(self.cut, transcript), "conversation")
            )
        return df.select("conversation.conv_id", *df.columns[1:])


def repair_conversations(
    turns: DataFrame, role_order: RoleOrder = CHAT
) -> RepairResult:
    """Repair a table of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated
    as empty, and null `conv_id` values form one conversation. Repeated rows count as duplicates.
    Texts and conversations of any length are processed in full. Empty input gives an empty result.
    """
    df = turns.select(
        # Wrap the id in a struct to make joins and grouping null-safe.
        struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        valid_utf8_text().alias("text"),
    )
    chunk_bytes = PIECE_WEIGHT * segment_rows(turns.sparkSession)
    chunk_counts = df.groupBy("conversation").agg(
        ceil(F.sum(_estimate_turn_bytes()) / chunk_bytes).alias("parts")
    )
    hot_keys = HotKeys.of(chunk_counts, ["conversation"], spread_by=["turn", "text"])
    if hot_keys is None:
        return RepairResult(
            _repair_chunks(_group_small_conversations(df), role_order), None
        )
    chunks = _link_chunks(
        _split_into_chunks(_count_repeated_turns(hot_keys.only(df)), chunk_bytes),
        role_order,
    )
    unsplit_df = _repair_chunks(
        _group_small_conversations(hot_keys.without(df)), role_order
    )
    return RepairResult(unsplit_df, materialize(_repair_chunks(chunks, role_order)))


def _estimate_turn_bytes() -> Column:
    return octet_length("text") + octet_length("role") + TURN_WEIGHT


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("conversation").orderBy("piece")


def _collect_turns() -> Column:
    """Aggregate a chunk's turns into a sorted array, including each one's `fault` and `copies`."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault_conditions = (last_char == "", F.col("is_repeat"), ~last_char.isin(*STOPS))
    fault = coalesce(*map(when, fault_conditions, FAULTS)).alias("fault")
    turn = struct("turn", "role", "text", "is_repeat", fault, "copies")
    return sort_array(collect_list(turn)).alias("turns")


def _group_small_conversations(df: DataFrame) -> DataFrame:
    """Group conversations that fit in a task into one chunk each, using a single shuffle."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    repeat_cols = {
        "is_repeat": row_number().over(dedup_window) > 1,
        "copies": lit(1).cast("long"),
    }
    grouped = (
        df.repartition("conversation").withColumns(repeat_cols).groupBy("conversation")
    )
    null_turn = lit(None).cast("struct<turn: bigint, role: string>")
    boundary_cols = {"entry": lit(0), "exit": lit(-1), "before": null_turn}
    return grouped.agg(_collect_turns()).withColumns(
        {"piece": lit(SENTINEL_CHUNK_ID), **boundary_cols}
    )


def _count_repeated_turns(df: DataFrame) -> DataFrame:
    """Add `is_repeat` to large conversations, collapsing identical repeats into a `copies` count."""
    distinct_df = materialize(df.groupBy(df.columns).agg(count("*").alias("times")))
    content_key = struct("conversation", "role", sha2("text", 256).alias("digest"))
    first_turns = distinct_df.groupBy(content_key.alias("key")).agg(
        count("*").alias("rows"), F.min(struct("turn")).alias("first")
    )
    joined_df = with_lookup(
        distinct_df, "same", content_key, materialize(first_turns), F.col("turn")
    )
    is_first = "bigint(turn <=> same.first.turn)"
    stack_expr = (
        f"stack(2, false, {is_first}, true, times - {is_first}) AS (is_repeat, copies)"
    )
    return materialize(
        joined_df.selectExpr(*df.columns, stack_expr).where("copies > 0")
    )


def _split_into_chunks(turns: DataFrame, chunk_bytes: int) -> DataFrame:
    """Materialize chunks of consecutive turns, ending each conversation with an empty sentinel."""
    partition_cols = [
        "conversation",
        "turn",
        "role",
        left("text", lit(DISTRIBUTION_PREFIX_LENGTH)),
    ]
    sorted_df = turns.repartitionByRange(*partition_cols).sortWithinPartitions(
        "conversation", "turn", "role", "text", "is_repeat"
    )
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    block = expr(f"place DIV {max(chunk_bytes // TURN_WEIGHT, 1)}")
    running_bytes = F.sum(_estimate_turn_bytes()).over(
        Window.partitionBy("conversation", "block").orderBy("place")
    )
    chunks = (
        indexed_df.withColumn("block", block)
        .withColumn(
            "part", floor((running_bytes - _estimate_turn_bytes()) / chunk_bytes)
        )
        .groupBy("conversation", "block", "part")
        .agg(F.min("place").alias("piece"), _collect_turns())
        .drop("block", "part")
    )
    sentinels = indexed_df.select(
        "conversation", lit(SENTINEL_CHUNK_ID), array()
    ).distinct()
    return materialize(chunks.union(sentinels))


def _link_chunks(chunks: DataFrame, role_order: RoleOrder) -> DataFrame:
    """Add each chunk's optimal `entry` and `exit` states, and its preceding turn as `before`."""
    last_turn = try_element_at("turns", lit(-1))
    summaries = chunks.select(
        "conversation",
        "piece",
        struct(last_turn["turn"].alias("turn"), last_turn["role"].alias("role")).alias(
            "last"
        ),
        _apply_solver(role_order.crossings, CROSSINGS_TYPE, role_order).alias(
            "crossings"
        ),
    )

    def add_exit_states(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        exit_states = role_order.exits(table["crossings"].combine_chunks()).astype(
            np.int32
        )
        return table.drop_columns("crossings").append_column(
            "exit", pa.array(exit_states)
        )

    schema = summaries.drop("crossings").schema.toNullable().add("exit", "integer")
    boundaries = summaries.groupBy("conversation").applyInArrow(add_exit_states, schema)
    lag_cols = {"entry": lag("exit", default=0), "before": lag("last")}
    boundaries = boundaries.withColumns(
        {name: col.over(_chunk_window()) for name, col in lag_cols.items()}
    )
    return chunks.join(materialize(boundaries.drop("last")), ["conversation", "piece"])


def _apply_solver(
    solver: Callable, result_type: str, role_order: RoleOrder, *boundary_cols: str
) -> Column:
    """Run `solver` as an Arrow UDF on each chunk's integer-encoded turns. Texts stay in the JVM."""
    role_states = {role[0]: index for index, role in enumerate(role_order.roles, 1)}
    fault_codes = {"blank": WORTHLESS, "duplicate": WORTHLESS, "truncated": TRUNCATED}
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def encode_turn(turn: Column) -> Column:
        state = coalesce(case_when(turn["role"].substr(1, 1), role_states), lit(0))
        fault_code = coalesce(case_when(turn["fault"], fault_codes), lit(SOUND))
        return state * len(STAYING_COSTS) + fault_code

    def solve_batch(chunks: pa.Array) -> pa.Array:
        return solver(chunks).cast(arrow_type)

    turn_cols = {
        "kinds": transform("turns", encode_turn),
        "copies": F.col("turns.copies"),
    }
    chunk = struct(
        *alias_columns(turn_cols | {"closes": F.col("piece") == SENTINEL_CHUNK_ID}),
        *boundary_cols,
    )
    # The UDF is deterministic; the flag only stops the optimizer from duplicating the call.
    return arrow_udf(solve_batch, spark_type).asNondeterministic()(chunk)


def _repair_chunks(chunks: DataFrame, role_order: RoleOrder) -> DataFrame:
    def apply_edit(source_index: Column, role_id: Column) -> Column:
        turn = get("turns", source_index)
        fields = {
            "role": coalesce(get(lit(role_order.roles), role_id - 1), turn["role"]),
            "text": coalesce(turn["text"], lit("")),
            "source_turn": turn["turn"],
            "edit": when(source_index < 0, "I").when(role_id > 0, "R").otherwise("K"),
        }
        return struct(*alias_columns(fields))

    edits = _apply_solver(role_order.edits, EDITS_TYPE, role_order, "entry", "exit")
    return chunks.withColumn("edits", edits).select(
        "conversation",
        "piece",
        *alias_columns(_fault_counts(role_order)),
        "edits.cost",
        "edits.audit",
        zip_with("edits.sources", "edits.roles", apply_edit).alias("repaired"),
    )


def _fault_counts(role_order: RoleOrder) -> dict[str, Column]:
    """Build per-chunk fault counts. Including the `before` turn makes them additive over chunks."""
    allowed = [
        role[0] + successor[0]
        for role, successors in role_order.following.items()
        for successor in successors
    ]

    def sum_array(values: Column) -> Column:
        return aggregate(
            array_compact(values), lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_fault(fault: str) -> Column:
        return sum_array(
            transform(
                "turns", lambda turn: when(turn["fault"] == fault, turn["copies"])
            )
        )

    def count_illegal_transitions(turn: Column, index: Column) -> Column:
        current = turn["role"].substr(1, 1)
        previous = coalesce(get("turns", index - 1)["role"], "before.role").substr(1, 1)
        illegal_entry = when(~concat(previous, current).isin(allowed), 1).otherwise(0)
        return illegal_entry + when(
            ~concat(current, current).isin(allowed), turn["copies"] - 1
        ).otherwise(0)

    turn_ids = array_compact(array_append("turns.turn", F.col("before.turn")))
    span = try_subtract(array_max(turn_ids), array_min(turn_ids))
    gaps = when(size(turn_ids) == 0, 0).otherwise(
        span - size(array_distinct(turn_ids)) + 1
    )
    faults = {fault: count_fault(fault) for fault in FAULTS}
    return {
        "gaps": gaps,
        **faults,
        "illegal": sum_array(transform("turns", count_illegal_transitions)),
    }


def _compute_digests(chunks: DataFrame, transcript: Column) -> DataFrame:
    df = chunks.select(
        "conversation", "piece", transcript.cast("binary").alias("lines")
    )
    schema = (
        df.select("conversation").schema.toNullable().add("repaired_sha256", "string")
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conversation"], batch["lines"])
        )
        for conversation, group in groupby(rows, lambda row: row[0].as_py()):
            digest = hashlib.sha256()
            for index, lines in enumerate(
                filter(None, (lines.as_py() for _, lines in group))
            ):
                digest.update(b"\n" + lines if index else lines)
            yield pa.record_batch(
                [[conversation], [digest.hexdigest()]], schema=arrow_schema
            )

    sorted_df = df.repartition("conversation").sortWithinPartitions(
        "conversation", "piece"
    )
    return sorted_df.mapInArrow(hash_conversations, schema)
