"""Process feed messages exactly once in `fetch_id` order, regardless of file layout.

Ids may be interleaved across files, so each micro-batch reads all available files and splits the
messages into *steps*, each covering a range of ids. Messages are written once to a `journal`
partitioned by step, and each step reads only its own partition.

A message is *late* if higher ids have already been processed. Its symbol is then *rewound*: a
dedicated step restores the symbol's state from before the message was due and replays the symbol's
journal from that point. Other symbols are unaffected, and the results match those of a feed that
arrived in order.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
)

from barloom.sources.folders import Folder, materialize, scratch_scope
from barloom.sources.stores import AppendTable, KeyedTable
from barloom.sources.tables import SCHEMAS
from barloom.streaming.feed import TriggerConfig, follow, select_valid_quotes, read_feed

STEP_SCHEMA = "batch bigint, step bigint, last_id bigint, is_late boolean"
REWIND_SCHEMA = "symbol string, to_step bigint, step bigint"


@dataclass(frozen=True)
class FeedStep:
    """One step's deduplicated messages. In a late step, `rewound` holds each symbol's `to_step`."""

    number: int
    messages: DataFrame
    rewound: DataFrame | None = None

    def state(
        self, table: KeyedTable, symbols: DataFrame, first_version: int = 0
    ) -> DataFrame:
        """Read the starting state for `symbols`. `first_version` is the version written by step 0."""
        if self.rewound is None:
            return table.read(self.number + first_version, among=symbols)
        before = (col("to_step") + first_version).alias("before")
        return table.read_each_before(self.rewound.select("symbol", before))


class OrderedFeed:
    """An ordered feed backed by the `steps`, `journal` and `rewinds` tables in an output folder.

    Each table is written before the steps that depend on it run, so a replay runs the same steps.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._rewinds = folder / "rewinds"
        self._steps = KeyedTable(folder / "steps", STEP_SCHEMA, ["step"])
        schema = f"{SCHEMAS['bar_feed']}, step bigint"
        self._journal = AppendTable(folder / "journal", schema, partitions=["step"])

    def follow(
        self,
        data_dir: str,
        measure: str,
        process_step: Callable[[FeedStep], None],
        trigger: TriggerConfig,
    ) -> None:
        """Call `process_step` for each step, sized to about `trigger.max_files` files of messages.

        A late message without a symbol, a timestamp or a finite `measure` does not cause a rewind.
        """

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            for step_number, is_late in self._record(messages, batch_id, trigger):
                with scratch_scope():
                    step_df = self._journal.read(batch_id + 1, since=batch_id).where(
                        col("step") == step_number
                    )
                    step = FeedStep(step_number, step_df.drop("step"))
                    process_step(
                        self._rewinding(step, batch_id, measure) if is_late else step
                    )

        feed = read_feed(self._folder.spark, data_dir, replace(trigger, max_files=None))
        follow(
            feed.withColumn("file", col("_metadata.file_path")),
            self._folder,
            process_batch,
            trigger,
        )

    def standing(self, table: AppendTable) -> DataFrame:
        """Read a table that has one version per step, excluding rows superseded by a rewind."""
        next_version = table.next_version()
        if not self._rewinds.exists():
            return table.read(next_version)
        applied_rewinds = self._all_rewinds().where(col("step") < next_version)
        superseded = applied_rewinds.selectExpr(
            "symbol", "explode(sequence(to_step, step - 1)) AS version"
        )
        rows = table.versions(range(next_version)).join(
            superseded, ["symbol", "version"], "left_anti"
        )
        return rows.select(table.schema.names)

    def _record(
        self, messages: DataFrame, batch_id: int, trigger: TriggerConfig
    ) -> list[tuple[int, bool]]:
        """Plan a batch's steps, write its journal and return `(step, is_late)` for each step."""
        step_count, last_id = 0, None
        if batch_id > 0:
            step_count, last_id = (
                self._steps.read(batch_id).agg(count("*"), F.max("last_id")).first()
            )
        get_new_messages = cache(lambda: self._unseen(messages, batch_id, last_id))
        id_columns = {"batch": lit(batch_id), "step": col("pos") + step_count}
        self._steps.commit(
            batch_id,
            lambda: _build_id_ranges(
                get_new_messages(), last_id, trigger.max_files
            ).withColumns(id_columns),
        )
        batch_steps = sorted(
            self._steps.read(batch_id + 1, where=col("batch") == batch_id).collect()
        )
        step_number = step_count + _get_range_index(
            [row.last_id for row in batch_steps], col("fetch_id")
        )
        self._journal.commit(
            batch_id,
            lambda: get_new_messages()
            .drop("file")
            .distinct()
            .withColumn("step", step_number),
        )
        return [(row.step, row.is_late) for row in batch_steps]

    def _unseen(
        self, messages: DataFrame, batch_id: int, last_id: int | None
    ) -> DataFrame:
        """Drop messages seen in earlier batches, scanning only the steps that could contain them."""
        if last_id is None:
            return messages
        possible_duplicates = messages.where(col("fetch_id") <= last_id)
        min_id, max_id = possible_duplicates.agg(
            F.min("fetch_id"), F.max("fetch_id")
        ).first()
        if min_id is None:
            return messages
        processed = self._journal_since(col("last_id") >= min_id, batch_id)
        processed = processed.where(col("fetch_id").between(min_id, max_id))
        return materialize(messages.distinct().join(processed, "fetch_id", "left_anti"))

    def _journal_since(self, step_filter: Column, batch_id: int) -> DataFrame:
        """Read the journal from the first step matching `step_filter` up to `batch_id` (exclusive)."""
        matching_steps = self._steps.read(batch_id).where(step_filter)
        first_batch_id, first_step = matching_steps.agg(
            F.min("batch"), F.min("step")
        ).first()
        return self._journal.read(batch_id, since=first_batch_id).where(
            col("step") >= first_step
        )

    def _rewinding(self, late_step: FeedStep, batch_id: int, measure: str) -> FeedStep:
        """Extend a late step with the journaled messages that must be replayed for its symbols."""
        partition = f"step={late_step.number}"
        if not (self._rewinds / partition).exists():
            self._rewinds.publish(
                partition, self._targets(late_step, batch_id, measure)
            )
        rewind_targets = self._rewinds.table(partition)
        if (earliest_step := rewind_targets.agg(F.min("to_step")).first()[0]) is None:
            return late_step
        journal = self._journal_since(col("step") >= earliest_step, batch_id)
        replay_df = (
            journal.join(rewind_targets, "symbol")
            .where("step >= to_step")
            .drop("step", "to_step")
        )
        return FeedStep(
            late_step.number, late_step.messages.unionByName(replay_df), rewind_targets
        )

    def _targets(self, late_step: FeedStep, batch_id: int, measure: str) -> DataFrame:
        """Return the first step to replay, `to_step`, for each symbol with a late price."""
        quotes = select_valid_quotes(late_step.messages, measure)
        min_id = lit(quotes.agg(F.min("fetch_id")).first()[0])
        prior_steps = (
            self._steps.read(batch_id).where(col("last_id") >= min_id).collect()
        )
        range_index = _get_range_index(
            [row.last_id for row in prior_steps], col("first_id")
        )
        due_df = quotes.groupBy("symbol").agg(F.min("fetch_id").alias("first_id"))
        due_df = due_df.select(
            "symbol",
            (range_index.cast("long") + late_step.number - len(prior_steps)).alias(
                "due"
            ),
        )
        if not self._rewinds.exists():
            return due_df.withColumnRenamed("due", "to_step")
        # State versions within an earlier rewind's range were never rewritten, so they are stale.
        restart_step = expr("IF(due > to_step AND due <= step, to_step, due)")
        with_rewinds = due_df.join(self._all_rewinds(), "symbol", "left")
        return with_rewinds.groupBy("symbol").agg(F.min(restart_step).alias("to_step"))

    def _all_rewinds(self) -> DataFrame:
        return self._folder.spark.read.schema(REWIND_SCHEMA).parquet(self._rewinds.path)


def _get_range_index(last_ids: Sequence[int], fetch_id: Column) -> Column:
    """Return the range index of `fetch_id`: the number of upper bounds in `last_ids` below it."""
    return size(
        F.filter(
            lit(list(last_ids)).cast("array<long>"), lambda bound: bound < fetch_id
        )
    )


def _build_id_ranges(
    messages: DataFrame, last_id: int | None, max_files: int | None
) -> DataFrame:
    """Build id ranges indexed by `pos`: any late ids first, then about `max_files` files per range."""
    boundaries = []
    if max_files is not None:
        num_ranges = math.ceil(messages.select("file").distinct().count() / max_files)
        if num_ranges > 1:
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            (boundaries,) = messages.agg(
                percentile_approx("fetch_id", quantiles)
            ).first()
    is_late = lit(False)
    if last_id is not None:
        boundaries = [last_id, *(bound for bound in boundaries if bound > last_id)]
        is_late = col("last_id") <= last_id
    # End the late range at the last processed id, so that step upper bounds never decrease.
    upper_bound = greatest(F.max("fetch_id"), lit(last_id)).alias("end")
    upper_bounds = messages.groupBy(_get_range_index(boundaries, col("fetch_id"))).agg(
        upper_bound
    )
    ranges = upper_bounds.select(
        posexplode(sort_array(collect_list("end"))).alias("pos", "last_id")
    )
    return ranges.withColumn("is_late", is_late)
