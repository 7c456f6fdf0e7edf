"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from barloom.operators.shuffles import repartition_if_needed
from barloom.sources.folders import materialize

# Maximum number of hot keys to broadcast, and to inline in an IN filter.
BROADCAST_KEYS = 10_000
FILTER_KEYS = 100
# Maximum rows of a narrow lookup to broadcast instead of shuffling the large table.
BROADCAST_ROWS = 500_000
# Maximum lookup rows per key that a task should join each of its rows to.
FAN_OUT = 256
# Maximum size of the hashed-key bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task.

    `table` holds the number of `parts` to split each key into, and the `spread_by` columns
    distinguish rows within a key. Small key sets also get an `is_hot` predicate, which unlike a
    join can be pushed down to the scan. A table too large to broadcast is itself joined by salting
    its `hottest` keys, so no unsalted key has more than a ten-thousandth of the rows.
    """

    table: DataFrame
    keys: list[str]
    spread_by: list[str]
    most_parts: int
    is_hot: Column | None = None
    hottest: HotKeys | None = None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> HotKeys | None:
        """Evaluate a narrow table of `keys` and `parts`. Return None if no key needs splitting."""
        table = table.where("parts > 1").dropna(subset=list(keys))
        top_keys = table.orderBy(desc("parts")).limit(BROADCAST_KEYS).toArrow()
        if top_keys.num_rows == 0:
            return None
        broadcast_df = broadcast(
            table.sparkSession.createDataFrame(top_keys, table.schema)
        )
        hottest = cls(
            broadcast_df, list(keys), list(spread_by), top_keys["parts"][0].as_py()
        )
        if top_keys.num_rows == BROADCAST_KEYS:
            return replace(hottest, table=materialize(table), hottest=hottest)
        values = top_keys[keys[0]].to_pylist()
        if (
            len(keys) == 1
            and len(values) <= FILTER_KEYS
            and isinstance(values[0], (str, int))
        ):
            return replace(hottest, is_hot=col(keys[0]).isin(values))
        return hottest

    @classmethod
    def counted(
        cls, rows: DataFrame, keys: Sequence[str], limit: int
    ) -> HotKeys | None:
        """Find the keys with more than `limit` rows."""
        part_counts = rows.groupBy(*keys).agg(ceil(count("*") / limit).alias("parts"))
        return cls.of(part_counts, keys, spread_by=rows.columns)

    def only(self, rows: DataFrame) -> DataFrame:
        """Keep only the rows with a hot key."""
        if self.is_hot is not None:
            return rows.where(self.is_hot)
        return salted_join(rows, self.table, self.keys, self.hottest, "semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Filter out the rows with a hot key."""
        if self.is_hot is not None:
            return rows.where(~self.is_hot)
        return salted_join(rows, self.table, self.keys, self.hottest, "anti")

    def attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Left join `columns` from the hot key table. They are null for all other keys."""
        lookup_df = self.table.select(*self.keys, *columns)
        return salted_join(rows, lookup_df, self.keys, self.hottest, "left")


def scatter(rows: DataFrame, hot_keys: HotKeys | None, salt_col: str) -> DataFrame:
    """Add a salt column that assigns each row to one of its key's parts.

    The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    if hot_keys is None:
        return rows.withColumn(salt_col, lit(0))
    salt = pmod(xxhash64(*hot_keys.spread_by), "parts")
    return (
        hot_keys.attach(rows, "parts")
        .withColumn(salt_col, zeroifnull(salt))
        .drop("parts")
    )


def replicate_hot_keys(
    lookup_df: DataFrame, hot_keys: HotKeys | None, salt_col: str
) -> DataFrame:
    """Replicate each lookup row for every salt value of its key, to match `scatter` output."""
    if hot_keys is None:
        return lookup_df.withColumn(salt_col, lit(0))
    max_salts = hot_keys.table.select(
        *hot_keys.keys, (col("parts") - 1).alias(salt_col)
    )
    salt_values = explode(sequence(lit(0), zeroifnull(salt_col)))
    return lookup_df.join(max_salts, hot_keys.keys, "left").withColumn(
        salt_col, salt_values
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting `hot_keys` to reduce skew.

    If `tasks` is set, a small lookup is broadcast to avoid a shuffle. With a larger lookup, the
    rows are repartitioned into `tasks` partitions.
    """
    on = list(on)
    if tasks is not None and lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), on, how)
    if hot_keys is None:
        return repartition_if_needed(rows, tasks, *on).join(lookup_df, on, how)
    salted = repartition_if_needed(scatter(rows, hot_keys, "salt"), tasks, *on, "salt")
    return salted.join(
        replicate_hot_keys(lookup_df, hot_keys, "salt"), [*on, "salt"], how
    ).drop("salt")


def fan_out_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner `salted_join` that also handles hot keys on the lookup side.

    Adaptive query execution cannot detect this skew because it only appears in the join output.
    """
    lookup_hot_keys = HotKeys.counted(lookup_df, on, FAN_OUT)
    if lookup_hot_keys is None:
        return salted_join(rows, lookup_df, on, hot_keys, tasks=tasks)
    rows = replicate_hot_keys(rows, lookup_hot_keys, "share")
    lookup_df = scatter(lookup_df, lookup_hot_keys, "share")
    return salted_join(rows, lookup_df, [*on, "share"], hot_keys, tasks=tasks).drop(
        "share"
    )


def possible_matches(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `rows` with a single-hash Bloom filter before joining the much smaller `wanted`.

    The keys of `wanted` are hashed into a broadcast bitmap of bounded size. There are no false
    negatives. False positives increase with the number of keys and are removed by the later join.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = wanted.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(mask).alias("bitmap_bits")
    )
    is_bit_set = (word_index == col("bitmap_word")) & (
        mask.bitwiseAND(col("bitmap_bits")) != 0
    )
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")
