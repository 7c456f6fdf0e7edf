"""Shared DataFrame helpers for the corpus operators. All of them run entirely in the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    least,
    lit,
    min_by,
    to_json,
    transform,
    when,
    xxhash64,
)

from barloom.sources.folders import materialize

# Maximum number of hot keys. A key outside the top N accounts for at most 1/N of the rows.
HOT_KEYS = 10_000
# Keys with fewer rows than this are not worth salting.
HOT_KEY_THRESHOLD = 100
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def make_temp_names(rows: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, appending underscores to avoid collisions with `rows`."""
    existing_columns = {name.lower() for name in rows.columns}
    while existing_columns.intersection(names):
        names = tuple(f"{name}_" for name in names)
    return list(names)


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any of the same name."""
    (struct_col,) = make_temp_names(rows, "fields")
    rows = rows.withColumn(struct_col, struct)
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def hottest(table: DataFrame, least_rows: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return the top `HOT_KEYS` entries by `rows`, skipping keys with fewer than `least_rows`."""
    return (
        table.where(col("rows") >= least_rows)
        .orderBy(desc("rows"), "key")
        .limit(HOT_KEYS)
    )


def with_lookup(
    rows: DataFrame, name: str, key: Column, table: DataFrame, spread_by: Column
) -> DataFrame:
    """Add a struct column `name` with the `table` entry matching each row's `key`, or null.

    `table` must be materialized and unique on `key`, with a `rows` column counting the input rows
    for each key. To avoid skew, hot keys are resolved with a broadcast join. Their rows are then
    salted by `spread_by` in the main join, so no single task receives all rows of a hot key.
    """
    left_key, left_salt, right_key, right_salt, hot_col, cold_col = make_temp_names(
        rows,
        "own_key",
        "own_salt",
        "their_key",
        "their_salt",
        "hot_entry",
        "cold_entry",
    )
    entry = F.struct(*table.columns)
    keys_match = col(left_key) == col(right_key)
    hot_df = hottest(table).select(col("key").alias(right_key), entry.alias(hot_col))
    salted_df = (
        rows.withColumn(left_key, key)
        .join(broadcast(hot_df), keys_match, "left")
        .withColumn(
            left_salt, when(col(hot_col).isNull(), 0).otherwise(xxhash64(spread_by))
        )
        .drop(right_key)
    )
    # A literal zero would be constant-folded, which would drop the salt from the shuffle key.
    zero_salt = least("rows", lit(0)).alias(right_salt)
    lookup_df = table.select(
        col("key").alias(right_key), zero_salt, entry.alias(cold_col)
    )
    return (
        salted_df.join(
            lookup_df, keys_match & (col(left_salt) == col(right_salt)), "left"
        )
        .withColumn(name, coalesce(hot_col, cold_col))
        .drop(left_key, left_salt, right_key, right_salt, hot_col, cold_col)
    )


def row_key() -> Column:
    """Build a document key that tolerates duplicate or null ids. Sorts by `doc_id`, nulls last."""
    return F.struct(
        col("doc_id").isNull().alias("no_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` using `decisions`, which has a `row_key` and a `kept` flag per document.

    Rows with the same id and text are deduplicated, with the other columns as the tie-breaker.
    Only rejected and duplicate keys are joined, which avoids shuffling the texts when there are
    few such keys.
    """
    (join_key,) = make_temp_names(docs, "listed_key")
    flagged_keys = materialize(
        decisions.groupBy("row_key")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .where("rows > 1 OR NOT kept")
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(col("row_key").alias(join_key))
        return docs.join(keys, row_key() == col(join_key), how)

    unique_df = join_docs(flagged_keys, "anti")
    duplicate_keys = flagged_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unique_df
    row_struct = F.struct("*")
    first_row = min_by(row_struct, to_json(row_struct)).alias("first")
    return unique_df.union(
        join_docs(duplicate_keys, "semi")
        .groupBy(row_key())
        .agg(first_row)
        .select("first.*")
    )


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the query's shuffle files as soon as it finishes.

    Shuffle cleanup is a session-level setting. The query runs in an isolated session with a copy
    of the caller's config, so the caller's other queries keep their shuffle files.
    """
    spark = rows.sparkSession
    isolated_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    isolated_session.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    return _transfer_to_session(
        materialize(_transfer_to_session(rows, isolated_session)), spark
    )


def _transfer_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    database = session.conf.get("spark.sql.globalTempDatabase")
    view = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return session.table(f"{database}.{view}").select("*")
    finally:
        session.catalog.dropGlobalTempView(view)
