"""Helpers for building small test corpora. All texts, URLs and labels are synthetic."""

import random
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from barloom.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten", "ur", "sho", "pa", "ri"),
    "bb": ("zü", "gr", "öst", "ich", "bn", "wä", "dx", "fj"),
    "cc": ("да", "но", "ви", "сть", "ру", "же", "мо", "лы"),
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "rows",
        "salt",
        "part",
        "offset",
        "count",
        "first",
        "fields",
        "found",
        "cell",
        "row",
    ),
    *(
        "own_key",
        "their_key",
        "hot_entry",
        "listed_key",
        "row_key",
        "original",
        "metadata",
    ),
    *(
        "Score",
        "kept",
        "matches",
        "topic",
        "weight",
        "copies",
        "fingerprint",
        "content",
        "a.b",
    ),
    *("quality", "n_tokens", "block", "learn", "host", "rule", "verdict", "lang_pred"),
    *("secrets", "phrase", "word", "n", "conversation", "piece", "is_repeat", "terms"),
)


def generate_prose(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls in each column, blank and very long texts, ties and duplicates."""
    return [
        (1, generate_prose(1, 60), "aa", "web", 1),
        (1, generate_prose(1, 60), "aa", "web", 1),
        (2, generate_prose(1, 60), None, None, None),
        (3, None, "aa", "web", 3),
        (4, "", "bb", "news", 0),
        (5, " \t\r\n", "bb", "news", 4),
        (6, generate_prose(6, 120_000, "bb"), "bb", "news", -1),
        (7, generate_prose(7, 50), "aa", "web", 7),
        (7, generate_prose(8, 50), "aa", "web", 8),
        (None, generate_prose(9, 40, "cc"), "cc", "web", 9),
        (None, None, None, None, None),
    ]


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a corpus DataFrame from tuples, filling omitted trailing columns with null."""
    schema = DataType.fromDDL(SCHEMAS.get(name, name))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def read_input_table(data_dir: str, name: str) -> pd.DataFrame:
    arrow_table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pandas()


def run_reference_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).df()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
