"""Test helpers for building small tables, running reference SQL and comparing results."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.definitions import load_definition
from barloom.operators.series import Series
from barloom.sources.folders import Folder
from barloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing fields are null; NaN is kept."""
    fields = re.findall(r"(\w+) ([\w<>]+)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema((f, ARROW_TYPES[dtype]) for f, dtype in fields)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append the rows to each named table in `folder` as a new Parquet file."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_input_table(name, rows), path / f"{len(list(path.iterdir()))}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named reference query, sorting the result by `ts` if that column exists."""
    pdf = run_duckdb_query(data_dir, load_definition(name)).to_pandas()
    return pdf.sort_values("ts", ignore_index=True) if "ts" in pdf else pdf


def local(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def stored(path: Path) -> pd.DataFrame:
    return pq.read_table(path).to_pandas()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@dataclass
class ShuffleMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    read_rows: int = 0
    most_received_rows: int = 0


@contextmanager
def measured_traffic(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Collect shuffle and input metrics for tasks in this context via an event log in `folder`."""
    sc = spark.sparkContext
    log_name = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    scala_sc, jvm = sc._jsc.sc(), sc._jvm
    conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    scala_sc.listenerBus().waitUntilEmpty()
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            if task := json.loads(line).get("Task Metrics"):
                metrics.shuffled_bytes += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.shuffled_rows += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.read_rows += task["Input Metrics"]["Records Read"]
                shuffle_read_rows = task["Shuffle Read Metrics"]["Total Records Read"]
                metrics.most_received_rows = max(
                    metrics.most_received_rows, shuffle_read_rows
                )


class Stopped(Exception):
    """Raised to simulate a job interruption."""


def interrupt_before_write(path_suffix: str):
    """Return a context that interrupts a job before it writes the table matching `path_suffix`."""
    return _interrupt_publish(path_suffix, written=False)


def interrupt_after_write(path_suffix: str):
    return _interrupt_publish(path_suffix, written=True)


def _interrupt_publish(path_suffix: str, written: bool):
    original_publish = Folder.publish

    def patched_publish(folder: Folder, name: str, *args, **kwargs) -> None:
        should_interrupt = (folder / name).path.endswith(f"/{path_suffix}")
        if written or not should_interrupt:
            original_publish(folder, name, *args, **kwargs)
        if should_interrupt:
            raise Stopped(path_suffix)

    return mock.patch.object(Folder, "publish", patched_publish)


def days(count: int) -> pd.DatetimeIndex:
    return pd.date_range("2018-01-01", periods=count, unit="us", name="ts")


def make_price_frame(**prices) -> pd.DataFrame:
    """Build one daily price series per keyword argument, using its name as the symbol."""
    return pd.concat(
        pd.DataFrame(
            {
                "symbol": symbol,
                "ts": days(len(values)),
                "price": np.array(values, float),
            }
        )
        for symbol, values in prices.items()
    ).reset_index(drop=True)


def series(spark: SparkSession, pdf: pd.DataFrame, keys=("symbol",)) -> Series:
    """Convert `pdf` to a Spark-backed Series, with rows in random order and NaN as null."""
    shuffled = pa.Table.from_pandas(
        pdf.sample(frac=1, random_state=0), preserve_index=False
    )
    schema = from_arrow_schema(shuffled.schema, prefer_timestamp_ntz=True)
    return Series.of(spark.createDataFrame(shuffled, schema), keys)


def random_walk(seed: int, count: int, start: float = 50.0) -> np.ndarray:
    """Generate a geometric random walk with about 1% volatility per step, rounded to cents."""
    log_returns = np.random.default_rng(seed).normal(0, 0.01, count)
    return (start * np.exp(log_returns.cumsum())).round(2)


def assert_same_rows(actual, expected: pd.DataFrame, rtol=1e-8, atol=1e-8) -> None:
    """Assert that the columns of `expected` match, ignoring row order, with a float tolerance."""
    actual = (local(actual) if isinstance(actual, DataFrame) else actual)[
        list(expected)
    ]
    assert len(actual) == len(expected)
    float_cols = [
        name for name in expected if float in (expected[name].dtype, actual[name].dtype)
    ]
    sort_cols = [name for name in expected if name not in float_cols] + float_cols
    actual, expected = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    for name in sort_cols:
        if name in float_cols:
            actual_col = actual[name].astype(float)
            expected_col = expected[name].astype(float)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=atol, err_msg=name
            )
        else:
            both_null = actual[name].isna() & expected[name].isna()
            differs = (actual[name] != expected[name]) & ~both_null
            assert (
                not differs.any()
            ), f"{name}:\n{actual[differs]}\nshould be\n{expected[differs]}"
