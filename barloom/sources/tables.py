"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

MEASURES = ("high", "low", "open", "close", "volume", "adj_close")
PRICE_MEASURES = ("high", "low", "open", "close", "adj_close")

BAR_SCHEMA = "symbol string, ts timestamp_ntz, " + ", ".join(
    f"{name} double" for name in MEASURES
)

SCHEMAS = {
    "bars": f"{BAR_SCHEMA}, fetch_id bigint",
    "bar_feed": f"fetch_id bigint, fetched_at timestamp_ntz, {BAR_SCHEMA}",
    "downloads": """
        fetch_id bigint, fetched_at timestamp_ntz, symbol string, start_date date, end_date date,
        status int, body string""",
    "pairs": "pair_id bigint, symbol string, pair_symbol string",
    "studies": """
        study_id bigint, symbol string, pair_symbol string, start_date date, end_date date,
        measure string, windows array<int>, long_window int, short_window int, capital double,
        order_size int, train_share double, test_share double""",
    "study_settings": """
        study_id bigint, epochs int, batch_size int, rerun_long_window int,
        rerun_short_window int""",
    "listings": "symbol string, issuer string, sector string, peer_group_id bigint",
    "networks": "symbol string, weights array<double>",
    "supplied_signals": """
        signal_id bigint, symbol string, strategy string, ts timestamp_ntz, signal int""",
    "market_days": "market_day date",
}


def get_table_name(name: str) -> str:
    """Return a table's file or folder name within a data folder."""
    return f"{name}.parquet"


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{get_table_name(name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding file reads for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
