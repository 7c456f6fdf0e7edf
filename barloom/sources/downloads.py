"""Parse raw quote service responses, which contain a header and one CSV line per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    posexplode_outer,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from barloom.sources.tables import MEASURES

HEADER = "Date,High,Low,Open,Close,Volume,Adj Close"
HTTP_OK = 200

_LINE_BREAK_PATTERN = r"\r?\n"
_HEADER_PATTERN = rf"\A{HEADER}(?:{_LINE_BREAK_PATTERN}|\z)"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2},"
_NUMERIC_FIELDS_PATTERN = r"\A[^,]*(?:,(?:null|-?[0-9]+(?:\.[0-9]+)?)?){6}\z"


def parse_download_lines(downloads: DataFrame) -> DataFrame:
    """Return one row per data line, with its `fields`, `day` and rejection `reason`, if any.

    `line_no` starts at 1 for the header. An invalid download yields one row with `line_no` 0.
    """
    download_error = when(~col("status").eqNullSafe(HTTP_OK), "status").when(
        ~col("body").rlike(_HEADER_PATTERN).eqNullSafe(True), "header"
    )
    lines = when(col("unusable").isNull(), split("body", _LINE_BREAK_PATTERN))
    line = col("line")
    day = when(line.rlike(_DATE_PREFIX_PATTERN), line.substr(1, 10).try_cast("date"))
    parse_error = (
        when(size("fields") != 1 + len(MEASURES), "field_count")
        .when(col("day").isNull(), "date")
        .when(~line.rlike(_NUMERIC_FIELDS_PATTERN), "number")
    )
    return (
        downloads.withColumn("unusable", download_error)
        .select(
            "fetch_id",
            "symbol",
            "unusable",
            posexplode_outer(lines).alias("index", "line"),
        )
        .where("unusable IS NOT NULL OR (index > 0 AND line != '')")
        .withColumns({"fields": split(line, ","), "day": day})
        .withColumn("line_no", zeroifnull(col("index") + 1))
        .withColumn("reason", coalesce("unusable", parse_error))
    )


def get_rejected_lines(downloads: DataFrame) -> DataFrame:
    """Return invalid downloads and malformed lines with their rejection reasons."""
    rejected = parse_download_lines(downloads).where("reason IS NOT NULL")
    return rejected.select("fetch_id", "line_no", "symbol", "reason", "line")


def extract_latest_bars(downloads: DataFrame) -> DataFrame:
    """Return one bar per symbol and day, from the last valid line of its latest download."""
    measure_cols = [
        col("fields")[index].try_cast("double").alias(measure)
        for index, measure in enumerate(MEASURES, start=1)
    ]
    return (
        parse_download_lines(downloads)
        .where("reason IS NULL")
        .withColumn("bar", struct("fetch_id", "line_no", *measure_cols))
        .groupBy("symbol", col("day").cast("timestamp_ntz").alias("ts"))
        .agg(F.max("bar").alias("bar"))
        .select("symbol", "ts", *(f"bar.{name}" for name in (*MEASURES, "fetch_id")))
    )
