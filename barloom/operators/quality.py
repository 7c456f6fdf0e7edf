"""Data quality checks to run on the price history before a backtest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lead, lit, max_by

from barloom.functions.columns import all_finite, is_finite, alias_columns
from barloom.sources.tables import MEASURES


def audit_bars(bars: DataFrame) -> DataFrame:
    """Count each symbol's duplicate rows, restated bars, and current bars that fail a check."""
    checks = {
        "unpriced": ~is_finite("adj_close"),
        "incomplete": ~all_finite(MEASURES),
        "nonpositive": is_finite("adj_close") & (col("adj_close") <= 0),
        "inverted": all_finite(["high", "low"]) & (col("high") < col("low")),
        "negative_volume": is_finite("volume") & (col("volume") < 0),
    }
    versions = bars.groupBy("symbol", "ts", "fetch_id", *alias_columns(checks)).count()
    current_bars = versions.groupBy("symbol", "ts").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        *(max_by(check, "fetch_id").alias(check) for check in checks),
    )
    return current_bars.groupBy("symbol").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(col("copies") - col("versions")).alias("repeated_rows"),
        count("*").alias("current_bars"),
        count_if(col("versions") > 1).alias("restated_bars"),
        *(count_if(check).alias(check) for check in checks),
    )


def find_calendar_gaps(prices: DataFrame, market_days: DataFrame) -> DataFrame:
    """Find runs of consecutive market days with no price between a symbol's first and last price.

    Prices are first deduplicated by date, so the calendar bounds each window partition's size
    regardless of trading frequency. Only a symbol's missing dates are generated as gap candidates.
    """
    calendar_df = market_days.select(
        col("market_day").alias("day"), lit(1).alias("is_open")
    )
    day_window = Window.partitionBy("symbol").orderBy("day")
    return (
        prices.select("symbol", col("ts").cast("date").alias("day"))
        .distinct()
        .join(calendar_df, "day", "left")
        # Only a price on a market day ends a gap.
        .withColumns(
            {
                "run": count("is_open").over(day_window),
                "next": lead("day").over(day_window),
            }
        )
        .where("datediff(next, day) > 1")
        .selectExpr(
            "symbol",
            "run",
            "day",
            "explode(sequence(1, datediff(next, day) - 1)) AS skip",
        )
        .withColumn("day", date_add("day", "skip"))
        .join(calendar_df, "day", "left_semi")
        .groupBy("symbol", "run")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .drop("run")
    )
