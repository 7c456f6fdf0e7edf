"""As-of lookups of arbitrary timestamps in a price series.

A range join compares each timestamp with every price of its symbol, which is quadratic for a symbol
with both a long history and many lookups. Instead, the timestamps are merged into the series, and
running aggregates resolve all of them in one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when, zeroifnull

from barloom.functions.columns import split_by_magnitude
from barloom.operators.bars import BAR_KEY
from barloom.operators.series import Series
from barloom.sources.folders import materialize


def locate_timestamps(prices: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Locate each distinct `symbol` and `ts` of `timestamps` in that symbol's price series.

    `price` is the price at that exact timestamp, if any. `rows` is the inclusive running count of
    prices, and `sums` is their running sum, split by magnitude to keep differences accurate.
    `last_ts` and `next_ts` are the nearest priced timestamps at or before it, and at or after it.
    """
    lookup_keys = timestamps.select(BAR_KEY).distinct().withColumn("asked", lit(True))
    joined = prices.select(*BAR_KEY, "price").join(lookup_keys, BAR_KEY, "full")
    timeline = Series.of(materialize(joined)).segmented(lookback=1)
    has_price = col("price").isNotNull()
    price_parts = split_by_magnitude(zeroifnull("price"))
    candidates = materialize(
        timeline.with_columns({"follows_asked": timeline.previous("asked")})
        .with_running(
            sums={"rows": has_price.cast("long"), **price_parts},
            maxima={"last_ts": when(has_price, col("ts"))},
        )
        .rows.where("asked OR follows_asked")
        .select(
            *BAR_KEY,
            "asked",
            "price",
            "rows",
            array(*price_parts).alias("sums"),
            "last_ts"
        )
    )
    numbered = candidates.where(has_price).selectExpr(
        "symbol", "rows AS next_row", "ts AS next_ts"
    )
    return (
        candidates.where("asked")
        .withColumn("next_row", col("rows") + (~has_price).cast("long"))
        .join(numbered, ["symbol", "next_row"], "left")
        .drop("asked", "next_row")
    )
