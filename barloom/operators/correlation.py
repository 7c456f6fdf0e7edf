"""Find a highly correlated partner for each symbol without an all-pairs comparison."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    covar_pop,
    dayofyear,
    expr,
    inline,
    lag,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftleft,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
    year,
)

from barloom.functions import sketches
from barloom.functions.blocks import pack_columns
from barloom.functions.columns import is_finite
from barloom.operators.series import Series
from barloom.sources.folders import materialize

SYMBOL_YEAR_KEY = ["symbol", "calendar_year"]
# Low-order bits that break sort key ties, limited so the full key is exact as a double.
TIE_BREAK_BITS = 20
# Fraction of fingerprint bits that may differ beyond what the target correlation implies. This
# allows for sampling noise and for days on which only one symbol has data.
FINGERPRINT_TOLERANCE = 0.15
YEARS_PER_BATCH = 512


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute daily close-to-close returns. Window partitions are bounded at one row per date."""
    closes = prices.groupBy("symbol", col("ts").cast("date").alias("day")).agg(
        max_by("price", "ts").alias("price")
    )
    prev_close = lag("price").over(Window.partitionBy("symbol").orderBy("day"))
    returns = try_divide("price", prev_close) - 1
    return closes.withColumn("returns", returns).where(is_finite("returns"))


def find_correlated_partners(
    prices: DataFrame, min_correlation: float = 0.9, min_days: int = 200, seed: int = 0
) -> DataFrame:
    """Return a partner with correlated daily returns for each symbol and year, if one is found.

    Following Charikar (2002), each year's symbols are sorted several times by random-hyperplane
    keys, and only adjacent symbols are compared. The cost per ordering is linear in the number of
    symbols, even if a third of them are correlated. The search may miss a partner, but the
    reported `n` and `correlation` are exact.
    """
    symbol_years = materialize(
        compute_daily_returns(prices)
        .withColumns({"calendar_year": year("day"), "day": dayofyear("day")})
        .groupBy(SYMBOL_YEAR_KEY)
        .agg(
            pack_columns(["day", "returns"]).alias("days"),
            ((count("*") >= min_days) & (F.max("returns") > F.min("returns"))).alias(
                "eligible"
            ),
        )
        .where("eligible")
    )
    # The probability that two partners sort next to each other decays with roughly this exponent.
    num_orderings = max(32, math.ceil(4 * symbol_years.count() ** 0.3))
    hyperplanes = sketches.random_hyperplanes(num_orderings, seed)

    @arrow_udf(sketches.SKETCH_TYPE)
    def sketch(days: pa.Array) -> pa.Array:
        batches = (
            days[offset : offset + YEARS_PER_BATCH]
            for offset in range(0, len(days), YEARS_PER_BATCH)
        )
        return pa.concat_arrays(
            [sketches.sketch(batch, hyperplanes) for batch in batches]
        )

    sketch_df = symbol_years.withColumn("sketch", sketch("days")).select(
        *SYMBOL_YEAR_KEY, "sketch.*"
    )
    sketch_df = materialize(sketch_df)

    symbol_returns = sketch_df.select(*SYMBOL_YEAR_KEY, "returns")
    partner_returns = symbol_returns.toDF("pair_symbol", "calendar_year", "others")
    # Unlike `corr`, this returns null instead of failing if either is constant on the common days.
    stddev_product = stddev_pop("returns") * stddev_pop("others")
    correlation = try_divide(covar_pop("returns", "others"), stddev_product)
    matches = (
        _find_candidate_pairs(
            sketch_df, math.acos(min_correlation) / math.pi + FINGERPRINT_TOLERANCE
        )
        .join(symbol_returns, SYMBOL_YEAR_KEY)
        .join(partner_returns, ["pair_symbol", "calendar_year"])
        .select(
            *SYMBOL_YEAR_KEY, "pair_symbol", inline(arrays_zip("returns", "others"))
        )
        .dropna()
        .groupBy(*SYMBOL_YEAR_KEY, "pair_symbol")
        .agg(count("*").alias("n"), correlation.alias("correlation"))
        .where(
            (col("n") >= min_days)
            & col("correlation").between(min_correlation, math.inf)
        )
        .withColumn("correlation", least("correlation", lit(1.0)))
    )
    both_directions = (
        "stack(2, symbol, pair_symbol, pair_symbol, symbol) AS (symbol, pair_symbol)"
    )
    return (
        matches.selectExpr("calendar_year", "n", "correlation", both_directions)
        .groupBy(SYMBOL_YEAR_KEY)
        .agg(F.max(struct("correlation", "pair_symbol", "n")).alias("best"))
        .select(*SYMBOL_YEAR_KEY, "best.pair_symbol", "best.n", "best.correlation")
    )


def _find_candidate_pairs(
    sketch_df: DataFrame, max_hamming_fraction: float
) -> DataFrame:
    """Return pairs that are adjacent in at least one ordering and have similar fingerprints."""
    sort_key = shiftleft("key", TIE_BREAK_BITS) + pmod(
        xxhash64("symbol", "ordering"), 2**TIE_BREAK_BITS
    )
    entries = (
        sketch_df.select("*", posexplode("keys").alias("ordering", "key"))
        .withColumns({"sort_key": sort_key, "bits": expr("fingerprints[ordering % 2]")})
        .select(
            "calendar_year",
            "ordering",
            "sort_key",
            struct("symbol", "bits").alias("own"),
        )
    )
    segments = Series.of(entries, ["calendar_year", "ordering"], "sort_key").segmented(
        lookback=1
    )
    hamming_distance = sum(
        expr(f"bit_count(own.bits[{word}] ^ other.bits[{word}])")
        for word in range(sketches.FINGERPRINT_BITS // 64)
    )
    return (
        segments.with_columns({"other": segments.previous("own")})
        .own_rows()
        .where(hamming_distance <= max_hamming_fraction * sketches.FINGERPRINT_BITS)
        .selectExpr(
            "calendar_year",
            "least(own.symbol, other.symbol) AS symbol",
            "greatest(own.symbol, other.symbol) AS pair_symbol",
        )
        .distinct()
    )
