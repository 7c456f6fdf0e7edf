"""Select symbol pairs and align their two legs by timestamp.

In a pair, `symbol` is the primary leg, which is traded, and `pair_symbol` is its partner.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
    zip_with,
)

from barloom.functions.columns import alias_columns
from barloom.operators.as_of import locate_timestamps
from barloom.operators.bars import date_bounds
from barloom.operators.series import Series
from barloom.operators.shuffles import TIME_BUCKET_DAYS, repartition_by_keys, stretch
from barloom.operators.skew import HotKeys
from barloom.settings import segment_rows, get_rows_per_task
from barloom.sources.folders import materialize

PAIR_KEY = ["symbol", "pair_symbol"]
# Maximum number of pairs to broadcast to every time bucket.
BROADCAST_PAIRS = 500_000


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs. (A, B) and (B, A) are different pairs."""
    return pairs.select(PAIR_KEY).distinct()


def select_main_pairs(pairs: DataFrame) -> DataFrame:
    """Return each symbol with its first registered partner (lowest `pair_id`)."""
    return pairs.groupBy("symbol").agg(
        min_by("pair_symbol", "pair_id").alias("pair_symbol")
    )


def with_partner_price(
    rows: DataFrame,
    prices: DataFrame,
    how: str = "left",
    tasks: int | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Add the price of `pair_symbol` at exactly the same timestamp, without forward filling."""
    partners = prices.selectExpr(
        "symbol AS pair_symbol", "ts", "price AS partner_price"
    )
    return join_partners(rows, partners, how, tasks, pairs)


def join_partners(
    rows: DataFrame,
    partners: DataFrame,
    how: str,
    tasks: int | None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join on `pair_symbol` and `ts`, using `tasks` partitions for large inputs.

    The join key includes the timestamp or its time bucket (`stretch`). `pairs` has the `pair_symbol`
    of each series in `rows`. Hot partners use one-day buckets to limit skew.
    """
    if tasks is None:
        return rows.join(partners, ["pair_symbol", "ts"], how)
    hot_partners = None if pairs is None else _find_hot_partners(pairs)
    left_df, right_df = (
        repartition_by_keys(
            _with_time_bucket(df, hot_partners), tasks, "pair_symbol", "stretch"
        )
        for df in (rows, partners)
    )
    renames = {name: f"offered_{name}" for name in ("pair_symbol", "stretch", "ts")}
    # An equality on `ts` would become a join key, and Spark would shuffle both sides again.
    join_condition = expr(
        "pair_symbol = offered_pair_symbol AND stretch = offered_stretch"
        " AND ts >= offered_ts AND ts <= offered_ts"
    )
    return left_df.join(right_df.withColumnsRenamed(renames), join_condition, how).drop(
        "stretch", *renames.values()
    )


def _find_hot_partners(pairs: DataFrame) -> HotKeys | None:
    """Find partners in so many pairs that a time bucket could exceed a segment or task row limit."""
    max_rows = min(
        segment_rows(pairs.sparkSession), get_rows_per_task(pairs.sparkSession)
    )
    return HotKeys.counted(pairs, ["pair_symbol"], max(1, max_rows // TIME_BUCKET_DAYS))


def _with_time_bucket(rows: DataFrame, hot_partners: HotKeys | None) -> DataFrame:
    if hot_partners is None:
        return rows.withColumn("stretch", stretch())
    time_bucket = when(col("parts").isNull(), stretch()).otherwise(stretch(days=1))
    return hot_partners.attach(rows, "parts").select(
        *rows.columns, time_bucket.alias("stretch")
    )


def build_pair_legs(prices: Series, pairs: DataFrame, how: str = "left") -> Series:
    """Build a series per pair, on the primary's timestamps (`"left"`) or shared ones (`"inner"`)."""
    extra_keys = [name for name in pairs.columns if name not in prices.keys]
    if not _can_align_in_place(prices, pairs):
        primaries = prices.fan_out(pairs, *extra_keys)
        return primaries.transform(
            with_partner_price, prices.rows, how, primaries.tasks, pairs
        )
    legs = prices.with_rows(_align_in_place(prices.layout.by_time, pairs), *extra_keys)
    return legs if how == "left" else legs.where("partner_price IS NOT NULL")


def with_partners(
    prices: Series, partners: DataFrame, partner_prices: DataFrame | None = None
) -> Series:
    """Add each symbol's `pair_symbol` from `partners` (at most one) and its `partner_price`.

    The price comes from `partner_prices` if given, otherwise from `prices`. Symbols without a
    partner bypass the price join and get nulls in both columns.
    """
    if partner_prices is None and _can_align_in_place(prices, partners):
        paired_df = _align_in_place(prices.layout.by_time, partners)
    else:
        lookup_prices = prices.rows if partner_prices is None else partner_prices
        primaries = prices.lookup(partners).rows
        paired_df = with_partner_price(
            primaries, lookup_prices, tasks=prices.tasks, pairs=partners
        )
    unpaired_df = prices.lookup(partners, "anti").rows
    return prices.with_rows(
        unpaired_df.unionByName(paired_df, allowMissingColumns=True)
    )


def _can_align_in_place(prices: Series, pairs: DataFrame) -> bool:
    if prices.layout is None or prices.layout.by_time is None:
        return False
    return pairs.limit(BROADCAST_PAIRS + 1).count() <= BROADCAST_PAIRS


def _align_in_place(bucketed_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align the legs of `pairs` from prices bucketed by timestamp, without shuffling the prices.

    Each price is replicated for every pair where it is the primary, plus once if it is a partner.
    Sorting a bucket by timestamp and partner then groups both legs. This is a merge join, written
    as a window because Spark shuffles a join unless its sides are partitioned by *all* join keys.
    """
    partner_roles = pairs.selectExpr(
        "pair_symbol AS symbol", "pair_symbol", "false AS is_primary"
    )
    roles = pairs.withColumn("is_primary", lit(True))
    roles = roles.unionByName(partner_roles.distinct(), allowMissingColumns=True)
    partner_price = F.max(expr("IF(is_primary, NULL, price)"))
    return (
        bucketed_prices.join(broadcast(roles), "symbol")
        .withColumn(
            "partner_price", partner_price.over(Window.partitionBy("ts", "pair_symbol"))
        )
        .where("is_primary")
        .drop("is_primary")
    )


def compute_primary_spans(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the pairs whose primary has prices, with that series' time range and row count."""
    bounds = date_bounds(prices).selectExpr(
        "symbol", "first_ts", "last_ts", "n AS primary_rows"
    )
    return materialize(pairs.join(bounds, "symbol"))


def pair_leg_scan(prices: Series, spans: DataFrame) -> DataFrame:
    """Return each partner's prices within any of its spans from `compute_primary_spans`.

    Each price appears once, even if several pairs share the partner. To get one pair's leg, filter
    its partner's rows to the range from `first_ts` to `last_ts`.
    """
    years = explode(sequence(year("first_ts"), year("last_ts")))
    spans_by_year = materialize(
        _merge_overlapping_spans(spans).withColumn("year", years)
    )
    # Add the year to the join key so prices are not compared with spans from other years.
    prices_by_year = prices.with_rows(prices.rows.withColumn("year", year("ts")))
    df = prices_by_year.fan_out(spans_by_year).rows.where(
        "ts BETWEEN first_ts AND last_ts"
    )
    return df.selectExpr("symbol AS pair_symbol", "ts", "price AS partner_price")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans into disjoint intervals per partner, which is returned as `symbol`."""
    spans_by_start = spans.groupBy(col("pair_symbol").alias("symbol"), "first_ts")
    longest_spans = Series.of(
        spans_by_start.agg(F.max("last_ts").alias("last_ts")), order="first_ts"
    )
    segments = longest_spans.segmented(lookback=1)
    interval_start = expr(
        "CASE WHEN reached IS NULL OR first_ts > reached THEN first_ts END"
    )
    return (
        segments.with_columns({"end_before": segments.previous("last_ts")})
        .with_running_max({"reached": col("end_before")})
        .with_running_max({"opened": interval_start})
        .rows.groupBy("symbol", col("opened").alias("first_ts"))
        .agg(F.max("last_ts").alias("last_ts"))
    )


def compute_leg_coverage(prices: Series, pairs: DataFrame) -> DataFrame:
    """Report whether both legs have exactly the same timestamps within the primary's span.

    The partner's leg is never built, since that would replicate a long, widely shared series once
    per pair. Its metrics are differences of running totals at the two ends of the span.
    """
    prices = prices.stored()
    spans = compute_primary_spans(prices.rows, pairs)
    endpoints = spans.selectExpr(
        "pair_symbol AS symbol", "explode(array(first_ts, last_ts)) AS ts"
    )
    endpoint_stats = locate_timestamps(prices.rows, endpoints).select(
        "symbol", "ts", struct("*")
    )
    common_counts = (
        build_pair_legs(prices, pairs, "inner").rows.groupBy(PAIR_KEY).count()
    )

    partner_rows = expr("upto.rows - since.rows + int(since.price IS NOT NULL)")
    partial_sums = zip_with("upto.sums", "since.sums", lambda end, start: end - start)
    total = aggregate(partial_sums, zeroifnull("since.price"), lambda acc, x: acc + x)
    common_rows = zeroifnull("count")
    metrics = {
        "partner_rows": partner_rows,
        "partner_first_ts": when(partner_rows > 0, col("since.next_ts")),
        "partner_last_ts": when(partner_rows > 0, col("upto.last_ts")),
        "partner_mean": when(partner_rows > 0, total / partner_rows),
        "common_rows": common_rows,
        "aligned": (col("primary_rows") == common_rows) & (partner_rows == common_rows),
    }
    return (
        spans.join(
            endpoint_stats.toDF("pair_symbol", "first_ts", "since"),
            ["pair_symbol", "first_ts"],
        )
        .join(
            endpoint_stats.toDF("pair_symbol", "last_ts", "upto"),
            ["pair_symbol", "last_ts"],
        )
        .join(common_counts, PAIR_KEY, "left")
        .select(
            *PAIR_KEY, "first_ts", "last_ts", "primary_rows", *alias_columns(metrics)
        )
    )
