"""Build and incrementally update the catalogue of per-symbol counts and bounds."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from barloom.functions.columns import is_finite, alias_columns
from barloom.operators.bars import BAR_KEY, PriceHistory
from barloom.sources.folders import materialize
from barloom.sources.tables import MEASURES

# Maps each end of a series to the function that picks between two candidate bounds.
BOUND_FUNCTIONS = {"first": least, "last": greatest}


def build_catalogue(bars: DataFrame) -> DataFrame:
    """Compute each symbol's `stored_bars`, `first_ts`, `last_ts` and `last_fetch_id`.

    Each measure also gets a struct column of the same name with the `date_bounds` of its prices.
    """

    def aggregate_bounds(measure: str) -> Column:
        price_ts = when(is_finite(measure), col("ts"))
        stats = {
            "first_ts": F.min(price_ts),
            "last_ts": F.max(price_ts),
            "first_price": min_by(measure, price_ts),
            "last_price": max_by(measure, price_ts),
            "n": count(price_ts),
        }
        return struct(*alias_columns(stats)).alias(measure)

    return bars.groupBy("symbol").agg(
        count("*").alias("stored_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("fetch_id").alias("last_fetch_id"),
        *map(aggregate_bounds, MEASURES),
    )


def update_catalogue(
    catalogue: DataFrame, history: PriceHistory, upserts: DataFrame
) -> DataFrame:
    """Return the `catalogue` of `history` after applying the `upserts` from `find_bar_upserts`.

    Counts are additive and bounds widen, so nearly every entry can be updated incrementally. A
    symbol is recomputed from its bars only if a correction removes its first or last price.
    """
    replaced = upserts.where("replaces IS NOT NULL").select("replaces.*")
    sides = {
        "old": catalogue,
        "new": build_catalogue(upserts),
        "gone": build_catalogue(replaced),
    }
    entries = (
        df.select("symbol", struct("*").alias(side)) for side, df in sides.items()
    )
    invalidated = [
        _is_bound_invalidated(f"{name}.{end}_ts", end)
        for name in MEASURES
        for end in BOUND_FUNCTIONS
    ]
    stats = {
        "stored_bars": _net_count("stored_bars"),
        **{f"{end}_ts": _merge_bound(f"{end}_ts", end) for end in BOUND_FUNCTIONS},
        "last_fetch_id": _merge_bound("last_fetch_id", "last"),
        **{measure: _update_bounds(measure) for measure in MEASURES},
        "unsettled": greatest(*invalidated),
    }
    joined = reduce(lambda left, right: left.join(right, "symbol", "full"), entries)
    updated = materialize(joined.select("symbol", *alias_columns(stats)))
    valid = updated.where("NOT unsettled").drop("unsettled")
    if (stale := updated.where("unsettled")).isEmpty():
        return valid
    unchanged = (
        history.narrowed(stale, "symbol").current().join(replaced, BAR_KEY, "left_anti")
    )
    recomputed = build_catalogue(unchanged.unionByName(upserts.drop("replaces")))
    return valid.unionByName(recomputed.join(stale, "symbol", "left_semi"))


def _net_count(count_col: str) -> Column:
    old, new, removed = (
        zeroifnull(f"{side}.{count_col}") for side in ("old", "new", "gone")
    )
    return old + new - removed


def _merge_bound(bound: str, end: str) -> Column:
    return BOUND_FUNCTIONS[end](f"old.{bound}", f"new.{bound}")


def _is_bound_set_by(side: str, bound: str, end: str) -> Column:
    return (col(f"{side}.{bound}") == _merge_bound(bound, end)).eqNullSafe(True)


def _is_bound_invalidated(bound: str, end: str) -> Column:
    return _is_bound_set_by("gone", bound, end) & ~_is_bound_set_by("new", bound, end)


def _update_bounds(measure: str) -> Column:
    timestamps = {
        f"{end}_ts": _merge_bound(f"{measure}.{end}_ts", end) for end in BOUND_FUNCTIONS
    }
    prices = {}
    for end in BOUND_FUNCTIONS:
        old, new = (col(f"{side}.{measure}.{end}_price") for side in ("old", "new"))
        is_new = _is_bound_set_by("new", f"{measure}.{end}_ts", end)
        prices[f"{end}_price"] = when(is_new, new).otherwise(old)
    return struct(
        *alias_columns(timestamps | prices | {"n": _net_count(f"{measure}.n")})
    )
