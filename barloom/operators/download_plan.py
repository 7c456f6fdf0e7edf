"""Plan quote downloads for market days that studies require but that have no price yet.

Exploding each study into days, or joining on overlapping ranges, would cause a row explosion for
popular symbols. Instead, each range becomes an open and a close event, and events are aggregated
per symbol and market day. Rows per symbol are then bounded by the calendar, regardless of the
number of studies, downloads or bars, and one sweep-line pass finds the gaps and their overlaps.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    count_if,
    date_diff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    zeroifnull,
)

from barloom.functions.columns import is_finite
from barloom.operators.series import Series
from barloom.settings import DEFAULT_MEASURE
from barloom.sources.folders import materialize

RANGE_KINDS = ("needed", "held", "requested")


def plan_downloads(
    studies: DataFrame,
    bars: DataFrame,
    downloads: DataFrame,
    market_days: DataFrame,
    measure: str = DEFAULT_MEASURE,
) -> DataFrame:
    """Return one request per symbol and maximal range of consecutive missing market days.

    A day is missing if a study's range includes it, for its symbol or its partner, and `bars` has
    no finite `measure` at any time on that day. `waiting_studies` and `earlier_requests` count the
    studies and downloads that overlap the missing range.
    """
    calendar = _index_market_days(market_days)
    day = col("ts").cast("date")
    study_symbols = explode(
        array_distinct(array_compact(array("symbol", "pair_symbol")))
    )
    ranges = {
        "needed": studies.select(study_symbols, "start_date", "end_date"),
        "held": bars.where(is_finite(measure)).select("symbol", day, day),
        "requested": downloads.select("symbol", "start_date", "end_date"),
    }
    tagged_ranges = (df.withColumn("kind", lit(kind)) for kind, df in ranges.items())
    ranges = reduce(DataFrame.union, tagged_ranges).toDF(
        "symbol", "start_date", "end_date", "kind"
    )
    missing_ranges = _find_missing_ranges(
        _build_range_events(_align_to_calendar(ranges, calendar))
    )
    return (
        missing_ranges.join(
            calendar.selectExpr("day_no AS opens", "market_day AS start_date"), "opens"
        )
        .join(
            calendar.selectExpr("day_no + 1 AS closes", "market_day AS end_date"),
            "closes",
        )
        .selectExpr(
            "symbol",
            "start_date",
            "end_date",
            "closes - opens AS missing_days",
            "waiting_studies",
            "earlier_requests",
        )
    )


def _index_market_days(market_days: DataFrame) -> DataFrame:
    """Return each market day with a zero-based `day_no` and the previous market day as `before`."""
    days = (
        market_days.select("market_day")
        .dropna()
        .distinct()
        .withColumn("market", lit("all"))
    )
    segments = Series.of(days, ["market"], "market_day").segmented(lookback=1)
    df = segments.with_columns({"before": segments.previous("market_day")}).own_rows()
    return materialize(df.selectExpr("market_day", "row_no AS day_no", "before"))


def _align_to_calendar(ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map ranges to day index intervals [`opens`, `closes`), dropping those with no market day.

    The lookup has one row per date in the calendar's span, so it is always safe to broadcast.
    """
    min_date, max_date = calendar.agg(F.min("market_day"), F.max("market_day")).first()
    min_date, max_date = (
        lit(day and day.isoformat()).cast("date") for day in (min_date, max_date)
    )
    day_offsets = sequence(lit(0), zeroifnull(date_diff("market_day", "before") - 1))
    date_lookup = calendar.withColumn("back", explode(day_offsets)).selectExpr(
        "date_sub(market_day, back) AS day",
        "day_no AS opens",
        "day_no + int(back = 0) AS closes",
    )
    return (
        ranges.where("start_date <= end_date")
        .withColumn("start_date", greatest("start_date", min_date))
        .withColumn("end_date", least("end_date", max_date))
        .join(
            broadcast(date_lookup.selectExpr("day AS start_date", "opens")),
            "start_date",
        )
        .join(
            broadcast(date_lookup.selectExpr("day AS end_date", "closes")), "end_date"
        )
        .where("opens < closes")
    )


def _build_range_events(ranges: DataFrame) -> DataFrame:
    """Count the `opened` and `closed` events of each range kind per symbol and `day_no`."""
    events_expr = "stack(2, 'opened', opens, 'closed', closes) AS (event, day_no)"
    counts = [
        expr(f"count_if(kind = '{kind}' AND event = '{event}') AS {kind}_{event}")
        for kind in RANGE_KINDS
        for event in ("opened", "closed")
    ]
    return (
        ranges.selectExpr("symbol", "kind", events_expr)
        .groupBy("symbol", "day_no")
        .agg(*counts)
    )


def _find_missing_ranges(events: DataFrame) -> DataFrame:
    """Find gaps with a sweep line over each symbol's events. State is constant between events."""
    by_day = Window.partitionBy("symbol").orderBy("day_no")
    running_totals = {
        name: F.sum(name).over(by_day)
        for name in events.drop("symbol", "day_no").columns
    }
    return (
        events.withColumns(running_totals | {"until": lead("day_no").over(by_day)})
        .withColumn(
            "fine", expr("needed_opened = needed_closed OR held_opened > held_closed")
        )
        .withColumn("run", count_if("fine").over(by_day))
        .where("NOT fine")
        .groupBy("symbol", "run")
        .agg(
            F.min("day_no").alias("opens"),
            F.max("until").alias("closes"),
            # A range overlaps a gap if it opened by the gap's end and had not closed by its start.
            (F.max("needed_opened") - F.min("needed_closed")).alias("waiting_studies"),
            (F.max("requested_opened") - F.min("requested_closed")).alias(
                "earlier_requests"
            ),
        )
    )
