"""Account-level metrics, computed from one mergeable summary per segment.

A ledger needs each segment's opening cash, which costs an extra pass over every split series. But
opening cash is only a constant offset, so each segment computes its P&L as if nothing had been
spent before it, and the offset is applied to its summary. An account's equity extremes then take
one pass over the signals. Drawdowns take two, as they depend on the peak before the segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_entries,
    max_by,
    rint,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from barloom.functions.columns import RANKING_DECIMALS
from barloom.operators.ledger import signal_to_shares, with_cumulative_cost
from barloom.operators.panel import Panel, TrackExpression, Track
from barloom.settings import AccountConfig


def equity_summary(panel: Panel, money: AccountConfig = AccountConfig()) -> DataFrame:
    """Return each account's final, maximum and minimum equity."""
    account_keys = _get_account_keys(panel)
    pnl = (
        _with_segment_pnl(panel, money)
        .stacked()
        .withColumn("capital", lit(money.capital))
    )
    opening_cash = col("capital") - col("spent_before")
    return (
        _compute_segment_balances(pnl, [*account_keys, "capital"])
        .groupBy(account_keys)
        .agg(
            max_by(opening_cash + col("closing"), zeroifnull("segment")).alias(
                "final_value"
            ),
            F.max(opening_cash + col("highest")).alias("max_value"),
            F.min(opening_cash + col("lowest")).alias("min_value"),
        )
    )


def max_drawdown(panel: Panel, money: AccountConfig = AccountConfig()) -> DataFrame:
    """Return each account's maximum drawdown in currency and longest underwater period in rows."""
    account_keys = _get_account_keys(panel)
    scale = 10.0**RANKING_DECIMALS

    def compute_drawdown(track: Track) -> Column:
        peak = greatest(track["peak"], try_element_at("earlier_peaks", track["number"]))
        return rint((peak - track["profit"]) * scale) / scale

    def value_at_peak(name: str) -> TrackExpression:
        return lambda track: when(track["drawdown"] == 0, col(name))

    drawdowns = (
        _with_prior_peaks(_with_segment_pnl(panel, money), panel.segments.is_split)
        .with_running_max(peak=lambda track: track["profit"])
        .with_fields(drawdown=compute_drawdown)
        .with_running_max(peak_ts=value_at_peak("ts"), peak_row=value_at_peak("row_no"))
        .stacked()
    )
    # Rows before a segment's first peak have a null peak, so use the last one of earlier segments.
    drawdown_struct = struct(
        "drawdown", (-col("row_no")).alias("earliest"), "peak_ts", "ts"
    )
    segment_drawdowns = drawdowns.groupBy(*account_keys, "segment").agg(
        F.max(when(col("drawdown") > 0, drawdown_struct)).alias("worst"),
        F.max(col("row_no") - col("peak_row")).alias("longest"),
        F.max(expr("IF(peak_row IS NULL, row_no, NULL)")).alias("submerged_until"),
        struct(F.max("peak_row").alias("row_no"), F.max("peak_ts").alias("ts")).alias(
            "peak"
        ),
    )
    merged = (
        segment_drawdowns.withColumn(
            "peak", F.max("peak").over(_preceding_segments_window(account_keys))
        )
        .groupBy(account_keys)
        .agg(
            F.max(struct("worst", coalesce("worst.peak_ts", "peak.ts").alias("since"))),
            F.max(expr("greatest(longest, submerged_until - peak.row_no)")),
        )
    )
    return merged.toDF(*account_keys, "fall", "longest_underwater").selectExpr(
        *account_keys,
        "zeroifnull(fall.worst.drawdown) AS max_drawdown",
        "IF(fall.worst IS NULL, NULL, fall.since) AS peak_ts",
        "fall.worst.ts AS trough_ts",
        "longest_underwater",
    )


def _get_account_keys(panel: Panel) -> list[str]:
    return list(dict.fromkeys([*panel.segments.keys, "strategy"]))


def _preceding_segments_window(account_keys: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*account_keys).orderBy("segment")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_segment_pnl(panel: Panel, money: AccountConfig) -> Panel:
    """Add each track's index (`number`), segment-local cumulative cost (`spent`) and `profit`."""

    def compute_profit(track: Track) -> Column:
        return (
            signal_to_shares(track["signal"], money) * track["price"] - track["spent"]
        )

    tracks = [
        {**track, "number": lit(index)} for index, track in enumerate(panel.tracks)
    ]
    return with_cumulative_cost(
        Panel(panel.segments.apart(), tracks), money
    ).with_fields(profit=compute_profit)


def _compute_segment_balances(pnl: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Summarise stacked `_with_segment_pnl` rows per segment, with prior cost as `spent_before`."""
    balances = pnl.groupBy(*account_keys, "segment").agg(
        max_by("spent", "row_no").alias("spent"),
        max_by("profit", "row_no").alias("closing"),
        F.max("profit").alias("highest"),
        F.min("profit").alias("lowest"),
    )
    spent_before = zeroifnull(
        F.sum("spent").over(_preceding_segments_window(account_keys))
    )
    return balances.withColumn("spent_before", spent_before)


def _with_prior_peaks(panel: Panel, is_split: bool) -> Panel:
    """Add `earlier_peaks`: each track's peak profit in prior segments, rebased to this segment."""
    segments = panel.segments
    null_map = lit(None).cast("map<int, double>")
    if not is_split:
        return Panel(segments.with_columns({"earlier_peaks": null_map}), panel.tracks)
    account_keys = [*segments.keys, "number"]
    prior_peak = F.max(expr("highest - spent_before")).over(
        _preceding_segments_window(account_keys)
    )
    peaks = (
        _compute_segment_balances(
            panel.stacked().where("segment IS NOT NULL"), account_keys
        )
        .withColumn("entry", struct("number", prior_peak + col("spent_before")))
        .groupBy(*segments.keys, "segment")
        .agg(map_from_entries(collect_list("entry")).alias("earlier_peaks"))
    )
    joined = segments.combined_with(
        peaks, {"earlier_peaks": col("outside.earlier_peaks")}
    )
    return Panel(joined, panel.tracks)
