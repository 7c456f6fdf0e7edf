"""Exact permutation test of a strategy's timing against all circular shifts of its signal.

A circular shift preserves the signal's time in the market and its holding periods, and destroys
only its timing. The p-value is the fraction of shifts that perform at least as well as the observed
signal. Comparing with the best strategy at each shift also corrects for multiple testing
(Westfall and Young, 1993).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from barloom.functions import shifts
from barloom.functions.blocks import pack_columns, make_block_udf, get_task_count
from barloom.functions.columns import case_when
from barloom.functions.shifts import COUNTS_TYPE, PACKETS_TYPE
from barloom.operators.panel import Panel
from barloom.operators.series import Series
from barloom.operators.shuffles import estimate_num_partitions
from barloom.settings import segment_rows
from barloom.sources.folders import materialize

# Tolerance for a shift to tie with the observed signal, relative to total absolute price change.
TIE_TOLERANCE = 1e-6


def run_permutation_test(panel: Panel, order_size: int) -> DataFrame:
    """Return one test result per strategy for each series with at least two rows.

    `shifts` is the number of steps between rows. `profit` is the gain from price changes while a
    position was held, so free shares earn no more than purchased ones. `chance_profit` is its mean
    over all shifts. `p_value` is the fraction of shifts whose excess over that mean is at least the
    observed excess, and `adjusted_p_value` the fraction where any strategy of the series reaches it.
    """
    segments = panel.segments
    keys = list(panel.segments.keys)
    num_signals = len(panel.tracks)
    steps = _steps(panel, order_size)

    def count_series_exceedances(
        packed_steps, chance_profits, thresholds
    ) -> list[dict]:
        return shifts.count_exceedances(
            shifts.shifted_profits(packed_steps, num_signals),
            chance_profits,
            thresholds,
        )

    unsplit_df = steps.where("segment IS NULL").groupBy(*segments.segment_keys)
    unsplit_df = unsplit_df.agg(
        *_signal_aggregates(num_signals),
        pack_columns(["step", "gain", "held"]).alias("steps"),
    )
    counts = make_block_udf(count_series_exceedances, COUNTS_TYPE)(
        "steps", *_benchmark_columns()
    )
    counts_df = unsplit_df.select(*keys, "shifts", "totals", counts.alias("counts"))
    if segments.is_split:
        split_series = Series.of(
            materialize(steps.where("segment IS NOT NULL")), keys, "step"
        )
        counts_df = counts_df.unionByName(_count_in_blocks(split_series, num_signals))

    strategy_names = dict(enumerate(track["strategy"] for track in panel.tracks))
    entries = posexplode(arrays_zip("totals", "counts")).alias("track", "entry")
    return (
        counts_df.select(*keys, "shifts", entries)
        .where("entry.totals.profit IS NOT NULL")
        .withColumn("strategy", case_when(col("track"), strategy_names))
        .selectExpr(
            *keys,
            "strategy",
            "shifts",
            "entry.totals.profit",
            "entry.totals.chance_profit",
            "entry.counts.own / shifts AS p_value",
            "entry.counts.by_any / shifts AS adjusted_p_value",
        )
    )


def _steps(panel: Panel, order_size: int) -> DataFrame:
    """Return the price `change`, `gain` and `held` position bitmask for each step between rows."""
    segments = panel.segments
    lagged_signals = {
        f"held_{i}": segments.previous(track["signal"])
        for i, track in enumerate(panel.tracks)
    }
    change = col("price") - segments.previous("price")
    df = (
        segments.with_columns(lagged_signals | {"change": change})
        .own_rows()
        .where("row_no > 0")
    )
    return df.select(
        *segments.segment_keys,
        *lagged_signals,
        "change",
        (col("row_no") - 1).alias("step"),
        (col("change") * order_size).alias("gain"),
        sum(
            zeroifnull(name) * 2**bit for bit, name in enumerate(lagged_signals)
        ).alias("held"),
    )


def _signal_aggregates(num_signals: int) -> list[Column]:
    """Build the per-series aggregates: `shifts` and each signal's `totals` (nulls if missing)."""

    def build_totals(held: Column) -> Column:
        profit = F.sum(held * col("gain"))
        chance_profit = avg(held) * F.sum("gain") + 0.0
        threshold = profit - chance_profit - TIE_TOLERANCE * F.sum(F.abs("change"))
        return struct(
            profit.alias("profit"),
            chance_profit.alias("chance_profit"),
            threshold.alias("mark"),
        )

    signal_totals = [build_totals(col(f"held_{i}")) for i in range(num_signals)]
    return [count("*").alias("shifts"), array(*signal_totals).alias("totals")]


def _benchmark_columns() -> list[Column]:
    """Return the chance profits and thresholds. Missing signals get NaN, so they never count."""
    fields = (col("totals.chance_profit"), col("totals.mark"))
    return [transform(field, lambda x: coalesce(x, lit(math.nan))) for field in fields]


def _count_in_blocks(steps: Series, num_signals: int) -> DataFrame:
    """Count exceedances in long series with a blockwise FFT, holding only a few blocks per task."""
    keys = list(steps.keys)
    totals = materialize(steps.rows.groupBy(keys).agg(*_signal_aggregates(num_signals)))
    # A block size of at least sqrt(series length) keeps the packet count below the row count.
    block_size = max(
        segment_rows(totals.sparkSession), 1 << math.isqrt(steps.most_rows).bit_length()
    )
    series_keys = [*keys, "shifts"]
    num_blocks = ceil(col("shifts") / block_size)

    def count_block_exceedances(
        packets, length, chance_profits, thresholds
    ) -> list[dict]:
        return shifts.count_exceedances(
            shifts.block_profits(packets, num_signals, length),
            chance_profits,
            thresholds,
        )

    step_columns = [
        col("place") % block_size,
        expr("IF(place = step, gain, 0)"),
        "held",
    ]
    unrolled = (
        steps.lookup(totals.select(series_keys))
        .rows.withColumn("place", expr("explode(array(step, step + shifts))"))
        .withColumn("part", expr(f"place DIV {block_size}"))
    )
    # Each step is emitted twice, and each copy adds an entry to every signal's spectrum.
    tasks = max(
        get_task_count(totals),
        estimate_num_partitions(totals.sparkSession, 2 * num_signals * steps.size) or 0,
    )
    packed_blocks = _aggregate_by_part(
        unrolled, series_keys, pack_columns(step_columns), tasks
    )
    spectra_udf = make_block_udf(shifts.block_spectra, PACKETS_TYPE)
    packets = spectra_udf("received", lit(num_signals), lit(block_size), num_blocks)
    bands = _transpose_blocks(packed_blocks, series_keys, packets, tasks)
    correlated = make_block_udf(shifts.correlate_band, PACKETS_TYPE)(
        "received", lit(num_signals), num_blocks
    )
    length = least(lit(block_size), col("shifts") - col("part") * block_size)
    counts = make_block_udf(count_block_exceedances, COUNTS_TYPE)(
        "received", length, *_benchmark_columns()
    )

    # Replicate the totals per block so the join does not send a whole series to one partition.
    totals_by_block = totals.withColumn(
        "part", explode(sequence(lit(0), num_blocks - 1))
    )
    blocks_df = _transpose_blocks(bands, series_keys, correlated, tasks).join(
        totals_by_block, [*series_keys, "part"]
    )
    sums = [
        struct(
            *(F.sum(col("counts")[i][name]).alias(name) for name in ("own", "by_any"))
        )
        for i in range(num_signals)
    ]
    counts_df = (
        blocks_df.withColumn("counts", counts)
        .groupBy(keys)
        .agg(array(*sums).alias("counts"))
    )
    return totals.join(counts_df, keys)


def _transpose_blocks(
    df: DataFrame, series_keys: Sequence[str], packets: Column, tasks: int
) -> DataFrame:
    """Explode the `packets` of each part of a series and regroup them by destination part."""
    packets_df = df.select(
        *series_keys, col("part").alias("sender"), packets.alias("packets")
    )
    packets_df = packets_df.select(
        *series_keys, "sender", inline("packets")
    ).withColumnRenamed("receiver", "part")
    return _aggregate_by_part(
        packets_df, series_keys, collect_list(struct("sender", "values")), tasks
    )


def _aggregate_by_part(
    df: DataFrame, series_keys: Sequence[str], agg_expr: Column, tasks: int
) -> DataFrame:
    grouped = df.repartition(tasks, *series_keys, "part").groupBy(*series_keys, "part")
    return grouped.agg(agg_expr.alias("received"))
