"""Bounded iterative proportional fitting (Deming and Stephan, 1940) using only DataFrame functions.

A *sweep* scales the cell shares to each dimension's targets in turn, capping each share at its
limit. There is no maximum number of sweeps: iteration stops when the targets are met, or when the
shares have converged and the targets are shown to be infeasible. Each sweep moves the shares closer
to any solution by at least its `gain`, the divergence of the marginals from their targets, which
requires some cell to grow by as much. A slowly converging fit has such a cell, whereas an
infeasible one eventually has none.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from barloom.functions.columns import alias_columns
from barloom.llm.frames import array_sum, bind_once
from barloom.settings import segment_rows
from barloom.sources.folders import materialize

SWEEPS_PER_JOB = 10_000

# Aggregates a metric computed from each cell's fit state.
Aggregate = Callable[[Callable[[Column], Column]], Column]


def rake(cells: DataFrame, dimensions: Sequence[int], tolerance: float) -> DataFrame:
    """Fit each cell's `share`, capped at its `limit`, and return the materialized cells.

    A cell's `key` holds one value per dimension, and `wanted` holds the target shares of those
    values. The targets are met once a sweep's total marginal error is within `tolerance`.
    """
    fitted = materialize(
        cells.withColumn("fit", _init_sweep_state(col("share"), col("limit")))
    )
    num_cells, is_done = fitted.count(), False
    # Both strategies run the same steps. Packing a small table into one row saves a job per step.
    sweep_fn = (
        _sweep_in_single_row
        if num_cells <= segment_rows(cells.sparkSession)
        else _sweep_with_joins
    )
    while num_cells and not is_done:
        fitted, is_done = sweep_fn(fitted, dimensions, tolerance)
    return fitted.withColumn("share", col("fit.share")).drop("fit")


def _init_sweep_state(share: Column, limit: Column) -> Column:
    """Build a cell's initial state for a sweep, with its `miss` and `gain` contributions at zero."""
    zero = lit(0.0)
    return struct(
        *alias_columns(
            dict(share=share, limit=limit, before=share, miss=zero, gain=zero)
        )
    )


def _compute_marginal(sum_agg: Aggregate) -> Column:
    """Sum a value's shares over `all` its cells and over those below their limit (`free`)."""
    uncapped_share = sum_agg(
        lambda fit: when(fit["share"] < fit["limit"], fit["share"]).otherwise(0.0)
    )
    return struct(
        sum_agg(lambda fit: fit["share"]).alias("all"), uncapped_share.alias("free")
    )


def _apply_raking_step(fit: Column, wanted: Column, marginal: Column) -> Column:
    ratio = coalesce(try_divide(wanted, marginal["all"]), lit(1.0))
    # Scale up the uncapped cells to compensate for those at their limit.
    upscale_factor = 1 + zeroifnull(
        try_divide(wanted - marginal["all"], marginal["free"])
    )
    fields = {
        "share": least(
            fit["share"] * when(ratio > 1, upscale_factor).otherwise(ratio),
            fit["limit"],
        ),
        "limit": fit["limit"],
        "before": fit["before"],
        "miss": fit["miss"] + fit["share"] * F.abs(ratio - 1),
        "gain": fit["gain"]
        + fit["share"] * (zeroifnull(ratio * log(ratio)) - (ratio - 1)),
    }
    return struct(*alias_columns(fields))


def _should_stop(sum_agg: Aggregate, max_agg: Aggregate, tolerance: float) -> Column:
    max_growth = max_agg(
        lambda fit: zeroifnull(try_divide(fit["share"], fit["before"]) - 1)
    )
    is_infeasible = max_growth <= sum_agg(lambda fit: fit["gain"]) / 2 + 1e-14
    has_converged = (
        sum_agg(lambda fit: F.abs(fit["share"] - fit["before"])) <= tolerance / 10
    )
    return (sum_agg(lambda fit: fit["miss"]) <= tolerance) | (
        is_infeasible & has_converged
    )


def _sweep_with_joins(
    cells: DataFrame, dimensions: Sequence[int], tolerance: float
) -> tuple[DataFrame, bool]:
    fit = col("fit")

    def sum_agg(metric: Callable) -> Column:
        return F.sum(metric(fit))

    cells = cells.withColumn("fit", _init_sweep_state(fit["share"], fit["limit"]))
    for index in dimensions:
        value = col("key")[index]
        marginals = cells.groupBy(value.alias("value")).agg(
            _compute_marginal(sum_agg).alias("margin")
        )
        joined = cells.join(materialize(marginals), value.eqNullSafe(col("value")))
        updated_fit = _apply_raking_step(fit, col("wanted")[index], col("margin"))
        cells = materialize(
            joined.withColumn("fit", updated_fit).drop("value", "margin")
        )
    return (
        cells,
        cells.agg(
            _should_stop(sum_agg, lambda metric: F.max(metric(fit)), tolerance)
        ).first()[0],
    )


def _sweep_in_single_row(
    cells: DataFrame, dimensions: Sequence[int], tolerance: float
) -> tuple[DataFrame, bool]:
    def make_sum_agg(fits: Column) -> Aggregate:
        return lambda metric: array_sum(transform(fits, metric))

    def rake_group(fits: Column, group: Column) -> Column:
        """Apply a raking step to one value's cells and return (position, fit) structs."""
        positions = group["places"]

        def update_fits(marginal: Column) -> Column:
            return transform(
                positions,
                lambda pos: struct(
                    pos, _apply_raking_step(fits[pos], group["wanted"], marginal)
                ),
            ).cast(f"array<struct<place: int, fit: {fit_type}>>")

        return bind_once(
            _compute_marginal(
                make_sum_agg(transform(positions, lambda pos: fits[pos]))
            ),
            update_fits,
        )

    def rake_dimension(fits: Column, groups: Column) -> Column:
        return sort_array(
            flatten(transform(groups, lambda group: rake_group(fits, group)))
        )["fit"]

    def finish_sweep(fits: Column) -> Column:
        is_done = _should_stop(
            make_sum_agg(fits),
            lambda metric: array_max(transform(fits, metric)),
            tolerance,
        )
        return struct(fits.alias("fits"), is_done.alias("is_done"))

    def sweep(state: Column, _: Column) -> Column:
        initial_fits = transform(
            state["fits"], lambda fit: _init_sweep_state(fit["share"], fit["limit"])
        )
        return when(state["is_done"], state).otherwise(
            aggregate("values", initial_fits, rake_dimension, finish_sweep)
        )

    fit_type = cells.schema["fit"].dataType.simpleString()
    initial_state = struct(col("cells.fit").alias("fits"), lit(False).alias("is_done"))
    result = materialize(
        cells.agg(sort_array(collect_list(struct("*"))).alias("cells"))
        .withColumn(
            "values", array(*(_values(col("cells"), index) for index in dimensions))
        )
        # Unlike a projection, a generator is never collapsed into the loop that reads its columns.
        .select(inline(array(struct("cells", "values"))))
        .withColumn(
            "end",
            aggregate(sequence(lit(1), lit(SWEEPS_PER_JOB)), initial_state, sweep),
        )
        .select(
            "end.is_done", inline(arrays_zip("cells", col("end.fits").alias("fits")))
        )
    )
    return (
        result.select("cells.*", "fits").drop("fit").toDF(*cells.columns),
        result.first().is_done,
    )


def _values(cells: Column, index: int) -> Column:
    """Return the target share (`wanted`) and cell positions (`places`) per value of one dimension."""

    def make_entry(cell: Column, pos: Column) -> Column:
        fields = {
            "value": cell["key"][index],
            "wanted": cell["wanted"][index],
            "place": pos,
        }
        return struct(*alias_columns(fields))

    def group_by_value(entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            is_same_value = get(entries, i)["value"].eqNullSafe(
                get(entries, i - 1)["value"]
            )
            return (i == 0) | (i == size(entries)) | ~is_same_value

        def make_group(start: Column, end: Column) -> Column:
            positions = F.slice(entries, start + 1, end - start)["place"]
            return struct(
                entries[start]["wanted"].alias("wanted"), positions.alias("places")
            )

        def split_into_groups(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, size(boundaries))
            return transform(ends, lambda end, i: make_group(boundaries[i], end))

        return bind_once(
            F.filter(sequence(lit(0), size(entries)), is_boundary), split_into_groups
        )

    return bind_once(sort_array(transform(cells, make_entry)), group_by_value)
