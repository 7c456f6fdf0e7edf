"""Batch inference with stored neural networks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, forall, lit, size, when

from barloom.functions.network import WEIGHT_COUNT, Network
from barloom.operators import skew
from barloom.operators.features import FEATURES
from barloom.operators.series import Series
from barloom.operators.shuffles import repartition_if_needed

FORECAST_FILTER = "split = 'predict' AND label IS NOT NULL"


def invalid_weights_reason() -> Column:
    """Return why `weights` is invalid (`missing`, `length` or `not_finite`), or null if valid."""
    all_finite = forall("weights", lambda weight: F.abs(weight) < math.inf)
    return (
        when(col("weights").isNull(), "missing")
        .when(size("weights") != WEIGHT_COUNT, "length")
        .when(~all_finite.eqNullSafe(True), "not_finite")
    )


def filter_valid_networks(networks: DataFrame) -> DataFrame:
    return networks.where(invalid_weights_reason().isNull())


def find_invalid_networks(
    networks: DataFrame, symbols: DataFrame | None = None
) -> DataFrame:
    """Return the symbols whose network is invalid, with the `reason`.

    If `symbols` is given, only those are reported, and any without a network count as `missing`.
    Weights are validated before the join, so only the reasons are shuffled.
    """
    reasons = networks.select("symbol", invalid_weights_reason().alias("reason"))
    if symbols is not None:
        joined = symbols.join(
            reasons.withColumn("is_stored", lit(True)), "symbol", "left"
        )
        reasons = joined.selectExpr(
            "symbol", "IF(is_stored, reason, 'missing') AS reason"
        )
    return reasons.where("reason IS NOT NULL")


def with_predictions(examples: Series, networks: DataFrame) -> Series:
    """Add a `predicted` column, dropping any series without a valid network.

    Rows are cogrouped with networks, so weights are shuffled once per group rather than per row.
    Oversized series are salted into multiple groups, each with its own copy of the network.
    The activation defaults to ReLU if `networks` has no `activation` column.
    """
    keys = examples.keys
    columns = examples.rows.columns

    def score_group(group: pa.Table, network: pa.Table) -> pa.Table:
        if not group.num_rows or not network.num_rows:
            return pa.table({})
        inputs = np.column_stack([group[name].to_numpy() for name in FEATURES])
        weights = network["weights"][0].values
        activation = network["activation"][0]
        predictions = Network(weights.to_numpy(), activation.as_py()).predict(inputs)
        return group.select(columns).append_column("predicted", pa.array(predictions))

    df = skew.scatter(examples.rows, examples.oversized, "part")
    if "activation" not in networks.columns:
        networks = networks.withColumn("activation", lit("relu"))
    valid_networks = filter_valid_networks(networks).select(
        *keys, "weights", "activation"
    )
    valid_networks = skew.replicate_hot_keys(valid_networks, examples.oversized, "part")
    schema = examples.rows.schema.toNullable().add("predicted", "double")
    df, valid_networks = (
        repartition_if_needed(side, examples.tasks, *keys, "part")
        for side in (df, valid_networks)
    )
    cogrouped = df.groupBy(*keys, "part").cogroup(valid_networks.groupBy(*keys, "part"))
    return examples.with_rows(cogrouped.applyInArrow(score_group, schema))


def forecast(examples: Series, networks: DataFrame) -> Series:
    """Score the labelled rows of the predict split, returning `actual` and `predicted` values."""
    scored = with_predictions(examples.where(FORECAST_FILTER), networks).rows
    return examples.with_rows(
        scored.withColumnRenamed("label", "actual").drop(*FEATURES, "split")
    )


def compute_forecast_errors(examples: Series, networks: DataFrame) -> DataFrame:
    """Compute error metrics per network and split, using `adj_close` as a naive baseline."""
    scored = with_predictions(examples.where("label IS NOT NULL"), networks).rows
    error, naive_error = (
        col(name) - col("label") for name in ("predicted", "adj_close")
    )
    return scored.groupBy(*examples.keys, "split").agg(
        count("*").alias("n"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
        avg(naive_error * naive_error).alias("naive_mse"),
    )
