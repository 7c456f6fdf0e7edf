"""Continue training stored networks with full-batch Adam.

The gradient of a mean is the weighted mean of the per-shard gradients, so sharding does not change
the updates. A series that fits in one shard runs all of its steps in a single task.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from barloom.functions.blocks import merge_blocks, make_block_udf, get_task_count
from barloom.functions.network import WEIGHT_COUNT, Optimiser
from barloom.functions.shard_training import (
    DESCENT_TYPE,
    as_examples,
    average,
    full_gradient,
)
from barloom.operators.scoring import filter_valid_networks
from barloom.operators.series import Series
from barloom.operators.training import pack_shards, shard_list, spread
from barloom.settings import is_positive_int, require
from barloom.sources.folders import materialize

# Checkpoints a named intermediate table, building it only if it does not already exist.
StageRunner = Callable[[str, Callable[[], DataFrame]], DataFrame]

OUTCOME_TYPE = """struct<
    train_rows: bigint, mse_before: double, mse_after: double, validation_rows: bigint,
    validation_mse: double, state: array<double>>"""


def continue_training(
    examples: Series,
    networks: DataFrame,
    steps: int = 50,
    run_stage: StageRunner = lambda name, build: materialize(build()),
) -> DataFrame:
    """Return updated `weights` and before/after MSE for each valid network with training rows.

    Each step for sharded series is checkpointed by `run_stage`, so an interrupted job can resume.
    """
    require(is_positive_int(steps), "steps must be at least 1")
    keys = list(examples.keys)
    networks = filter_valid_networks(networks).select(*keys, "weights")
    unsharded, sharded = pack_shards(examples)

    def train_series(weights, train, validation):
        train = as_examples(train)
        outcome = _init_outcome(weights)
        for step in range(steps + 1):
            validation_examples = (
                as_examples(validation) if step == steps else train[:0]
            )
            measured = full_gradient(
                outcome["state"][:WEIGHT_COUNT], train, validation_examples
            )
            outcome = _update_outcome(outcome, measured, step < steps)
        return outcome | {"state": outcome["state"][:WEIGHT_COUNT].copy()}

    outcome = make_block_udf(train_series, OUTCOME_TYPE)(
        "weights", "train", "validation"
    ).alias("outcome")
    # Force a sort-merge join: compressed weights can look small enough on disk to be broadcast.
    short_series = spread(unsharded.join(networks.hint("merge"), keys), keys)
    outcomes = run_stage(
        "progress_of_short_series", lambda: short_series.select(*keys, outcome)
    )
    if sharded is not None:
        outcomes = outcomes.unionByName(
            _descend_sharded(sharded, networks, keys, steps, run_stage)
        )
    return (
        outcomes.select(*keys, "outcome.*")
        .where("train_rows > 0")
        .withColumn(
            "validation_mse", expr("IF(validation_rows > 0, validation_mse, NULL)")
        )
        .withColumn("weights", F.slice("state", 1, WEIGHT_COUNT))
        .drop("validation_rows", "state")
    )


def _descend_sharded(
    shards: DataFrame,
    networks: DataFrame,
    keys: list[str],
    steps: int,
    run_stage: StageRunner,
) -> DataFrame:
    """Train sharded series with one Spark job per step, plus one to evaluate the final weights.

    The shards are partitioned and cached once, so each step shuffles only the weights.
    """

    def compute_shard_gradient(weights, train, validation):
        return full_gradient(weights, as_examples(train), as_examples(validation))

    shard_ids, max_shards = shard_list(shards, keys)
    cached_shards = shards.repartition(
        get_task_count(shards), *shard_ids.columns
    ).persist()
    gradient_udf = make_block_udf(compute_shard_gradient, DESCENT_TYPE)
    update_udf = make_block_udf(_update_outcome, OUTCOME_TYPE)

    def run_step(outcomes: DataFrame, move: bool) -> DataFrame:
        weights = outcomes.select(
            *keys, F.slice("outcome.state", 1, WEIGHT_COUNT).alias("weights")
        )
        validation = array().cast("array<double>") if move else col("validation")
        replicated_weights = shard_ids.join(weights, keys).hint("shuffle_hash")
        shard_gradients = cached_shards.join(
            replicated_weights, shard_ids.columns
        ).select(
            *keys,
            "block",
            gradient_udf("weights", "train", validation).alias("summary"),
        )
        measured = merge_blocks(shard_gradients, keys, average, max_shards).join(
            outcomes, keys
        )
        return measured.select(
            *keys, update_udf("outcome", "summary", lit(move)).alias("outcome")
        )

    initial_outcome = make_block_udf(_init_outcome, OUTCOME_TYPE)("weights").alias(
        "outcome"
    )
    outcomes = materialize(
        networks.join(shard_ids, keys, "left_semi").select(*keys, initial_outcome)
    )
    try:
        for step in range(steps + 1):
            outcomes = run_stage(
                f"progress_at_step_{step}", partial(run_step, outcomes, step < steps)
            )
    finally:
        cached_shards.unpersist()
    return outcomes


def _init_outcome(weights: np.ndarray) -> dict:
    return {"mse_before": None, "state": Optimiser.first_state(weights)}


def _update_outcome(outcome: dict, measured: dict, move: bool) -> dict:
    """Record the metrics for the current weights and apply an optimiser step if `move` is true."""
    optimiser = Optimiser(outcome["state"])
    if move:
        optimiser.step(np.array(measured["gradient"]))
    is_first_step = outcome["mse_before"] is None
    return {
        "train_rows": measured["train_rows"],
        "mse_before": measured["train_mse"] if is_first_step else outcome["mse_before"],
        "mse_after": measured["train_mse"],
        "validation_rows": measured["validation_rows"],
        "validation_mse": measured["validation_mse"],
        "state": optimiser.state(),
    }
