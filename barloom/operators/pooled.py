"""Train one network across all symbols, so that symbols with short histories also get a model.

Prices range from cents to thousands, so each example is normalised by its *level*, the median
absolute value of its five features. The relative deviation from that level is divided by a typical
`move` and compressed with `asinh`, so that a few outliers cannot dominate the loss.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sinh,
    sort_array,
    when,
    xxhash64,
)

from barloom.functions.blocks import merge_blocks, make_block_udf
from barloom.functions.network import LAYER_SIZES, Network, Optimiser, init_weights
from barloom.functions.shard_training import (
    DESCENT_TYPE,
    as_examples,
    average,
    full_gradient,
    timed_rows,
    turns,
)
from barloom.operators.features import FEATURES
from barloom.operators.training import LEARNABLE, pack, spread
from barloom.settings import is_positive_int, require, segment_rows
from barloom.sources.folders import materialize

MODEL_SCHEMA = """
    model string, train_rows bigint, validation_rows bigint, layer_sizes array<int>,
    activation string, weights array<double>, train_mse double, validation_mse double,
    loss array<double>, val_loss array<double>, scaling string, move double"""
# Relative moves are clipped to this range before they are averaged into the typical move.
SMALLEST_MOVE, LARGEST_MOVE = 1e-4, 0.1
# Scaled values are clipped to this magnitude to keep all results finite.
SCALED_LIMIT = 20.0
# Stored with the model so that it can be applied without this library.
SCALING = "asinh((value / level - 1) / move), level being the median absolute feature or else 1"


@dataclass(frozen=True)
class PooledTraining:
    """Training settings. Each epoch reshuffles the rows into `batches`, with one Adam step each."""

    epochs: int = 10
    batches: int = 3
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self):
        require(
            is_positive_int(self.epochs) and is_positive_int(self.batches),
            "counts must be at least 1",
        )


def fit_pooled(
    examples: DataFrame, config: PooledTraining = PooledTraining()
) -> DataFrame:
    """Return the fitted network with its `scaling` and `move`, or no row without training data.

    The examples are sharded, and each step is a Spark job that aggregates the shards' gradients.
    """
    spark = examples.sparkSession
    examples = _with_level(examples).where(LEARNABLE)
    relative_move = _clip(
        F.abs(col("label") / col("level") - 1), SMALLEST_MOVE, LARGEST_MOVE
    )
    mean_move = F.round(avg(when(col("split") == "train", relative_move)), 6)
    move, num_rows = examples.agg(mean_move, count("*")).first()
    if move is None:
        return spark.createDataFrame([], MODEL_SCHEMA)

    num_blocks = max(
        math.ceil(num_rows / segment_rows(spark)),
        spark.sparkContext.defaultParallelism,
        2,
    )
    # Timestamps repeat across symbols, so identify rows by a hash of symbol and timestamp.
    row_id = shiftrightunsigned(xxhash64("symbol", "ts"), 11)
    scaled_columns = {
        name: _scale_column(name, lit(move)) for name in (*FEATURES, "label")
    }
    scaled_df = examples.withColumns({"block": row_id % num_blocks, **scaled_columns})
    shards = materialize(spread(pack(scaled_df, ["block"], row_id), ["block"]))
    model = {"model": "pooled", "layer_sizes": LAYER_SIZES, "activation": "relu"}
    model |= {"scaling": SCALING, "move": move} | _run_gradient_descent(
        shards, num_blocks, config
    )
    return spark.createDataFrame([model], MODEL_SCHEMA)


def _run_gradient_descent(
    shards: DataFrame, num_blocks: int, config: PooledTraining
) -> dict:
    initial_state = Optimiser.first_state(
        init_weights(np.random.default_rng(config.seed))
    )
    optimiser = Optimiser(initial_state, rate=config.learning_rate)
    weights = optimiser.weights

    def evaluate_batch(epoch: int, batch: int, num_batches: int) -> Row:
        """Compute the gradient and loss. Batch 0 also validates the previous epoch's weights."""

        def compute_shard_gradient(train: np.ndarray, validation: np.ndarray) -> dict:
            rows = timed_rows(train)
            rows = rows[
                (turns(rows, config.seed, epoch) >> 32) % num_batches == batch, 1:
            ]
            return full_gradient(weights, rows, as_examples(validation))

        validation = col("validation") if batch == 0 else array().cast("array<double>")
        summary = make_block_udf(compute_shard_gradient, DESCENT_TYPE)(
            "train", validation
        ).alias("summary")
        return merge_blocks(
            shards.select("block", summary), [], average, num_blocks
        ).collect()[0][0]

    loss, val_loss = [], []
    for epoch in range(config.epochs):
        steps = []
        for batch in range(config.batches):
            steps.append(evaluate_batch(epoch, batch, config.batches))
            optimiser.step(np.array(steps[-1].gradient))
        sum_squared_errors = sum(step.train_mse * step.train_rows for step in steps)
        loss.append(sum_squared_errors / sum(step.train_rows for step in steps))
        val_loss.append(steps[0].validation_mse)
    result = evaluate_batch(0, 0, num_batches=1).asDict() | {
        "weights": weights.tolist(),
        "loss": loss,
    }
    if result["validation_rows"] == 0:
        return result | {"validation_mse": None}
    return result | {"val_loss": [*val_loss[1:], result["validation_mse"]]}


def predict_pooled(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Score labelled `predict` rows without a shuffle. The model is shipped in the UDF closure."""
    df = _with_level(examples).where("split = 'predict' AND label IS NOT NULL")
    model_row = model.first()
    if model_row is None:
        df = df.where("false")
        predicted = lit(None).cast("double")
    else:
        weights = np.array(model_row.weights)
        activation = model_row.activation
        move = lit(model_row.move)

        @arrow_udf("double")
        def predict_batch(*features: pa.Array) -> pa.Array:
            outputs = Network(weights, activation).predict(np.column_stack(features))
            # Round because a matrix product's low-order bits depend on a row's position in its batch.
            return pa.array(outputs.round(8))

        scaled_prediction = predict_batch(
            *(_scale_column(name, move) for name in FEATURES)
        )
        predicted = col("level") * (1 + move * sinh(_clip(scaled_prediction)))
    return df.select(
        "symbol", "ts", col("label").alias("actual"), predicted.alias("predicted")
    )


def _with_level(examples: DataFrame) -> DataFrame:
    median = sort_array(array(*map(F.abs, FEATURES)))[len(FEATURES) // 2]
    return examples.withColumn("level", when(median > 0, median).otherwise(1.0))


def _scale_column(name: str, move: Column) -> Column:
    return _clip(asinh((col(name) / col("level") - 1) / move))


def _clip(
    value: Column, low: float = -SCALED_LIMIT, high: float = SCALED_LIMIT
) -> Column:
    return least(greatest(value, lit(low)), lit(high))
