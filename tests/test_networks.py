"""Tests for training and scoring: exact checks where deterministic, otherwise held-out accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from barloom.functions.network import (
    ACTIVATIONS,
    LOSSES,
    Network,
    Optimiser,
    init_weights,
)
from barloom.operators.bars import build_bar_series
from barloom.operators.features import build_feature_table
from barloom.operators.pooled import PooledTraining, fit_pooled
from barloom.settings import SEGMENT_ROWS_SETTING, TrainingConfig
from barloom.sources.tables import read_table
from tests.odd_market import bar
from tests.support import (
    days,
    stored,
)


def make_bars(**prices) -> list[dict]:
    return [
        bar(symbol, ts, price, 1)
        for symbol, values in prices.items()
        for ts, price in zip(days(len(values)), values)
    ]


def load_training_examples(spark, data_dir: str):
    return build_feature_table(build_bar_series(read_table(spark, data_dir, "bars")))


def relative_errors(forecast: pd.DataFrame) -> pd.Series:
    return (forecast.predicted / forecast.actual - 1).abs()


@pytest.mark.parametrize("activation, loss", list(zip(ACTIVATIONS, LOSSES)))
def test_gradient_matches_finite_differences(activation, loss):
    rng = np.random.default_rng(0)
    weights = init_weights(rng) + rng.normal(0, 0.01, 2941)
    inputs = rng.normal(size=(9, 5))
    labels = rng.normal(size=9)
    network, (loss_fn, loss_grad) = Network(weights, activation), LOSSES[loss]
    gradient = network.backward(loss_grad(network.forward(inputs) - labels))

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        return loss_fn(
            Network(perturbed_weights, activation).predict(inputs) - labels
        ).sum()

    for step in rng.normal(0, 1e-8, (5, 2941)):
        central_diff = (compute_loss(weights + step) - compute_loss(weights - step)) / 2
        assert central_diff == pytest.approx(gradient @ step, rel=1e-5)


def test_pooled_training_is_independent_of_sharding(spark, split_spark, odd_dir):
    baseline, sharded = (
        fit_pooled(
            load_training_examples(session, odd_dir).rows, PooledTraining(epochs=2)
        ).first()
        for session in (spark, split_spark)
    )
    for name in ("weights", "loss", "val_loss"):
        np.testing.assert_allclose(baseline[name], sharded[name], rtol=1e-9, atol=1e-12)
    assert baseline.loss[1] < baseline.loss[0]


@pytest.mark.parametrize("name", ["adam", "rmsprop"])
def test_optimiser_state_avoids_subnormals_with_zero_gradients(name):
    optimiser = Optimiser(Optimiser.first_state(np.ones(2941)), name)
    optimiser.step(np.ones(2941))
    for _ in range(8_000):
        optimiser.step(np.zeros(2941))
    magnitudes = np.abs(optimiser.state())
    assert magnitudes[magnitudes > 0].min() >= np.finfo(float).smallest_normal
