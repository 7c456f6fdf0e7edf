"""Tests for the circular-shift permutation test against an `np.roll` reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barloom.functions import shifts
from barloom.operators.luck import run_permutation_test
from barloom.operators.panel import Panel
from tests.support import local, make_price_frame, random_walk, series


def transpose_packets(by_sender: list[list[dict]]) -> list[list[dict]]:
    return [
        [p | {"sender": n} for n, p in enumerate(packets)]
        for packets in zip(*by_sender)
    ]


@pytest.mark.parametrize("length", [1, 2, 7, 8, 9, 16, 100, 333])
@pytest.mark.parametrize("size", [8, 13])
def test_blockwise_profits_match_reference_for_every_shift(length, size):
    rng = np.random.default_rng(length)
    gains = rng.normal(size=length)
    masks = rng.integers(0, 8, length)
    expected = [
        [np.roll(masks >> bit & 1, -k) @ gains for k in range(length)]
        for bit in range(3)
    ]
    steps = np.column_stack(
        [np.arange(2 * length), np.r_[gains, 0 * gains], np.r_[masks, masks]]
    )
    unsplit_profits = shifts.shifted_profits(rng.permutation(steps[:length]).ravel(), 3)
    np.testing.assert_allclose(unsplit_profits, expected, atol=1e-11)

    n_blocks, steps[:, 0] = -(-length // size), steps[:, 0] % size
    parts = np.split(steps, range(size, len(steps), size))
    bands = transpose_packets(
        [shifts.block_spectra(part.ravel(), 3, size, n_blocks) for part in parts]
    )
    results = transpose_packets(
        [shifts.correlate_band(band, 3, n_blocks) for band in bands]
    )
    profits = np.hstack([shifts.block_profits(block, 3, size) for block in results])
    np.testing.assert_allclose(profits[:, :length], expected, atol=1e-11)


def test_perfect_foresight_is_significant_and_buy_and_hold_is_not(any_spark):
    pdf = make_price_frame(WALK=random_walk(1, 501), FLAT=[2.0] * 90, ONE=[1.0])
    next_price_rises = pdf.groupby("symbol").price.diff(-1) < 0
    signals = {
        "oracle": next_price_rises,
        "coin": pdf.index.to_series().mod(11) < 5,
        "always": True,
    }
    pdf = pdf.assign(**signals).astype(dict.fromkeys(signals, "int32"))
    strategies = [{"strategy": lit(name), "signal": col(name)} for name in signals]
    panel = Panel(series(any_spark, pdf).segmented(lookback=1), strategies)
    actual = local(run_permutation_test(panel, 10)).set_index(["symbol", "strategy"])

    assert "ONE" not in actual.index and (actual.loc["FLAT"].p_value == 1).all()
    walk = actual.loc["WALK"]
    assert walk.p_value.oracle == walk.adjusted_p_value.oracle == 1 / 500
    assert (
        walk.p_value.always == 1
        and 0.05 < walk.p_value.coin < walk.adjusted_p_value.coin
    )
    assert walk.profit.always == pytest.approx(walk.chance_profit.always)
