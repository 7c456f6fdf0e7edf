"""Tests that reporting symbols without a valid network shuffles reason codes, not weights."""

import numpy as np

from barloom.functions.network import WEIGHT_COUNT
from barloom.plans.enhancement import enhance_winner
from tests.odd_market import bar
from tests.support import days, measured_traffic, write_tables


def test_invalid_weights_are_not_shuffled(split_spark, tmp_path):
    sample = np.random.default_rng(0).random
    short_weights = {f"S{i}": sample(WEIGHT_COUNT - 1).tolist() for i in range(100)}
    weights = short_weights | {
        "GOOD": [0.04] * WEIGHT_COUNT,
        "NAN": [np.nan] * WEIGHT_COUNT,
    }
    weights |= {"EMPTY": None, "UNPRICED": None}
    reasons = dict.fromkeys(short_weights, "length")
    reasons |= {"NAN": "not_finite", "EMPTY": "missing", "ABSENT": "missing"}
    data_dir = write_tables(
        tmp_path / "data",
        bars=[
            bar(symbol, ts, 50.0, 1) for symbol in [*reasons, "GOOD"] for ts in days(3)
        ],
        pairs=[],
        networks=[
            {"symbol": symbol, "weights": values} for symbol, values in weights.items()
        ],
    )
    with measured_traffic(split_spark, tmp_path) as metrics:
        result_df = enhance_winner(split_spark, data_dir, str(tmp_path / "out"))
    rejected_df = split_spark.read.parquet(
        str(tmp_path / "out" / "symbols_without_network")
    )
    assert sorted(map(tuple, rejected_df.collect())) == sorted(reasons.items())
    assert [row.symbol for row in result_df.collect()] == ["GOOD"]
    weight_bytes = 8 * WEIGHT_COUNT * len(short_weights)
    assert metrics.shuffled_bytes < weight_bytes / 4
