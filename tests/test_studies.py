"""Tests for jobs that persist their stages: stored outputs, correctness, and resuming runs."""

from datetime import date

import pandas as pd
import pytest

from barloom.plans import pairs
from tests.support import (
    assert_same_rows,
    run_reference_query,
    stored,
)


def get_series_between(
    measures_df: pd.DataFrame, symbol: str, measure: str, start: date, end: date
):
    rows = measures_df[
        (measures_df.symbol == symbol) & (measures_df.measure == measure)
    ].dropna()
    return rows.loc[[start <= ts.date() <= end for ts in rows.ts]].set_index("ts").value


def test_pairs_trading_writes_all_non_cointegrated_pairs(spark, odd_dir, tmp_path):
    pairs.pairs_trading(spark, odd_dir, str(tmp_path))
    expected_df = run_reference_query(odd_dir, "cointegration_test").query(
        "not cointegrated"
    )
    assert_same_rows(stored(tmp_path / "failed_pairs"), expected_df)
