"""Tests for strategies rerun on predicted prices against a per-symbol reference."""

import pandas as pd
import pytest
from barloom.operators.comparison import get_winners_by_value
from tests.support import (
    assert_same_rows,
    run_reference_query,
    stored,
)


@pytest.fixture(scope="module")
def report(odd_dir) -> pd.DataFrame:
    return run_reference_query(odd_dir, "compare_strategies")


def assert_matches(actual, expected: pd.DataFrame) -> None:
    assert_same_rows(actual, expected[actual.columns])


@pytest.mark.parametrize(
    "rows",
    [
        "('B', 'mac', false), ('B', 'mr', NULL)",
        "('B', 'mac', true), ('B', 'mr', true)",
        "('B', 'hunch', true)",
        "('B', NULL, true)",
        "(NULL, 'mac', true)",
    ],
)
def test_rejects_report_without_exactly_one_valid_winner_per_symbol(spark, rows):
    report = spark.sql(
        f"VALUES ('A', 'pt', true), {rows} AS t (symbol, strategy, best_by_value)"
    )
    with pytest.raises(ValueError, match="one winner by value"):
        get_winners_by_value(report)
