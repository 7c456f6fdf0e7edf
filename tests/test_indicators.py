"""Tests for rolling and exponentially weighted statistics against a per-window reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barloom.operators import indicators, wide_windows
from barloom.operators.series import Series
from tests import by_hand
from tests.conftest import TINY_SEGMENT_ROWS
from tests.support import assert_same_rows, local, make_price_frame, random_walk, series

CENTS = st.integers(-10_000, 1_000_000).map(lambda cents: cents / 100)
SIZED_SERIES = st.tuples(st.integers(1, 40), st.lists(CENTS, min_size=1, max_size=120))


def compute_all_indicators(prices: Series, size) -> pd.DataFrame:
    segments = wide_windows.segment_for_windows(
        prices, {"mean": ("price", size)}, {"price": size}, 1
    )
    segments = indicators.with_trailing_means(segments, "price", {"mean": size})
    segments = indicators.with_trailing_scores(segments, ["price"], size)
    segments = indicators.with_exponential_mean(segments, "price", size, "weighted")
    return local(segments.own_rows(), "symbol", "ts")


def expected_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
    def compute_for_symbol(group: pd.DataFrame) -> pd.DataFrame:
        size = group.window.iloc[0]
        rolling_stats = by_hand.compute_rolling_stats(group.price, size)
        return group.assign(
            mean=rolling_stats.avg,
            price_avg=rolling_stats.avg,
            price_stdev=rolling_stats.stdev,
            price_z=rolling_stats.z_score,
            weighted=group.price.ewm(span=size).mean(),
        )

    return pd.concat(compute_for_symbol(group) for _, group in pdf.groupby("symbol"))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(SIZED_SERIES, min_size=8, max_size=12))
def test_supports_per_series_window_sizes(spark, cases):
    pdf = pd.concat(
        make_price_frame(**{f"S{index}": prices}).assign(window=size)
        for index, (size, prices) in enumerate(cases)
    ).reset_index(drop=True)
    actual = compute_all_indicators(series(spark, pdf), col("window"))
    assert_same_rows(actual, expected_indicators(pdf))


@pytest.mark.parametrize("size", [1, 3, 180])
def test_long_series_preserves_precision(any_spark, size):
    pdf = make_price_frame(LONG=random_walk(1, 9_000), SHORT=[10, 11, 13]).assign(
        window=size
    )
    actual = compute_all_indicators(series(any_spark, pdf), size)
    assert_same_rows(actual, expected_indicators(pdf), rtol=1e-11, atol=1e-10)


def test_segment_size_is_bounded_for_any_window_size(split_spark, monkeypatch):
    monkeypatch.setattr(wide_windows, "NARROW_ROWS", 1)
    prices = random_walk(1, 1_200)
    cases = {
        "NARROW": (prices, 20),
        "WIDE": (prices, 250),
        "WIDER_THAN_ALL": (prices, 10**7),
        "UNCUT": (prices[:50], 10**7),
        "SETTLING": ([4321.0, *[43.21] * 700], 150),
    }
    pdf = pd.concat(
        make_price_frame(**{name: values}).assign(window=size)
        for name, (values, size) in cases.items()
    ).reset_index(drop=True)
    actual = compute_all_indicators(series(split_spark, pdf), col("window"))
    assert actual.groupby(["symbol", "segment"]).size().max() < 2 * TINY_SEGMENT_ROWS
    assert_same_rows(actual, expected_indicators(pdf), rtol=1e-10, atol=1e-10)


def test_ewm_includes_all_rows_with_nonzero_weight(any_spark):
    pdf = make_price_frame(SPIKED=[1.0, 1e120, *[1.0] * 2_500])
    actual = indicators.ewm_mean(series(any_spark, pdf), [2, 9])
    expected = pdf.assign(**{f"ewm_{n}": pdf.price.ewm(span=n).mean() for n in (2, 9)})
    assert_same_rows(actual, expected, rtol=1e-11)


def test_constant_series_equals_its_moving_averages_at_any_magnitude(any_spark):
    pdf = make_price_frame(CENTS=[0.7] * 500, HUGE=[123_456_789_012.34] * 500)
    actual = compute_all_indicators(series(any_spark, pdf), 7)
    for name in ("mean", "price_avg", "weighted"):
        assert (actual[name] - actual.price).abs().max() < 1e-15
    assert (actual.price_stdev.dropna() == 0).all() and actual.price_z.isna().all()


def test_outlier_has_no_effect_after_leaving_window(any_spark):
    stable_prices = [*[43.21] * 100, 43.2101, *[43.21] * 100]
    pdf = make_price_frame(SPIKED=[43.21, 1e100, 4321.0, *stable_prices]).assign(
        window=10
    )
    tail = slice(12, None)
    actual = compute_all_indicators(series(any_spark, pdf), 10)[tail]
    assert_same_rows(
        actual, expected_indicators(pdf)[tail].drop(columns="weighted"), atol=1e-13
    )


@pytest.mark.parametrize("size", [12, 210])
def test_nulls_occupy_window_rows_but_are_excluded_from_stats(
    any_spark, monkeypatch, size
):
    monkeypatch.setattr(wide_windows, "NARROW_ROWS", 1)
    values = random_walk(2, 800)
    values[[0, 1, 20, 22, *range(100, 130), *range(400, 650)]] = np.nan
    pdf = make_price_frame(GAPS=values)
    actual = indicators.rolling_zscore(series(any_spark, pdf), "price", size)
    assert_same_rows(actual, pdf.join(by_hand.compute_rolling_stats(pdf.price, size)))
