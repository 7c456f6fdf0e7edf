"""Test signals, ledgers and strategy ranking on examples small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest

from barloom.operators.comparison import build_ranked_report
from barloom.operators.balances import max_drawdown
from barloom.operators.ledger import build_portfolio_ledger, compute_round_trips
from barloom.operators.panel import Panel
from barloom.operators.strategies import ALL_STRATEGIES, build_strategy_panel
from barloom.settings import AccountConfig, SplitConfig, TrainingConfig, WindowConfig
from tests.support import (
    assert_same_rows,
    days,
    local,
    make_price_frame,
    random_walk,
    series,
)

TEN_BARS = [10, 11, 13, 12, 9, 8, 12, 15, 14, 11]
PARTNER = [21, 23, 24, 26, 20, 22, 23, 30, 24, 23]
WINDOWS = WindowConfig(long=3, short=2)
MONEY = AccountConfig(capital=1000, order_size=10)


@pytest.fixture(scope="module")
def worked_example(spark) -> Panel:
    """Return a panel of the same ten bars for a cointegrated, non-cointegrated and unpaired symbol."""
    prices_pdf = make_price_frame(PASSED=TEN_BARS, FAILED=TEN_BARS, ALONE=TEN_BARS)
    prices_pdf["partner_price"] = np.tile(np.array(PARTNER, float), 3)
    prices_pdf["cointegrated"] = prices_pdf.symbol.map(
        {"PASSED": True, "FAILED": False}
    )
    return build_strategy_panel(series(spark, prices_pdf), ALL_STRATEGIES, WINDOWS)


def make_signal_panel(spark, prices, signals) -> Panel:
    signals_pdf = make_price_frame(A=prices).assign(strategy="own", signal=signals)
    return Panel.of(series(spark, signals_pdf, ["symbol", "strategy"]))


def test_signals_match_worked_example(worked_example):
    panel_pdf = local(worked_example.stacked(), "ts")
    signals = panel_pdf.groupby(["symbol", "strategy"]).signal.agg(
        lambda s: "".join(map(str, s))
    )
    # The fourth price equals its simple and weighted means; a signal requires it to be strictly above.
    assert signals["PASSED"].to_dict() == {
        "mac": "0110001110",
        "dmac": "0011001110",
        "emac": "0110001110",
        "mr": "0010001000",
        "pt": "0001000000",
    }
    assert signals["FAILED", "pt"] == "1111111111"
    assert "pt" not in signals["ALONE"]


def test_ranked_report_matches_worked_example(worked_example):
    report = local(build_ranked_report(build_portfolio_ledger(worked_example, MONEY)))
    expected = pd.DataFrame(
        [
            ("mac", 1000.0, 1040.0, 1000.0, 0.119909),
            ("dmac", 950.0, 1000.0, 950.0, -4.726925),
            ("emac", 1000.0, 1040.0, 1000.0, 0.119909),
            ("mr", 1020.0, 1020.0, 990.0, 3.248067),
            ("pt", 970.0, 1000.0, 970.0, -5.291503),
        ],
        columns=["strategy", "final_value", "max_value", "min_value", "sharpe"],
    )
    assert_same_rows(report[report.symbol == "PASSED"], expected, atol=1e-6)
    best_by_value = report[report.best_by_value].set_index("symbol")
    assert best_by_value.strategy.to_dict() == {
        "PASSED": "mr",
        "ALONE": "mr",
        "FAILED": "pt",
    }
    assert best_by_value.final_value["FAILED"] == 1110
    assert list(report[report.best_by_sharpe].strategy) == ["mr"] * 3


def test_constant_and_single_bar_series_never_trade_and_first_strategy_wins_tie(
    any_spark,
):
    prices = series(any_spark, make_price_frame(FLAT=[0.7] * 300, SINGLE=[5]))
    report = local(
        build_ranked_report(
            build_portfolio_ledger(build_strategy_panel(prices, windows=WINDOWS), MONEY)
        )
    )
    assert (report[["final_value", "max_value", "min_value"]] == 1000).all(axis=None)
    assert report.sharpe.isna().all() and not report.best_by_sharpe.any()
    assert list(report[report.best_by_value].strategy) == ["mac", "mac"]


def test_z_score_of_exactly_one_signals_long(spark):
    prices = series(spark, make_price_frame(A=[1, 2, 3], B=[10.01, 10.02, 10.03]))
    panel_pdf = local(
        build_strategy_panel(prices, ["mr"], WINDOWS).stacked(), "symbol", "ts"
    )
    assert list(panel_pdf.signal) == [0, 0, 1] * 2


def test_dmac_with_short_window_of_one_matches_mac_and_signals_have_no_lookahead(
    any_spark,
):
    walk = random_walk(3, 1200)
    prices = series(any_spark, make_price_frame(ALL=walk, START=walk[:700]))
    panel_pdf = local(
        build_strategy_panel(prices, windows=WindowConfig(20, 1)).stacked(), "ts"
    )
    signals = panel_pdf.groupby(["symbol", "strategy"]).signal.agg(list)
    assert signals["ALL", "dmac"] == signals["ALL", "mac"]
    for strategy, prefix_signals in signals["START"].items():
        assert prefix_signals == signals["ALL", strategy][:700]


def test_return_is_undefined_after_zero_equity(spark):
    panel = make_signal_panel(spark, [200, 200, 100, 50, 75], [0, 1, 1, 1, 1])
    ledger = local(build_portfolio_ledger(panel, MONEY), "ts")
    assert list(ledger.total) == [1000, 1000, 0, -500, -250]
    np.testing.assert_array_equal(ledger.returns, [np.nan, 0, -1, np.nan, -0.5])


def test_trades_and_drawdowns_span_multiple_segments(any_spark):
    prices = [10, 10, 12, *[11] * 200, 7, *[8] * 100, 7, 13, 13, 15]
    signals = [0, *[1] * 304, 0, 1, 1]
    panel = make_signal_panel(any_spark, prices, signals)
    ts = days(len(prices))

    round_trips = local(compute_round_trips(panel, MONEY), "entry_ts")
    assert round_trips[["rows_held", "profit"]].values.tolist() == [[304, 30], [2, 20]]
    assert round_trips.exit_ts[0] == ts[305] and pd.isna(round_trips.exit_ts[1])
    drawdown = local(max_drawdown(panel, MONEY)).iloc[0]
    assert (drawdown.max_drawdown, drawdown.longest_underwater) == (50, 302)
    assert (drawdown.peak_ts, drawdown.trough_ts) == (ts[2], ts[203])


@pytest.mark.parametrize(
    "settings, arguments",
    [
        (WindowConfig, {"long": 0}),
        (WindowConfig, {"short": 2.5}),
        (AccountConfig, {"capital": float("nan")}),
        (AccountConfig, {"order_size": None}),
        (SplitConfig, {"train": 0.9, "validation": 0.2}),
        (SplitConfig, {"train": 0.0}),
        (TrainingConfig, {"epochs": 0}),
        (TrainingConfig, {"activation": "unheard of"}),
    ],
)
def test_invalid_settings_raise_value_error(settings, arguments):
    with pytest.raises(ValueError):
        settings(**arguments)


def test_panel_signals_match_standalone_strategies_across_price_scales(spark):
    values = np.random.default_rng(0).uniform(2, 6, 400)
    prices = series(
        spark, make_price_frame(**{f"E{e}": values * 10.0**e for e in range(-2, 10)})
    )
    combined = local(build_strategy_panel(prices).stacked(), "symbol", "ts")
    for strategy in ("mac", "dmac"):
        standalone = local(
            build_strategy_panel(prices, [strategy]).stacked(), "symbol", "ts"
        )
        assert list(combined[combined.strategy == strategy].signal) == list(
            standalone.signal
        )
    assert not combined.query("strategy == 'dmac' and row_no < 90").signal.any()
