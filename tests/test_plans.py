"""Test the physical plan properties that job performance and scalability depend on."""

import re
from datetime import date
from unittest import mock

import pytest
from barloom.operators.balances import equity_summary, max_drawdown
from barloom.operators.bars import current_bars, narrowed, price_column, filter_bars
from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.strategies import (
    ALL_STRATEGIES,
    build_strategy_panel,
    build_winner_panel,
)
from barloom.plans import backtests
from barloom.sources.folders import materialize
from barloom.sources.tables import read_table
from tests.support import (
    local,
    measured_traffic,
    get_query_plan,
    make_price_frame,
    random_walk,
    series,
)


def test_strategies_and_ledgers_share_one_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(backtests.yearly_performance(spark, odd_dir), capsys)
    shuffles = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [["symbol"]]


def test_segmentation_adds_no_window_operators_for_running_totals(
    spark, split_spark, odd_dir, capsys
):
    plans = (
        get_query_plan(backtests.max_drawdown(session, odd_dir), capsys)
        for session in (spark, split_spark)
    )
    unsegmented_windows, segmented_windows = (
        len(re.findall(r"\(\d+\) Window", plan)) for plan in plans
    )
    assert unsegmented_windows < segmented_windows <= unsegmented_windows + 3


@pytest.mark.parametrize("figures, passes", [(equity_summary, 1), (max_drawdown, 2)])
def test_segmented_account_metrics_use_expected_number_of_passes(
    split_spark, monkeypatch, figures, passes
):
    panel = build_strategy_panel(
        series(split_spark, make_price_frame(A=random_walk(1, 300)))
    )
    materialize_spy = mock.Mock(wraps=materialize)
    monkeypatch.setattr("barloom.operators.series.materialize", materialize_spy)
    assert len(local(figures(panel))) == 4
    assert materialize_spy.call_count + 1 == passes


def test_winner_panel_reads_each_series_once_and_runs_only_winning_strategy(
    spark, tmp_path, capsys
):
    prices_pdf = make_price_frame(
        **{strategy: random_walk(1, 400) for strategy in ALL_STRATEGIES}
    )
    prices = series(
        spark,
        prices_pdf.assign(
            winner=prices_pdf.symbol, partner_price=1.0, cointegrated=True
        ),
    )
    ledger = build_portfolio_ledger(
        build_winner_panel(prices.transform(materialize, "winner"))
    )
    plan = get_query_plan(ledger, capsys)
    assert re.findall(r"PartitionFilters: .*winner#\d+ = (\w+)", plan) == list(
        ALL_STRATEGIES
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == len(ALL_STRATEGIES)
    with measured_traffic(spark, tmp_path) as metrics:
        actual = local(ledger.select("symbol", "strategy", "total"))
    assert (actual.symbol == actual.strategy).all()
    assert metrics.read_rows == metrics.shuffled_rows == len(actual) == len(prices_pdf)


def test_scan_pushes_down_filters_and_prunes_columns(spark, odd_dir, capsys):
    bars = read_table(spark, odd_dir, "bars")
    bars = filter_bars(bars, ["A", "B"], date(2018, 1, 1), date(2018, 2, 1))
    plan = get_query_plan(price_column(current_bars(bars), "open"), capsys)
    pushed_filters = re.search(r"PushedFilters: (.*)", plan).group(1)
    for condition in ("In(symbol", "GreaterThanOrEqual(ts", "LessThanOrEqual(ts"):
        assert condition in pushed_filters
    assert "struct<symbol:string,ts:timestamp_ntz,open:double,fetch_id:bigint>" in plan


@pytest.mark.parametrize(
    "filtered, broadcast, method",
    [(2, 2, "In(symbol"), (1, 2, "BroadcastHashJoin"), (1, 1, None)],
)
def test_symbol_pruning_respects_filter_and_broadcast_thresholds(
    split_spark, odd_dir, capsys, monkeypatch, filtered, broadcast, method
):
    monkeypatch.setattr("barloom.operators.bars.FILTER_KEYS", filtered)
    monkeypatch.setattr("barloom.operators.bars.BROADCAST_KEYS", broadcast)
    bars = read_table(split_spark, odd_dir, "bars")
    symbols_df = split_spark.sql(
        "VALUES ('ONE', 'FLAT'), ('ONE', NULL) AS wanted (own, other)"
    )
    pruned_df = narrowed(bars, symbols_df, "own", "other")
    if method is None:
        assert pruned_df is bars
    else:
        assert method in get_query_plan(pruned_df, capsys)
        assert set(local(pruned_df).symbol) == {"ONE", "FLAT"}
