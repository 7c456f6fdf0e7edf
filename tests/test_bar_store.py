"""Tests that a bar store returns the same results as raw bars with less I/O and shuffling."""

import re
import shutil
from pathlib import Path
from unittest import mock

import pytest
from barloom.operators.bars import RawBars
from barloom.operators.indicators import window_sweep
from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.pairs import select_main_pairs, with_partners
from barloom.operators.strategies import build_strategy_panel
from barloom.plans import market_data, pairs
from barloom.plans.store import prepare_bar_store
from barloom.settings import SEGMENT_ROWS_SETTING
from barloom.sources.bar_store import BarStore
from barloom.sources.folders import Folder
from barloom.sources.history import open_history
from barloom.sources.tables import read_table
from tests.odd_market import bar
from tests.support import (
    assert_same_rows,
    days,
    run_reference_query,
    get_file_mtimes,
    local,
    measured_traffic,
    get_query_plan,
    write_tables,
)

BUCKETS = 7


@pytest.fixture(scope="module")
def mixed_spark(spark):
    """Return a session in which only the symbol with the most rows is split into segments."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, 600)
    return session


@pytest.fixture(scope="module")
def prepared(odd_dir, tmp_path_factory):
    """Return a factory for data directories with a relocated bar store instead of raw bars."""

    def make_data_dir(session) -> str:
        src = tmp_path_factory.mktemp("first")
        dst = tmp_path_factory.mktemp("it's prepared")
        with mock.patch(
            "barloom.sources.bar_store._bucket_count", return_value=BUCKETS
        ):
            BarStore.write(read_table(session, odd_dir, "bars"), Folder(session, src))
        shutil.copytree(src, dst, dirs_exist_ok=True)
        ignore_raw_bars = shutil.ignore_patterns("bars.parquet")
        return str(
            shutil.copytree(odd_dir, dst, ignore=ignore_raw_bars, dirs_exist_ok=True)
        )

    return make_data_dir


@pytest.fixture(scope="module")
def whole_dir(prepared, spark) -> str:
    return prepared(spark)


@pytest.fixture(scope="module")
def mixed_dir(prepared, mixed_spark) -> str:
    return prepared(mixed_spark)


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange", plan)


def test_store_preserves_latest_version_of_each_bar(spark, mixed_dir, odd_dir):
    store_df, raw_df = (
        open_history(spark, folder).current() for folder in (mixed_dir, odd_dir)
    )
    assert sorted(map(repr, store_df.collect())) == sorted(map(repr, raw_df.collect()))


def test_ledger_and_summary_stats_require_no_shuffle(spark, whole_dir, capsys):
    ledger = build_portfolio_ledger(
        build_strategy_panel(open_history(spark, whole_dir).prices())
    )
    assert not find_shuffles(get_query_plan(ledger, capsys))
    assert not find_shuffles(
        get_query_plan(market_data.summary_stats(spark, whole_dir), capsys)
    )


def test_only_segmented_series_is_shuffled(mixed_spark, mixed_dir, tmp_path):
    sweep_df = window_sweep(open_history(mixed_spark, mixed_dir).prices(), [5])
    with measured_traffic(mixed_spark, tmp_path) as metrics:
        pdf = local(sweep_df)
    segmented_rows = (pdf.symbol == "BUSY").sum()
    assert segmented_rows <= metrics.shuffled_rows < 1.1 * segmented_rows < len(pdf) / 2


def test_symbol_filter_prunes_buckets(mixed_spark, mixed_dir, capsys):
    sweep_df = window_sweep(
        open_history(mixed_spark, mixed_dir).only(["LEAD"]).prices(), [5]
    )
    plan = get_query_plan(sweep_df, capsys)
    assert re.findall(r"SelectedBucketsCount: (.*)", plan) == [f"1 out of {BUCKETS}"]
    assert len(re.findall(r"\(\d+\) Scan", plan)) == 1 and not find_shuffles(plan)
    assert set(local(sweep_df).symbol) == {"LEAD"}


def test_row_counts_and_date_bounds_are_read_from_catalogue(
    mixed_spark, mixed_dir, tmp_path
):
    with measured_traffic(mixed_spark, tmp_path) as metrics:
        history = open_history(mixed_spark, mixed_dir)
        assert history.prices().most_segments == 2
        symbol_count = len(local(history.date_bounds("volume")))
    assert metrics.read_rows == 2 * symbol_count


def test_pair_legs_are_joined_without_shuffling_bars(
    spark, whole_dir, odd_tables, tmp_path
):
    main_pairs = select_main_pairs(read_table(spark, whole_dir, "pairs"))
    with measured_traffic(spark, tmp_path) as metrics:
        spreads = local(pairs.pair_spread(spark, whole_dir))
        legs = local(
            with_partners(open_history(spark, whole_dir).prices(), main_pairs).rows
        )
    assert spreads.spread.count() > 3000 and legs.pair_symbol.isna().sum() > 300
    assert metrics.shuffled_rows < 12 * len(odd_tables["pairs"])


def test_falls_back_to_regular_join_above_broadcast_limit(
    spark, whole_dir, odd_dir, monkeypatch
):
    monkeypatch.setattr("barloom.operators.pairs.BROADCAST_PAIRS", 3)
    spreads = pairs.pair_spread(spark, whole_dir)
    assert not any("by_time" in file for file in spreads.inputFiles())
    assert_same_rows(spreads, run_reference_query(odd_dir, "pair_spread"))


def test_skips_time_bucketing_when_timestamps_are_skewed(split_spark, tmp_path):
    write_tables(tmp_path, bars=[bar(f"S{i}", days(1)[0], 1.0, 1) for i in range(5000)])
    raw_df = read_table(split_spark, str(tmp_path), "bars")
    prices = BarStore.write(raw_df, Folder(split_spark, tmp_path)).prices()
    assert prices.layout.by_time is None and prices.rows.count() == 5000


def test_store_is_reused_without_raw_bars_but_rejected_when_stale(spark, tmp_path):
    history = [bar("A", ts, price, 1) for ts, price in zip(days(3), [1, 3, 2])]
    data_dir = write_tables(tmp_path / "data", bars=history, pairs=[])
    first_result = local(prepare_bar_store(spark, data_dir, data_dir))
    assert isinstance(open_history(spark, data_dir), BarStore)

    mtimes = get_file_mtimes(Path(data_dir))
    pairs_dir = write_tables(tmp_path / "later", pairs=[])
    assert_same_rows(prepare_bar_store(spark, pairs_dir, data_dir), first_result)
    assert get_file_mtimes(Path(data_dir)) == mtimes

    write_tables(tmp_path / "data", bars=[bar("B", days(1)[0], 1.0, 2)])
    assert isinstance(open_history(spark, data_dir), RawBars)
    with pytest.raises(ValueError, match="other bars"):
        prepare_bar_store(spark, data_dir, data_dir)
