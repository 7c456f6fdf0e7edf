"""Test that a bar store refresh matches a full rebuild and its cost scales with the new bars."""

import re
import shutil
from pathlib import Path

import pytest
from barloom.operators.bars import RawBars, current_bars
from barloom.operators.catalogue import build_catalogue
from barloom.operators.indicators import window_sweep
from barloom.operators.skew import possible_matches
from barloom.plans.ingest import scan_bar_files
from barloom.plans.store import refresh_bar_store
from barloom.settings import SEGMENT_ROWS_SETTING
from barloom.sources.bar_store import BarStore
from barloom.sources.folders import Folder
from barloom.sources.history import open_history, open_pinned_history
from barloom.sources.runs import JobRun
from barloom.sources.tables import read_table
from tests.odd_market import bar
from tests.support import (
    Stopped,
    assert_same_rows,
    days,
    get_file_mtimes,
    local,
    measured_traffic,
    get_query_plan,
    random_walk,
    interrupt_after_write,
    write_tables,
)

DAYS = days(3000)
SEGMENT_ROWS = 210


def make_random_walk_bars(
    symbol: str, start: int, stop: int, fetch_id: int
) -> list[dict]:
    prices = random_walk(sum(symbol.encode()) + fetch_id, stop - start)
    return [
        bar(symbol, ts, price, fetch_id) for ts, price in zip(DAYS[start:stop], prices)
    ]


def collect_sorted(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def assert_store_matches_raw_bars(store: BarStore, data_dir: str) -> None:
    expected = current_bars(read_table(store.folder.spark, data_dir, "bars"))
    assert (
        collect_sorted(store.current())
        == collect_sorted(store.series().layout.by_time)
        == collect_sorted(expected)
    )
    assert collect_sorted(store.catalogue) == collect_sorted(build_catalogue(expected))


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, SEGMENT_ROWS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="module")
def overlaid_dir(session, tmp_path_factory) -> str:
    """Return a data directory whose store has ingested two batches covering every change type."""
    folder = tmp_path_factory.mktemp("overlaid")
    history = [
        row for i in range(20) for row in make_random_walk_bars(f"S{i}", 5, 205, 10)
    ]
    history += [
        *make_random_walk_bars("LONG", 0, 500, 10),
        *make_random_walk_bars("ONE", 7, 8, 10),
    ]
    first_batch = [
        *make_random_walk_bars("S0", 205, 208, 20) * 2,
        *make_random_walk_bars("S1", 0, 3, 20),
        *make_random_walk_bars("S2", 200, 230, 20),
        *make_random_walk_bars("S3", 5, 50, 9),
        *make_random_walk_bars("LONG", 490, 510, 20),
        *make_random_walk_bars("NEW", 0, 20, 20),
        bar("S4", DAYS[5], 1.0, 20, adj_close=None),
        bar("S5", DAYS[204], 1.0, 20, volume=float("nan")),
        bar("ONE", DAYS[7], 1.0, 20, adj_close=float("inf")),
    ]
    second_batch = [
        *make_random_walk_bars("S0", 206, 209, 30),
        *make_random_walk_bars("S2", 5, 7, 30),
        *make_random_walk_bars("S4", 5, 6, 30),
        *make_random_walk_bars("NEW", 19, 240, 30),
        *make_random_walk_bars("LONG", 495, 497, 15),
        bar("LONG", DAYS[509], 1.0, 30, adj_close=None),
    ]
    legs = [("S0", "LONG"), ("LONG", "S2"), ("S2", "NEW"), ("S4", "S5")]
    pairs = [
        dict(pair_id=i, symbol=symbol, pair_symbol=partner)
        for i, (symbol, partner) in enumerate(legs)
    ]
    data_dir = write_tables(folder, pairs=pairs)
    for rows in (history, first_batch, second_batch):
        write_tables(folder, bars=rows)
        refresh_bar_store(session, data_dir, data_dir)
        assert_store_matches_raw_bars(open_history(session, data_dir), data_dir)
    return data_dir


def test_symbols_exceeding_segment_size_are_moved_out_of_buckets(session, overlaid_dir):
    store = open_history(session, overlaid_dir)
    assert (store.manifest.edition, store.manifest.base) == (2, 0)
    short_symbols, long_symbols = (
        set(local(subset).symbol) for subset in store.series().by_length()
    )
    assert long_symbols == {"LONG", "NEW", "S2"} and not short_symbols & long_symbols


def test_overlay_preserves_bucket_pruning_and_shuffle_free_windows(
    session, overlaid_dir, capsys
):
    sweep = window_sweep(open_history(session, overlaid_dir).only(["S0"]).prices(), [5])
    plan = get_query_plan(sweep, capsys)
    assert re.findall(r"SelectedBucketsCount: (\d+) out", plan) == ["1", "1"]
    assert "Exchange" not in plan and len(local(sweep)) == 204
    layout = open_history(session, overlaid_dir).prices().layout
    for key, df in {"symbol": layout.short, "ts": layout.by_time}.items():
        assert "Exchange" not in get_query_plan(df.groupBy(key).count(), capsys)


def test_earlier_editions_stay_readable(session, overlaid_dir):
    folder = Folder(session, overlaid_dir)
    editions = [BarStore.within(folder, edition).only(["S0"]) for edition in range(3)]
    assert [store.current().count() for store in editions] == [200, 203, 204]
    assert [store.changes().count() for store in editions] == [0, 3, 3]
    with pytest.raises(ValueError, match="no edition 3"):
        BarStore.within(folder, 3)


def test_large_overlay_is_compacted_into_new_base_edition(
    session, overlaid_dir, tmp_path
):
    data_dir = str(shutil.copytree(overlaid_dir, tmp_path / "data"))
    for edition, rows in [
        (3, make_random_walk_bars("S6", 100, 900, 40)),
        (4, make_random_walk_bars("S7", 204, 206, 50)),
    ]:
        write_tables(tmp_path / "data", bars=rows)
        refresh_bar_store(session, data_dir, data_dir)
        manifest = (store := open_history(session, data_dir)).manifest
        assert (manifest.edition, manifest.base, manifest.outgrown) == (edition, 3, [])
    assert_store_matches_raw_bars(store, data_dir)


def test_refresh_cost_scales_with_new_bars_not_store_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    history = [
        row for i in range(10) for row in make_random_walk_bars(f"S{i}", 0, 2900, 1)
    ]
    data_dir = write_tables(tmp_path / "data", bars=history)
    refresh_bar_store(session, data_dir, data_dir)

    write_tables(
        tmp_path / "data",
        bar_feed=[bar(f"S{i}", DAYS[-1], 9, 2 + i) for i in range(10)],
    )
    with measured_traffic(session, tmp_path) as insert_metrics:
        assert (
            local(refresh_bar_store(session, data_dir, data_dir)).inserted.sum() == 10
        )
    assert (
        max(insert_metrics.read_rows, insert_metrics.shuffled_rows) < len(history) / 50
    )

    write_tables(
        tmp_path / "data",
        bar_feed=[bar(f"S{i}", DAYS[i], 9, 20 + i) for i in range(10)],
    )
    with measured_traffic(session, tmp_path) as update_metrics:
        assert local(refresh_bar_store(session, data_dir, data_dir)).updated.sum() == 10
    assert update_metrics.shuffled_rows < len(history) / 50


def test_refresh_is_atomic_and_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", bars=make_random_walk_bars("A", 0, 30, 1)
    )
    refresh_bar_store(spark, data_dir, data_dir)
    open_pinned_history(
        JobRun(spark, "scan_bar_files", str(tmp_path / "run")), data_dir
    )
    write_tables(
        tmp_path / "data",
        bar_feed=[*make_random_walk_bars("A", 30, 31, 2), bar(None, DAYS[0], 1.0, 3)],
    )
    with pytest.raises(Stopped), interrupt_after_write("catalogue"):
        refresh_bar_store(spark, data_dir, data_dir)
    assert open_history(spark, data_dir).current().count() == 30

    result = local(refresh_bar_store(spark, data_dir, data_dir))
    assert result[["stored_bars", "inserted", "updated"]].values.tolist() == [
        [31, 1, 0]
    ]
    Path(data_dir, "bars.parquet", "_SUCCESS").touch()
    mtimes = get_file_mtimes(Path(data_dir))
    assert_same_rows(refresh_bar_store(spark, data_dir, data_dir), result)
    assert get_file_mtimes(Path(data_dir)) == mtimes
    with pytest.raises(ValueError, match="other bars"):
        scan_bar_files(spark, data_dir, str(tmp_path / "run"))


def test_refresh_ingests_new_partitions_and_rejects_rewritten_files(spark, tmp_path):
    def append_bars(rows: list[dict], batch_name: str) -> None:
        bars = read_table(spark, write_tables(tmp_path / batch_name, bars=rows), "bars")
        bars.write.parquet(
            f"{data_dir}/bars.parquet", mode="append", partitionBy="symbol"
        )

    data_dir = str(tmp_path / "data")
    append_bars(make_random_walk_bars("A", 0, 30, 1), "first")
    refresh_bar_store(spark, data_dir, data_dir)
    append_bars(make_random_walk_bars("B/C=F [1]", 0, 2, 2), "second")
    assert isinstance(open_history(spark, data_dir), RawBars)
    refresh_bar_store(spark, data_dir, data_dir)
    assert_store_matches_raw_bars(open_history(spark, data_dir), data_dir)

    next(Path(data_dir, "bars.parquet").rglob("part-*")).touch()
    with pytest.raises(ValueError, match="no longer has"):
        refresh_bar_store(spark, data_dir, data_dir)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr("barloom.operators.skew.BITMAP_WORDS", words)
    candidate_ids = set(
        local(possible_matches(spark.range(5000), spark.range(0, 5000, 100), ["id"])).id
    )
    assert candidate_ids >= set(range(0, 5000, 100)) and (
        words == 1 or len(candidate_ids) < 55
    )
