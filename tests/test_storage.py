"""Test that table writes are atomic, idempotent and lossless."""

import os
from datetime import date, datetime
from itertools import product

import pytest

from barloom.operators.bars import filter_bars
from barloom.plans import ingest
from barloom.sources.bar_files import FILE_FORMATS, read_bar_files, write_bar_files
from barloom.sources.folders import (
    Folder,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from barloom.sources.runs import JobRun, meanwhile
from barloom.sources.stores import KeyedTable
from barloom.sources.tables import read_table
from tests.odd_market import CALENDAR, bar
from tests.support import (
    Stopped,
    assert_same_rows,
    days,
    run_reference_query,
    get_file_mtimes,
    local,
    measured_traffic,
    interrupt_before_write,
    stored,
    write_tables,
)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    outer_df = materialize(session.range(3))
    mtimes = get_file_mtimes(tmp_path)
    with scratch_scope():
        assert materialize(session.range(4)).count() == 4
        assert len(get_file_mtimes(tmp_path)) > len(mtimes) > 0
    assert get_file_mtimes(tmp_path) == mtimes and outer_df.count() == 3


def test_stage_is_not_marked_complete_after_failed_write(spark, tmp_path):
    run = JobRun(spark, "job", str(tmp_path))
    failing_df = spark.range(4, numPartitions=4).where(
        "id < 3 OR raise_error('stop') IS NULL"
    )
    with pytest.raises(Exception, match="stop"):
        run.stage("numbers", lambda: failing_df)
    assert run.stage("numbers", lambda: spark.range(4)).count() == 4
    assert run.stage("numbers", lambda: failing_df).count() == 4


def test_side_table_write_completes_or_raises_on_context_exit(spark, tmp_path):
    run = JobRun(spark, "job", str(tmp_path))
    with interrupt_before_write("side"), pytest.raises(Stopped), run.aside(
        "side", lambda: spark.range(2)
    ):
        run.stage("main", lambda: spark.range(4))
    with pytest.raises(Stopped), run.aside("side", lambda: spark.range(3)):
        raise Stopped
    with run.aside("side", lambda: pytest.fail("a finished stage was built again")):
        assert (len(stored(tmp_path / "side")), len(stored(tmp_path / "main"))) == (
            3,
            4,
        )


def test_concurrent_step_scratch_tables_are_deleted_on_caller_scope_exit(spark):
    with scratch_scope():
        with meanwhile(spark, materialize, spark.range(3)) as future:
            assert spark.range(2).count() == 2
        assert future.result().count() == 3
        scratch_file = Folder(spark, future.result().inputFiles()[0])
    assert not scratch_file.exists()


def test_job_run_rejects_different_job_or_changed_input(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", bars=[bar("A", CALENDAR[0], 1, 1)])
    JobRun(spark, "job", str(tmp_path / "out")).read_table(data_dir, "bars")
    write_tables(tmp_path / "data", bars=[bar("A", CALENDAR[1], 1, 2)])
    with pytest.raises(ValueError, match="other job"):
        JobRun(spark, "another job", str(tmp_path / "out"))
    with pytest.raises(ValueError, match="other bars"):
        JobRun(spark, "job", str(tmp_path / "out")).read_table(data_dir, "bars")


def test_job_run_rejects_input_rewritten_with_same_size(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", bars=[bar("A", CALENDAR[0], 1, 1)])
    for _ in range(2):
        JobRun(spark, "job", str(tmp_path / "out")).read_table(data_dir, "bars")
    os.utime(tmp_path / "data/bars.parquet/0.parquet", (2e9, 2e9))
    with pytest.raises(ValueError, match="other bars"):
        JobRun(spark, "job", str(tmp_path / "out")).read_table(data_dir, "bars")


def test_shared_folder_falls_back_to_warehouse_only_in_local_mode(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(session).path.startswith(
        session.conf.get("spark.sql.warehouse.dir")
    )
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_keyed_table_versions_remain_readable_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD", 2)
    table = KeyedTable(Folder(spark, str(tmp_path)), "id bigint, value int", ["id"])
    snapshots = [{}]
    for version in range(8):
        keys = range(version, 12, version + 1)
        keys_df = spark.range(keys.start, keys.stop, keys.step)
        table.add(keys_df.selectExpr("id", f"{version} AS value"))
        snapshots.append(snapshots[-1] | dict.fromkeys(keys, version))

    for version, snapshot in enumerate(snapshots):
        assert sorted(map(tuple, table.read(before=version).collect())) == sorted(
            snapshot.items()
        )
    scanned_versions = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_versions == {"version=0", "version=4", "version=6", "version=7"}
    assert dict(table.read(among=spark.range(5, 8)).collect()) == {5: 5, 6: 6, 7: 7}
    with pytest.raises(ValueError, match="lacks the versions"):
        table.commit(20, table.read)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_bars_round_trip_in_every_file_format(split_spark, tmp_path, file_format):
    # These symbols exercise quoting, escaping and null handling in text formats.
    symbols = [
        "",
        " padded ",
        "a,b",
        'q"uote',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "null",
    ]
    timestamps = [
        datetime(2018, 11, 4),
        datetime.max.replace(year=2018),
        datetime(2019, 1, 1),
    ]
    rows = [
        bar(*key, 0.1 + 0.2, 1, low=None, high=1e-300)
        for key in product(symbols, timestamps)
    ]
    bars = read_table(split_spark, write_tables(tmp_path, bars=rows), "bars").drop(
        "fetch_id"
    )
    write_bar_files(bars, Folder(split_spark, str(tmp_path)), "kept", file_format)

    date_range = {"start": date(2018, 11, 4), "end": date(2018, 12, 31)}
    actual = read_bar_files(
        split_spark, str(tmp_path / "kept"), file_format, **date_range
    )
    expected = local(filter_bars(bars, **date_range))
    assert len(expected) == 2 * len(symbols)
    assert_same_rows(actual, expected, rtol=0, atol=0)


def test_downloads_are_loaded_once_regardless_of_arrival_order(
    spark, odd_dir, odd_tables, tmp_path
):
    downloads = odd_tables["downloads"]
    out_dir = str(tmp_path / "out")
    for batch in (downloads[1:], downloads[:1], []):
        data_dir = write_tables(tmp_path / "data", downloads=batch)
        bars = ingest.load_quote_downloads(spark, data_dir, out_dir)
    assert_same_rows(bars, run_reference_query(odd_dir, "load_quote_downloads"))
    assert_same_rows(
        stored(tmp_path / "out/rejects"),
        run_reference_query(odd_dir, "download_rejects"),
    )


def test_incremental_merge_is_order_independent_and_idempotent(
    spark, odd_dir, odd_tables, tmp_path
):
    feed = odd_tables["bar_feed"]
    out_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "data", bars=odd_tables["bars"], bar_feed=feed[200:]
    )
    with interrupt_before_write("bars/version=1"), pytest.raises(Stopped):
        ingest.merge_bar_feed(spark, data_dir, out_dir)
    for batch in ([], feed[:200], feed):
        write_tables(tmp_path / "data", bar_feed=batch)
        merged = ingest.merge_bar_feed(spark, data_dir, out_dir)
    assert_same_rows(merged, run_reference_query(odd_dir, "merge_bar_feed"))
    assert len(stored(tmp_path / "out/quarantine")) == 2


def test_merge_shuffles_only_stored_bars_that_may_match_feed(split_spark, tmp_path):
    timestamps = days(3000)
    out_dir = str(tmp_path / "out")
    history = [bar("A", ts, 1.0, 1) for ts in timestamps]
    data_dir = write_tables(tmp_path / "data", bars=history, bar_feed=[])
    ingest.merge_bar_feed(split_spark, data_dir, out_dir)

    write_tables(tmp_path / "data", bar_feed=[bar("A", timestamps[5], 2.0, 2)])
    with measured_traffic(split_spark, tmp_path) as metrics:
        merged = ingest.merge_bar_feed(split_spark, data_dir, out_dir)
    assert metrics.shuffled_rows < 100
    assert local(merged).outcome.value_counts().to_dict() == {
        "kept": 2999,
        "updated": 1,
    }
