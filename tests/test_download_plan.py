"""Tests for download planning against a worked example and a day-by-day reference query."""

import random
from datetime import date, datetime, timedelta

from barloom.plans.ingest import plan_quote_downloads
from barloom.sources.downloads import HEADER
from tests.odd_market import bar
from tests.support import assert_same_rows, run_reference_query, stored, write_tables

# 2018-01-01 was a Monday.
MARKET_DAYS = [
    {"market_day": date(2018, 1, day)} for day in range(1, 32) if (day - 1) % 7 < 5
]


def span(start_day: int, end_day: int) -> dict:
    start, end = (
        date(2017, 12, 31) + timedelta(days=day) for day in (start_day, end_day)
    )
    return {"start_date": start, "end_date": end}


def test_missing_date_range_spans_weekends_and_stops_at_priced_day(spark, tmp_path):
    # The service response is synthetic test data.
    response = {"status": 200, "body": f"{HEADER}\n2018-01-10,1,1,1,1,1,1"}
    data_dir = write_tables(
        tmp_path / "data",
        market_days=MARKET_DAYS,
        studies=[
            {"study_id": 1, "symbol": "A", "pair_symbol": "A"} | span(-9, 5),
            {"study_id": 2, "symbol": "B", "pair_symbol": "A"} | span(6, 11),
            {"study_id": 3, "symbol": "C"} | span(9, 2),
        ],
        bars=[
            bar("A", datetime(2018, 1, 2, 15), 1.0, 1),
            bar("A", datetime(2018, 1, 4), 1.0, 1),
        ],
        bar_feed=[bar("A", datetime(2018, 1, 4), 1.0, 2, adj_close=None)],
        downloads=[
            {"fetch_id": 3, "symbol": "A"} | span(9, 10) | response,
            {"fetch_id": 4, "symbol": "A"} | span(6, 7),
        ],
    )
    rows = sorted(
        plan_quote_downloads(spark, data_dir, str(tmp_path / "out")).collect()
    )
    assert [
        (symbol, start.day, end.day, *counts) for symbol, start, end, *counts in rows
    ] == [
        ("A", 1, 1, 1, 1, 0),
        ("A", 3, 9, 5, 2, 1),
        ("A", 11, 11, 1, 1, 0),
        ("B", 8, 11, 4, 1, 0),
    ]
    assert len(stored(tmp_path / "out/requests")) == 4


def test_plan_for_random_ranges_matches_reference_query(split_spark, tmp_path):
    rng, symbols = random.Random(1), "ABCDEFGHIJKL"

    def make_request(id_col: str, row_id: int) -> dict:
        start_day = rng.randint(-5, 35)
        legs = {
            "symbol": rng.choice(symbols),
            "pair_symbol": rng.choice([*symbols, None]),
        }
        return {id_col: row_id} | legs | span(start_day, start_day + rng.randint(-1, 9))

    def make_quote(fetch_id: int) -> dict:
        ts = datetime(2018, 1, rng.randint(1, 31), rng.choice([0, 0, 12]))
        return bar(
            rng.choice(symbols), ts, 1.0, fetch_id, adj_close=rng.choice([1.0, None])
        )

    data_dir = write_tables(
        tmp_path,
        market_days=MARKET_DAYS,
        studies=[make_request("study_id", i) for i in range(50)],
        downloads=[make_request("fetch_id", i) for i in range(80)],
        bars=[make_quote(i) for i in range(100)],
        bar_feed=[make_quote(i) for i in range(100)],
    )
    expected = run_reference_query(data_dir, "plan_quote_downloads")
    assert_same_rows(plan_quote_downloads(split_spark, data_dir), expected)
