"""A small market dataset covering the edge cases that the jobs must handle.

All symbols, prices and service responses are synthetic test data. Malformed records are
intentional.
"""

import math
from datetime import date, datetime, timedelta
from itertools import count

import numpy as np
import pandas as pd

from barloom.functions.network import init_weights
from barloom.sources.downloads import HEADER
from tests.support import random_walk

CALENDAR = [day.to_pydatetime() for day in pd.bdate_range("2017-09-01", "2019-06-28")]
HISTORY_DAYS = 400
SPECIAL_CHARS_SYMBOL = ' a,"b\\ '


def bar(
    symbol: str | None, ts: datetime | None, price: float, fetch_id: int, **overrides
) -> dict:
    """Build a bar with `price` as its adjusted close, also usable as a feed message."""
    row = {"symbol": symbol, "ts": ts, "fetch_id": fetch_id, "fetched_at": CALENDAR[-1]}
    price_factors = {"high": 1.02, "low": 0.99, "open": 1.005, "close": 1.01}
    row |= {
        name: round(float(price) * factor, 2) for name, factor in price_factors.items()
    }
    return (
        row | {"volume": 100.0 * (fetch_id % 97), "adj_close": float(price)} | overrides
    )


def make_tables() -> dict[str, list[dict]]:
    series, ids = _make_series(), count(1000)
    cutoff = CALENDAR[HISTORY_DAYS]
    quotes = sorted(
        (ts, symbol, price) for symbol, rows in series.items() for ts, price in rows
    )
    history = [
        bar(symbol, ts, price, next(ids)) for ts, symbol, price in quotes if ts < cutoff
    ]
    feed = [
        bar(symbol, ts, price, 10 * next(ids))
        for ts, symbol, price in quotes
        if ts >= cutoff
    ]
    return {
        "bars": history + _make_dirty_history(history),
        "bar_feed": sorted(
            feed + _make_dirty_feed(feed), key=lambda message: message["fetch_id"]
        ),
        "pairs": _make_pairs(),
        "studies": _make_studies(),
        "study_settings": _make_study_settings(),
        "listings": _make_listings(),
        "networks": _make_networks(list(series)),
        "supplied_signals": _make_calls(),
        "downloads": _make_downloads(),
        "market_days": [
            {"market_day": day.date()} for day in CALENDAR if day != CALENDAR[52]
        ],
    }


def _make_series() -> dict[str, list[tuple[datetime, float]]]:
    rng = np.random.default_rng(7)
    length = len(CALENDAR)
    lead_prices = random_walk(1, length)
    burst_times = [
        CALENDAR[100] + timedelta(microseconds=step) for step in range(1, 300)
    ]
    jittered_times = [
        day + timedelta(seconds=int(rng.integers(1, 200_000))) for day in CALENDAR
    ]
    busy_times = sorted({*CALENDAR, *burst_times, *jittered_times})
    sparse = [*CALENDAR[3:50], CALENDAR[52], *CALENDAR[55:90], *CALENDAR[355:380]]
    daily_prices = {
        "LEAD": lead_prices,
        "TWIN": (lead_prices + 5 + rng.normal(0, 0.1, length)).round(2),
        "DOUBLE": 2 * lead_prices + 1,
        "FLAT": [0.7] * 250,
        "PAUSE": [*random_walk(2, 60), 4321.0, *[43.21] * 200, *random_walk(3, 60, 43)],
        "DEAR": random_walk(4, length, 3000),
        "ONE": [5.0],
        "ZERO": [1.0, 102.0, 2.0, 0.0, -3.0, 4.0, 4.0],
        SPECIAL_CHARS_SYMBOL: random_walk(5, 30),
    }
    return {
        **{
            symbol: list(zip(CALENDAR, prices))
            for symbol, prices in daily_prices.items()
        },
        "BUSY": list(zip(busy_times, random_walk(6, len(busy_times)))),
        "GAPPY": list(
            zip([datetime(2017, 9, 3, 12), *sparse], random_walk(8, len(sparse) + 1))
        ),
        "NEW": list(zip(CALENDAR[-40:], random_walk(9, 40))),
    }


def _make_dirty_history(history: list[dict]) -> list[dict]:
    return [
        *history[::37],
        *[history[500]] * 150,
        bar("LEAD", CALENDAR[10], 1.0, 1),
        bar("DEAR", CALENDAR[20], 2950.0, 9001),
        bar("DEAR", CALENDAR[21], 3000.0, 9002, adj_close=None),
        bar("DEAR", CALENDAR[22], 3000.0, 9003, adj_close=math.nan, volume=-5.0),
        bar("DEAR", CALENDAR[23], 3000.0, 9004, high=math.inf, open=None),
        bar("DEAR", CALENDAR[24], 3000.0, 9005, high=1.0, close=-math.inf),
        bar("UNPRICED", CALENDAR[0], 9.0, 9006, adj_close=None),
    ]


def _make_dirty_feed(feed: list[dict]) -> list[dict]:
    early_id = feed[20]["fetch_id"]
    late_id = feed[-20]["fetch_id"]
    return [
        *feed[::11],
        *[feed[-1]] * 100,
        bar(None, CALENDAR[-1], 1.0, early_id + 1),
        bar(None, CALENDAR[-1], 1.0, early_id + 1),
        bar("LEAD", None, 1.0, late_id + 1),
        bar("LEAD", CALENDAR[HISTORY_DAYS], 20.0, late_id + 2),
        bar(
            "TWIN",
            CALENDAR[-1] + timedelta(days=1),
            1.0,
            early_id + 2,
            adj_close=math.nan,
        ),
        bar(
            "DEAR",
            CALENDAR[HISTORY_DAYS] + timedelta(hours=5),
            3100.0,
            late_id + 3,
            low=None,
        ),
        bar("DEAR", CALENDAR[200], 2500.0, late_id + 4),
        bar("ONE", CALENDAR[0], 5.0, late_id + 5, adj_close=math.inf),
        bar("PAUSE", CALENDAR[5], 99.0, 2),
    ]


def _make_pairs() -> list[dict]:
    pairs = [
        ("LEAD", "TWIN"),
        ("LEAD", "DEAR"),
        ("LEAD", "TWIN"),
        ("TWIN", "LEAD"),
        ("DOUBLE", "LEAD"),
        ("BUSY", "BUSY"),
        ("BUSY", "LEAD"),
        ("DEAR", "BUSY"),
        ("FLAT", "LEAD"),
        ("ONE", "LEAD"),
        ("GAPPY", "lead"),
        ("GAPPY", "LEAD"),
        ("UNKNOWN", "LEAD"),
        ("TWIN ", "LEAD"),
    ]
    return [
        {"pair_id": pair_id, "symbol": symbol, "pair_symbol": pair_symbol}
        for pair_id, (symbol, pair_symbol) in enumerate(pairs)
    ]


def _make_studies() -> list[dict]:
    defaults = {
        "symbol": "LEAD",
        "pair_symbol": "TWIN",
        "start_date": date(2017, 10, 15),
        "end_date": date(2018, 11, 5),
        "measure": "adj_close",
        "windows": [5, 30],
        "long_window": 20,
        "short_window": 5,
        "capital": 25_000.0,
        "order_size": 100,
        "train_share": 0.5,
        "test_share": 0.2,
    }
    overrides = [
        {},
        {},
        {"symbol": "BUSY", "pair_symbol": "LEAD", "long_window": 3, "short_window": 2},
        {
            "symbol": "BUSY",
            "start_date": CALENDAR[100].date(),
            "end_date": CALENDAR[100].date(),
        },
        {
            "symbol": "PAUSE",
            "pair_symbol": None,
            "measure": "close",
            "short_window": None,
        },
        {
            "symbol": "DEAR",
            "pair_symbol": "UNKNOWN",
            "measure": "high",
            "order_size": -10,
        },
        {
            "long_window": 1,
            "windows": [1, 1, None, 0, -4, 2**31 - 1],
            "train_share": 0.9,
        },
        {"long_window": 4, "short_window": 200, "measure": "volume", "test_share": 0.0},
        {
            "long_window": 2**31 - 1,
            "capital": 0.0,
            "end_date": date(9999, 12, 31),
            "windows": [],
        },
        {"start_date": None, "windows": None},
        {"start_date": date(2019, 1, 1), "measure": "Close"},
        {"measure": "Close", "train_share": math.nan},
        {"measure": None, "long_window": 0},
        {"short_window": 0, "capital": None, "test_share": -0.1},
        {"long_window": None, "train_share": None},
        {"capital": math.inf},
        {"order_size": None},
        {"symbol": "lead"},
        {"symbol": "UNPRICED", "start_date": date(2017, 1, 1)},
        {"train_share": None},
        {"train_share": 0.0},
        {},
        {},
    ]
    return [
        defaults | override | {"study_id": i} for i, override in enumerate(overrides)
    ]


def _make_study_settings() -> list[dict]:
    rows = [
        (2, 3, 700, 40, None),
        (3, 2, 16, 9, 4),
        (21, 0, 32, 9, 4),
        (22, 5, 32, None, 4),
    ]
    columns = (
        "study_id",
        "epochs",
        "batch_size",
        "rerun_long_window",
        "rerun_short_window",
    )
    return [dict(zip(columns, row)) for row in [*rows, (999, 1, 1, 1, 1)]]


def _make_listings() -> list[dict]:
    listings = [
        ("LEAD", "Energy", 1),
        ("TWIN", "energy", 1),
        ("DOUBLE", "Energy", 1),
        ("DEAR", "all", 1),
        ("UNKNOWN", "Energy", 1),
        ("FLAT", None, 2),
        ("BUSY", "unknown", 2),
        ("ONE", None, None),
        ("ZERO", "Energy", None),
    ]
    return [dict(zip(("symbol", "sector", "peer_group_id"), row)) for row in listings]


def _make_networks(symbols: list[str]) -> list[dict]:
    rng = np.random.default_rng(11)
    weights = {
        symbol: list(init_weights(rng) + rng.normal(0.01, 0.01, 2941))
        for symbol in symbols
    }
    weights |= {
        "PAUSE": None,
        "ZERO": weights["ZERO"][:-1],
        "NEW": [math.nan, *weights["NEW"][1:]],
        "UNKNOWN": [None, *weights["NEW"][1:]],
    }
    del weights[SPECIAL_CHARS_SYMBOL]
    return [{"symbol": symbol, "weights": values} for symbol, values in weights.items()]


def _make_calls() -> list[dict]:
    signals = [
        *(("BUSY", "swing", CALENDAR[day], day // 70 % 2) for day in range(0, 400, 70)),
        ("BUSY", "swing", CALENDAR[100] + timedelta(microseconds=150), 0),
        ("LEAD", "early", datetime(2000, 1, 1), 1),
        ("LEAD", "Early", datetime(2030, 1, 1), 1),
        ("LEAD", "twice", CALENDAR[9], 0),
        ("LEAD", "twice", CALENDAR[9], 1),
        ("LEAD", "twice", CALENDAR[30] + timedelta(hours=1), 0),
        ("LEAD", "twice", CALENDAR[40], -1),
        ("LEAD", "broken", None, 1),
        ("LEAD", "broken", CALENDAR[3], None),
        ("LEAD", None, CALENDAR[3], 1),
        ("UNKNOWN", "swing", CALENDAR[3], 1),
    ]
    columns = ("signal_id", "symbol", "strategy", "ts", "signal")
    return [
        dict(zip(columns, (signal_id, *row))) for signal_id, row in enumerate(signals)
    ]


def _make_downloads() -> list[dict]:
    lines = [
        "2018-01-02,1,2,3,4,5,6",
        "2018-01-02,1.5,,null,-4,5,6.25",
        "",
        "2018-02-30,1,2,3,4,5,6",
        "2018-1-3,1,2,3,4,5,6",
        "0000-01-01,1,2,3,4,5,6",
        "2018-01-04,1,2,3,4,5",
        "2018-01-04,1,2,3,4,5,6,",
        "2018-01-05,1e3,2,3,4,5,6",
        "2018-01-05,1.,2,3,4,5,6",
        "2018-01-05,1,2,3,4,5, 6",
        "2018-11-04,,,,,,",
        "2018-01-08,1,2,3,4,5,6",
    ]
    responses = [
        (200, "\n".join([HEADER, *lines]) + "\n"),
        (200, f"{HEADER}\r\n2018-01-08,null,9,9,9,9,9\r\n2018-01-09,1,2,3,4,5,6\r"),
        (200, HEADER),
        (200, HEADER[:-3]),
        (200, f"{HEADER},Extra\n2018-01-02,1,2,3,4,5,6"),
        (200, "<html>try again later</html>"),
        (200, ""),
        (200, None),
        (404, f"{HEADER}\n2018-01-02,7,7,7,7,7,7"),
        (None, None),
    ]
    request = {"symbol": "LEAD", "fetched_at": CALENDAR[-1]}
    request |= {"start_date": date(2018, 1, 1), "end_date": date(2018, 12, 31)}
    return [
        request | {"fetch_id": fetch_id, "status": status, "body": body}
        for fetch_id, (status, body) in enumerate(responses)
    ]
