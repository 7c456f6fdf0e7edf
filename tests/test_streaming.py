"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from barloom.definitions import load_definition
from barloom.jobs import get_all_jobs
from barloom.settings import AccountConfig, TradingConfig, WindowConfig
from barloom.streaming.bars import stream_bar_store
from barloom.streaming.feed import TriggerConfig
from barloom.streaming.revisions import stream_trade_revisions
from barloom.streaming.strategies import stream_portfolio_value, stream_signals
from tests import by_hand
from tests.odd_market import bar
from tests.support import (
    assert_same_rows,
    days,
    run_reference_query,
    run_duckdb_query,
    local,
    random_walk,
    interrupt_after_write,
    stored,
    write_tables,
)

# Maps each job to the last path it writes in its second micro-batch.
LAST_WRITES = {
    "stream_bar_store": "bars/version=1",
    "stream_weekly_bars": "weeks/version=1",
    "stream_quote_stats": "stats/version=1",
    "stream_model_scores": "scores/version=1",
    "stream_pair_spread": "spreads/version=1",
    "stream_signals": "tails/version=2",
    "stream_portfolio_value": "tails/version=1",
}


def append_feed_files(folder: Path, *batches: list[dict]) -> None:
    """Append one feed file per batch and set modification times, which determine the read order."""
    for messages in batches:
        write_tables(folder, bar_feed=messages[::-1])
    for path in (folder / "bar_feed.parquet").iterdir():
        os.utime(path, (1e9 + int(path.stem),) * 2)


def make_opening_quotes(num_quotes: int) -> tuple[pd.Series, list[dict]]:
    """Return a series of opening prices and the matching feed messages with a null adjusted close."""
    price = pd.Series(random_walk(3, num_quotes), days(num_quotes))
    quotes = enumerate(price.items())
    return price, [
        bar("A", ts, 1.0, fetch_id) | {"open": open_price, "adj_close": None}
        for fetch_id, (ts, open_price) in quotes
    ]


def test_stream_signals_supports_custom_price_column_and_windows_wider_than_segment(
    split_spark, tmp_path
):
    price, quotes = make_opening_quotes(700)
    data_dir = write_tables(tmp_path, bars=quotes[:400])
    out_dir = str(tmp_path / "out")
    append_feed_files(tmp_path, quotes[400:])
    signals = stream_signals(
        split_spark, data_dir, out_dir, TriggerConfig(), "open", WindowConfig(300, 7)
    )
    signals = local(signals)
    for strategy in ("mac", "dmac", "emac", "mr"):
        expected = by_hand.signals(strategy, price, 300, 7)[400:].reset_index()
        actual = signals[signals.strategy == strategy]
        assert_same_rows(actual, expected[["ts", "price", "avg", "signal", "position"]])
    with pytest.raises(ValueError, match="other arguments"):
        stream_signals(split_spark, data_dir, out_dir)


def test_stream_portfolio_value_applies_trading_config(spark, tmp_path):
    price, quotes = make_opening_quotes(90)
    append_feed_files(tmp_path, quotes[:45], quotes[45:])
    trading_config = TradingConfig(
        "open", WindowConfig(5, 12), AccountConfig(5000.0, 7)
    )
    accounts = stream_portfolio_value(
        spark, str(tmp_path), None, TriggerConfig(max_files=1), trading_config
    )
    accounts = local(accounts).set_index("strategy")
    for strategy in ("mac", "dmac", "emac", "mr"):
        signal = by_hand.signals(strategy, price, 5, 12).signal
        expected = by_hand.compute_account_metrics(
            by_hand.ledger(price, signal, 5000, 7)
        )
        assert accounts.loc[strategy, list(expected)].to_dict() == pytest.approx(
            expected
        )


@pytest.mark.parametrize("name", ["stream_quote_stats", "stream_model_scores"])
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, odd_tables, tmp_path, name
):
    feed = odd_tables["bar_feed"]
    data_dir = write_tables(tmp_path / "data", networks=odd_tables["networks"])
    append_feed_files(tmp_path / "data", feed[:100], feed[100:300], feed)

    def run_job():
        return get_all_jobs()[name](
            spark, data_dir, str(tmp_path / "out"), TriggerConfig(max_files=1)
        )

    with interrupt_after_write(LAST_WRITES[name]), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    assert_same_rows(run_job(), run_reference_query(data_dir, name))


def test_every_message_is_accepted_or_rejected(spark, odd_dir, odd_tables, tmp_path):
    signals = local(stream_signals(spark, odd_dir, str(tmp_path)))
    rejected = stored(tmp_path / "refused")
    assert rejected.reason.value_counts().to_dict() == {
        "no_key": 2,
        "no_price": 2,
        "not_later": 4,
    }
    fetch_ids = {message["fetch_id"] for message in odd_tables["bar_feed"]}
    assert len(signals) / 4 + len(rejected) == len(fetch_ids)
    assert (
        stored(tmp_path / "tails/version=1").symbol.value_counts().max()
        == WindowConfig().long + 1
    )


def compute_batch_trades(folder: Path, bars: list[dict]) -> pd.DataFrame:
    ledger = run_reference_query(write_tables(folder, bars=bars), "one_symbol_ledger")
    trades = ledger.assign(side=ledger.position.map({1: "buy", -1: "sell"})).dropna(
        subset="side"
    )
    return trades[["symbol", "strategy", "ts", "side", "price", "total"]]


def expected_revisions(
    folder: Path, data_dir: str, history: list[dict]
) -> pd.DataFrame:
    old_trades = compute_batch_trades(folder / "old", history).drop(columns="total")
    new_trades = compute_batch_trades(
        folder / "new",
        run_duckdb_query(data_dir, load_definition("merge_bar_feed")).to_pylist(),
    )
    joined = old_trades.rename(
        columns={"side": "old_side", "price": "old_price"}
    ).merge(new_trades, how="outer")
    is_changed = (joined.side != joined.old_side) | (joined.price != joined.old_price)
    conditions = {
        "added": joined.old_side.isna(),
        "withdrawn": joined.side.isna(),
        "changed": is_changed,
    }
    return joined.assign(
        outcome=np.select(list(conditions.values()), list(conditions), "kept")
    )


def test_messages_without_a_key_are_quarantined(spark, odd_dir, tmp_path):
    stream_bar_store(spark, odd_dir, str(tmp_path))
    quarantined = stored(tmp_path / "quarantine")
    assert (
        len(quarantined) == 2 and quarantined[["symbol", "ts"]].isna().any(axis=1).all()
    )
