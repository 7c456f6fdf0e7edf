"""Test that segmentation bounds segment size for any data distribution and preserves results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id

from barloom.operators import skew
from barloom.operators.series import Series
from tests.conftest import TINY_SEGMENT_ROWS
from tests.support import (
    assert_same_rows,
    days,
    local,
    make_price_frame,
    random_walk,
    series,
)


@pytest.fixture(scope="module")
def bursty() -> pd.DataFrame:
    """Return a short series and one with a sub-millisecond burst and timestamps centuries apart."""
    burst = days(1).values + np.arange(1, 700).astype("timedelta64[us]")
    outliers = np.array(["1700-01-01", "9000-01-01"], "datetime64[us]")
    ts = np.sort(np.concatenate([days(300).values, burst, outliers]))
    skewed_pdf = pd.DataFrame(
        {"symbol": "HOT", "ts": ts, "price": random_walk(1, len(ts))}
    )
    return pd.concat([skewed_pdf, make_price_frame(COLD=[3, 1, 2])], ignore_index=True)


def test_segments_have_bounded_size_and_contiguous_row_numbers(split_spark, bursty):
    lookback = 10
    actual = local(series(split_spark, bursty).segmented(lookback).rows)

    assert (
        actual.groupby(["symbol", "segment"]).size().max()
        < 3 * TINY_SEGMENT_ROWS + lookback
    )
    assert actual[actual.symbol == "COLD"].segment.isna().all()
    assert_same_rows(
        actual[~actual.warm_up],
        bursty.assign(row_no=bursty.groupby("symbol").cumcount()),
    )
    for _, segment in actual.groupby(["symbol", "segment"]):
        assert sorted(segment.row_no) == list(
            range(segment.row_no.min(), segment.row_no.max() + 1)
        )
        assert segment.row_no.min() <= max(
            segment[~segment.warm_up].row_no.min() - lookback, 0
        )


def test_window_functions_span_segment_boundaries(any_spark, bursty):
    segments = series(any_spark, bursty).segmented(lookback=100)
    lags = {
        "fixed": segments.previous("price", 100),
        "varying": segments.previous("price", lit(7)),
    }
    actual = (
        segments.with_columns(lags)
        .with_overall({"n": count("*"), "mean": avg("price")})
        .with_running_sum({"running": col("price")})
        .with_running_max({"peak": col("price")})
        .rows
    )
    price = bursty.groupby("symbol").price
    expected = bursty.assign(
        fixed=price.shift(100),
        varying=price.shift(7),
        n=price.transform("size"),
        mean=price.transform("mean"),
        running=price.cumsum(),
        peak=price.cummax(),
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "time",
    ["date_from_unix_date(int(id))", "timestamp_seconds(1518908400 + 60 * id)"],
    ids=["dates", "instants across a clock change"],
)
def test_segmentation_preserves_order_for_date_and_timestamp_types(split_spark, time):
    df = split_spark.range(400).selectExpr("'A' AS symbol", f"{time} AS ts", "id")
    actual = local(Series.of(df).segmented().rows)
    assert actual.segment.nunique() > 4 and (actual.row_no == actual.id).all()


def test_oversized_keys_are_materialized_above_broadcast_threshold(
    split_spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 2)
    prices_pdf = make_price_frame(**{symbol: random_walk(1, 150) for symbol in "ABC"})
    prices = series(split_spark, prices_pdf)

    assert prices.oversized.table.inputFiles()
    assert prices.most_segments == 3
    running_totals = prices.segmented().with_running_sum({"running": col("price")})
    assert_same_rows(
        running_totals.rows,
        prices_pdf.assign(running=prices_pdf.groupby("symbol").price.cumsum()),
    )


def test_fan_out_join_spreads_two_sided_skew_across_partitions(
    split_spark, monkeypatch
):
    monkeypatch.setattr(skew, "FAN_OUT", 4)
    spark = split_spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(303).selectExpr("IF(id < 300, 'hot', 'cold') AS key", "id")
    lookup_df = spark.range(22).selectExpr(
        "IF(id < 20, 'hot', 'cold') AS key", "id AS other"
    )

    hot_keys = skew.HotKeys.counted(df, ["key"], limit=30)
    joined = skew.fan_out_join(df, lookup_df, ["key"], hot_keys)
    joined = local(joined.withColumn("task", spark_partition_id()))

    assert_same_rows(joined, local(df).merge(local(lookup_df)))
    assert joined.task.value_counts(normalize=True).max() < 0.5


def test_lag_without_warm_up_raises_even_on_small_data(spark):
    prices = series(spark, make_price_frame(A=[1, 2]))
    for segments in (
        prices.segmented(),
        prices.segmented(1).with_running_sum({"n": lit(1)}),
    ):
        with pytest.raises(ValueError, match="warm-up"):
            segments.previous("price")


def test_empty_input_produces_no_segments(any_spark):
    empty_df = series(any_spark, make_price_frame(A=[1])).rows.where("price < 0")
    assert (
        Series.of(empty_df)
        .segmented(5)
        .with_running_sum({"sum": col("price")})
        .rows.isEmpty()
    )
