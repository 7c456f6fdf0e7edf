"""Pairwise cointegration tests within peer groups, without replicating prices per pair.

Building the legs of all ordered pairs would copy each price twice per peer. Instead, a group's
prices are co-located in one task, which tests its pairs from their shared `CrossProducts`.

Task size does not grow with group size or series length. Large groups are hashed into buckets
(*panels*), and each panel pair is processed separately. If a group has a long series, its panel
pairs are also split by time, and only the small per-pair summaries are merged.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from barloom.functions import unit_root
from barloom.functions.blocks import (
    merge_blocks,
    make_block_udf,
    apply_per_group,
    get_task_count,
)
from barloom.functions.cross_products import PAIR_TYPE, CrossProducts
from barloom.operators.cointegration import (
    TEST_FIELDS,
    cointegration_test,
    with_cointegration_flag,
    compute_pair_test,
)
from barloom.operators.pairs import PAIR_KEY, build_pair_legs
from barloom.operators.series import Series
from barloom.sources.folders import materialize

# Target number of symbols per panel. Each contributes at most one segment of rows to a task.
PANEL_SIZE = 32
PANEL_PAIR_KEY = ["low_panel", "high_panel"]
TEST_SCHEMA = f"symbol string, pair_symbol string, {TEST_FIELDS}, unsettled boolean"
SUMMARY_SCHEMA = f"symbol string, pair_symbol string, summary {PAIR_TYPE}"

# Symbols, their price matrix on shared timestamps, and the column indices of each pair.
AlignedPrices = tuple[list[str], np.ndarray, list[tuple[int, int]]]


def run_peer_tests(prices: Series, listings: DataFrame) -> DataFrame:
    """Run the cointegration test on all ordered pairs of distinct symbols in each `peer_group_id`.

    Each value of any additional series key, such as a year, is tested separately. If some series
    are long, the prices are read several times.
    """
    group_keys = ["peer_group_id", *prices.keys[1:]]
    other_panel = explode(sequence(lit(0), col("panels") - 1))
    df = (
        prices.lookup(_members(listings, prices))
        .rows.withColumn("other_panel", other_panel)
        .withColumn("low_panel", least("panel", "other_panel"))
        .withColumn("high_panel", greatest("panel", "other_panel"))
    )
    columns = [*group_keys, *PANEL_PAIR_KEY, "panel", "symbol", "ts", "price"]
    unsplit_df = (
        df.where("NOT is_cut")
        .select(columns)
        .repartition(get_task_count(df), *group_keys, *PANEL_PAIR_KEY)
    )
    results = with_cointegration_flag(
        apply_per_group(
            unsplit_df, group_keys, PANEL_PAIR_KEY, _test_panel_pair, TEST_SCHEMA
        )
    ).drop("unsettled")
    if prices.oversized is None:
        return results
    panel_pairs = Series.of(
        df.where("is_cut").select(columns), [*group_keys, *PANEL_PAIR_KEY]
    )
    return results.unionByName(_run_segmented_tests(panel_pairs, prices, group_keys))


def _members(listings: DataFrame, prices: Series) -> DataFrame:
    """Assign each grouped symbol a `panel`, with its group's `panels` count and `is_cut` flag."""
    members = listings.where("peer_group_id IS NOT NULL").select(
        "symbol", "peer_group_id"
    )
    members_with_parts = members.withColumn("parts", lit(None).cast("long"))
    if prices.oversized is not None:
        members_with_parts = prices.oversized.attach(members, "parts")
    groups = members_with_parts.groupBy("peer_group_id").agg(
        ceil(count("*") / PANEL_SIZE).cast("int").alias("panels"),
        (count("parts") > 0).alias("is_cut"),
    )
    panel = pmod(xxhash64("symbol"), "panels").cast("int")
    return materialize(members.join(groups, "peer_group_id").withColumn("panel", panel))


def _run_segmented_tests(
    panel_pairs: Series, prices: Series, group_keys: Sequence[str]
) -> DataFrame:
    """Test from merged segment summaries. Rare unresolved pairs fall back to `cointegration_test`."""
    summarise = partial(
        _summarise_time_bucket, lags=unit_root.schwert_max_lags(prices.most_rows)
    )
    segments_df = panel_pairs.segmented().rows.drop("warm_up", "row_no")
    summaries = apply_per_group(
        segments_df, [*group_keys, "segment"], PANEL_PAIR_KEY, summarise, SUMMARY_SCHEMA
    )
    summaries = summaries.withColumn("block", zeroifnull("segment"))
    merged = merge_blocks(
        summaries, [*group_keys, *PAIR_KEY], _merged, panel_pairs.most_segments
    )
    both_directions = make_block_udf(
        _test_both_directions, f"array<struct<{TEST_SCHEMA}>>"
    )(*PAIR_KEY, "summary")
    results = materialize(
        merged.select(*group_keys, both_directions.alias("both")).select(
            *group_keys, inline("both")
        )
    )

    resolved_df = with_cointegration_flag(
        results.where("unsettled IS NULL").drop("unsettled")
    )
    unresolved_df = results.where("unsettled").select(*group_keys, *PAIR_KEY)
    if unresolved_df.isEmpty():
        return resolved_df
    return resolved_df.unionByName(
        cointegration_test(build_pair_legs(prices, unresolved_df, "inner").stored())
    )


def _test_panel_pair(meeting: pa.Table) -> Iterator[dict]:
    for symbols, prices, pairs in _align_prices(meeting):
        cross_products = CrossProducts.of(
            prices, unit_root.schwert_max_lags(len(prices))
        )
        for i, j in (*pairs, *map(reversed, pairs)):
            result = compute_pair_test(cross_products.pair(i, j), prices[:, [i, j]])
            yield {"symbol": symbols[i], "pair_symbol": symbols[j]} | result


def _summarise_time_bucket(stretch: pa.Table, lags: int) -> Iterator[dict]:
    for symbols, prices, pairs in _align_prices(stretch):
        cross_products = CrossProducts.of(prices, lags)
        for leg_indices in pairs:
            i, j = sorted(leg_indices, key=symbols.__getitem__)
            summary = cross_products.pair(i, j).as_record()
            yield {"symbol": symbols[i], "pair_symbol": symbols[j], "summary": summary}


def _merged(records: list[dict]) -> dict:
    return reduce(
        CrossProducts.then, map(CrossProducts.from_record, records)
    ).as_record()


def _test_both_directions(symbol: str, partner: str, record: dict) -> list[dict]:
    cross_products = CrossProducts.from_record(record)
    return [
        {"symbol": symbol, "pair_symbol": partner} | compute_pair_test(cross_products),
        {"symbol": partner, "pair_symbol": symbol}
        | compute_pair_test(cross_products.pair(1, 0)),
    ]


def _align_prices(meeting: pa.Table) -> Iterator[AlignedPrices]:
    """Yield each symbol pair with common timestamps once, batching symbols with equal calendars."""
    encoded_symbols = meeting["symbol"].combine_chunks().dictionary_encode()
    timestamps = meeting["ts"].cast("int64").to_numpy()
    codes = encoded_symbols.indices.to_numpy()
    prices = meeting["price"].to_numpy()
    panels = meeting["panel"].to_numpy()
    indices_by_symbol = np.split(
        np.lexsort([timestamps, codes]), np.bincount(codes).cumsum()[:-1]
    )
    calendars = defaultdict(list)
    for symbol, indices in sorted(
        zip(encoded_symbols.dictionary.to_pylist(), indices_by_symbol)
    ):
        calendars[timestamps[indices].tobytes()].append(
            (symbol, panels[indices[0]], prices[indices])
        )

    is_same_panel = meeting["low_panel"][0] == meeting["high_panel"][0]
    for left, right in combinations_with_replacement(calendars, 2):
        members = calendars[left]
        pairs = combinations(range(len(members)), 2)
        if left is not right:
            left_indices, right_indices = _find_common_rows(
                np.frombuffer(left, "i8"), np.frombuffer(right, "i8")
            )
            right_members = [
                (*member, values[right_indices]) for *member, values in calendars[right]
            ]
            pairs = product(
                range(len(members)),
                range(len(members), len(members) + len(right_members)),
            )
            members = [
                (*member, values[left_indices]) for *member, values in members
            ] + right_members
        symbols, panel_ids, columns = zip(*members)
        pairs = [
            (i, j) for i, j in pairs if is_same_panel or panel_ids[i] != panel_ids[j]
        ]
        if pairs and len(columns[0]):
            yield list(symbols), np.array(columns).T, pairs


def _find_common_rows(
    left_ts: np.ndarray, right_ts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    insertion_points = np.searchsorted(right_ts, left_ts)
    left_indices = np.flatnonzero(
        right_ts.take(insertion_points, mode="clip") == left_ts
    )
    return left_indices, insertion_points[left_indices]
