"""Test cointegration, clustering and correlation search against brute-force references."""

from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from barloom.functions.cross_products import CrossProducts
from barloom.functions.unit_root import schwert_max_lags, p_value, solve_adf
from barloom.operators import cointegration
from barloom.operators.clusters import find_connected_clusters
from barloom.operators.correlation import find_correlated_partners
from barloom.operators.pairs import (
    PAIR_KEY,
    pair_leg_scan,
    build_pair_legs,
    compute_primary_spans,
)
from barloom.operators.peers import run_peer_tests
from barloom.plans import pairs
from barloom.settings import AccountConfig, WindowConfig
from tests import by_hand
from tests.support import (
    assert_same_rows,
    run_reference_query,
    local,
    measured_traffic,
    make_price_frame,
    random_walk,
    series,
)


def test_p_value_matches_published_critical_values():
    # MacKinnon (2010), for two series and a constant.
    for tau, level in {-3.89644: 0.01, -3.33613: 0.05, -3.04445: 0.10}.items():
        assert p_value(tau) == pytest.approx(level, abs=1e-4)
    assert p_value(cointegration.CRITICAL_TAU) == pytest.approx(0.05, abs=1e-7)
    assert (p_value(-19), p_value(1)) == (0, 1)


def make_pair_test_prices() -> pd.DataFrame:
    base = random_walk(1, 5_000)
    noise = np.convolve(
        np.random.default_rng(2).normal(0, 0.1, 5_000), [1, 0.8, 0.6, 0.4], "same"
    )
    return make_price_frame(
        BASE=base,
        ECHO=base + 3 + noise,
        APART=random_walk(3, 700),
        EXACT=2 * base[:300] + 1,
        FLAT=[4.0] * 300,
        TWENTY=random_walk(4, 20),
        TWENTY_ONE=random_walk(5, 21),
        STEP=[*[1.0] * 97, 2, 4, 3],
        OTHER_STEP=[*[5.0] * 97, 9, 6, 8],
    )


def make_peer_group_df(spark, symbols):
    return spark.createDataFrame(
        [(symbol, 7) for symbol in symbols], "symbol string, peer_group_id long"
    )


@pytest.mark.parametrize("cuts", [[], [1], [3, 4, 9], [150], range(7, 300, 7)])
def test_merged_cross_products_match_reference_residual_regression(cuts):
    prices = np.column_stack([random_walk(seed, 300) for seed in range(3)])
    partials = (CrossProducts.of(chunk, lags=20) for chunk in np.split(prices, cuts))
    pair = reduce(CrossProducts.then, partials).pair(2, 0)
    expected = by_hand.engle_granger(pd.Series(prices[:, 2]), pd.Series(prices[:, 0]))
    actual = solve_adf(
        pair.residual_summary(expected["slope"], schwert_max_lags(300)), 300
    )
    assert actual == pytest.approx({name: expected[name] for name in actual}, rel=1e-10)


def test_peer_tests_match_pairwise_fits_across_panels(any_spark, monkeypatch):
    monkeypatch.setattr("barloom.operators.peers.PANEL_SIZE", 4)
    prices_pdf = make_pair_test_prices()
    base = prices_pdf[prices_pdf.symbol == "BASE"]
    sparse = base.sample(900, random_state=1).assign(
        symbol="GAPPY", price=random_walk(6, 900)
    )
    near_collinear = base[:700].assign(
        symbol="CLOSE", price=lambda pdf: pdf.price + pdf.index % 7 * 0.004
    )
    spike = base[:700].assign(
        symbol="SPIKE", price=lambda pdf: pdf.price.mask(pdf.index == 2, 1e7)
    )
    prices_pdf = pd.concat([prices_pdf, sparse, near_collinear, spike])
    prices = by_hand.split_by_symbol(prices_pdf.sort_values("ts"))
    expected = pd.DataFrame(
        dict(zip(PAIR_KEY, pair)) | by_hand.engle_granger(*map(prices.get, pair))
        for pair in permutations(prices, 2)
    )
    actual = run_peer_tests(
        series(any_spark, prices_pdf), make_peer_group_df(any_spark, prices)
    )
    assert_same_rows(actual, expected[expected.n > 0], rtol=1e-6)


def test_peer_screen_shuffles_each_price_once(spark, tmp_path):
    prices_pdf = make_price_frame(**{f"S{i}": random_walk(i, 500) for i in range(12)})
    prices = series(spark, prices_pdf).stored()
    listings = make_peer_group_df(spark, prices_pdf.symbol.unique())
    with measured_traffic(spark, tmp_path) as metrics:
        assert len(local(run_peer_tests(prices, listings))) == 12 * 11
    assert len(prices_pdf) <= metrics.shuffled_rows < 1.02 * len(prices_pdf)


def test_cointegration_matches_pairwise_fits_including_edge_cases(
    any_spark, monkeypatch
):
    monkeypatch.setattr(cointegration, "MERGE_BYTES", 20_000)
    prices_pdf = make_pair_test_prices()
    symbol_pairs = [(symbol, "BASE") for symbol in prices_pdf.symbol.unique()]
    symbol_pairs += [("BASE", "ECHO"), ("BASE", "FLAT"), ("STEP", "OTHER_STEP")]
    legs = build_pair_legs(
        series(any_spark, prices_pdf), any_spark.createDataFrame(symbol_pairs, PAIR_KEY)
    )

    prices = by_hand.split_by_symbol(prices_pdf)
    expected = pd.DataFrame(
        dict(zip(PAIR_KEY, pair)) | by_hand.engle_granger(*map(prices.get, pair))
        for pair in symbol_pairs
    )
    assert expected.lags.max() > 2 and expected.cointegrated.nunique() == 2
    assert_same_rows(cointegration.cointegration_test(legs), expected)


def test_yearly_cointegration_fits_each_year_independently(any_spark, odd_dir):
    aligned_prices = (
        run_reference_query(odd_dir, "pair_spread").dropna().set_index("ts")
    )
    results = {
        key: by_hand.engle_granger(group.price, group.partner_price)
        for key, group in aligned_prices.groupby([*PAIR_KEY, aligned_prices.index.year])
    }
    expected = pd.DataFrame(
        {"symbol": symbol, "pair_symbol": partner, "calendar_year": year, **result}
        | {
            "passed_year_before": results.get((symbol, partner, year - 1), {}).get(
                "cointegrated"
            )
        }
        for (symbol, partner, year), result in results.items()
    )
    actual = pairs.yearly_cointegration(any_spark, odd_dir)
    assert_same_rows(actual, expected.drop(columns="intercept"))


def test_peers_are_ranked_by_adf_statistic(any_spark, odd_dir, odd_tables):
    prices = by_hand.split_by_symbol(run_reference_query(odd_dir, "price_column"))
    groups = {row["symbol"]: row["peer_group_id"] for row in odd_tables["listings"]}
    results = pd.DataFrame(
        {"symbol": symbol, "pair_symbol": partner, "peer_group_id": groups[symbol]}
        | by_hand.engle_granger(prices[symbol], prices[partner])
        for symbol, partner in permutations(groups.keys() & prices.keys(), 2)
        if groups[symbol] is not None and groups[symbol] == groups[partner]
    )
    expected = results[results.cointegrated].assign(evidence=results.tau.round(6))
    expected = expected.sort_values(["evidence", "pair_symbol"], na_position="first")
    expected["place"] = expected.groupby("symbol").cumcount() + 1
    actual = pairs.peer_pair_screen(any_spark, odd_dir)
    assert_same_rows(actual, expected[actual.columns])


def test_chain_and_star_graphs_each_form_one_cluster(spark):
    chain_edges = [(f"c{index:03}", f"c{index + 1:03}") for index in range(200)]
    star_edges = [(f"s{index:02}", "Hub") for index in range(50)]
    redundant_edges = [("Hub", "s00"), ("s00", "Hub"), ("alone", "alone")]
    clusters = local(
        find_connected_clusters(
            spark.createDataFrame(chain_edges + star_edges + redundant_edges, PAIR_KEY)
        )
    )

    sizes = clusters.groupby(["cluster_symbol", "cluster_size"]).size()
    assert sizes.to_dict() == {("Hub", 51): 51, ("c000", 201): 201}
    degrees = clusters.set_index("symbol").links
    assert list(degrees[["Hub", "s00", "c000", "c100"]]) == [50, 1, 1, 2]


def assert_partners_found(actual: pd.DataFrame, prices: pd.DataFrame) -> None:
    closes = prices.groupby(["symbol", prices.ts.dt.floor("D")]).price.last()
    prev_closes = closes.groupby("symbol").shift()
    returns = (closes / prev_closes.where(prev_closes != 0) - 1).unstack("symbol")
    matches = []
    for year, group in returns.groupby(returns.index.year):
        correlations = (
            group.corr(min_periods=200).rename_axis(columns="pair_symbol").stack()
        )
        matches += [
            (symbol, year, partner, len(group[[symbol, partner]].dropna()), correlation)
            for (symbol, partner), correlation in correlations[
                correlations >= 0.9
            ].items()
            if symbol != partner
        ]
    matches = pd.DataFrame(matches, columns=actual.columns)
    assert not actual.duplicated(["symbol", "calendar_year"]).any()
    assert_same_rows(
        actual, matches.merge(actual[["symbol", "calendar_year", "pair_symbol"]])
    )
    assert len(actual) >= 0.9 * len(matches.groupby(["symbol", "calendar_year"])) > 0


def test_partner_search_handles_borderline_correlations_ties_and_outliers(spark):
    rng = np.random.default_rng(1)
    market = rng.normal(0, 0.005, 365)
    returns = {f"LONE{i}": market + rng.normal(0, 0.01, 365) for i in range(300)}
    returns |= {
        f"NEAR{i}": returns[f"LONE{i}"] + rng.normal(0, 0.005, 365) for i in range(100)
    }
    returns |= {f"CROWD{i}": market for i in range(20)}
    prices = {symbol: 50 * np.cumprod(1 + values) for symbol, values in returns.items()}
    for index in range(30):
        prices[f"LONE{index}"][10 * index + 5] *= 100
        prices[f"NEAR{index}"][10 * index + 5 : 10 * index + 7] = np.nan
    prices_pdf = make_price_frame(
        **prices, FLAT=[3] * 365, FLAT_TOO=[4] * 365, BRIEF=prices["CROWD0"][:150]
    )
    prices_pdf = prices_pdf.dropna()
    assert_partners_found(
        local(find_correlated_partners(series(spark, prices_pdf).rows)), prices_pdf
    )


def test_approx_correlated_partner_finds_matches_in_bar_history(spark, medium_dir):
    actual = local(pairs.approx_correlated_partner(spark, medium_dir))
    assert_partners_found(actual, run_reference_query(medium_dir, "price_column"))


def test_partner_scan_is_limited_to_primary_time_ranges(any_spark):
    prices_pdf = make_price_frame(
        **dict.fromkeys(["PARTNER", "A", "B", "C", "D"], range(20))
    )
    spans = {
        "PARTNER": (0, 19),
        "A": (1, 2),
        "B": (9, 15),
        "C": (10, 11),
        "D": (14, 17),
    }
    in_span = [
        start <= day <= end
        for day, (start, end) in zip(prices_pdf.price, prices_pdf.symbol.map(spans))
    ]
    prices = series(any_spark, prices_pdf[in_span])
    pairs_df = any_spark.sql(
        "SELECT explode(array('A', 'B', 'C', 'D')), 'PARTNER'"
    ).toDF(*PAIR_KEY)
    scanned = local(
        pair_leg_scan(prices, compute_primary_spans(prices.rows, pairs_df)), "ts"
    )
    assert list(scanned.partner_price) == [1, 2, *range(9, 18)]


def test_screen_and_trade_pairs_uses_best_peer_from_previous_year(any_spark, odd_dir):
    prices = by_hand.split_by_symbol(run_reference_query(odd_dir, "price_column"))
    expected = []
    for symbol, partner in permutations(["LEAD", "TWIN", "DOUBLE", "DEAR"], 2):
        price = prices[symbol]
        partner_price = prices[partner]
        signal = (
            by_hand.compute_rolling_stats(
                partner_price.reindex(price.index) - price, 30
            ).z_score
            >= 0.999999999
        )
        for year in (2018, 2019):
            result = by_hand.engle_granger(price.loc[str(year - 1)], partner_price)
            if result["cointegrated"]:
                year_signal = signal.loc[str(year)].astype(int)
                quotes = price.loc[str(year)]
                ledger = by_hand.ledger(
                    quotes,
                    year_signal,
                    500 - 9 * year_signal.iloc[0] * quotes.iloc[0],
                    9,
                )
                pair = {"symbol": symbol, "calendar_year": year, "pair_symbol": partner}
                stats = {
                    "tau": result["tau"],
                    "n": len(year_signal),
                    "long_rows": year_signal.sum(),
                }
                expected.append(pair | stats | by_hand.compute_account_metrics(ledger))
    ranked = pd.DataFrame(expected).assign(rank=lambda pdf: pdf.tau.round(6))
    ranked = ranked.sort_values(["rank", "pair_symbol"], na_position="first").drop(
        columns="rank"
    )
    settings = {"windows": WindowConfig(long=30), "money": AccountConfig(500, 9)}
    actual = pairs.screen_and_trade_pairs(any_spark, odd_dir, **settings)
    assert_same_rows(actual, ranked.drop_duplicates(["symbol", "calendar_year"]))
