"""Jobs that find, test and trade pairs of symbols."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import cointegration, pairs
from barloom.operators.clusters import find_connected_clusters
from barloom.operators.cointegration import (
    fill_missing_pairs,
    attach_cointegration_results,
)
from barloom.operators.correlation import find_correlated_partners
from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.pair_rotation import (
    backtest_yearly_partners,
    select_yearly_partners,
)
from barloom.operators.pairs import PAIR_KEY, deduplicate_pairs, build_pair_legs
from barloom.operators.panel import Panel
from barloom.operators.peers import run_peer_tests
from barloom.operators.reports import METRIC_COLUMNS, build_backtest_report, trade_count
from barloom.operators.series import Series
from barloom.operators.strategies import build_strategy_panel
from barloom.plans.market_data import price_column, read_prices
from barloom.settings import DEFAULT_MEASURE, AccountConfig, WindowConfig
from barloom.sources.folders import scratch_scope
from barloom.sources.history import open_pinned_history
from barloom.sources.runs import JobRun
from barloom.sources.tables import read_table


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_pairs(read_table(spark, data_dir, "pairs"))


def _read_pair_legs(
    spark: SparkSession, data_dir: str, measure: str = DEFAULT_MEASURE
) -> Series:
    return build_pair_legs(
        read_prices(spark, data_dir, measure), _candidates(spark, data_dir)
    )


def _read_common_legs(spark: SparkSession, data_dir: str) -> Series:
    candidate_pairs = _candidates(spark, data_dir)
    return build_pair_legs(
        read_prices(spark, data_dir), candidate_pairs, "inner"
    ).stored_if_long()


def pair_leg_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each partner's prices within the time range of any of its primary symbols.

    Writes `pair_spans`; filter the result by its `first_ts` and `last_ts` to get one pair's leg.
    """
    run = JobRun(spark, "pair_leg_scan", out_dir)
    candidate_pairs = deduplicate_pairs(run.read_table(data_dir, "pairs"))
    prices = open_pinned_history(run, data_dir).prices()
    spans = run.stage(
        "pair_spans", lambda: pairs.compute_primary_spans(prices.rows, candidate_pairs)
    )
    return pairs.pair_leg_scan(prices, spans)


def pair_leg_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each partner's series to its primary's time range and report whether they align."""
    return pairs.compute_leg_coverage(
        read_prices(spark, data_dir), _candidates(spark, data_dir)
    )


def pair_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partner minus primary price at the primary's timestamps, with no hedge ratio."""
    return _read_pair_legs(spark, data_dir).rows.selectExpr(
        *PAIR_KEY, "ts", "price", "partner_price", "partner_price - price AS spread"
    )


def pair_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pair's hedge regression by ordinary least squares."""
    regressions = cointegration.fit_pair_regression(_read_pair_legs(spark, data_dir))
    return fill_missing_pairs(_candidates(spark, data_dir), regressions)


def pair_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residuals of each pair's hedge regression over time."""
    rows = cointegration.with_residuals(_read_common_legs(spark, data_dir)).own_rows()
    return rows.where("slope IS NOT NULL").select(
        *PAIR_KEY, "ts", "price", "partner_price", "fitted", "residual"
    )


def quick_cointegration_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescreen the candidate pairs with a cheap Dickey-Fuller unit root test (no lags)."""
    test_results = cointegration.run_dickey_fuller_screen(
        _read_common_legs(spark, data_dir)
    )
    return fill_missing_pairs(_candidates(spark, data_dir), test_results)


def cointegration_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each candidate pair for cointegration at the 5% significance level."""
    test_results = cointegration.cointegration_test(_read_common_legs(spark, data_dir))
    return fill_missing_pairs(_candidates(spark, data_dir), test_results).drop(
        "r_squared"
    )


def residual_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the augmented Dickey-Fuller statistic and lag count for each pair's residuals."""
    return cointegration_test(spark, data_dir).select(*PAIR_KEY, "n", "lags", "tau")


def yearly_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each candidate pair per year to check whether cointegration is stable over time."""
    test_results = cointegration.run_yearly_tests(_read_common_legs(spark, data_dir))
    return test_results.drop("intercept", "r_squared")


def peer_pair_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each peer group for cointegrated partners and rank them per symbol."""
    prices = read_prices(spark, data_dir).stored_if_long()
    test_results = run_peer_tests(prices, read_table(spark, data_dir, "listings"))
    return cointegration.rank_partners(test_results).select(
        *PAIR_KEY, "peer_group_id", "n", "slope", "tau", "p_value", "place"
    )


def cointegration_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that share risk by finding the connected components of cointegrated pairs."""
    test_results = cointegration.cointegration_test(_read_common_legs(spark, data_dir))
    return find_connected_clusters(test_results.where("cointegrated"))


def approx_correlated_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a highly correlated partner for each symbol and year among all symbols."""
    return find_correlated_partners(price_column(spark, data_dir))


def pairs_trading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Run the pairs strategy on each candidate pair, using buy-and-hold if it is not cointegrated.

    Writes `failed_pairs`.
    """
    run = JobRun(spark, "pairs_trading", out_dir, (measure, windows))
    candidate_pairs = deduplicate_pairs(run.read_table(data_dir, "pairs"))
    prices = open_pinned_history(run, data_dir).prices(measure)
    legs, test_results = attach_cointegration_results(
        build_pair_legs(prices, candidate_pairs)
    )
    run.stage(
        "failed_pairs",
        lambda: fill_missing_pairs(candidate_pairs, test_results).where(
            "NOT cointegrated"
        ),
    )
    signals = build_strategy_panel(legs, ["pt"], windows).stacked()
    return signals.select(
        *PAIR_KEY,
        "ts",
        "price",
        "spread",
        "avg",
        "stdev",
        "z_score",
        "signal",
        "position"
    )


def _build_pairs_panel(
    spark: SparkSession, data_dir: str, measure: str, windows: WindowConfig
) -> Panel:
    legs, _ = attach_cointegration_results(_read_pair_legs(spark, data_dir, measure))
    return build_strategy_panel(legs, ["pt"], windows, on_fail="flat")


def cointegration_gate(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """The pairs signal for every candidate pair, held at 0 for those that are not cointegrated."""
    signals = _build_pairs_panel(spark, data_dir, measure, windows).stacked()
    return signals.select(
        *PAIR_KEY, "ts", "cointegrated", "price", "signal", "position"
    )


def pairs_backtest(
    spark: SparkSession,
    data_dir: str,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest every candidate pair, staying out of those that are not cointegrated."""
    ledger = build_portfolio_ledger(
        _build_pairs_panel(spark, data_dir, measure, windows), money
    )
    return build_backtest_report(
        ledger, [*PAIR_KEY, "cointegrated"], trades=trade_count()
    )


@scratch_scope()
def screen_and_trade_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measure: str = DEFAULT_MEASURE,
    windows: WindowConfig = WindowConfig(),
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest each symbol per year, paired with its best cointegrated peer of the previous year.

    The spread's z-score uses the long window. Writes `partners` and `report`.
    """
    run = JobRun(spark, "screen_and_trade_pairs", out_dir, (measure, windows, money))
    history = open_pinned_history(run, data_dir)
    listings = run.read_table(data_dir, "listings")
    get_prices = cache(lambda: history.prices(measure).stored())
    partners = run.stage(
        "partners", lambda: select_yearly_partners(get_prices(), listings)
    )

    def build_report() -> DataFrame:
        yearly_results = backtest_yearly_partners(
            get_prices(), partners, windows.long, money
        )
        return yearly_results.select(
            *partners.columns, "n", "long_rows", *METRIC_COLUMNS
        )

    return run.stage("report", build_report)
