"""Compare all five strategies on the same series and rerun them on predicted prices."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    when,
)

from barloom.functions.columns import round_for_ranking
from barloom.operators.balances import equity_summary
from barloom.operators.cointegration import (
    fill_missing_pairs,
    attach_cointegration_results,
)
from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.pairs import select_main_pairs, with_partner_price, with_partners
from barloom.operators.panel import Panel
from barloom.operators.reports import (
    ACCOUNT_KEY,
    METRIC_COLUMNS,
    build_backtest_report,
    is_best,
    with_winners,
)
from barloom.operators.series import Series
from barloom.operators.strategies import (
    ALL_STRATEGIES,
    strategy_label,
    build_strategy_panel,
    build_winner_panel,
)
from barloom.settings import FORECAST_WINDOWS, AccountConfig, WindowConfig
from barloom.sources.folders import materialize

# The price column each arm uses to value a signal generated from predictions.
ARM_PRICE_COLUMNS = {"enhanced": "predicted", "plain": "actual"}


@dataclass(frozen=True)
class StrategyComparison:
    """Strategy signals and the cointegration test result for each pair."""

    panel: Panel
    tests: DataFrame

    def failed_pairs(self) -> DataFrame:
        return self.tests.where("NOT cointegrated")

    def report(self, account_config: AccountConfig = AccountConfig()) -> DataFrame:
        """Return metrics per account, flagging the winning strategies for each series."""
        return build_ranked_report(
            build_portfolio_ledger(self.panel, account_config), self.panel.segments.keys
        )

    def winners(self, account_config: AccountConfig = AccountConfig()) -> DataFrame:
        """Return each series' top `strategy` and its `final_value` without building a ledger."""
        keys = self.panel.segments.keys
        ranked = equity_summary(self.panel, account_config).withColumn(
            "wins", is_best("final_value", keys)
        )
        return ranked.where("wins").select(*keys, "strategy", "final_value")


def build_ranked_report(
    ledger: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    return with_winners(build_backtest_report(ledger, [*keys, "strategy"]), keys)


def compare_strategies_on_legs(
    legs: Series, partners: DataFrame, windows: WindowConfig, on_fail: str = "hold"
) -> StrategyComparison:
    """Compare strategies on series with `partner_price`. `partners` lists the paired series."""
    legs, tests = attach_cointegration_results(legs)
    panel = build_strategy_panel(legs, ALL_STRATEGIES, windows, on_fail)
    return StrategyComparison(panel, fill_missing_pairs(partners, tests))


def compare(
    prices: Series,
    pairs: DataFrame,
    windows: WindowConfig = WindowConfig(),
    partner_prices: DataFrame | None = None,
    on_fail: str = "hold",
) -> StrategyComparison:
    """Compare strategies for every symbol. Pairs trading runs only for a pair's primary symbol."""
    partners = select_main_pairs(pairs)
    return compare_strategies_on_legs(
        with_partners(prices, partners, partner_prices), partners, windows, on_fail
    )


def get_predicted_prices(forecast: Series) -> Series:
    return forecast.with_rows(forecast.rows.withColumn("price", col("predicted")))


def rerun_all_strategies(
    forecast: Series,
    prices: DataFrame,
    pairs: DataFrame,
    windows: WindowConfig = FORECAST_WINDOWS,
) -> StrategyComparison:
    """Rerun all strategies on predicted prices. Partner symbols use their actual `prices`."""
    return compare(get_predicted_prices(forecast), pairs, windows, prices)


def get_winners_by_value(report: DataFrame) -> DataFrame:
    """Return the `best_by_value` rows of a stored report.

    Raises ValueError unless each symbol has exactly one winner and its strategy is known.
    """
    is_known = col("symbol").isNotNull() & col("strategy").isin(*ALL_STRATEGIES)
    counts = report.groupBy("symbol").agg(
        count_if("best_by_value").alias("winners"),
        count_if(col("best_by_value") & is_known).alias("known"),
    )
    if invalid_row := counts.where("winners != 1 OR known != 1").first():
        raise ValueError(
            f"the report must give each symbol one winner by value among {ALL_STRATEGIES},"
            f" but gives {invalid_row.symbol!r} {invalid_row.winners}, of which {invalid_row.known} among them"
        )
    return report.where("best_by_value")


def rerun_winners(
    forecast: Series,
    winners: DataFrame,
    prices: DataFrame,
    pairs: DataFrame,
    windows: WindowConfig = FORECAST_WINDOWS,
) -> StrategyComparison:
    """Rerun each symbol's `strategy` from `winners` on its predicted prices."""
    assignments = winners.join(select_main_pairs(pairs), "symbol", "left")
    enriched = forecast.lookup(
        assignments.selectExpr("symbol", "strategy AS winner", "pair_symbol")
    )
    add_partner_price = partial(
        with_partner_price, prices=prices, tasks=enriched.tasks, pairs=assignments
    )
    return rerun_winners_by_series(enriched, add_partner_price, windows)


def rerun_winners_by_series(
    forecast: Series,
    add_partner_price: Callable[[DataFrame], DataFrame],
    windows: WindowConfig,
) -> StrategyComparison:
    """Rerun each series' `winner` on predicted prices. Only `pt` rows join to `pair_symbol`."""
    df = materialize(get_predicted_prices(forecast).rows, "winner")
    pairs_filter = "winner = 'pt'"
    legs, tests = attach_cointegration_results(
        forecast.with_rows(add_partner_price(df.where(pairs_filter)))
    )
    # Repeat the filter so Spark can skip reading the legs for the other strategies.
    paired_df = legs.rows.where(pairs_filter)
    df = df.where(f"NOT {pairs_filter}").unionByName(
        paired_df, allowMissingColumns=True
    )
    tested_pairs = paired_df.select(*legs.keys, "pair_symbol").dropna().distinct()
    return StrategyComparison(
        build_winner_panel(legs.with_rows(df), windows),
        fill_missing_pairs(tested_pairs, tests),
    )


def build_enhanced_ledger(
    signals: Panel, account_config: AccountConfig = AccountConfig()
) -> DataFrame:
    """Build two accounts per signal, keyed by `arm`, valuing the same trades at different prices.

    If a track defines `price_before`, the rows must have a `<price>_before` column for each arm.
    """
    tracks = [
        {**track, "arm": lit(arm), "price": col(price_col)}
        | (
            {"price_before": col(f"{price_col}_before")}
            if "price_before" in track
            else {}
        )
        for track in signals.tracks
        for arm, price_col in ARM_PRICE_COLUMNS.items()
    ]
    return build_portfolio_ledger(Panel(signals.segments, tracks), account_config)


def build_arm_report(
    ledger: DataFrame, account_keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute the metrics for each arm of a ledger from `build_enhanced_ledger`."""
    return build_backtest_report(ledger, [*account_keys, "arm"])


def compare_arms(
    arm_report: DataFrame, account_keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Pivot metrics by arm and label the arm with the higher final value. Ties go to `enhanced`.

    Both arms trade the same signal and differ only in valuation, so the verdict is not evidence
    that the network has predictive power.
    """
    metrics = [
        F.max(when(col("arm") == arm, col(metric))).alias(f"{arm}_{name}")
        for arm in ARM_PRICE_COLUMNS
        for metric, name in zip(METRIC_COLUMNS, ("value", "max", "min", "sharpe"))
    ]
    verdict = _better_arm_label(col("enhanced_value"), col("plain_value"))
    return (
        arm_report.groupBy(*account_keys).agg(*metrics).withColumn("verdict", verdict)
    )


def build_pair_report(
    initial_tests: DataFrame, rerun_tests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Report both cointegration tests for each pair in a ledger from `build_enhanced_ledger`.

    The verdict is given with and without the zero-cost initial holdings.
    """
    by_arm = ledger.where("strategy = 'pt'").groupBy("symbol", "arm")
    arm_values = by_arm.agg(
        max_by("total", "ts").alias("value"), min_by("holdings", "ts").alias("free")
    )
    metrics = [
        F.max(when(col("arm") == arm, col(metric))).alias(f"{arm}_{metric}")
        for metric in ("value", "free")
        for arm in ARM_PRICE_COLUMNS
    ]
    verdicts = {
        "verdict": _better_arm_label(
            *(col(f"{arm}_value") for arm in ARM_PRICE_COLUMNS)
        ),
        "paid_verdict": _better_arm_label(
            *(expr(f"{arm}_value - {arm}_free") for arm in ARM_PRICE_COLUMNS)
        ),
    }
    return (
        initial_tests.selectExpr(
            "symbol", "pair_symbol", "cointegrated AS first_cointegrated"
        )
        .join(
            rerun_tests.select("symbol", "n", "tau", "p_value", "cointegrated"),
            "symbol",
        )
        .join(arm_values.groupBy("symbol").agg(*metrics), "symbol")
        .withColumns(verdicts)
    )


def _better_arm_label(enhanced: Column, plain: Column) -> Column:
    is_worse = round_for_ranking(enhanced) < round_for_ranking(plain)
    return when(is_worse, "non enhanced strategy").otherwise("enhanced strategy")


def build_labelled_report(report: DataFrame, stage: str) -> DataFrame:
    """Convert a strategy or arm report to a union-compatible schema with readable labels."""
    label = strategy_label()
    if "arm" in report.columns:
        label = concat_ws(" ", when(col("arm") == "enhanced", "Enhanced"), label)
    return report.select(
        "symbol", lit(stage).alias("stage"), label.alias("label"), *METRIC_COLUMNS
    )
