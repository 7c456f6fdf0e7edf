"""Batch jobs that rerun strategies on prices predicted by the stored neural networks."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by

from barloom.operators import comparison, holdout, scoring
from barloom.operators.bars import PriceHistory, merged_bars, price_column
from barloom.operators.comparison import StrategyComparison
from barloom.operators.features import FEATURES, build_feature_table
from barloom.operators.ledger import trade_events
from barloom.operators.reports import ACCOUNT_KEY, trade_count
from barloom.operators.series import Series
from barloom.operators.strategies import SIGNAL_COLUMNS
from barloom.operators.supplied import build_supplied_panel, filter_valid_signals
from barloom.plans.backtests import LEDGER_COLUMNS
from barloom.settings import AccountConfig, RerunConfig
from barloom.sources.folders import Folder, materialize, scratch_scope
from barloom.sources.history import open_history, open_pinned_history
from barloom.sources.runs import JobRun
from barloom.sources.stores import AppendTable
from barloom.sources.tables import read_table

INPUT_TABLES = ("pairs", "networks")
LABELLED_REPORT_SCHEMA = """
    symbol string, stage string, label string,
    final_value double, max_value double, min_value double, sharpe double"""


@dataclass
class _EnhancementPipeline:
    """Lazily evaluated steps shared by the enhancement jobs.

    Set `known` to precomputed winners to skip recomputing them.
    """

    history: PriceHistory
    pairs: DataFrame
    networks: DataFrame
    settings: RerunConfig
    known: DataFrame | None = None

    @cached_property
    def bars(self) -> Series:
        required_columns = dict.fromkeys([*FEATURES, self.settings.measure])
        return self.history.series().select(*required_columns).stored()

    @cached_property
    def prices(self) -> Series:
        return self.bars.row_by_row(price_column, self.settings.measure)

    @cached_property
    def first_run(self) -> StrategyComparison:
        return comparison.compare(self.prices, self.pairs, self.settings.windows)

    def forecast(self) -> Series:
        return scoring.forecast(build_feature_table(self.bars), self.networks)

    @cached_property
    def rerun(self) -> StrategyComparison:
        winners = self.known
        if winners is None:
            winners = materialize(self.first_run.winners(self.settings.money))
        inputs = (self.forecast(), winners, self.prices.rows, self.pairs)
        return comparison.rerun_winners(*inputs, self.settings.forecast_windows)

    def ledger(self) -> DataFrame:
        return _build_arm_ledger(self.rerun, self.settings.money)


def _build_arm_ledger(rerun: StrategyComparison, money: AccountConfig) -> DataFrame:
    ledger_df = comparison.build_enhanced_ledger(rerun.panel, money)
    return ledger_df.select("symbol", "arm", "ts", "strategy", *LEDGER_COLUMNS)


def _load_pipeline(
    spark: SparkSession, data_dir: str, rerun: RerunConfig
) -> _EnhancementPipeline:
    tables = (read_table(spark, data_dir, name) for name in INPUT_TABLES)
    return _EnhancementPipeline(open_history(spark, data_dir), *tables, rerun)


def _pinned(run: JobRun, data_dir: str, rerun: RerunConfig) -> _EnhancementPipeline:
    tables = (run.read_table(data_dir, name) for name in INPUT_TABLES)
    return _EnhancementPipeline(open_pinned_history(run, data_dir), *tables, rerun)


def winner_signals(
    spark: SparkSession, data_dir: str, rerun: RerunConfig = RerunConfig()
) -> DataFrame:
    """Recompute each symbol's winning strategy on its network's predicted prices."""
    signals = _load_pipeline(spark, data_dir, rerun).rerun.panel.stacked()
    return signals.select("symbol", "ts", "strategy", *SIGNAL_COLUMNS)


def enhanced_ledger(
    spark: SparkSession, data_dir: str, rerun: RerunConfig = RerunConfig()
) -> DataFrame:
    """Build the ledger for each winner's predicted signal at both predicted and actual prices."""
    return _load_pipeline(spark, data_dir, rerun).ledger()


def enhanced_backtest(
    spark: SparkSession, data_dir: str, rerun: RerunConfig = RerunConfig()
) -> DataFrame:
    """Report backtest metrics for each winning strategy, with one row per arm."""
    return comparison.build_arm_report(enhanced_ledger(spark, data_dir, rerun))


def enhancement_verdict(
    spark: SparkSession, data_dir: str, rerun: RerunConfig = RerunConfig()
) -> DataFrame:
    """Return each symbol's verdict with the enhanced arm's final value and Sharpe ratio."""
    verdicts = comparison.compare_arms(enhanced_backtest(spark, data_dir, rerun))
    return verdicts.select(
        "symbol", "strategy", "enhanced_value", "enhanced_sharpe", "verdict"
    )


@scratch_scope()
def enhance_winner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rerun: RerunConfig = RerunConfig(),
) -> DataFrame:
    """Rerun each symbol's winner on predicted prices and compare the enhanced and plain arms.

    Writes `symbols_without_network`, `failed_rerun_pairs`, `equity_curves`, `trade_events`,
    `arm_report` and `verdicts`. For pairs that fail the cointegration test, the verdict depends on
    zero-cost initial shares.
    """
    run = JobRun(spark, "enhance_winner", out_dir, rerun)
    pipeline = _pinned(run, data_dir, rerun)
    symbols = pipeline.history.times().select("symbol").distinct()
    invalid_networks = scoring.find_invalid_networks(pipeline.networks, symbols)
    with run.aside("symbols_without_network", lambda: invalid_networks):
        return _run_verdict_stages(run, lambda: pipeline.rerun, rerun.money)


def _run_verdict_stages(
    run: JobRun, rerun: Callable[[], StrategyComparison], money: AccountConfig
) -> DataFrame:
    """Run the stages that compute `verdicts` from a rerun's signals."""
    with run.aside("failed_rerun_pairs", lambda: rerun().failed_pairs()):
        equity_curves = run.stage(
            "equity_curves", lambda: _build_arm_ledger(rerun(), money)
        )
    with run.aside("trade_events", lambda: trade_events(equity_curves)):
        arm_report = run.stage(
            "arm_report", lambda: comparison.build_arm_report(equity_curves)
        )
        return run.stage("verdicts", lambda: comparison.compare_arms(arm_report))


@scratch_scope()
def enhance_stored_winners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rerun: RerunConfig = RerunConfig(),
    report_dir: str | None = None,
) -> DataFrame:
    """Load the winners from a stored report and evaluate them on all currently available bars.

    `report_dir` points to the `report` of an earlier `compare_strategies` run and is never
    modified. If it is omitted, the job first writes its own `report` from the price history. It
    then merges the feed into `merged_bars` and calls `enhance_report`.
    """
    run = JobRun(spark, "enhance_stored_winners", out_dir, (rerun, report_dir))
    pipeline = _pinned(run, data_dir, rerun)
    feed = run.read_table(data_dir, "bar_feed")
    if report_dir is None:
        report = run.stage("report", lambda: pipeline.first_run.report(rerun.money))
    else:
        report = spark.read.parquet(report_dir)
        run.pin("report", Folder(spark, report_dir).describe())
    bars = run.stage(
        "merged_bars", lambda: merged_bars(pipeline.history.current(), feed)
    )
    return enhance_report(
        run, report, Series.of(bars), pipeline.pairs, pipeline.networks, rerun
    )


def enhance_report(
    run: JobRun,
    report: DataFrame,
    bars: Series,
    pairs: DataFrame,
    networks: DataFrame,
    rerun: RerunConfig,
) -> DataFrame:
    """Rerun each symbol's winner from `report` on a forecast of the materialized `bars`.

    Rejects a report unless it has exactly one winner by value per symbol. Writes the verdict stages
    of `enhance_winner`, plus a `summary` with each symbol's verdict or the `reason` it is missing.
    """
    winners = comparison.get_winners_by_value(report)

    @cache
    def get_rerun() -> StrategyComparison:
        forecast = scoring.forecast(build_feature_table(bars), networks)
        prices = price_column(bars.rows, rerun.measure)
        return comparison.rerun_winners(
            forecast, winners, prices, pairs, rerun.forecast_windows
        )

    def build_summary() -> DataFrame:
        valid_networks = scoring.filter_valid_networks(networks).selectExpr(
            "symbol", "'no_forecast' AS lack"
        )
        row_counts = (
            run.folder.table("equity_curves")
            .where("arm = 'plain'")
            .groupBy("symbol")
            .count()
        )
        return (
            winners.join(valid_networks, "symbol", "left")
            .join(row_counts, "symbol", "left")
            .join(verdicts, list(ACCOUNT_KEY), "left")
            .selectExpr(
                *ACCOUNT_KEY,
                "final_value AS report_value",
                "zeroifnull(count) AS predict_rows",
                "IF(count IS NULL, coalesce(lack, 'no_network'), NULL) AS reason",
                *(
                    f"{arm}_{metric}"
                    for arm in comparison.ARM_PRICE_COLUMNS
                    for metric in ("value", "sharpe")
                ),
                "verdict",
            )
        )

    verdicts = _run_verdict_stages(run, get_rerun, rerun.money)
    return run.stage("summary", build_summary)


@scratch_scope()
def rerun_pair_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rerun: RerunConfig = RerunConfig(),
) -> DataFrame:
    """Report which winning pairs fail the cointegration test in the rerun.

    Includes the verdict without zero-cost initial shares. Writes `failed_rerun_pairs` and `report`.
    """
    run = JobRun(spark, "rerun_pair_report", out_dir, rerun)
    pipeline = _pinned(run, data_dir, rerun)

    def build_report() -> DataFrame:
        return comparison.build_pair_report(
            pipeline.first_run.tests, pipeline.rerun.tests, pipeline.ledger()
        )

    run.stage("failed_rerun_pairs", lambda: pipeline.rerun.failed_pairs())
    return run.stage("report", build_report)


def enhance_all_strategies(
    spark: SparkSession, data_dir: str, rerun: RerunConfig = RerunConfig()
) -> DataFrame:
    """Rerun all five strategies on predicted prices and compare the two arms of each."""
    pipeline = _load_pipeline(spark, data_dir, rerun)
    inputs = (pipeline.forecast(), pipeline.prices.rows, pipeline.pairs)
    panel = comparison.rerun_all_strategies(*inputs, rerun.forecast_windows).panel
    arm_report = comparison.build_arm_report(
        comparison.build_enhanced_ledger(panel, rerun.money)
    )
    return comparison.compare_arms(arm_report).drop(
        "enhanced_max", "enhanced_min", "plain_max", "plain_min"
    )


@scratch_scope()
def enhance_supplied_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    money: AccountConfig = AccountConfig(),
) -> DataFrame:
    """Backtest user-supplied signals at predicted and actual prices, and compare the two arms.

    Writes `symbols_without_forecast`, `equity_curves`, `trade_events`, `arm_report` and `verdicts`.
    Signals from before the forecast period carry forward, and shares held on the first row have
    zero cost.
    """
    run = JobRun(spark, "enhance_supplied_signals", out_dir, money)
    history = open_pinned_history(run, data_dir)
    networks = run.read_table(data_dir, "networks")
    valid_signals = filter_valid_signals(run.read_table(data_dir, "supplied_signals"))
    signal_symbols = valid_signals.select("symbol").distinct()

    @cache
    def get_forecast() -> Series:
        filtered_bars = history.series().lookup(signal_symbols, "semi")
        return scoring.forecast(build_feature_table(filtered_bars), networks).stored()

    def build_equity_curves() -> DataFrame:
        predicted_prices = comparison.get_predicted_prices(get_forecast())
        panel = build_supplied_panel(
            predicted_prices, valid_signals, *comparison.ARM_PRICE_COLUMNS.values()
        )
        ledger_df = comparison.build_enhanced_ledger(panel, money)
        return ledger_df.select(*ACCOUNT_KEY, "arm", "ts", "signal", *LEDGER_COLUMNS)

    def build_verdicts() -> DataFrame:
        trade_stats = (
            equity_curves.where("arm = 'plain'")
            .groupBy(*ACCOUNT_KEY)
            .agg(
                count("*").alias("n"),
                trade_count("position").alias("trades"),
                (min_by("signal", "ts") == 1).alias("free_shares"),
            )
        )
        return trade_stats.join(comparison.compare_arms(arm_report), list(ACCOUNT_KEY))

    run.stage(
        "symbols_without_forecast",
        lambda: signal_symbols.join(get_forecast().rows, "symbol", "anti"),
    )
    equity_curves = run.stage("equity_curves", build_equity_curves)
    run.stage("trade_events", lambda: trade_events(equity_curves))
    arm_report = run.stage(
        "arm_report", lambda: comparison.build_arm_report(equity_curves)
    )
    return run.stage("verdicts", build_verdicts)


@scratch_scope()
def network_holdout_trial(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rerun: RerunConfig = RerunConfig(),
) -> DataFrame:
    """Evaluate each network by backtesting predicted- and actual-price signals on holdout bars.

    Both arms use the winning strategy from the pre-holdout period and trade at actual prices.
    Writes `winners`, `equity_curves` and `verdicts`.
    """
    run = JobRun(spark, "network_holdout_trial", out_dir, rerun)
    pipeline = _pinned(run, data_dir, rerun)

    @cache
    def score_holdout() -> Series:
        holdout_features = build_feature_table(pipeline.bars).where(
            scoring.FORECAST_FILTER
        )
        return scoring.with_predictions(holdout_features, pipeline.networks).stored()

    def select_winners() -> DataFrame:
        inputs = (pipeline.prices, score_holdout().rows, pipeline.pairs)
        return holdout.select_pre_holdout_winners(*inputs, rerun.windows, rerun.money)

    def build_equity_curves() -> DataFrame:
        inputs = (score_holdout(), winners, pipeline.prices.rows)
        ledger_df = holdout.build_holdout_ledger(
            *inputs, rerun.forecast_windows, rerun.money
        )
        return ledger_df.select(
            "symbol", "arm", "ts", "price", "signal", "total", "returns"
        )

    winners = run.stage("winners", select_winners)
    equity_curves = run.stage("equity_curves", build_equity_curves)
    return run.stage(
        "verdicts", lambda: holdout.compare_holdout_arms(equity_curves, winners)
    )


@scratch_scope()
def combine_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rerun: RerunConfig = RerunConfig(),
) -> DataFrame:
    """Append the comparison and enhancement results to one labelled `report`, each exactly once."""
    run = JobRun(spark, "combine_reports", out_dir, rerun)
    pipeline = _pinned(run, data_dir, rerun)
    get_comparison_report = cache(
        lambda: materialize(pipeline.first_run.report(rerun.money))
    )

    def build_enhancement_report() -> DataFrame:
        pipeline.known = get_comparison_report().where("best_by_value")
        arm_report = comparison.build_arm_report(pipeline.ledger())
        return comparison.build_labelled_report(arm_report, "enhancement")

    report = AppendTable(run.folder / "report", LABELLED_REPORT_SCHEMA)
    report.commit(
        0,
        lambda: comparison.build_labelled_report(get_comparison_report(), "comparison"),
    )
    report.commit(1, build_enhancement_report)
    return report.read()
