"""Signal generation for the five built-in trading strategies.

All strategies are long-only: `signal` is 1 while long and 0 while flat. `position` is the *change*
in the signal: 1 for a buy, -1 for a sell, and null on the first row of a series.

* `mac` is long while the price is above its long moving average.
* `dmac` is long while the short moving average (`avg`) is above the long one (`lavg`).
* `emac` is long while the price is above its exponential moving average.
* `mr` is long while the price is at least one standard deviation *above* its long moving average.
  Despite the name, this is trend following.
* `pt` is long the primary leg only, while the spread (partner price minus primary price) is at
  least one standard deviation above its long moving average. It applies only to cointegrated
  pairs; see `apply_cointegration_fallback`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when, zeroifnull

from barloom.functions.columns import case_when, crossover_signal, threshold_signal
from barloom.operators import indicators
from barloom.operators.panel import SIGNAL_LOOKBACK, Panel, Track
from barloom.operators.series import Segments, Series
from barloom.operators.wide_windows import WindowSize, segment_for_windows
from barloom.settings import WindowConfig, require

# Strategy codes in tie-break order, with the labels used in reports.
STRATEGY_LABELS = {
    "mac": "Moving Average Crossover strategy",
    "dmac": "Dual Moving Average Crossover strategy",
    "emac": "Exponential Moving Average Crossover strategy",
    "mr": "Mean Reversion",
    "pt": "Pairs Trading",
}
ALL_STRATEGIES = tuple(STRATEGY_LABELS)
ONE_SYMBOL_STRATEGIES = ("mac", "dmac", "emac", "mr")

SIGNAL_COLUMNS = (
    "price",
    "avg",
    "lavg",
    "stdev",
    "spread",
    "z_score",
    "signal",
    "position",
)


def strategy_ordinal(strategy: str = "strategy") -> Column:
    """Return the index of a strategy code in `ALL_STRATEGIES`."""
    return case_when(col(strategy), {code: i for i, code in enumerate(ALL_STRATEGIES)})


def strategy_label(strategy: str = "strategy") -> Column:
    return case_when(col(strategy), STRATEGY_LABELS)


def build_strategy_panel(
    prices: Series,
    strategies: Sequence[str] = ONE_SYMBOL_STRATEGIES,
    windows: WindowConfig = WindowConfig(),
    on_fail: str = "hold",
) -> Panel:
    """Compute signals for the given strategies on every series, using a single shuffle.

    `pt` requires the `partner_price` and `cointegrated` columns. The latter is added by
    `barloom.operators.cointegration.attach_cointegration_results` and is null for unpaired series.
    """
    prices = _with_spread(prices) if "pt" in strategies else prices
    return build_panel_from_segments(
        build_panel_segments(prices, strategies, windows), strategies, windows, on_fail
    )


def build_winner_panel(
    prices: Series, windows: WindowConfig = WindowConfig(), on_fail: str = "hold"
) -> Panel:
    """Build a single-track panel using the strategy named in each series' `winner` column.

    Each strategy computes its windows in a separate plan branch. Making `winner` a key lets each
    branch's filter be pushed down to the scan, so rows stored by winner are read and shuffled once.
    """
    keyed_prices = _with_spread(prices.with_rows(prices.rows, "winner"))
    segments = build_panel_segments(keyed_prices, ALL_STRATEGIES, windows)

    def build_branch(code: str) -> Panel:
        strategy_segments = segments.with_rows(
            segments.rows.where(col("winner") == code)
        )
        return build_panel_from_segments(strategy_segments, [code], windows, on_fail)

    return Panel.joining(
        [build_branch(code) for code in ALL_STRATEGIES], segments.rows.columns
    )


def _with_spread(prices: Series) -> Series:
    spread = expr("CASE WHEN cointegrated THEN partner_price - price END")
    return prices.with_rows(prices.rows.withColumn("spread", spread))


def build_panel_segments(
    prices: Series, strategies: Sequence[str], windows: WindowConfig
) -> Segments:
    """Split prices into bounded segments that support the strategies' windows at any size."""
    mean_windows = {
        name: ("price", size)
        for name, size in _get_mean_windows(strategies, windows).items()
    }
    zscore_windows = dict.fromkeys(_get_zscore_columns(strategies), windows.long)
    return segment_for_windows(
        prices, mean_windows, zscore_windows, spare=SIGNAL_LOOKBACK
    )


def build_panel_from_segments(
    segments: Segments,
    strategies: Sequence[str],
    windows: WindowConfig,
    on_fail: str = "hold",
    known_ewm: Column | None = None,
) -> Panel:
    """Build a strategy panel from `build_panel_segments` output. `pt` requires `spread`."""
    require(
        set(strategies) <= set(ALL_STRATEGIES),
        f"strategies are {', '.join(ALL_STRATEGIES)}",
    )
    mean_windows = _get_mean_windows(strategies, windows)
    zscore_columns = _get_zscore_columns(strategies)
    if mean_windows:
        segments = indicators.with_trailing_means(segments, "price", mean_windows)
    if "emac" in strategies:
        segments = indicators.with_exponential_mean(
            segments, "price", windows.long, "ewm", known_ewm
        )
    if zscore_columns:
        segments = indicators.with_trailing_scores(
            segments, zscore_columns, windows.long
        )

    def compute_position(track: Track) -> Column:
        change = indicators.first_difference(segments, track["signal"])
        return coalesce(track["position"], change) if "position" in track else change

    panel = Panel(segments, [_build_track(code, on_fail) for code in strategies])
    return panel.with_fields(signal=lambda track: track["signal"]).with_fields(
        position=compute_position
    )


def _get_mean_windows(
    strategies: Sequence[str], windows: WindowConfig
) -> dict[str, WindowSize]:
    """Return the window sizes of the moving averages used by the crossover strategies.

    Compared averages must round identically, so the average computed for `mr` is not reused.
    """
    specs = {
        "long_avg": ({"mac", "dmac"}, windows.long),
        "short_avg": ({"dmac"}, windows.short),
    }
    return {
        name: size
        for name, (used_by, size) in specs.items()
        if used_by.intersection(strategies)
    }


def _get_zscore_columns(strategies: Sequence[str]) -> list[str]:
    return [
        column
        for code, column in {"mr": "price", "pt": "spread"}.items()
        if code in strategies
    ]


def _build_track(code: str, on_fail: str) -> Track:
    def build_crossover_track(fast: str, slow: str, **indicator_columns: str) -> Track:
        indicator_fields = {
            field: col(name) for field, name in indicator_columns.items()
        }
        return {**indicator_fields, "signal": crossover_signal(col(fast), col(slow))}

    def build_zscore_track(column: str) -> Track:
        return {
            column: col(column),
            "avg": col(f"{column}_avg"),
            "stdev": col(f"{column}_stdev"),
            "z_score": col(f"{column}_z"),
            "signal": threshold_signal(col(f"{column}_z")),
        }

    match code:
        case "mac":
            fields = build_crossover_track("price", "long_avg", avg="long_avg")
        case "dmac":
            fields = build_crossover_track(
                "short_avg", "long_avg", avg="short_avg", lavg="long_avg"
            )
        case "emac":
            fields = build_crossover_track("price", "ewm", avg="ewm")
        case "mr":
            fields = build_zscore_track("price")
        case "pt":
            fields = apply_cointegration_fallback(build_zscore_track("spread"), on_fail)
    return {"strategy": lit(code), "price": col("price"), **fields}


def apply_cointegration_fallback(track: Track, on_fail: str = "hold") -> Track:
    """Keep the pairs track where `cointegrated` is true, and apply a fallback where it is false.

    With `"flat"`, a failed pair never trades. With `"hold"`, its `avg`, `stdev`, `signal` and
    `position` are 1 on every row. Shares held from the first row are never charged to cash, so the
    account starts with zero-cost shares and may win a comparison because of them.
    """
    require(on_fail in ("hold", "flat"), "on_fail must be 'hold' or 'flat'")
    hold_values = dict.fromkeys(("avg", "stdev", "signal", "position"), 1)
    fallback = hold_values if on_fail == "hold" else {"signal": 0}
    is_cointegrated = col("cointegrated")
    overrides = {
        field: when(is_cointegrated, track.get(field)).when(~is_cointegrated, value)
        for field, value in fallback.items()
    }
    return {**track, **overrides}


def build_window_grid(prices: Series, sizes: Sequence[int]) -> Panel:
    """Build a `dmac` track for every `short_window` < `long_window`, computing each mean once."""
    sizes = sorted(set(sizes))
    mean_windows = {f"mean_{size}": size for size in sizes}
    segments = prices.segmented(sizes[-1] + SIGNAL_LOOKBACK)
    segments = indicators.with_trailing_means(segments, "price", mean_windows)
    tracks = [
        {
            "short_window": lit(short),
            "long_window": lit(long),
            "price": col("price"),
            "signal": crossover_signal(col(f"mean_{short}"), col(f"mean_{long}")),
        }
        for index, short in enumerate(sizes)
        for long in sizes[index + 1 :]
    ]
    return Panel(segments, tracks)


def delay_signals(panel: Panel) -> Panel:
    """Lag every signal by one row."""
    lag = panel.segments.previous
    return panel.with_fields(
        signal=lambda track: when(
            track["signal"].isNotNull(), zeroifnull(lag(track["signal"]))
        )
    )


def unpivot_indicators(signals: DataFrame) -> DataFrame:
    """Unpivot the price and indicator columns into `indicator` and `value` rows for charting."""
    indicator_columns = ["price", "avg", "lavg", "stdev"]
    return signals.unpivot(
        ["symbol", "strategy", "ts"], indicator_columns, "indicator", "value"
    ).where("value IS NOT NULL")


def get_latest_signals(panel: Panel) -> DataFrame:
    """Return the latest signal per series and strategy, and when it last changed."""
    signals = panel.with_previous("signal").stacked()
    run_start = expr("CASE WHEN NOT signal <=> signal_before THEN row_no END")
    return signals.groupBy(*panel.segments.keys, "strategy").agg(
        *(max_by(name, "row_no").alias(name) for name in ("ts", "price", "signal")),
        max_by("ts", run_start).alias("since_ts"),
        max_by("price", run_start).alias("since_price"),
        (F.max("row_no") - F.max(run_start) + 1).alias("run_rows"),
    )
