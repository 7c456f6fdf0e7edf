"""Configuration and defaults for strategies, accounts and model training."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from barloom.functions.network import ACTIVATIONS, LOSSES, OPTIMISERS
from barloom.sources.tables import MEASURES

SEGMENT_ROWS_SETTING = "spark.barloom.segmentRows"
DEFAULT_SEGMENT_ROWS = 65_536
TASK_ROWS_SETTING = "spark.barloom.taskRows"
DEFAULT_TASK_ROWS = 6 * DEFAULT_SEGMENT_ROWS

# The measure used as the price by default.
DEFAULT_MEASURE = "adj_close"
# Window sizes to compare, in rows.
SWEEP_SIZES = (4015, 1825, 730, 180, 90)


def segment_rows(spark: SparkSession) -> int:
    """Return the target row count per segment, a chunk of one series processed by one task."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per shuffle partition, across all the series it contains."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def require(condition: bool, message: str) -> None:
    """Raise `ValueError` with `message` if `condition` is false."""
    if not condition:
        raise ValueError(message)


def is_positive_int(value: object) -> bool:
    return isinstance(value, int) and value >= 1


@dataclass(frozen=True)
class WindowConfig:
    """A strategy's long and short window sizes in rows. Pass a `Column` for per-series values."""

    long: int | Column = 180
    short: int | Column = 90

    def __post_init__(self):
        for size in (self.long, self.short):
            if not isinstance(size, Column):
                require(
                    is_positive_int(size),
                    f"a window must be at least 1 row, not {size!r}",
                )


# Window sizes used when rerunning a strategy on predicted prices.
FORECAST_WINDOWS = WindowConfig(long=365, short=180)


@dataclass(frozen=True)
class AccountConfig:
    """An account's starting capital and shares per trade. Pass a `Column` for per-series values."""

    capital: float | Column = 100_000.0
    order_size: int | Column = 1_000

    def __post_init__(self):
        if not isinstance(self.capital, Column):
            require(
                math.isfinite(self.capital),
                f"capital must be finite, not {self.capital!r}",
            )
        require(
            isinstance(self.order_size, (int, Column)),
            "order_size must be a whole number",
        )


@dataclass(frozen=True)
class TradingConfig:
    """The price measure, window sizes and account settings used to run strategies."""

    measure: str = DEFAULT_MEASURE
    windows: WindowConfig = WindowConfig()
    money: AccountConfig = AccountConfig()

    def __post_init__(self):
        require(
            self.measure in MEASURES, f"measure must be one of {', '.join(MEASURES)}"
        )


@dataclass(frozen=True)
class RerunConfig(TradingConfig):
    """A `TradingConfig` with `forecast_windows` for a rerun on the predicted adjusted close."""

    forecast_windows: WindowConfig = FORECAST_WINDOWS


@dataclass(frozen=True)
class SplitConfig:
    """The training and validation fractions of a series. The rest is held out for prediction."""

    train: float | Column = 0.5
    validation: float | Column = 0.2

    def __post_init__(self):
        if not isinstance(self.train + self.validation, Column):
            require(
                self.train > 0
                and self.validation >= 0
                and self.train + self.validation <= 1,
                "the train share must be positive, and both shares must add up to at most 1",
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Price network hyperparameters. Pass a `Column` for per-series `epochs` or `batch_size`."""

    epochs: int | Column = 50
    batch_size: int | Column = 32
    activation: str = "relu"
    optimiser: str = "adam"
    loss: str = "mse"
    seed: int = 0

    def __post_init__(self):
        for name, value in {
            "epochs": self.epochs,
            "batch_size": self.batch_size,
        }.items():
            require(
                isinstance(value, Column) or is_positive_int(value),
                f"{name} must be at least 1",
            )
        choices = {"activation": ACTIVATIONS, "optimiser": OPTIMISERS, "loss": LOSSES}
        for name, allowed in choices.items():
            require(
                getattr(self, name) in allowed,
                f"{name} must be one of {', '.join(allowed)}",
            )
