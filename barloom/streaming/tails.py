"""Update the four single-symbol strategies and their accounts without reading the full history.

An incremental series starts with a *tail* of processed rows, at least one row longer than the wider
window. `rows_gone` holds the number of rows that precede the tail, and the first row carries the
exponential mean as `known_ewm`. This is enough state to resume the indicators exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at

from barloom.operators.ledger import build_portfolio_ledger
from barloom.operators.panel import Panel
from barloom.operators.series import Segments, Series
from barloom.operators.strategies import (
    ONE_SYMBOL_STRATEGIES,
    build_panel_from_segments,
    build_panel_segments,
)
from barloom.settings import AccountConfig, WindowConfig


def build_incremental_panel(
    series: Series, windows: WindowConfig, is_processed: Column
) -> Panel:
    """Run the strategies on incremental series, using already processed rows as warm-up.

    `is_copy` distinguishes a segment's copied warm-up rows from tail rows.
    """
    segments = renumber_segment_rows(
        build_panel_segments(series, ONE_SYMBOL_STRATEGIES, windows)
    )
    warm_up = col("warm_up")
    segments = segments.with_columns(
        {"is_copy": warm_up, "warm_up": warm_up | is_processed}
    )
    return build_panel_from_segments(
        segments, ONE_SYMBOL_STRATEGIES, windows, known_ewm=col("known_ewm")
    )


def build_incremental_ledger(panel: Panel, account_config: AccountConfig) -> DataFrame:
    """Build the ledger for new rows, starting from each strategy's cash in `balances`, if present."""
    opening_cash = coalesce(
        try_element_at("balances", "strategy"), lit(account_config.capital)
    )
    return build_portfolio_ledger(
        panel, AccountConfig(opening_cash, account_config.order_size)
    )


def renumber_segment_rows(segments: Segments) -> Segments:
    """Offset row numbers so that they count from the start of each full series."""
    return segments.with_columns({"row_no": expr("row_no + rows_gone")})
