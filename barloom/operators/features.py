"""Training examples for price networks: five features, a label and a chronological split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from barloom.functions.columns import all_finite
from barloom.operators.indicators import with_lag_min_fill
from barloom.operators.series import Series
from barloom.settings import SplitConfig
from barloom.sources.tables import PRICE_MEASURES

FEATURES = PRICE_MEASURES


def get_complete_bars(bars: Series) -> Series:
    """Return the current bars whose five features are all finite."""
    return bars.where(all_finite(FEATURES))


def chronological_split(
    row_no: Column, row_count: Column, split_config: SplitConfig
) -> Column:
    """Assign the zero-based `row_no` to the `train`, `validation` or `predict` split.

    Each boundary is a fraction of `row_count`, computed in double precision and rounded down, so
    fractions of 0.5 and 0.2 split 720 rows into 360, 143 and 217.
    """
    return (
        when(row_no + 1 <= row_count * split_config.train, "train")
        .when(
            row_no + 1 <= row_count * (split_config.train + split_config.validation),
            "validation",
        )
        .otherwise("predict")
    )


def build_feature_table(
    bars: Series, split_config: SplitConfig = SplitConfig()
) -> Series:
    """Build examples whose `label` is the *previous* adjusted close.

    A network trained on these does not forecast; use `build_next_bar_features` for that. The first
    row's label is the minimum of the other labels, or null if it is the only row.
    """
    segments = get_complete_bars(bars).segmented(lookback=1)
    df = with_lag_min_fill(segments, "adj_close", "label", n=count("*")).own_rows()
    split_col = chronological_split(col("row_no"), col("n"), split_config).alias(
        "split"
    )
    return bars.with_rows(df.select(*bars.keys, "ts", *FEATURES, "label", split_col))


def build_next_bar_features(
    bars: Series, split_config: SplitConfig = SplitConfig()
) -> Series:
    """Build examples whose `label` is the next row's adjusted close, at `target_ts`."""
    segments = get_complete_bars(bars).segmented(lookback=1)
    df = (
        segments.with_columns({"before": segments.previous(struct("ts", *FEATURES))})
        .with_overall({"n": count("*")})
        .own_rows()
        .where("row_no > 0")
        .withColumn(
            "split", chronological_split(col("row_no") - 1, col("n") - 1, split_config)
        )
    )
    return bars.with_rows(
        df.selectExpr(
            *bars.keys, "before.*", "ts AS target_ts", "adj_close AS label", "split"
        )
    )


def compute_split_bounds(bars: Series, split_config: SplitConfig) -> DataFrame:
    """Return the row count and first and last timestamps of each non-empty split per series."""
    df = get_complete_bars(bars).segmented().with_overall({"n": count("*")}).own_rows()
    split_col = chronological_split(col("row_no"), col("n"), split_config).alias(
        "split"
    )
    return df.groupBy(*bars.keys, split_col).agg(
        count("*").alias("split_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
