"""Resample a corpus to target token shares using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of values such as source, language and topic.
Raking scales the cell weights until the targets of all dimensions are met simultaneously, and a
document's sampling probability is derived from its cell's weight. Only DataFrame functions are
used and the cells are never collected to the driver, so dimensions may have any cardinality.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sign,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.functions.columns import case_when
from barloom.llm.frames import make_temp_names, text_or_empty, with_lookup
from barloom.llm.raking import rake
from barloom.settings import require
from barloom.sources.folders import materialize

log = logging.getLogger(__name__)

# When sizing a mix, weights are bucketed with a relative precision of about 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 1024


@dataclass(frozen=True)
class Target:
    """Target token share for each value of one column.

    Values listed in `shares` get their explicit share. All others, including null, split the
    remainder in proportion to their token count raised to `exponent`: 1 preserves their proportions
    and 0 makes them uniform. Rare values are upweighted by at most `max_boost` relative to a value
    of typical size (the token-weighted geometric mean). Shares of listed values that are missing
    from the corpus are redistributed proportionally.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0
    max_boost: float = 2.0

    def __post_init__(self):
        require(
            all(share >= 0 for share in self.shares.values()),
            "shares must not be negative",
        )
        require(
            sum(self.shares.values()) <= 1 + 1e-9, "shares must add up to at most 1"
        )
        require(0 <= self.exponent <= 1, "exponent must be from 0 to 1")
        require(self.max_boost >= 1, "max_boost must be at least 1")


@dataclass(frozen=True)
class MixPlan:
    """Materialized `cells`, keyed by `columns`, with their `weight` and `expected_copies`.

    `margins` has one row per `column` and `value`, with its `tokens` and its `natural`, `target` and
    `achieved` shares. `shortfall` is null if the target is met, `conflict` if no mix of these cells
    could meet all targets, and `max_copies` if only a smaller mix could.
    """

    columns: tuple[str, ...]
    cells: DataFrame
    margins: DataFrame


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def plan_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column | None = None,
    token_budget: float | None = None,
    max_copies: float = 1.0,
    rare_share: float = 0.001,
    tolerance: float = 1e-4,
) -> MixPlan:
    """Rake the cells to `targets`, which maps column names to their marginals, and size the mix.

    No document's expected number of copies exceeds `max_copies`. Subject to that cap, the mix is as
    large as its highest-weight cell and every explicit share allow, up to `token_budget`. Cells that
    together would make up at most `rare_share` of the mix are ignored when sizing it. They are
    capped at `max_copies`, and the remaining cells are raked again to compensate.

    Targets that cannot all be met within `tolerance` are logged and flagged in the plan's `margins`.
    When targets conflict, the last takes precedence and the others are as close as raking gets them.
    """
    require(bool(targets), "name at least one target")
    require(max_copies > 0, "max_copies must be positive")
    require(
        token_budget is None or token_budget >= 0, "token_budget must not be negative"
    )
    require(
        0 <= rare_share < 1 and tolerance > 0,
        "rare_share is from 0 to 1, tolerance above 0",
    )
    cells = docs.groupBy(_cell_key(targets).alias("key")).agg(
        count("*").alias("rows"), F.sum(_token_count(tokens)).alias("tokens")
    )
    cells = materialize(cells.where("tokens > 0"))
    dimensions = range(len(targets))
    total_tokens = cells.agg(F.sum("tokens")).first()[0] or 1
    target_shares = _compute_target_shares(cells, list(targets.values()), total_tokens)
    natural_share = col("tokens") / total_tokens
    uncapped = cells.withColumns({"share": natural_share, "limit": lit(math.inf)})
    raked = rake(
        _with_target_shares(uncapped, target_shares, dimensions), dimensions, tolerance
    )
    raked = raked.withColumns(
        {"ideal": col("share"), "weight": col("share") / natural_share}
    )

    max_weight, weight_cap = _compute_weight_cap(
        raked, target_shares, total_tokens, rare_share
    )
    if token_budget is not None:
        weight_cap = max(
            weight_cap,
            max_copies * total_tokens / token_budget if token_budget else math.inf,
        )
    if weight_cap < max_weight:
        limit = natural_share * weight_cap
        capped = raked.withColumns({"limit": limit, "share": least("share", limit)})
        raked = rake(
            rake(capped, dimensions, tolerance), dimensions[-1:], tolerance * 1e-6
        )

    weight = col("share") / natural_share
    expected_copies = least(weight / weight_cap, lit(1.0)) * max_copies
    cell_weights = raked.select(
        "key", "rows", weight.alias("weight"), expected_copies.alias("expected_copies")
    )
    marginals = _compute_marginals(raked, target_shares, list(targets), tolerance)
    unmet_targets = marginals.where("shortfall IS NOT NULL")
    if worst_row := unmet_targets.orderBy(expr("-abs(achieved - target)")).first():
        log.warning("the mix misses some targets, and most of all %s", worst_row)
    return MixPlan(tuple(targets), cell_weights, marginals)


def with_sample_counts(docs: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Add or replace the raked `weight`, `expected_copies` and the sampled number of `copies`.

    With at most one copy, `expected_copies` is the sampling probability. Sampling uses a hash of
    `seed` and `doc_id` (or the content if the id is null), so it is deterministic across retries and
    duplicate rows. Null is treated as a regular value. Null and empty texts are sampled at their
    cell's rate, and a cell with no tokens gets weight 0. Empty input produces an empty result.
    """
    content = text_or_empty() if "text" in docs.columns else to_json(struct(*docs))
    doc_key = coalesce(col("doc_id").cast("string"), content)
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit("mix"), lit(seed), doc_key), 11) / 2.0**53
    )
    (cell_col,) = make_temp_names(docs, "cell")
    columns = {
        name: zeroifnull(col(cell_col)[name]) for name in ("weight", "expected_copies")
    }
    columns["copies"] = ceil(columns["expected_copies"] - uniform_hash).cast("int")
    joined = with_lookup(docs, cell_col, _cell_key(plan.columns), plan.cells, doc_key)
    return joined.withColumns(columns).drop(cell_col)


def sample_documents(docs: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Return one row per copy sampled by `with_sample_counts`, with the original columns."""
    (original_col,) = make_temp_names(docs, "original")
    docs_with_counts = with_sample_counts(
        docs.withColumn(original_col, struct("*")), plan, seed
    )
    return docs_with_counts.select(inline(array_repeat(original_col, col("copies"))))


def with_mix(
    docs: DataFrame, targets: Mapping[str, Target], seed: int = 0, **options
) -> DataFrame:
    """Run `plan_mix` followed by `with_sample_counts`, and add or replace `n_tokens`."""
    docs_with_tokens = docs.withColumn("n_tokens", _token_count(options.get("tokens")))
    return with_sample_counts(
        docs_with_tokens, plan_mix(docs, targets, **options), seed
    )


def mix(
    docs: DataFrame, targets: Mapping[str, Target], seed: int = 0, **options
) -> DataFrame:
    """Run `plan_mix` followed by `sample_documents`."""
    return sample_documents(docs, plan_mix(docs, targets, **options), seed)


def _cell_key(columns: Iterable[str]) -> Column:
    return array(*(col(name).cast("string") for name in columns))


def _token_count(tokens: Column | None) -> Column:
    return word_count() if tokens is None else greatest(tokens.cast("long"), lit(0))


def _sum_by_value(cells: DataFrame, *sum_cols: str) -> DataFrame:
    exploded = cells.select(posexplode("key").alias("index", "value"), *sum_cols)
    return exploded.groupBy("index", "value").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _compute_target_shares(
    cells: DataFrame, targets: Sequence[Target], total_tokens: int
) -> DataFrame:
    """Compute `tokens` and the `natural` and `target` shares per target `index` and `value`."""
    marginals = materialize(_sum_by_value(cells, "tokens"))

    def select_by_target(values: Iterable) -> Column:
        return case_when(col("index"), dict(enumerate(values))).cast("double")

    def aggregate_by_target(*aggregates: Column) -> list[Column]:
        rows = marginals.groupBy("index").agg(*aggregates).fillna(0).collect()
        return [
            select_by_target(column)
            for column in zip(*sorted(rows) or [range(1 + len(aggregates))])
        ][1:]

    # Weighting by tokens keeps a long tail of rare values from skewing the geometric mean.
    (geometric_mean,) = aggregate_by_target(
        exp(F.sum(col("tokens") * F.log("tokens")) / total_tokens)
    )
    explicit_share = select_by_target(
        case_when(col("value"), t.shares) if t.shares else None for t in targets
    )
    boost = F.pow(
        col("tokens") / geometric_mean,
        select_by_target(t.exponent - 1 for t in targets),
    )
    boost = least(boost, select_by_target(t.max_boost for t in targets))
    boosted_tokens = when(explicit_share.isNull(), col("tokens") * boost)
    explicit_total, boosted_total = aggregate_by_target(
        F.sum(explicit_share), F.sum(boosted_tokens)
    )
    remainder = select_by_target(
        max(1 - sum(t.shares.values()), 0) for t in targets
    ) * sign(boosted_total)
    derived_share = try_divide(boosted_tokens, boosted_total) * remainder
    target_share = zeroifnull(
        try_divide(coalesce(explicit_share, derived_share), explicit_total + remainder)
    )
    natural_share = col("tokens") / total_tokens
    return marginals.withColumns(
        {
            "natural": natural_share,
            "target": target_share,
            "is_named": explicit_share.isNotNull(),
        }
    )


def _with_target_shares(
    cells: DataFrame, wanted: DataFrame, dimensions: range
) -> DataFrame:
    target_cols = [f"wanted_{index}" for index in dimensions]
    for index, name in zip(dimensions, target_cols):
        dimension_targets = wanted.where(col("index") == index).selectExpr(
            "value", f"target AS {name}"
        )
        cells = cells.join(
            dimension_targets, col("key")[index].eqNullSafe(col("value"))
        ).drop("value")
    return cells.withColumn("wanted", array(*target_cols)).drop(*target_cols)


def _compute_weight_cap(
    cells: DataFrame, wanted: DataFrame, total_tokens: int, rare_share: float
) -> tuple[float, float]:
    """Return the maximum cell weight and the weight cap.

    The cap is the lowest weight that accommodates every explicit share and only rare cells exceed.
    """
    required_weight = greatest(F.max(col("target") / col("natural")), lit(1.0))
    (min_cap,) = wanted.where("is_named").agg(required_weight).first()
    grouped = cells.where(col("weight") > min_cap).groupBy(
        ceil(F.log("weight") * WEIGHT_STEPS)
    )
    buckets = grouped.agg(
        F.max("weight").alias("weight"), F.sum("tokens").alias("tokens")
    )
    buckets = [
        *sorted(buckets.select("weight", "tokens").collect(), reverse=True),
        (min_cap, 0),
    ]
    cumulative_tokens = 0
    for weight, tokens in buckets:
        if weight * cumulative_tokens / total_tokens <= rare_share:
            weight_cap = weight
        cumulative_tokens += tokens
    return buckets[0][0], weight_cap


def _compute_marginals(
    cells: DataFrame, wanted: DataFrame, columns: Sequence[str], tolerance: float
) -> DataFrame:
    total_share = lit(cells.agg(F.sum("share")).first()[0])
    cells = cells.withColumn("share", zeroifnull(try_divide("share", total_share)))
    achieved = _sum_by_value(cells, "share", "ideal").withColumnsRenamed(
        {"index": "own", "value": "it"}
    )
    shortfall = (
        when(F.abs(col("share") - col("target")) <= tolerance, None)
        .when(F.abs(col("ideal") - col("target")) <= tolerance, "max_copies")
        .otherwise("conflict")
    )
    return wanted.join(achieved, expr("index = own AND value <=> it")).select(
        lit(list(columns))[col("index")].alias("column"),
        "value",
        "tokens",
        "natural",
        "target",
        col("share").alias("achieved"),
        shortfall.alias("shortfall"),
    )
