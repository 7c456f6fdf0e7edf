"""Filter URLs by rules, falling back to two character-level language models if no rule matches.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. A URL's score
is its per-character log-likelihood ratio, which is calibrated to a probability on a holdout set.
Only DataFrame functions are used.
"""

import logging
import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    var_samp,
    when,
    xxhash64,
)

from barloom.functions.columns import alias_columns
from barloom.llm.frames import make_temp_names, with_lookup
from barloom.settings import require
from barloom.sources.folders import Folder, materialize

VERDICTS = ("allow", "block")
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# The model vocabulary. Digits are normalized to 0, and out-of-vocabulary characters to an asterisk.
ALPHABET = string.ascii_lowercase + "0./?&=%:_*-"
START, END = "^", "$"
# Hosts are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4
CALIBRATION_SCHEMA = "max_order int, min_share double, slope double, middle double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        require(self.verdict in VERDICTS, "a rule's verdict must be allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ContextConfig:
    """Context pruning settings, as in the suffix trees of Ron, Singer and Tishby (1996).

    A context of up to `max_order` characters is retained if it precedes at least `min_share` of all
    training characters and occurs at least twice. The order therefore varies by position, and there
    are at most `(max_order + 1) / min_share` contexts regardless of the number of URLs.
    """

    max_order: int = 5
    min_share: float = 1e-4

    def __post_init__(self):
        require(self.max_order >= 0, "max_order must not be negative")
        require(
            self.min_share * 250_000 >= self.max_order + 1,
            "too many contexts to broadcast",
        )


@dataclass(frozen=True)
class UrlModel:
    """The materialized `contexts` of both models, and a linear map from log ratio to log odds.

    `slope` is None if either class had no training examples.
    """

    contexts: DataFrame
    memory: ContextConfig
    slope: float | None
    middle: float

    def block_probability(self, log_ratio: Column) -> Column:
        """Return the probability of the block class, assuming equal class priors."""
        return 1 / (1 + exp(lit(self.slope) * (self.middle - log_ratio)))


def with_rule_verdicts(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, and the `rule` and `verdict` of the longest rule match.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. The path
    runs from there to `?` or `#`. Ties between matching rules go to the first one listed.
    """
    host = translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": host, "path": _extract_url_part(2)})
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def fit_url_model(
    examples: DataFrame, config: ContextConfig = ContextConfig()
) -> UrlModel:
    """Train on every `url` whose `verdict` is allow or block, e.g. from `with_rule_verdicts`.

    URLs are deduplicated after normalization so that a hot URL cannot dominate. A URL with both
    verdicts counts for both classes. Null or other verdicts and URLs without `://` are ignored.

    The models will score unseen hosts, so the calibration holdout is split by host. A warning is
    logged if there are too few hosts to calibrate, or if either class has no examples.
    """
    label_flags = [F.max(col("verdict") == kind).alias(kind) for kind in VERDICTS]
    urls = _aggregate_by_normalized_url(
        examples.where(col("verdict").isin(*VERDICTS)), *label_flags
    )
    host = regexp_extract("key", "^[^/?]*", 0)
    is_holdout = pmod(xxhash64(host), lit(CALIBRATION_FOLDS)) == 0

    def has_both_classes(df: DataFrame) -> bool:
        return all(df.agg(*map(F.max, VERDICTS)).first())

    if not has_both_classes(urls.where(~is_holdout)):
        slope = 1.0 if has_both_classes(urls) else None
        log.warning(
            "too few URLs: the model %s",
            "is not calibrated" if slope else "blocks none",
        )
        return UrlModel(fit_contexts(urls, config), config, slope, middle=0.0)
    contexts = fit_contexts(urls.where(~is_holdout), config)
    scored = log_ratios(urls.where(is_holdout), contexts, config)
    return UrlModel(contexts, config, *_fit_calibration(scored))


def save_url_model(model: UrlModel, folder: Folder) -> None:
    """Save a model as new tables in `folder`. The `calibration` table is written last."""
    folder.publish("contexts", model.contexts)
    params = (*astuple(model.memory), model.slope, model.middle)
    folder.publish(
        "calibration", folder.spark.createDataFrame([params], CALIBRATION_SCHEMA)
    )


def load_url_model(folder: Folder) -> UrlModel:
    """Load a model written by `save_url_model`. Its contexts are read in place, not copied."""
    max_order, min_share, slope, midpoint = folder.table("calibration").first()
    return UrlModel(
        folder.table("contexts"), ContextConfig(max_order, min_share), slope, midpoint
    )


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_above: float = 0.9,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability` for each `url`.

    A matching rule takes precedence. Any other URL is blocked if its block probability exceeds
    `block_above`. Each distinct normalized URL is scored once. Existing columns with the same names
    are overwritten.

    A null or empty URL, or one without `://`, has an empty host and path, no score, and is allowed.
    URLs that match no rule are also allowed unless the model was trained on both classes. Long URLs
    are not truncated, duplicate rows get identical results, and empty input gives empty output.
    """
    urls = _aggregate_by_normalized_url(pages, F.count("*").alias("rows"))
    scores = materialize(log_ratios(urls, model.contexts, model.memory))

    rule_results = with_rule_verdicts(pages, rules)
    (score_col,) = make_temp_names(rule_results, "score")
    log_ratio = col(score_col)["log_ratio"]
    probability = model.block_probability(log_ratio)
    model_verdict = when(probability > block_above, "block").otherwise("allow")
    columns = {
        "verdict": coalesce("verdict", model_verdict),
        "log_ratio": log_ratio,
        "block_probability": probability,
    }
    salt_key = struct(*(name for name in ("page_id", "url") if name in pages.columns))
    joined = with_lookup(rule_results, score_col, _normalize_url(), scores, salt_key)
    return joined.withColumns(columns).drop(score_col)


def drop_blocked_pages(pages: DataFrame, model: UrlModel, **options) -> DataFrame:
    """Return the pages that `with_url_verdicts` allows, with their columns unchanged."""
    (original_col,) = make_temp_names(pages, "original")
    scored = with_url_verdicts(
        pages.withColumn(original_col, struct("*")), model, **options
    )
    return scored.where("verdict = 'allow'").select(f"{original_col}.*")


def fit_contexts(urls: DataFrame, config: ContextConfig) -> DataFrame:
    """Fit both models and return a materialized table with one row per retained `context`.

    Uses Witten-Bell (1991) smoothing. For each class, a character's probability is its entry in
    `seen` plus `escape` times its probability given the next shorter context.
    """
    examples = urls.where("allow OR block")
    total_chars = examples.agg(F.sum(length("key") + 1)).first()[0] or 0
    sums = [F.sum(col(kind).cast("long")).alias(kind) for kind in VERDICTS]
    orders = range(config.max_order + 1)
    counts = (
        _steps(examples, config)
        .groupBy("history", "character")
        .agg(*sums)
        .withColumn("context", explode(array(*map(_context_suffix, orders))))
        .groupBy("context", "character")
        .agg(*sums)
    )
    next_chars = collect_list(struct("character", *VERDICTS)).alias("followers")
    is_frequent = col("allow") + col("block") >= max(
        2.0, config.min_share * total_chars
    )
    contexts = counts.groupBy("context").agg(*sums, next_chars).where(is_frequent)
    return materialize(
        contexts.select("context", *map(_build_smoothed_model, VERDICTS))
    )


def log_ratios(
    urls: DataFrame, contexts: DataFrame, config: ContextConfig
) -> DataFrame:
    """Add `log_ratio`, the mean per-character log-likelihood ratio of block to allow."""
    uniform = lit(1 / len(ALPHABET + END))
    ngrams = _steps(urls, config).withColumns(
        {f"p_{kind}": uniform for kind in VERDICTS}
    )
    interpolated = {f"p_{kind}": _interpolate_probability(kind) for kind in VERDICTS}
    for order in range(config.max_order + 1):
        joined = ngrams.join(
            broadcast(contexts), _context_suffix(order) == col("context"), "left"
        )
        ngrams = joined.withColumns(interpolated).drop(*contexts.columns)
    log_ratio = avg(F.log(col("p_block") / col("p_allow")))
    return ngrams.groupBy(*urls.columns).agg(log_ratio.alias("log_ratio"))


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", URL_PARTS_PATTERN, group), lit(""))


def _normalize_url() -> Column:
    """Return the host, path and query, normalized to `ALPHABET`."""
    lowered = lower(
        concat(_extract_url_part(1), _extract_url_part(2), _extract_url_part(3))
    )
    return regexp_replace(
        translate(lowered, string.digits, "0" * 10), f"[^{ALPHABET}]", "*"
    )


def _aggregate_by_normalized_url(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate pages by non-empty normalized URL (`key`) and materialize the result."""
    aggregated = pages.groupBy(_normalize_url().alias("key")).agg(*aggregates)
    return materialize(aggregated.where(col("key") != ""))


def _steps(urls: DataFrame, config: ContextConfig) -> DataFrame:
    """Explode each URL into one row per `character`, including `END`, with its `history`."""
    order = config.max_order
    # The alphabet is ASCII, so index by byte. Indexing by character would scan from the start.
    padded = concat(lit(START * order), "key", lit(END)).cast("binary")
    positions = explode(sequence(lit(1), length("key") + 1))
    position = col("place")
    return (
        urls.withColumn("padded", padded)
        .withColumn("place", positions)
        .withColumn("history", substring("padded", position, order).cast("string"))
        .withColumn(
            "character", substring("padded", position + order, 1).cast("string")
        )
        .drop("padded", "place")
    )


def _context_suffix(order: int) -> Column:
    return right("history", lit(order))


def _build_smoothed_model(kind: str) -> Column:
    next_chars = F.filter("followers", lambda next_char: next_char[kind] > 0)
    denominator = col(kind) + size(next_chars)
    probabilities = transform(next_chars[kind], lambda count: count / denominator)
    seen_probs = map_from_arrays(next_chars["character"], probabilities)
    model = struct(
        seen_probs.alias("seen"), (size(next_chars) / denominator).alias("escape")
    )
    return when(denominator > 0, model).alias(f"{kind}_model")


def _interpolate_probability(kind: str) -> Column:
    model = col(f"{kind}_model")
    lower_order_prob = col(f"p_{kind}")
    seen_prob = coalesce(try_element_at(model["seen"], "character"), lit(0.0))
    return seen_prob + coalesce(model["escape"], lit(1.0)) * lower_order_prob


def _fit_calibration(holdout: DataFrame) -> tuple[float, float]:
    """Fit a model's `slope` and `middle` from the scores of holdout examples.

    The scores of each class are assumed normal with a shared variance, which makes the log odds
    linear in `log_ratio`. Falls back to the raw log ratio if there are too few scores or they do
    not rank the classes correctly.
    """

    def summarise_class(kind: str) -> Column:
        scores = when(col(kind), col("log_ratio"))
        stats = {
            "n": F.count(scores),
            "mean": avg(scores),
            "variance": var_samp(scores),
        }
        return struct(*alias_columns(stats))

    allowed, blocked = holdout.agg(*map(summarise_class, VERDICTS)).first()
    if min(allowed.n, blocked.n) < 2 or blocked.mean <= allowed.mean:
        log.warning(
            "the held-back URLs do not rank the two kinds: the model is not calibrated"
        )
        return 1.0, 0.0
    variance = max((allowed.variance + blocked.variance) / 2, 1e-6)
    return (blocked.mean - allowed.mean) / variance, (blocked.mean + allowed.mean) / 2
