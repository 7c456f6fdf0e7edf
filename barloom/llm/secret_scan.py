"""Credential detection in text, using known patterns and randomness scoring.

Regular expressions find secrets with a recognizable format. For the rest, every long run of key-like
characters is scored by two character-level Markov models, one of random strings and one of ordinary
identifiers. Unlike an entropy threshold, their log-likelihood ratio classifies `getUserAccountName`
as ordinary even though few of its letters repeat.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    make_valid_utf8,
    transform,
)

from barloom.llm.texts import (
    SLICE_BYTES,
    byte_lengths,
    flatten_bytes,
    run_ids,
    map_text_batches,
    positions_in_runs,
    slice_by_size,
)
from barloom.settings import is_positive_int, require
from barloom.sources.folders import Folder

# Key characters by class. One extra symbol represents all other characters and the start of a string.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
KEY_CHARACTERS = "".join(CHARACTER_CLASSES)
SYMBOL_COUNT = len(KEY_CHARACTERS) + 1
# Context length in characters, and the pseudocount weight given to the lower-order model.
CONTEXT, SMOOTHING = 2, 32.0
# Interpolation weight of the character-class model, which covers unseen text such as foreign words.
NOVELTY = 0.2
CELL_COUNT = SYMBOL_COUNT ** (CONTEXT + 1)
RANDOM_KIND = "random"
FINDING_FIELDS = {
    "kind": "string",
    "start": "int32",
    "end": "int32",
    "log_ratio": "float64",
}
FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, log_ratio: double>>"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule whose `pattern` has one group, capturing a secret of at least `min_length`.

    Texts are prefiltered with `hint`, which an automaton-based regex engine can match much faster.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str


_KEYWORD_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=]"""
# An assignment to a credential keyword, a cloud access key, and a long hexadecimal number.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        _KEYWORD_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        _KEYWORD_PATTERN,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 20, "AKIA"),
    SecretPattern("hex", "(?<![0-9a-f])([0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
)


@dataclass(frozen=True)
class ScanConfig:
    """Scan settings: the patterns in `forms`, plus the thresholds for model-based detection.

    A run of at least `min_length` key characters is flagged if the natural logarithm of its
    likelihood ratio reaches `threshold`. It is also flagged if any `window` consecutive characters
    reach the threshold, as in a path with an embedded key.

    With `whole_matches`, a span covers the full pattern match, so an assignment's span starts at
    the name. Otherwise it covers just the secret value. Only the value is scored either way.
    """

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    min_length: int = 16
    window: int = 24
    threshold: float = 12.0
    whole_matches: bool = False

    def __post_init__(self):
        require(
            is_positive_int(self.min_length) and self.min_length <= 1000,
            "min_length is 1 to 1000",
        )
        require(is_positive_int(self.window), "window must be at least 1")

    @property
    def runs(self) -> SecretPattern:
        """The pattern that selects candidates for scoring: maximal runs of key characters."""
        char_class = f"[{KEY_CHARACTERS}]"
        run_regex = f"{char_class}{{{self.min_length},}}"
        return SecretPattern(
            RANDOM_KIND, f"(?<!{char_class})({run_regex})", self.min_length, run_regex
        )


@dataclass(frozen=True)
class SecretModel:
    """Log-probability ratios (random over ordinary) for each character given its context."""

    log_ratios: np.ndarray

    def scores(self, values: pa.Array, window: int) -> np.ndarray:
        """Return each non-empty string's log-likelihood ratio, or its best window's if higher."""
        ngram_ids, offsets = _cells(values)
        prefix_sums = np.append(0, np.cumsum(self.log_ratios[ngram_ids], dtype=float))
        indices = np.arange(len(ngram_ids))
        is_full = positions_in_runs(np.diff(offsets)) >= window - 1
        window_scores = np.where(
            is_full,
            prefix_sums[1:] - prefix_sums[np.maximum(indices + 1 - window, 0)],
            -np.inf,
        )
        return np.maximum(
            np.diff(prefix_sums[offsets]),
            np.maximum.reduceat(window_scores, offsets[:-1]),
        )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the model from the character n-gram counts of `value`, split by the `is_secret` label.

    Rows with a null are ignored, and duplicate rows count each time. Both labels must be present.
    Only the aggregated counts, at most `2 * CELL_COUNT`, are collected to build the model.
    """
    valid_samples = samples.select(
        make_valid_utf8("value").alias("value"), "is_secret"
    ).dropna()
    partial_counts = valid_samples.mapInArrow(_count_cells, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, CELL_COUNT))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    require(
        counts.any(axis=1).all(),
        "the samples must include secrets and ordinary strings",
    )
    ordinary_probs, secret_probs = map(_smoothed_probabilities, counts)
    # Quantize to multiples of 2^-16 so sums are exact and scores do not depend on the rest of the batch.
    log_ratios = np.rint(np.log(secret_probs / ordinary_probs) * 2**16) / 2**16
    return SecretModel(log_ratios.astype(np.float32).ravel())


def save_secret_model(model: SecretModel, folder: Folder) -> None:
    """Save the model to a new table named `secret_model`."""
    model_table = pa.table(
        {"log_ratios": pa.array([model.log_ratios], pa.list_(pa.float32()))}
    )
    folder.publish("secret_model", folder.spark.createDataFrame(model_table))


def load_secret_model(folder: Folder) -> SecretModel:
    """Load the model written by `save_secret_model`."""
    model_table = folder.table("secret_model").toArrow()
    return SecretModel(pc.list_flatten(model_table["log_ratios"]).to_numpy())


def with_secrets(
    docs: DataFrame,
    model: SecretModel,
    config: ScanConfig = ScanConfig(),
    output_col: str = "secrets",
) -> DataFrame:
    """Add `output_col`, an array with each secret's `kind`, `start`, `end` and `log_ratio`.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then pattern order.
    Each pattern reports its leftmost non-overlapping matches, regardless of their score. The models
    add findings of kind `random` for runs that are not contained in any pattern's span.

    Null and empty texts have no secrets, long texts are scanned in full, and invalid UTF-8 is read
    as replacement characters. There is no shuffle, so ids may be null or duplicated. An existing
    `output_col` is replaced, and empty input gives an empty result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            find_secrets(texts, model, config), pa.list_(pa.struct(FINDING_FIELDS))
        )

    return docs.withColumn(output_col, map_text_batches(scan_batch, FINDINGS_TYPE))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    config: ScanConfig = ScanConfig(),
    mask: str = "<secret>",
) -> DataFrame:
    """Replace each span that `with_secrets` detects with `mask`, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, find_secrets(texts, model, config))
        masked = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn(
        "text", coalesce(map_text_batches(redact_batch, "string"), "text")
    )


def format_spans(secrets: Column) -> Column:
    """Format secrets as comma-separated `kind:start:end` entries."""
    spans = transform(
        secrets, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(spans, ",")


def find_secrets(
    texts: pa.Array, model: SecretModel, config: ScanConfig
) -> list[list[tuple]]:
    """Return a list of (kind, start, end, log ratio) findings for each text."""
    rules = (*config.forms, config.runs)
    findings = [[] for _ in range(len(texts))]
    matches = sorted(
        (row, start, rule_index, end, value)
        for rule_index, rule in enumerate(rules)
        for row, start, end, value in _find_pattern_matches(
            texts, rule, config.whole_matches
        )
    )
    if not matches:
        return findings
    scores = model.scores(
        pa.array([value for *_, value in matches]), config.window
    ).tolist()
    covered_until = np.zeros(len(texts), int)
    for (row, start, rule_index, end, _), score in zip(matches, scores):
        is_known_pattern = rule_index < len(config.forms)
        if is_known_pattern or (score >= config.threshold and end > covered_until[row]):
            findings[row].append((rules[rule_index].kind, start, end, score))
            covered_until[row] = max(covered_until[row], end)
    return findings


def _find_pattern_matches(
    texts: pa.Array, rule: SecretPattern, whole_match: bool
) -> Iterator[tuple[int, int, int, str]]:
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.hint)
    ).to_pylist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(match[1]) >= rule.min_length:
                yield row, *match.span(0 if whole_match else 1), match[1]


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])


def _cells(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id of each character with its context, and the string offsets."""
    other_symbol = SYMBOL_COUNT - 1
    byte_to_symbol = np.full(256, other_symbol)
    byte_to_symbol[list(KEY_CHARACTERS.encode())] = range(other_symbol)
    data, offsets = flatten_bytes(values)
    symbols = byte_to_symbol[data]
    positions = positions_in_runs(np.diff(offsets))
    ngram_ids = symbols.copy()
    for lag in range(1, CONTEXT + 1):
        ngram_ids += (
            np.where(positions < lag, other_symbol, np.roll(symbols, lag))
            * SYMBOL_COUNT**lag
        )
    return ngram_ids, offsets


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, CELL_COUNT), np.int64)
    for batch in batches:
        for is_secret, label_counts in zip((False, True), counts):
            values = batch["value"].filter(pc.equal(batch["is_secret"], is_secret))
            for chunk in slice_by_size(byte_lengths(values), SLICE_BYTES):
                label_counts += np.bincount(
                    _cells(values[chunk])[0], minlength=CELL_COUNT
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts.flat[nonzero_indices]})


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | context), smoothed towards the lower-order models."""
    counts = counts.reshape([SYMBOL_COUNT] * (CONTEXT + 1))
    probabilities = 1 / SYMBOL_COUNT
    for dropped_axes in range(CONTEXT, -1, -1):
        ngram_counts = counts.sum(axis=tuple(range(dropped_axes)))
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        probabilities = (ngram_counts + SMOOTHING * probabilities) / (
            context_counts + SMOOTHING
        )
    return (1 - NOVELTY) * probabilities + NOVELTY * _class_probabilities(counts)


def _class_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous character) from character-class bigrams only."""
    sizes = np.array([*map(len, CHARACTER_CLASSES), 1])
    classes = run_ids(sizes)
    bigram_counts = np.ones((len(sizes), len(sizes)))
    np.add.at(
        bigram_counts,
        np.ix_(classes, classes),
        counts.reshape(-1, SYMBOL_COUNT, SYMBOL_COUNT).sum(axis=0),
    )
    return (bigram_counts / bigram_counts.sum(axis=1, keepdims=True) / sizes)[
        np.ix_(classes, classes)
    ]
