"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language has a byte-level Markov model of its words. A text is modelled as a mixture in which
each word comes from one language. Expectation-maximisation estimates the proportions, and a
language is selected only if it improves the log-likelihood by more than a penalty.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.llm.frames import with_fields
from barloom.llm.texts import (
    SLICE_BYTES,
    Words,
    byte_lengths,
    flatten_bytes,
    run_offsets,
    map_text_batches,
    positions_in_runs,
    valid_utf8_text,
    slice_by_size,
)
from barloom.settings import require
from barloom.sources.folders import Folder

UNDETERMINED = "und"
ORDER = 4
# Maximum word length. Longer runs without whitespace, common in some scripts, are split.
WORD_CHARACTERS = 32
# N-grams are hashed into 2^17 buckets, so a model takes 0.5 MB per language.
BUCKET_BITS = 17
# Fibonacci hashing multiplier: the golden ratio as a 32-bit fraction.
HASH_MULTIPLIER = 0x9E3779B1
# Pseudocount weight given to the next lower-order model.
SMOOTHING = 4.0
# Fraction of words, such as names, that a language may borrow from the others.
INTERPOLATION_WEIGHT = 0.02
EM_TOLERANCE = 1e-3
RESULT_TYPE = """struct<
    lang_pred: string, score: double, languages: array<struct<lang: string, share: double>>>"""


@dataclass(frozen=True)
class LanguageModels:
    """Hashed n-gram and context `counts`, with one column per entry in `languages`."""

    languages: tuple[str, ...]
    counts: np.ndarray

    def likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a word-by-language likelihood matrix, with each row scaled independently."""
        buckets, lengths = _ngram_buckets(words)
        probabilities = np.float32(1 / 256)
        for ngram, context in buckets:
            context_counts = self.counts.take(context, axis=0)
            ngram_counts = np.minimum(self.counts.take(ngram, axis=0), context_counts)
            probabilities = (ngram_counts + SMOOTHING * probabilities) / (
                context_counts + SMOOTHING
            )
        probabilities = np.maximum(probabilities, np.finfo(np.float32).tiny)
        log_probs = np.add.reduceat(
            np.log(probabilities), run_offsets(lengths)[:-1], dtype=float
        )
        scaled = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        return (1 - INTERPOLATION_WEIGHT) * scaled + INTERPOLATION_WEIGHT * scaled.mean(
            axis=1, keepdims=True
        )

    def identify(self, texts: pa.Array, penalty: float) -> Iterator[dict]:
        words = _normalise_words(texts)
        sizes = byte_lengths(words.distinct)
        is_scorable = (sizes > 0) & bool(self.languages)
        likelihoods = np.empty((len(sizes), len(self.languages)))
        for chunk in (
            slice_by_size(sizes, SLICE_BYTES // len(self.languages))
            if self.languages
            else ()
        ):
            likelihoods[chunk] = self.likelihoods(words.distinct[chunk])
        for tokens in np.split(words.tokens, run_offsets(words.lengths)[1:-1]):
            tokens = tokens[is_scorable[tokens]]
            if len(tokens) == 0:
                yield {"lang_pred": UNDETERMINED, "score": 0.0, "languages": []}
                continue
            selected = select_languages(likelihoods.take(tokens, axis=0), penalty)
            mixture = [
                {"lang": self.languages[i], "share": share} for i, share in selected
            ]
            primary = mixture[0]
            yield {
                "lang_pred": primary["lang"],
                "score": primary["share"],
                "languages": mixture,
            }


def fit_language_models(
    examples: DataFrame, max_languages: int = 256
) -> LanguageModels:
    """Fit one model per `lang` by counting n-grams over the full `text` in a single pass.

    Rows with a null language or no letters add no counts, and duplicate rows count each time.
    The models are shipped to every task, so more than `max_languages` labels raises an error.
    """
    labelled_df = examples.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    num_labels = labelled_df.select("lang").distinct().limit(max_languages + 1).count()
    require(
        num_labels <= max_languages, f"there are more than {max_languages} languages"
    )
    partial_counts = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["n"].to_numpy()
    return LanguageModels(tuple(languages.to_pylist()), counts)


def save_language_models(models: LanguageModels, folder: Folder) -> None:
    """Save the models as a new `language_models` table, with one row per language."""
    columns = {
        "lang": pa.array(models.languages, pa.string()),
        "counts": pa.array(list(models.counts.T), pa.list_(pa.float32())),
    }
    folder.publish("language_models", folder.spark.createDataFrame(pa.table(columns)))


def load_language_models(folder: Folder) -> LanguageModels:
    """Load the models written by `save_language_models`, for use on unlabelled texts."""
    table = folder.table("language_models").toArrow().sort_by("lang")
    counts = pc.list_flatten(table["counts"]).to_numpy().reshape(-1, 1 << BUCKET_BITS)
    return LanguageModels(tuple(table["lang"].to_pylist()), counts.T.copy())


def with_languages(
    docs: DataFrame, models: LanguageModels, penalty: float = 2.0
) -> DataFrame:
    """Add the detected `languages` and their shares, with the top one in `lang_pred` and `score`.

    Each additional language costs `penalty` times the log of the word count. Ties are broken
    alphabetically. Texts that are null, empty or contain no letters get `und` with a score of 0,
    as do all texts if `models` contains no languages.

    Only the text column is read, and long texts are not truncated. There is no shuffle, so ids may
    be null or duplicated. Existing columns with the same names are replaced. Empty input gives an
    empty result.
    """
    require(penalty >= 0, "penalty must not be negative")

    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(list(models.identify(texts, penalty)))

    slice_bytes = 4 * SLICE_BYTES // max(len(models.languages), 4)
    return with_fields(
        docs, map_text_batches(identify, RESULT_TYPE, slice_bytes=slice_bytes)
    )


def estimate_shares(likelihoods: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood mixture proportions by expectation-maximisation."""
    num_words, num_languages = likelihoods.shape
    shares = np.full(num_languages, 1 / num_languages)
    while True:
        previous = shares
        shares = shares * ((1 / num_words) / (likelihoods @ shares) @ likelihoods)
        if abs(shares - previous).max() < EM_TOLERANCE:
            return shares / shares.sum()


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> list[tuple[int, float]]:
    """Return (column index, share) pairs for the selected languages, by descending share.

    Uses forward selection on the penalised likelihood: start with the most likely single language,
    then try the others in order of their share in the full mixture. The full mixture's likelihood
    is an upper bound for any subset, which allows early stopping.
    """
    min_gain = penalty * math.log1p(len(likelihoods))
    single_logliks = np.log(likelihoods).sum(axis=0)
    full_shares = estimate_shares(likelihoods)
    upper_bound = np.log(likelihoods @ full_shares).sum() + EM_TOLERANCE * len(
        likelihoods
    )
    selected = [int(single_logliks.argmax())]
    shares = [1.0]
    best_loglik = single_logliks.max()
    for candidate in np.argsort(-full_shares, kind="stable").tolist():
        if upper_bound - best_loglik <= min_gain:
            break
        if candidate not in selected:
            subset = likelihoods[:, [*selected, candidate]]
            mixture = estimate_shares(subset)
            if (loglik := np.log(subset @ mixture).sum()) - best_loglik > min_gain:
                selected = [*selected, candidate]
                shares = mixture.tolist()
                best_loglik = loglik
    return sorted(zip(selected, shares), key=lambda pair: (-pair[1], pair[0]))


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping only letters and their combining marks."""
    words = Words.of(
        pc.replace_substring_regex(texts, rf"\S{{{WORD_CHARACTERS}}}", r"\0 ")
    )
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"^\PL+|[^\pL\pM]\PL*", ""
    )
    return replace(words, distinct=letters)


def _ngram_buckets(
    words: pa.Array,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return, per order, the hash buckets of the n-gram ending at each byte and of its context.

    Also returns the word lengths, which include an appended end-of-word byte.
    """
    data, offsets = flatten_bytes(words)
    data = np.insert(data, offsets[1:], ord(" "))
    lengths = np.diff(offsets) + 1
    positions = positions_in_runs(lengths)
    history = np.zeros(len(data), np.uint32)
    buckets = []
    for lag in range(ORDER):
        if lag:
            lagged_bytes = np.where(positions < lag, ord(" "), np.roll(data, lag))
            history |= lagged_bytes.astype(np.uint32) << 8 * lag
        buckets.append((_hash_to_bucket(history | data), _hash_to_bucket(history)))
    return buckets, lengths


def _hash_to_bucket(codes: np.ndarray) -> np.ndarray:
    return codes * np.uint32(HASH_MULTIPLIER) >> 32 - BUCKET_BITS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slice_by_size(byte_lengths(texts), 2 * SLICE_BYTES):
                _add_ngrams(_normalise_words(texts[chunk]), counts[lang])
    for lang, totals in counts.items():
        nonzero_buckets = np.flatnonzero(totals)
        columns = {
            "bucket": nonzero_buckets,
            "n": totals[nonzero_buckets].astype(np.int64),
        }
        yield pa.record_batch({"lang": pa.repeat(lang, len(nonzero_buckets))} | columns)


def _add_ngrams(words: Words, counts: np.ndarray) -> None:
    sizes = byte_lengths(words.distinct)
    occurrences = np.bincount(words.tokens) * (sizes > 0)
    for chunk in slice_by_size(sizes, SLICE_BYTES // 4):
        buckets, lengths = _ngram_buckets(words.distinct[chunk])
        weights = np.repeat(occurrences[chunk].astype(float), lengths)
        for bucket in chain.from_iterable(buckets):
            counts += np.bincount(bucket, weights, len(counts))
