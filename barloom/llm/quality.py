"""Text quality scoring with a factorisation machine.

The features are a text's hashed words, structural statistics and any metadata columns. The model
covers all pairwise interactions, so it can learn, for example, that repeated words are worse in a
short text.
"""

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    lit,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from barloom.llm.factorisation import (
    FactorisationMachine,
    TrainingConfig,
    SparseRows,
    fit_factorisation_machine,
)
from barloom.llm.frames import make_temp_names
from barloom.llm.texts import (
    Words,
    flatten_bytes,
    run_offsets,
    run_ids,
    map_text_batches,
)
from barloom.settings import is_positive_int, require
from barloom.sources.folders import Folder, temporary_table

log = logging.getLogger(__name__)

THRESHOLD = 0.7
# Byte classes whose proportions are used as statistics. All other bytes form one more class.
BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
)
# Features are indexed in this order: statistics, hashed metadata, hashed words.
STATISTICS = len(BYTE_KINDS) + 7
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 13
FEATURES = STATISTICS + METADATA_BUCKETS + WORD_BUCKETS
# Floor on the standard deviation, so scaling does not over-amplify low-variance statistics.
MIN_FEATURE_SCALE = 0.1
MODEL_SCHEMA = """
    bias double, parameters array<array<double>>, metadata array<string>,
    centre array<float>, spread array<float>"""


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with its `metadata` columns and standardisation parameters."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray

    def standardised(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        stat_indices = np.flatnonzero(rows.features < STATISTICS)
        statistics = values[stat_indices].reshape(-1, STATISTICS)
        values[stat_indices] = ((statistics - self.centre) / self.spread).ravel()
        return replace(rows, values=values)

    def scores(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = text_features(texts, metadata)
        has_words = (
            rows.features[run_offsets(rows.lengths)[1:] - 1] >= FEATURES - WORD_BUCKETS
        )
        return pa.array(self.machine.probabilities(self.standardised(rows)) * has_words)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_examples` are sampled, by a hash of the ID. Executors convert each full text into
    at most `FEATURES` values, and only those are collected to the driver for training.

    Null IDs and other labels are ignored. An ID with both labels is treated as 0, and documents
    are deduplicated by ID. A warning is logged if the sample has fewer than two classes. With no
    training examples, the model accepts every text that contains a word.
    """
    require(is_positive_int(max_examples), "max_examples must be at least 1")
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    feature_inputs = docs.select(
        "doc_id", "text", _metadata_buckets(docs, metadata).alias("metadata")
    )
    row_type = "struct<features: array<short>, values: array<float>>"
    examples = feature_inputs.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id",
        "quality",
        map_text_batches(_feature_lists, row_type, col("metadata")).alias("row"),
    )
    examples = examples.groupBy("doc_id", "quality").agg(F.min("row").alias("row"))
    with temporary_table(examples) as stored_examples:
        sample = (
            stored_examples.select("doc_id", "quality", "row.*")
            .toArrow()
            .sort_by("doc_id")
        )

    if (num_classes := len(sample["quality"].unique())) < 2:
        log.warning(
            "the %d labelled documents have %d of the two labels, so the quality model can tell"
            " nothing apart; label more of them, or use a stored model",
            sample.num_rows,
            num_classes,
        )
    accept_all_machine = FactorisationMachine(np.inf, np.zeros((1, FEATURES)))
    model = QualityModel(
        accept_all_machine, tuple(metadata), np.zeros(STATISTICS), np.ones(STATISTICS)
    )
    if sample.num_rows == 0:
        return model
    features, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        pc.list_value_length(sample["features"]).to_numpy(), features, values
    )
    statistics = values[features < STATISTICS].reshape(-1, STATISTICS)
    scale = statistics.std(axis=0).clip(min=MIN_FEATURE_SCALE)
    model = replace(model, centre=statistics.mean(axis=0), spread=scale)
    machine = fit_factorisation_machine(
        model.standardised(rows), sample["quality"].to_numpy(), FEATURES, config
    )
    return replace(model, machine=machine)


def save_quality_model(model: QualityModel, folder: Folder) -> None:
    """Save the model as a new `quality_model` table, so later corpora are scored consistently."""
    machine = model.machine
    scaling_params = (model.centre.tolist(), model.spread.tolist())
    record = (
        float(machine.bias),
        machine.parameters.tolist(),
        list(model.metadata),
        *scaling_params,
    )
    folder.publish(
        "quality_model", folder.spark.createDataFrame([record], MODEL_SCHEMA)
    )


def load_quality_model(folder: Folder) -> QualityModel:
    """Load a model written by `save_quality_model`."""
    bias, parameters, metadata, *scaling_params = folder.table("quality_model").first()
    machine = FactorisationMachine(bias, np.array(parameters))
    return QualityModel(machine, tuple(metadata), *np.array(scaling_params, np.float32))


def with_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the predicted probability, from 0 to 1, that the text has label 1.

    Null, empty and whitespace-only texts score 0, and long texts are not truncated. Null metadata
    is treated as its own category. Rows are scored independently, without a shuffle, so IDs may be
    null or duplicated. Empty input gives an empty result.
    """
    metadata = _metadata_buckets(docs, model.metadata)
    return docs.withColumn(
        output_col, map_text_batches(model.scores, "double", metadata)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    (score_col,) = make_temp_names(docs, "score")
    return (
        with_quality(docs, model, score_col)
        .where(col(score_col) >= threshold)
        .drop(score_col)
    )


def text_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Extract each text's sparse features, sorted by index. Word features have unit L2 norm."""
    words = Words.of(pc.ascii_lower(texts))
    token_rows = run_ids(words.lengths)
    all_rows = np.arange(len(texts))
    buckets = FEATURES - WORD_BUCKETS + words.hashes() % WORD_BUCKETS
    word_indices, counts = np.unique(
        token_rows * FEATURES + buckets[words.tokens], return_counts=True
    )
    metadata_rows = run_ids(metadata.value_lengths().to_numpy())
    metadata_indices = np.unique(
        metadata_rows * FEATURES + STATISTICS + metadata.flatten().to_numpy()
    )
    stat_indices = (all_rows[:, None] * FEATURES + np.arange(STATISTICS)).ravel()

    flat_indices = np.concatenate([stat_indices, metadata_indices, word_indices])
    statistics = np.column_stack(
        [_byte_shares(texts), *_word_statistics(words, token_rows)]
    )
    word_values = np.sqrt(counts / words.lengths[word_indices // FEATURES])
    values = np.concatenate(
        [statistics.ravel(), np.ones(len(metadata_indices)), word_values]
    )
    order = np.argsort(flat_indices, kind="stable")
    rows, features = np.divmod(flat_indices[order], FEATURES)
    return SparseRows(np.bincount(rows), features, values[order].astype(np.float32))


def _byte_shares(texts: pa.Array) -> np.ndarray:
    """Return the square root of each byte class's proportion, which spreads out small values."""
    num_classes = len(BYTE_KINDS) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_KINDS, 1):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = flatten_bytes(texts)
    counts = [
        np.bincount(class_ids, minlength=num_classes)
        for class_ids in np.split(byte_to_class[data], offsets[1:-1])
    ]
    return np.sqrt(np.array(counts) / np.diff(offsets).clip(min=1)[:, None])


def _word_statistics(words: Words, token_rows: np.ndarray) -> list[np.ndarray]:
    """Compute each text's log-scaled word count and mean word length, and four repetition ratios."""
    num_texts = len(words.lengths)
    vocab_size = max(len(words.distinct), 1)
    num_words = words.lengths.clip(min=1)
    token_keys = token_rows * vocab_size + words.tokens
    distinct_keys, counts = np.unique(token_keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, distinct_keys // vocab_size, counts - 1)
    is_same_text = token_rows[1:] == token_rows[:-1]
    bigrams, bigram_counts = np.unique(
        (token_keys[:-1] * vocab_size + words.tokens[1:])[is_same_text],
        return_counts=True,
    )
    num_chars = np.bincount(
        token_rows, pc.utf8_length(words.distinct).to_numpy()[words.tokens], num_texts
    )
    return [
        np.log(num_words).clip(max=10) / 10,
        np.log1p(num_chars / num_words).clip(max=4) / 2,
        np.bincount(distinct_keys // vocab_size, counts - 1, num_texts) / num_words,
        np.bincount(bigrams // vocab_size**2, bigram_counts - 1, num_texts) / num_words,
        np.bincount(token_rows[1:], token_keys[1:] == token_keys[:-1], num_texts)
        / num_words,
        max_repeats / num_words,
    ]


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = text_features(texts, metadata)
    offsets = run_offsets(rows.lengths)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, flat) for flat in (rows.features, rows.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column to one feature, using its value or, if numeric, its order of magnitude."""

    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(xxhash64(lit(name), value.cast("string")), lit(METADATA_BUCKETS))

    return array(*map(hash_column, columns)).cast("array<long>")
