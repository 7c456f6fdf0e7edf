"""Text scoring with a Katz (1987) backoff n-gram language model.

The probability of an observed n-gram comes from its Good-Turing discounted count. The leftover
probability mass in each context is distributed over unseen words in proportion to their
lower-order probability, and the backoff weight normalises the distribution. N-grams are never
pruned: counts and weights are stored in partitioned tables that grow with the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.llm.packed_tables import (
    PACKET_SCHEMA,
    Aggregation,
    TableLayout,
    PackedTable,
    lookup_join,
    map_blocks,
    store_table,
)
from barloom.llm.texts import run_offsets
from barloom.llm.token_blocks import Block, Corpus, encode_corpus
from barloom.settings import is_positive_int, require
from barloom.sources.folders import Folder

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
# Discounts are stored as fixed-point integers, so their sums are exact and order-independent.
FIXED_POINT_SCALE = 1 << 20
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
ESTIMATES_SCHEMA = (
    "discounts array<array<long>>, tokens long, words long, freed double, parts long"
)
SCORE_SCHEMA = """
    doc_id long, learnt boolean, n_tokens long, n_known long, base_score double, score double"""


def good_turing_discounts(frequencies: Sequence[int]) -> np.ndarray:
    """Return fixed-point discounts indexed by count. The last entry covers all larger counts.

    `frequencies[r]` is the number of n-grams that occur r times. If these are too sparse or uneven
    for Katz's formula to give discount ratios strictly between 0 and 1, the cutoff is lowered. If
    no cutoff works, singletons are discounted by 0.5.
    """
    n = np.asarray(frequencies, float)
    discounts = np.zeros(len(n))
    discounts[1] = 0.5
    for cutoff in range(MAX_DISCOUNTED, 1, -1):
        r = np.arange(1, cutoff + 1)
        if (
            n[1 : cutoff + 2].all()
            and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            ratios = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
            if ((1 / FIXED_POINT_SCALE < ratios) & (ratios < 1)).all():
                discounts[r] = r * (1 - ratios)
                break
    return np.rint(discounts * FIXED_POINT_SCALE).astype(np.int64)


@dataclass(frozen=True)
class Estimates:
    """Model parameters stored outside the n-gram tables. `discounts` has one row per order.

    `tokens` is the training token count, `words` the number of distinct words, and `freed` the
    total count removed by unigram discounting.
    """

    discounts: np.ndarray
    tokens: int
    words: int
    freed: float

    @property
    def total(self) -> int:
        """The unigram denominator, with one extra count if discounting leaves no spare mass."""
        return self.tokens + (self.freed == 0)

    @property
    def unseen_words(self) -> int:
        """The number of OOV words sharing the leftover mass, each half as likely as a singleton."""
        return math.ceil(
            2 * (self.freed or 1) / (1 - self.discounts[0, 1] / FIXED_POINT_SCALE)
        )

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order - 1].take(counts, mode="clip")

    def log_probabilities(
        self, counts: list[np.ndarray], contexts: list[np.ndarray]
    ) -> np.ndarray:
        """Compute each token's Katz log10 probability from n-gram counts and context entries."""
        if contexts:
            total = contexts[-1][:, 0]
            log_weight = contexts[-1][:, 1].view(np.float64)
            log_probs = log_weight + self.log_probabilities(counts[:-1], contexts[:-1])
        else:
            total = self.total
            oov_log_prob = math.log10((self.freed or 1) / total / self.unseen_words)
            log_probs = np.full(len(counts[0]), oov_log_prob)
        count = counts[-1].ravel()
        discounted = count - self.discount(len(counts), count) / FIXED_POINT_SCALE
        return np.log10(
            discounted / np.maximum(total, 1), out=log_probs, where=count > 0
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. `counts[k]` and `contexts[k]` hold the n-grams and contexts of k + 1 words.

    Each context entry stores its total count and the bit pattern of its log10 backoff weight.
    Missing entries default to zeros, which correctly gives unseen contexts a weight of 1.
    """

    vocabulary: PackedTable
    counts: list[PackedTable]
    contexts: list[PackedTable]
    estimates: Estimates


def fit_katz(corpus: Corpus, order: int = 2) -> KatzModel:
    """Fit a model with n-grams of up to `order` words on all training documents in `corpus`."""
    require(is_positive_int(order), "order must be at least 1")
    counts = [_count_ngrams(corpus, n) for n in range(1, order + 1)]
    frequencies, totals = zip(*map(_count_frequencies, counts))
    discounts = np.array([good_turing_discounts(n) for n in frequencies])
    total_discount = int(frequencies[0] @ discounts[0]) / FIXED_POINT_SCALE
    estimates = Estimates(
        discounts, totals[0], int(frequencies[0].sum()), total_discount
    )
    contexts = []
    for lower_ngrams, ngrams in zip(counts, counts[1:]):
        contexts.append(
            _backoff_weights(ngrams, [lower_ngrams, *contexts[-1:]], estimates)
        )
    return KatzModel(corpus.vocabulary, counts, contexts, estimates)


def save_katz(model: KatzModel, folder: Folder) -> None:
    """Save the model as new tables in `folder`. The `estimates` table is written last."""
    folder.publish("vocabulary", model.vocabulary.rows)
    for prefix, tables in {"counts": model.counts, "contexts": model.contexts}.items():
        for table in tables:
            folder.publish(f"{prefix}_{table.layout.key_width}", table.rows)
    params = asdict(
        replace(model.estimates, discounts=model.estimates.discounts.tolist())
    )
    params["parts"] = model.vocabulary.layout.parts
    folder.publish(
        "estimates", folder.spark.createDataFrame([params], ESTIMATES_SCHEMA)
    )


def load_katz(folder: Folder) -> KatzModel:
    """Load a model written by `save_katz`. Its tables are read in place, without copying."""
    discounts, *totals, num_partitions = folder.table("estimates").first()
    orders = range(1, len(discounts) + 1)
    return KatzModel(
        PackedTable(folder.table("vocabulary"), TableLayout(num_partitions, 1, 1)),
        [
            PackedTable(folder.table(f"counts_{n}"), TableLayout(num_partitions, n, 1))
            for n in orders
        ],
        [
            PackedTable(
                folder.table(f"contexts_{n}"), TableLayout(num_partitions, n, 2)
            )
            for n in orders[:-1]
        ],
        Estimates(np.array(discounts), *totals),
    )


def score_corpus(model: KatzModel, corpus: Corpus) -> DataFrame:
    """Return `doc_id`, `learnt`, `n_tokens`, `n_known`, `base_score` and `score` per document.

    `score` is the log10 probability of the text including its end token, and is always finite.
    `base_score` is the same under a unigram model with add-0.1 smoothing, and `n_known` counts the
    tokens seen in training.

    Null and empty texts consist of only the end token, and long texts are not truncated. Ids are
    passed through and may be null. Duplicate rows are counted in training and returned once per
    occurrence. Other columns are ignored. Empty input gives an empty result when scoring, or a
    model with an empty vocabulary when fitting.
    """
    require(
        corpus.vocabulary is model.vocabulary,
        "encode the corpus with the model's vocabulary",
    )
    order = len(model.counts)
    estimates = model.estimates
    # Key width and lag for each table. The key ends `lag` positions before the current token.
    spans = [(width, lag) for lag in (0, 1) for width in range(1, order + 1 - lag)]

    def get_lookup_keys(block: Block) -> Iterator[np.ndarray]:
        return (block.keys(*span) for span in spans)

    def score_block(block: Block, lookups: list[np.ndarray]) -> pa.Table:
        lookups = [
            block.per_token(values, *span) for values, span in zip(lookups, spans)
        ]
        word_counts = lookups[0].ravel()
        smoothed_total = estimates.tokens + BASE_SMOOTHING * (estimates.words + 1)
        per_token = {
            "n_known": np.minimum(word_counts, 1),
            "base_score": np.log10((word_counts + BASE_SMOOTHING) / smoothed_total),
            "score": estimates.log_probabilities(lookups[:order], lookups[order:]),
        }
        starts = run_offsets(block.lengths)[:-1]
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        doc_columns = {
            "doc_id": block.doc_ids,
            "learnt": block.learn,
            "n_tokens": block.lengths,
        }
        return pa.table(doc_columns | sums)

    tables = [*model.counts, *model.contexts]
    fanout = math.ceil(corpus.size / model.vocabulary.layout.parts)
    return lookup_join(
        corpus.blocks,
        tables,
        get_lookup_keys,
        score_block,
        SCORE_SCHEMA,
        fanout,
        Block.of,
    )


def score_documents(model: KatzModel, docs: DataFrame, **options) -> DataFrame:
    """Encode new documents with the model's vocabulary and score them with `score_corpus`."""
    return score_corpus(
        model, encode_corpus(docs, lit(False), model.vocabulary, **options)
    )


def _count_ngrams(corpus: Corpus, order: int) -> PackedTable:
    aggregation = Aggregation(corpus.vocabulary.layout.parts, order)

    def compute_partial_counts(row: pa.RecordBatch) -> pa.Table:
        return aggregation.packets(*Block.of(row).training_counts(order))

    return store_table(
        map_blocks(corpus.blocks, compute_partial_counts, PACKET_SCHEMA), aggregation
    )


def _count_frequencies(ngrams: PackedTable) -> tuple[np.ndarray, int]:
    """Return the counts of counts, with all large counts in the last bin, and the total count."""
    layout = ngrams.layout
    overflow_bin = MAX_DISCOUNTED + 2

    def build_histogram(partition: pa.RecordBatch) -> pa.Table:
        counts = layout.entries(partition)[1].ravel()
        by_count = pa.table(
            {"small": np.minimum(counts, overflow_bin), "n": counts}
        ).group_by("small")
        return by_count.aggregate([("n", "count"), ("n", "sum")])

    histograms = map_blocks(
        ngrams.rows, build_histogram, "small long, n_count long, n_sum long"
    )
    frequencies = np.zeros(overflow_bin + 1, np.int64)
    total_count = 0
    for bin_index, num_ngrams, bin_total in (
        histograms.groupBy("small").sum("n_count", "n_sum").collect()
    ):
        frequencies[bin_index] = num_ngrams
        total_count += bin_total
    return frequencies, total_count


def _backoff_weights(
    ngrams: PackedTable, lower_tables: list[PackedTable], estimates: Estimates
) -> PackedTable:
    """Build the context table for `ngrams` from the next lower order's counts and any contexts."""
    layout = ngrams.layout
    order = ngrams.layout.key_width
    aggregation = Aggregation(
        layout.parts, order - 1, (np.add, np.add, np.add, np.add, np.maximum)
    )

    def get_lookup_keys(entries: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        keys, _ = entries
        return [keys[:, 1:], keys[:, 1:-1]]

    def compute_partial_sums(
        entries: tuple[np.ndarray, np.ndarray], lookups: list[np.ndarray]
    ) -> pa.Table:
        (keys, counts), lower_counts = entries, lookups[0]
        lower_total = lookups[1][:, :1] if order > 2 else np.zeros_like(counts)
        discount = estimates.discount(order, counts)
        lower_discount = estimates.discount(order - 1, lower_counts)
        values = np.hstack(
            [counts, discount, lower_counts, lower_discount, lower_total]
        )
        return aggregation.packets(keys[:, :-1], values)

    def compute_weights(_: int, sums: np.ndarray) -> np.ndarray:
        count, discount, lower_count, lower_discount, lower_total = sums.T
        total = count + (discount == 0)
        lower_total = lower_total if order > 2 else estimates.total
        leftover_mass = (total - count + discount / FIXED_POINT_SCALE) / total
        lower_leftover_mass = (
            lower_total - lower_count + lower_discount / FIXED_POINT_SCALE
        ) / lower_total
        return np.column_stack(
            [total, np.log10(leftover_mass / lower_leftover_mass).view(np.int64)]
        )

    blocks = ngrams.as_blocks()
    partial_sums = lookup_join(
        blocks,
        lower_tables,
        get_lookup_keys,
        compute_partial_sums,
        PACKET_SCHEMA,
        read=layout.entries,
    )
    return store_table(partial_sums, aggregation, compute_weights, value_width=2)
