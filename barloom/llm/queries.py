"""Queries that run each corpus operator on a folder's full tables with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from barloom.llm.conversations import repair_conversations
from barloom.llm.decontamination import with_benchmark_matches
from barloom.llm.exact_dedup import exact_duplicate_groups
from barloom.llm.frames import text_or_empty
from barloom.llm.katz import fit_katz, score_corpus
from barloom.llm.language_id import fit_language_models, with_languages
from barloom.llm.mixing import MixPlan, Target, plan_mix, with_sample_counts
from barloom.llm.quality import THRESHOLD, QualityModel, fit_quality_model, with_quality
from barloom.llm.secret_samples import bootstrap_samples
from barloom.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    ScanConfig,
    fit_secret_model,
    format_spans,
    with_secrets,
)
from barloom.llm.sharding import rendezvous_shard, with_shards, write_shards
from barloom.llm.simhash import near_duplicate_groups
from barloom.llm.spelling import VariantConfig, group_variants, word_occurrences
from barloom.llm.tables import in_fold, read_table
from barloom.llm.token_blocks import encode_corpus
from barloom.llm.token_counts import ByteLevelBpe, with_token_counts
from barloom.llm.topics import fit_topics, hashed_terms, with_topic
from barloom.llm.url_filter import (
    UrlRule,
    fit_url_model,
    with_rule_verdicts,
    with_url_verdicts,
)
from barloom.sources.folders import materialize
from barloom.sources.runs import resolve_output_folder

# Downweight large sources, and slightly upweight low-resource languages and rare topics.
SOURCE_TARGET = Target(exponent=0.5, max_boost=1.5)
LANGUAGE_TARGET = Target(exponent=0.8, max_boost=1.25)
TOPIC_TARGET = Target(exponent=0.95, max_boost=1.05)
# Maximum fraction of a mix that may come from strata too small to receive their full weight.
RARE_SHARE = 0.01
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SHARD_WEIGHTS = (1.0,) * 40
# Size of a shard record in bytes, excluding its text.
RECORD_OVERHEAD = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# The (fold index, number of folds) of the documents held out from training.
CLASSIFIER_HOLDOUT = (2, 4)
LANGUAGE_MODEL_HOLDOUT = (0, 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in a mix balanced by source, language and topic."""
    doc_features, _, plan = balanced_mix(read_table(spark, data_dir, "documents"))
    return with_sample_counts(doc_features, plan).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        col("terms.words").alias("n_tokens"),
        "weight",
        col("expected_copies").alias("probability"),
        (col("copies") > 0).alias("kept"),
    )


def mix_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original, target and achieved share of each source, language and topic in the mix."""
    return balanced_mix(read_table(spark, data_dir, "documents"))[2].margins


def balanced_mix(
    docs: DataFrame, topic: str = "topic"
) -> tuple[DataFrame, DataFrame, MixPlan]:
    """Build the document features, topic model and mix plan in a single pass over the texts."""
    doc_features = materialize(
        docs.select("doc_id", "source", "lang", hashed_terms().alias("terms"))
    )
    topic_model = fit_topics(doc_features, col("terms"))
    doc_features = with_topic(doc_features, topic_model, col("terms"), name=topic)
    targets = {topic: TOPIC_TARGET, "lang": LANGUAGE_TARGET, "source": SOURCE_TARGET}
    plan = plan_mix(doc_features, targets, col("terms.words"), rare_share=RARE_SHARE)
    return doc_features, topic_model, plan


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    classified_pages = with_url_verdicts(
        pages, fit_url_model(with_rule_verdicts(pages, URL_RULES)), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    corpus = encode_corpus(docs, learn=~in_fold(*LANGUAGE_MODEL_HOLDOUT))
    model = fit_katz(corpus, order)
    return score_corpus(model, corpus).select(
        "doc_id",
        (~col("learnt")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimates.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to 40 folders under `shards` and return a manifest of their contents.

    `grown_shard` is the shard a document would be assigned to if one more shard were added.
    """
    sharded_docs = with_shards(read_table(spark, data_dir, "documents"), SHARD_WEIGHTS)
    written_docs = write_shards(
        sharded_docs, resolve_output_folder(spark, "shard_manifest", out_dir)
    )
    text_bytes = text_or_empty().cast("binary")
    return written_docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0)).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, using models fitted on the 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*CLASSIFIER_HOLDOUT)
    models = fit_language_models(docs.where(~is_held_out))
    return with_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report each one's closest matching span."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    closest_match = get("matches", 0)
    return with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("distance"),
        closest_match["start"].alias("span_start"),
        closest_match["end"].alias("span_end"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance 2.
    """
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", fingerprint_hex).drop("row_key")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer = ByteLevelBpe.load(TOKENIZER_FILE, tokenizer_dir)
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return with_token_counts(docs, tokenizer).select(
        "doc_id", n_bytes, "n_tokens", over_limit
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model fitted on the labels in the training split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return with_quality(docs, labelled_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        in_fold(*CLASSIFIER_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, using known patterns and a randomness score.

    `base_sha256` is a digest of the pattern-matched spans, which do not depend on the models. These
    spans cover the whole match, so the span of an assignment includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    model = fit_secret_model(bootstrap_samples(docs))
    scan_config = ScanConfig(whole_matches=True)
    return with_secrets(docs.select("doc_id", "text"), model, scan_config).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
        array_max("secrets.log_ratio").alias("max_log_ratio"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the corpus's longer words to a much more frequent spelling at edit distance 1."""
    docs = read_table(spark, data_dir, "documents")
    return group_variants(word_occurrences(docs, VariantConfig().min_length))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make their structure valid."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def labelled_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a model on the folder's labels. Length is the only metadata feature, to avoid source bias."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*CLASSIFIER_HOLDOUT))
    return fit_quality_model(docs, labels, metadata=["n_chars"])
