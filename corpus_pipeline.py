"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the table directory. All but the
last return a subset of their input rows unchanged, preserving extra columns regardless of name.
Empty input produces empty output. See the operators' docstrings for edge cases.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import cli, queries
from barloom.llm.decontamination import SearchConfig, drop_contaminated
from barloom.llm.frames import make_temp_names
from barloom.llm.mixing import sample_documents
from barloom.llm.quality import THRESHOLD, drop_low_quality, load_quality_model
from barloom.llm.sharding import with_shards
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.tables import read_table
from barloom.llm.topics import with_topic
from barloom.sources.folders import Folder, scratch_scope
from barloom.sources.runs import JobRun
from barloom.sources.tables import get_table_path

log = logging.getLogger("barloom.llm.pipeline")

COUNTS_SCHEMA = "stage string, rows_in bigint, rows_out bigint"


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words.

    The classifier is loaded from `model_dir` if given. Otherwise it is trained on the labelled
    documents in `docs`, with a warning if there are none. Each row is scored independently on its
    full text, so duplicate rows are either all kept or all dropped.
    """
    if model_dir is not None:
        return drop_low_quality(docs, load_quality_model(Folder(spark, model_dir)))
    return drop_low_quality(docs, queries.labelled_quality_model(spark, docs, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster of word-trigram SimHashes linked by Hamming distance <= 2.

    Null ids sort last, duplicate rows collapse to one, and null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to 10% of the item to differ.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample matching the target proportions of source, language and learned topic.

    A null source or language is its own category. Duplicate rows are either all kept or all dropped.
    """
    (topic_col,) = make_temp_names(docs, "topic")
    _, topics, plan = queries.balanced_mix(docs, topic_col)
    return sample_documents(with_topic(docs, topics, name=topic_col), plan).drop(
        topic_col
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `shard` and `slot`. Every row gets its own slot, regardless of its content."""
    return with_shards(docs, queries.SHARD_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_targets),
    ("sharding", assign_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet for the next stage to read.

    `stage_counts` records each stage's input and output row counts. `model_dir` optionally points to
    a saved quality model. Rerunning with the same `out_dir` resumes after the last completed stage,
    and fails if the inputs, model or settings have changed.
    """
    targets = (queries.SOURCE_TARGET, queries.LANGUAGE_TARGET, queries.TOPIC_TARGET)
    settings = (
        THRESHOLD,
        SearchConfig(),
        targets,
        queries.RARE_SHARE,
        queries.SHARD_WEIGHTS,
    )
    job = JobRun(spark, "corpus_pipeline", out_dir, settings)
    for table in ("documents", "labels", "benchmark"):
        job.pin(table, Folder(spark, get_table_path(sf_dir, table)).describe())
    job.pin("model", "" if model_dir is None else Folder(spark, model_dir).describe())

    stage_kwargs = {keep_good_quality: {"model_dir": model_dir}}
    docs = read_table(spark, sf_dir, "documents")
    row_count, stage_counts = docs.count(), []
    for name, stage in STAGES:
        with scratch_scope():
            docs = job.stage(
                name, partial(stage, spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
            )
        stage_counts.append((name, row_count, row_count := docs.count()))
        log.info("%s: %d rows in, %d out", *stage_counts[-1])
    job.stage(
        "stage_counts",
        lambda: spark.createDataFrame(stage_counts, COUNTS_SCHEMA).coalesce(1),
    )
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
