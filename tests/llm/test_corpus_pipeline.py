"""Test that each pipeline stage consumes the previous stage's output and filters it correctly."""

from unittest import mock

import pytest

import corpus_pipeline
from barloom.llm import queries
from barloom.llm.cli import main
from barloom.llm.mixing import Target
from barloom.llm.quality import save_quality_model
from barloom.llm.tables import SCHEMAS, read_table
from barloom.sources.folders import Folder, materialize
from tests.llm.support import collect_sorted, generate_prose, table
from tests.support import get_file_mtimes, stored

JUNK = range(200, 260)
COPY = 300
NEAR_COPY = 301
LEAK = 302


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of clean, low-quality, duplicate and contaminated documents."""
    question = generate_prose("question", 30)
    texts = {
        n: generate_prose(n, 60 if n else 9000, "aa" if n % 3 else "bb")
        for n in range(200)
    }
    texts |= {n: "!! ".join(generate_prose(n, 60).upper().split()) for n in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: f"{texts[0]} ka",
        LEAK: f"{generate_prose(0, 40)} {question[3:]}",
    }
    tables = {
        "documents": [
            (n, t, "aa", "hot" if n % 5 else "cold", len(t)) for n, t in texts.items()
        ],
        "labels": [(n, int(n not in JUNK), 0) for n in range(0, 260, 2)],
        "benchmark": [(1, question)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_stages_drop_expected_documents_and_rerun_resumes(spark, corpus_dir, tmp_path):
    result = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    stage_outputs = (stored(tmp_path / name) for name, _ in corpus_pipeline.STAGES)
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs
    assert sorted(filtered.doc_id) == [*range(200), COPY, NEAR_COPY, LEAK]
    assert sorted(deduplicated.doc_id) == [*range(200), LEAK]
    assert sorted(decontaminated.doc_id) == list(range(200))
    assert set() < set(mixed.doc_id) < set(decontaminated.doc_id)
    assert sorted(sharded.doc_id) == sorted(mixed.doc_id)
    columns = table(spark, SCHEMAS["documents"], []).columns
    assert all(
        list(df) == columns for df in (filtered, deduplicated, decontaminated, mixed)
    )
    counts = stored(tmp_path / "stage_counts")
    assert list(counts.rows_out) == [203, 201, 200, len(mixed), len(mixed)]
    assert list(counts.rows_in) == [263, *counts.rows_out[:-1]]

    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    ) == collect_sorted(result)
    assert get_file_mtimes(tmp_path) == mtimes_before
    target_patch = mock.patch.object(queries, "SOURCE_TARGET", Target())
    with target_patch, pytest.raises(ValueError, match="other arguments"):
        main(
            ["run", "--data", corpus_dir, "--out", str(tmp_path)],
            {"run": corpus_pipeline.run},
        )


def test_quality_filter_warns_or_uses_saved_model_for_unlabelled_documents(
    spark, corpus_dir, tmp_path, caplog
):
    docs = read_table(spark, corpus_dir, "documents")
    unlabelled = docs.withColumn("doc_id", docs.doc_id + 1000)
    corpus_pipeline.keep_good_quality(spark, unlabelled, corpus_dir)
    assert "can tell nothing apart" in caplog.text

    model = queries.labelled_quality_model(spark, docs, corpus_dir)
    save_quality_model(model, Folder(spark, tmp_path))
    filtered = corpus_pipeline.keep_good_quality(
        spark, unlabelled, corpus_dir, str(tmp_path)
    )
    assert filtered.count() == docs.count() - len(JUNK)


def test_stages_do_not_modify_retained_edge_case_rows(spark, corpus_dir, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert docs.columns == [*odd_docs.columns, "shard", "slot"]
    assert (
        set()
        < set(collect_sorted(docs.drop("shard", "slot")))
        < set(collect_sorted(odd_docs))
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus_dir, no_docs, stage):
    assert stage(spark, no_docs, corpus_dir).collect() == []
