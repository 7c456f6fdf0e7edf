"""Raking matches the target marginals, and sampling follows the resulting probabilities."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barloom.llm import queries
from barloom.llm.mixing import Target, mix, plan_mix, with_mix
from barloom.llm.tables import read_table
from barloom.sources.folders import materialize
from tests.llm.support import (
    collect_sorted,
    column,
    documents,
    read_input_table,
    get_physical_plan,
    table,
)

TARGETS = {
    "source": Target(exponent=0, max_boost=100),
    "lang": Target({"aa": 0.5, "bb": 0.3}),
    "topic": Target({"x": 0.6, "y": 0.4}),
}
EXPECTED_SHARES = {"source": [1 / 3] * 3, "lang": [0.5, 0.3, 0.2], "topic": [0.6, 0.4]}


@pytest.fixture(scope="module")
def skewed(spark):
    """Documents skewed towards one source whose language distribution differs from the rest."""
    rng = np.random.default_rng(0)
    sources = rng.choice(["hot", "mid", "rare"], 30_000, p=[0.7, 0.2, 0.1])
    languages = np.where(
        sources == "hot",
        rng.choice(["aa", "bb", "cc"], len(sources), p=[0.8, 0.1, 0.1]),
        rng.choice(["aa", "bb", "cc"], len(sources)),
    )
    topics = rng.choice(["x", "y"], len(sources))
    sizes = rng.integers(1, 50, len(sources))
    rows = zip(
        range(len(sources)), *(x.tolist() for x in (sources, languages, topics, sizes))
    )
    schema = (
        "doc_id long, source string, lang string, topic string, size long, text string"
    )
    return materialize(table(spark, schema, rows))


@pytest.fixture(scope="module")
def mixed(skewed):
    return with_mix(skewed, TARGETS, tokens=col("size")).toPandas()


def shares(rows, column_name, amounts):
    return amounts.groupby(rows[column_name]).sum() / amounts.sum()


@pytest.mark.parametrize("name", EXPECTED_SHARES)
def test_expected_and_sampled_tokens_match_target_shares(mixed, name):
    expected = mixed.n_tokens * mixed.expected_copies
    sampled = mixed.n_tokens * mixed.copies
    np.testing.assert_allclose(
        shares(mixed, name, expected), EXPECTED_SHARES[name], rtol=2e-3
    )
    np.testing.assert_allclose(
        shares(mixed, name, sampled), EXPECTED_SHARES[name], atol=0.02
    )


def test_weights_match_row_level_raking(mixed):
    weighted = mixed.n_tokens.astype(float)
    for name in [*EXPECTED_SHARES] * 50:
        weighted *= mixed[name].map(
            EXPECTED_SHARES[name] / shares(mixed, name, weighted)
        )
    np.testing.assert_allclose(mixed.weight, weighted / mixed.n_tokens, rtol=2e-3)
    assert mixed.expected_copies.max() == pytest.approx(1) and set(mixed.copies) == {
        0,
        1,
    }


def test_raking_is_consistent_when_cells_exceed_task_limit(spark, split_spark):
    rows = [(n, "a " * (1 + n % 7), "aab"[n % 3], f"site {n % 50}") for n in range(600)]
    targets = {"source": Target(exponent=0.5), "lang": Target({"a": 0.5})}
    default_copies, split_copies = (
        column(with_mix(table(session, "documents", rows), targets), "expected_copies")
        for session in (spark, split_spark)
    )
    assert default_copies == pytest.approx(split_copies) and min(default_copies) < 0.6


def test_upsamples_rare_sources_to_meet_token_budget(skewed):
    options = {"tokens": col("size"), "token_budget": 600_000, "max_copies": 5}
    sampled = mix(skewed, {"source": TARGETS["source"]}, **options).toPandas()
    assert list(sampled) == skewed.columns and sampled.doc_id.value_counts().max() == 3
    np.testing.assert_allclose(
        sampled.groupby("source")["size"].sum(), 200_000, rtol=0.03
    )


def test_drops_zero_share_values_and_redistributes_shares_of_missing_values(
    split_spark,
):
    docs = table(
        split_spark, "documents", [(n, "a b", "aa", "xyz"[n % 3]) for n in range(600)]
    )
    target = Target({"x": 0.0, "y": 0.2, "z": 0.4, "absent": 0.4})
    actual = (
        with_mix(docs, {"source": target})
        .select("source", "expected_copies")
        .distinct()
    )
    assert dict(actual.collect()) == pytest.approx({"x": 0, "y": 0.5, "z": 1})


def test_default_targets_preserve_edge_case_rows(odd_docs):
    sampled = mix(odd_docs, {"source": Target(), "lang": Target()})
    assert sampled.columns == odd_docs.columns and collect_sorted(
        sampled
    ) == collect_sorted(odd_docs)


def test_samples_nothing_when_input_has_no_tokens(spark, no_docs):
    assert mix(no_docs, {"source": Target()}).count() == 0
    blank_docs = with_mix(documents(spark, [None, "", " "]), {"source": Target()})
    assert column(blank_docs, "copies") == [0, 0, 0]


def make_cells_df(spark, cells: list[tuple]):
    schema = (
        "source string, lang string, topic string, size long, doc_id long, text string"
    )
    return table(spark, schema, cells)


def test_meets_feasible_targets_despite_slow_convergence(spark):
    # The cells form a bidiagonal table, so a correction propagates only one step per iteration.
    cells = [(f"s{n // 2}", f"l{(n + 1) // 2}", "t", 1000) for n in range(34)]
    ideal = pd.DataFrame(cells, columns=[*EXPECTED_SHARES, "size"]).assign(
        size=np.geomspace(1, 9, 34)
    )
    targets = {
        name: Target(shares(ideal, name, ideal["size"]).to_dict())
        for name in EXPECTED_SHARES
    }
    margins = plan_mix(
        make_cells_df(spark, cells), targets, col("size")
    ).margins.toPandas()
    assert len(margins) == 36 and margins.shortfall.isna().all()
    expected = [
        targets[name].shares[value]
        for name, value in zip(margins.column, margins.value)
    ]
    np.testing.assert_allclose(margins.achieved, expected, atol=1e-4)


@pytest.mark.parametrize(
    "bridge, shortfall", [([], "conflict"), ([("web", "bb", "t", 1)], "max_copies")]
)
def test_reports_unmet_targets_without_collapsing_sample_size(
    spark, bridge, shortfall, caplog
):
    cells = make_cells_df(
        spark, [("web", "aa", "t", 10**6), ("news", "bb", "t", 10**6), *bridge]
    )
    targets = {"lang": Target({"aa": 0.5}), "source": Target({"web": 0.6})}
    plan = plan_mix(cells, targets, col("size"))
    margins = {
        row.value: (row.achieved, row.shortfall) for row in plan.margins.collect()
    }
    assert margins["web"] == (pytest.approx(0.6), None) and "misses" in caplog.text
    assert margins["aa"] == (pytest.approx(0.6, abs=1e-4), shortfall)
    assert min(column(plan.cells, "expected_copies", "key")) == pytest.approx(
        2 / 3, abs=1e-3
    )


def test_sample_size_is_robust_to_outliers(spark, data_root):
    docs = read_table(spark, data_root / "sf0.1", "documents")
    outliers = [(-1, "wort " * 3000, "xx", "stray"), (-2, "hello", "en", "stray")]
    outliers += [(-3 - n, "hi", "en", f"site {n}") for n in range(300)]
    targets = {"lang": queries.LANGUAGE_TARGET, "source": queries.SOURCE_TARGET}
    baseline_count, count_with_outliers = (
        mix(df, targets).where("doc_id >= 0").count()
        for df in (docs, docs.union(table(spark, "documents", outliers)))
    )
    assert (
        count_with_outliers == pytest.approx(baseline_count, rel=0.01)
        and baseline_count > 6000
    )


def test_source_mix_query_covers_all_documents_without_python_udfs(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    rows = result.orderBy("doc_id").toPandas()
    texts = read_input_table(medium_dir, "documents").text
    assert rows.n_tokens.tolist() == [len(text.encode().split()) for text in texts]
    assert rows.kept.mean() == pytest.approx(rows.probability.mean(), abs=0.05)
    before, after = (
        shares(rows, "source", rows.n_tokens * p) for p in (1, rows.probability)
    )
    np.testing.assert_allclose(after, before**0.5 / (before**0.5).sum())
