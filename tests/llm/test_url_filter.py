"""Tests for URL rule precedence and character n-gram scoring against a reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from barloom.llm import queries
from barloom.llm.definitions import URL_RULE_MATCHES
from barloom.llm.url_filter import (
    ALPHABET,
    ContextConfig,
    UrlRule,
    drop_blocked_pages,
    fit_contexts,
    fit_url_model,
    load_url_model,
    log_ratios,
    save_url_model,
    with_rule_verdicts,
    with_url_verdicts,
)
from barloom.sources.folders import Folder
from tests.llm.support import (
    collect_sorted,
    column,
    get_physical_plan,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# All URLs in this module are synthetic test data.
RULE_CASES = [
    (
        "https://A.Example.NET/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, None),
    ("http://a.net?u=http://b.org/fr/", "a.net", "", None, None),
    ("http://internet/x", "internet", "/x", None, None),
    ("http://a.net:80/", "a.net:80", "/", None, None),
    ("x://É.org/fr/a\nb#c", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    ("example.com/de/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_url(seed: int, spam: bool) -> str:
    rng = random.Random(seed)
    words = (
        ("casino", "bets", "pills", "win", "xxx")
        if spam
        else ("news", "wiki", "docs", "art")
    )
    return f"https://{'-'.join(rng.choices(words, k=3))}.example/{rng.choice(words)}/{seed}"


def spam_model(spark):
    labelled = [
        (generate_url(n, n % 2), "block" if n % 2 else "allow") for n in range(400)
    ]
    return fit_url_model(table(spark, "url string, verdict string", labelled))


def apply_url_verdicts(pages):
    model = fit_url_model(with_rule_verdicts(pages, queries.URL_RULES))
    return with_url_verdicts(pages, model, queries.URL_RULES)


def test_longest_matching_rule_takes_precedence(spark):
    pages = table(
        spark, "pages", [(page_id, case[0]) for page_id, case in enumerate(RULE_CASES)]
    )
    actual = with_rule_verdicts(pages, queries.URL_RULES).orderBy("page_id")
    assert (
        actual.select("url", "host", "path", "rule", "verdict").collect() == RULE_CASES
    )


def test_log_ratios_match_witten_bell_reference(spark):
    config = ContextConfig(max_order=3, min_share=0.02)
    labels = {
        "abab.c/0": "allow",
        "abc.ab/": "allow",
        "cab-cc/00": "block",
        "ccc?a": "block",
    }
    labels["bz"] = "undecided"

    def ngrams(key):
        padded = f"^^^{key}$"
        return [
            ([padded[i - k : i] for k in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    counts = defaultdict(Counter)
    for key, label in labels.items():
        for contexts, character in ngrams(key):
            for context in contexts:
                counts[label, context][character] += 1

    def log_probability(label, contexts, character):
        p = 1 / (len(ALPHABET) + 1)
        for context in contexts:
            freqs = counts[label, context]
            if (
                freqs
                and (counts["allow", context] + counts["block", context]).total() >= 2
            ):
                p = (freqs[character] + len(freqs) * p) / (freqs.total() + len(freqs))
        return math.log(p)

    rows = [(key, label == "allow", label == "block") for key, label in labels.items()]
    urls = table(spark, "key string, allow boolean, block boolean", rows)
    actual = log_ratios(urls, fit_contexts(urls, config), config).select(
        "key", "log_ratio"
    )
    expected = {
        key: sum(
            log_probability("block", *g) - log_probability("allow", *g)
            for g in ngrams(key)
        )
        / (len(key) + 1)
        for key in labels
    }
    assert dict(actual.collect()) == pytest.approx(expected)


def test_model_classifies_unseen_urls_unless_a_rule_matches(split_spark):
    urls = [generate_url(n, n % 2) for n in range(1000, 1100)] + [
        generate_url(1, True)
    ] * 300
    urls.append("http://casino-win.trusted.example/bets")
    pages = table(split_spark, "pages", enumerate(urls))
    actual = with_url_verdicts(
        pages, spam_model(split_spark), [UrlRule("allow", "trusted.example")]
    )
    expected = ["allow", "block"] * 50 + ["block"] * 300 + ["allow"]
    assert column(actual, "verdict", "page_id") == expected


def test_calibration_matches_gaussian_likelihood_ratio_on_held_out_hosts(spark):
    model = spam_model(spark)
    pages = table(spark, "pages", [(n, generate_url(n, n % 2)) for n in range(400)])
    pdf = (
        with_url_verdicts(pages, model).where("pmod(xxhash64(host), 4) = 0").toPandas()
    )
    pdf = pdf[~pdf.url.str.replace(r"\d", "0", regex=True).duplicated()]
    by_label = pdf.groupby(pdf.page_id % 2).log_ratio
    allowed, blocked = (
        -((pdf.log_ratio - mu) ** 2) / by_label.var().sum() for mu in by_label.mean()
    )
    log_odds = model.slope * (pdf.log_ratio - model.middle)
    assert list(log_odds) == pytest.approx(list(blocked - allowed)) and len(pdf) > 40


def test_calibration_failure_is_logged(spark, caplog):
    labelled = [(generate_url(0, False), "allow"), (generate_url(1, True), "block")]
    assert (
        fit_url_model(table(spark, "url string, verdict string", labelled)).slope == 1
    )
    assert "not calibrated" in caplog.text


def test_saved_model_filters_new_pages_and_preserves_columns(spark, tmp_path):
    save_url_model(spam_model(spark), Folder(spark, tmp_path))
    urls = [*(generate_url(n, n % 2) for n in range(1000, 1040)), None]
    pages = with_conflicting_columns(table(spark, "pages", enumerate(urls)))
    actual = drop_blocked_pages(pages, load_url_model(Folder(spark, tmp_path)))
    assert actual.columns == pages.columns and collect_sorted(actual) == collect_sorted(
        pages.where("page_id % 2 = 0")
    )


def test_edge_case_urls_are_allowed_when_one_class_has_no_examples(spark):
    long_url = "http://a.org/" + "xé" * 50_000
    rows = [
        (1, "http://a.net/"),
        (1, "http://a.net/"),
        (2, long_url),
        (3, None),
        (None, ""),
    ]
    pages = with_conflicting_columns(table(spark, "pages", rows))
    actual = apply_url_verdicts(pages)
    assert actual.columns == [*pages.columns, "path", "log_ratio", "block_probability"]
    assert column(actual, "verdict", "page_id") == [
        "allow",
        "block",
        "block",
        "allow",
        "allow",
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_url_verdicts(table(spark, "pages", [])).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    pdf = result.toPandas()
    assert_same_rows(pdf, run_reference_sql(medium_dir, URL_RULE_MATCHES))
    rule_verdicts = pdf.rule.map(
        {rule.name: rule.verdict for rule in queries.URL_RULES}
    )
    model_verdicts = (pdf.block_probability > 0.9).map({True: "block", False: "allow"})
    assert pdf.verdict.equals(rule_verdicts.fillna(model_verdicts))
