"""Test per-host quality rules on synthetic sites and low-quality text."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import as_tuples, assert_same_rows, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_last,
    make_edge_case_documents,
    prose,
)
from tillbook.llm import jobs
from tillbook.llm.documents import without
from tillbook.llm.host_rules import Policy, fit_priors, evaluate_by_host
from tillbook.llm.text_measures import MEASURES, measure

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_text_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def site(
    host: str | None, good: int = 0, short: int = 0, tables: int = 0
) -> list[tuple]:
    """Build a host's rows: `good` pass all rules, `short` fail a base rule, and `tables` fail only the symbol rule."""
    texts = (
        [prose(n, 40) for n in range(good)]
        + ["buy now"] * short
        + [" | ".join(prose(1, 40).split())] * tables
    )
    return [(doc_id, text, host) for doc_id, text in enumerate(texts)]


def test_text_metrics_match_reference_for_arbitrary_characters():
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "é😀",
        "#",
        "<|",
        "\0",
        "\x1c",
        "\xa0",
        " ",
        *" " * 8,
        "\n",
        "\n",
        "\r",
        "\t\v\f",
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(1500)),
    ]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(30)] + [
        prose(n, 3000) * 2 for n in range(9)
    ]
    for batch in (pa.array(texts), pa.array(texts)[700:], pa.array(texts)[:3]):
        metrics = measure(batch)
        assert list(zip(*map(metrics.get, MEASURES))) == [
            reference_text_metrics(text) for text in batch.to_pylist()
        ]


@pytest.mark.parametrize(("alpha", "beta"), [(2, 8), (20, 30)])
def test_recovers_prior_and_shrinkage_reduces_error(spark, alpha, beta):
    rng = np.random.default_rng(1)
    rates = rng.beta(alpha, beta, 5000)
    sizes = np.append(rng.integers(1, 60, 4999), 10**6)
    rows = zip(rates.tolist(), sizes.tolist(), rng.binomial(sizes, rates).tolist())
    totals_df = documents(spark, rows, "rate DOUBLE, n_docs BIGINT, n_rule BIGINT")
    prior = fit_priors(totals_df, ["rule"])["rule"]
    assert prior.mean == pytest.approx(alpha / (alpha + beta), abs=0.01)
    assert prior.correlation == pytest.approx(1 / (alpha + beta + 1), abs=0.01)
    mse_exprs = (
        f"avg(pow({estimate} - rate, 2))"
        for estimate in (prior.shrunk("n_rule", "n_docs"), "n_rule / n_docs")
    )
    shrunk_mse, raw_mse = totals_df.selectExpr(*mse_exprs).first()
    assert shrunk_mse < raw_mse / 2


@pytest.mark.usefixtures("many_partitions")
def test_host_failure_rate_determines_kept_documents(spark):
    rows = [
        row
        for n in range(20)
        for row in site(f"usual{n}.example", good=17, short=2, tables=1)
    ]
    rows += site("spam.example", good=10, short=50, tables=40) + site(
        "journal.example", good=300, short=1, tables=2
    )
    rows += (
        site("unlucky.example", good=1, short=2)
        + site("lucky.example", good=3)
        + site(None, good=2, tables=30)
    )
    evaluation = evaluate_by_host(documents(spark, rows, DOCUMENT_SCHEMA))
    kept_counts_df = evaluation.documents.groupBy("host", "host_verdict").agg(
        {"kept": "count_if"}
    )
    assert sorted_tuples(
        kept_counts_df.where("host IS NULL OR host NOT RLIKE 'usual[1-9]'")
    ) == [
        ("journal.example", "trusted", 302),
        ("lucky.example", "screened", 3),
        ("spam.example", "blocked", 0),
        ("unlucky.example", "screened", 1),
        ("usual0.example", "screened", 17),
        (None, "screened", 2),
    ]
    for rule in ("any", "symbols"):
        mean, correlation = evaluation.priors[rule]
        prior_strength = 1 / correlation - 1
        for n_docs, failures, rate in as_tuples(
            evaluation.hosts.select("n_docs", f"n_{rule}", f"{rule}_rate")
        ):
            assert rate == pytest.approx(
                (failures + mean * prior_strength) / (n_docs + prior_strength)
            )


def test_url_variants_normalize_to_same_host(spark):
    urls = [
        "https://WWW.Site.example/a?b",
        "//user@site.example:8080",
        " site.example. ",
        "site.example/",
        "",
        "/",
    ]
    evaluation = evaluate_by_host(
        documents(spark, [(1, "text", url) for url in urls], DOCUMENT_SCHEMA)
    )
    assert as_tuples(evaluation.hosts.select("host", "n_docs")) == [("site.example", 4)]


def test_custom_policy_rules_filter_documents(spark):
    docs = documents(
        spark, [(n, prose(n, 20 + n), "site") for n in range(10)], DOCUMENT_SCHEMA
    )
    evaluated_df = evaluate_by_host(
        docs, policy=Policy(further_rules={"long": "n_words > 26"})
    ).documents
    assert sorted_tuples(
        without(docs, evaluated_df.where("NOT kept")).select("doc_id")
    ) == [(n,) for n in range(7)]
    with pytest.raises(ValueError, match="name of its own"):
        Policy(further_rules={"any": "true"})


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "if(doc_id = 5, NULL, 'site') AS source", "-1 AS n_words"
    )
    evaluated_df = evaluate_by_host(docs).documents
    expected = sort_nulls_last(
        (doc_id, *reference_text_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sorted_tuples(evaluated_df.select("doc_id", *MEASURES)) == expected
    assert (
        sorted_tuples(evaluated_df.where("kept").select("doc_id", "host_rate"))
        == [(5, None)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    evaluation = evaluate_by_host(documents(spark, [], DOCUMENT_SCHEMA))
    assert evaluation.documents.collect() == evaluation.hosts.collect() == []


def test_report_matches_reference_sql_and_quality_labels(spark, typical):
    report_df = jobs.host_rule_report(spark, typical)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{typical}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs.TEXT_METRICS_SQL).to_arrow_table()
    assert_same_rows(report_df.select(*expected.column_names), expected)
    assert report_df.where("base_failed AND kept").isEmpty()
    labelled_df = report_df.join(
        jobs.read_table(spark, typical, "labels"), "doc_id"
    ).where("NOT base_failed")
    retention_rates = dict(
        as_tuples(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.7
