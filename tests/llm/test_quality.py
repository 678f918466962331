"""Test positive-unlabelled (PU) learning on synthetic prose and deliberately corrupted versions of it."""

import random
import re
import zlib

import numpy as np
import pytest

from tests.comparison import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import jobs, quality
from tillbook.llm.letter_model import CharNgramModel
from tillbook.llm.quality import (
    fit_and_score,
    fit_quality,
    compute_quality_statistics,
    with_quality,
)


def make_good_text(seed: int) -> str:
    return prose(seed, 40 + seed % 200)


def make_junk_text(seed: int) -> str:
    words = make_good_text(seed).split()
    variants = (
        words[:3] * 30,
        map(str.upper, words),
        (f"{word} >>" for word in words),
        map(str, range(seed % 90, 99)),
    )
    return " ".join(variants[seed % 4])


def corpus(share_good: float) -> list[tuple]:
    return [
        (n, make_good_text(n) if n < 1500 * share_good else make_junk_text(n))
        for n in range(1500)
    ]


@pytest.mark.parametrize("share_good", [0.3, 0.8])
def test_estimates_class_prior_and_detects_unseen_junk(spark, share_good):
    trusted_df = spark.range(0, int(1500 * share_good), 2).toDF("doc_id")
    model = fit_quality(documents(spark, corpus(share_good)), trusted_df)
    assert model.converged and model.prior == pytest.approx(share_good, abs=0.05)
    assert (
        np.mean(
            [
                model.score(make_good_text(n)) >= 0.5 > model.score(make_junk_text(n))
                for n in range(2000, 2200)
            ]
        )
        >= 0.97
    )


def test_fit_minimises_non_negative_risk_when_prior_is_overestimated(spark):
    char_model = CharNgramModel.learn(documents(spark, corpus(0.5)[:300]))
    statistics = np.array(
        [compute_quality_statistics(text, char_model) for _, text in corpus(0.5)[::5]],
        np.float32,
    ).astype(float)
    rows = [(row.tolist(), index < 60) for index, row in enumerate(statistics)]
    train_df = documents(spark, rows, "statistics ARRAY<FLOAT>, trusted BOOLEAN")
    scaler = quality.FeatureScaler(
        statistics[:60].mean(axis=0), statistics[:60].std(axis=0) + 0.01
    )
    prior = 0.7
    ridge = 0.01
    weights, converged = quality.minimise_risk(
        lambda w: quality._compute_risks(train_df, scaler, prior, w), ridge, 30
    )

    def compute_reference_risks(w: np.ndarray) -> tuple[float, float]:
        scores = scaler.features(statistics) @ w
        negative_class_risk = (
            np.logaddexp(0, scores).mean() - prior * np.logaddexp(0, scores[:60]).mean()
        )
        return (
            prior * np.logaddexp(0, -scores[:60]).mean()
            + max(negative_class_risk, 0)
            + ridge / 2 * w @ w,
            negative_class_risk,
        )

    perturbations = np.random.default_rng(1).normal(0, 0.05, (200, len(weights)))
    assert converged and compute_reference_risks(weights)[1] == pytest.approx(
        0, abs=0.01
    )
    assert (
        min(compute_reference_risks(weights + delta)[0] for delta in perturbations)
        > compute_reference_risks(weights)[0] - 1e-3
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    trusted_df = with_conflicting_columns(
        documents(spark, [(None,), (1,), (5,), (5,), (6,), (404,)], "doc_id BIGINT")
    )
    model, scored_df = fit_and_score(docs_df, trusted_df)
    assert sorted_tuples(scored_df) == sorted_tuples(
        with_quality(docs_df, model).select("doc_id", "score")
    )
    scored_rows = with_quality(docs_df, model).select("text", "score", "name").collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, score, extra in scored_rows:
        assert (
            0 < score < 1 if (text or "").strip() else score == 0
        ) and extra == "extra"


@pytest.mark.parametrize("rows", [[], [(1, prose(1))]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert [
        row.score
        for row in with_quality(
            docs_df, fit_quality(docs_df, docs_df.limit(0))
        ).collect()
    ] == [0.5] * len(rows)


def test_held_out_accuracy(spark, typical):
    predictions = (
        jobs.quality_scores(spark, typical)
        .join(jobs.read_table(spark, typical, "labels"), "doc_id")
        .toPandas()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_well_formed_text_of_random_consonants_is_rejected(spark, typical):
    docs_df = jobs.read_table(spark, typical, "documents")
    labels_df = jobs.read_table(spark, typical, "labels")
    model = fit_quality(docs_df, labels_df.where("quality = 1"))
    rng = random.Random(1)
    texts = [
        row.text
        for row in docs_df.join(labels_df.where("quality = 1"), "doc_id").collect()
    ]

    def sample_consonant(letter: re.Match) -> str:
        return rng.choice(
            "BCDFGHJKLMNPQRSTVWXZ" if letter[0].isupper() else "bcdfghjklmnpqrstvwxz"
        )

    garbled_texts = [re.sub(r"[^\W\d]", sample_consonant, text) for text in texts]
    assert (
        np.mean(
            [
                model.score(text) >= 0.5 > model.score(garbled)
                for text, garbled in zip(texts, garbled_texts)
            ]
        )
        > 0.98
    )
