"""A text quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

The unlabelled corpus is a mixture of good (positive) and bad (negative) text, and the class prior is the positive
fraction. The loss on negatives is therefore the loss on the corpus minus the prior times the loss on trusted text.
Training minimises the resulting unbiased risk, with this term clamped at zero (Kiryo, Niu, du Plessis and Sugiyama,
2017). The prior is estimated from the part of the corpus most similar to the trusted text (Garg et al., 2021).

Features come from surface statistics of a text and from how unusual its character n-grams are among the trusted texts.
They are extracted once per text. Every later pass aggregates over all documents, without sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.distributed.joins import KeyFilter, skew_join
from tillbook.llm.letter_model import LONGEST_NGRAM, CharNgramModel
from tillbook.llm.tasks import (
    Columns,
    make_batch_udf,
    map_batches,
    stored,
    arrow_to_strings,
)
from tillbook.llm.text_statistics import TextStatistics, compute_text_statistics
from tillbook.sources.workspace import discard

NUM_STATISTICS = len(TextStatistics._fields) + 2 * LONGEST_NGRAM
NUM_FEATURES = 2 * NUM_STATISTICS + 1
# The ridge penalty shrinks the weights towards these values, so unusual spelling lowers the score by default.
# With zeros, a model trained on a corpus without gibberish would never learn to penalise it.
PRIOR_WEIGHTS = np.repeat(
    [0.0, -1.0, 0.0],
    [1 + len(TextStatistics._fields), 2 * LONGEST_NGRAM, NUM_STATISTICS],
)
MIN_STDDEV = 0.01
SCORE_BINS = np.linspace(-1, 2, 301)
RIDGE, MAX_PASSES, TOLERANCE = 0.01, 30, 1e-4

# Floating-point sums over partitions vary in their last bits between runs; rounding keeps the scores reproducible.
SCORE_DECIMALS = 8


@dataclass(frozen=True)
class FeatureScaler:
    """Scales each statistic by its mean and standard deviation over the trusted documents."""

    mean: np.ndarray
    spread: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return an intercept and the log of each z-score beyond one standard deviation, split by direction."""
        z_scores = (statistics - self.mean) / self.spread
        log_excess = np.log(np.maximum(np.hstack([z_scores, -z_scores]), 1))
        return np.hstack([np.ones((len(statistics), 1)), log_excess])


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model. `prior` is the estimated fraction of good documents in the training corpus."""

    letters: CharNgramModel
    norm: FeatureScaler
    weights: np.ndarray
    prior: float
    converged: bool

    def score(self, text: str) -> float:
        statistics = compute_quality_statistics(text, self.letters)
        return (
            self.scores(np.array([statistics], np.float32)).item()
            if statistics
            else 0.0
        )

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Score each row of `statistics`. Scores are never 0, which is reserved for texts without words."""
        rounded = _sigmoid(self.norm.features(statistics) @ self.weights).round(
            SCORE_DECIMALS
        )
        return np.maximum(rounded, 10**-SCORE_DECIMALS)


def compute_quality_statistics(
    text: str, ngram_model: CharNgramModel
) -> list[float] | None:
    """Return the statistics used to score a text, or None if it has no words."""
    return (
        [*text_stats, *ngram_model.evidence(text)]
        if (text_stats := compute_text_statistics(text))
        else None
    )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    ridge: float = RIDGE,
    max_passes: int = MAX_PASSES,
) -> QualityModel:
    """Fit a model with all `docs` as unlabelled examples, and those whose `doc_id` is in `trusted` as positives.

    Texts without words are excluded. Null, unknown and duplicate ids in `trusted` are ignored, but duplicate
    documents each count. If there is no trusted text, the untrained model scores every text 0.5.
    """
    ngram_model, features_df = _extract_features(docs, trusted)
    model = _fit_model(ngram_model, features_df, ridge, max_passes)
    discard(features_df)
    return model


def fit_and_score(
    docs: DataFrame,
    trusted: DataFrame,
    ridge: float = RIDGE,
    max_passes: int = MAX_PASSES,
) -> tuple[QualityModel, DataFrame]:
    """Return the `fit_quality` model and each row's `doc_id` and `with_quality` `score`, without rereading texts."""
    ngram_model, features_df = _extract_features(docs, trusted)
    model = _fit_model(ngram_model, features_df, ridge, max_passes)

    def quality(statistics: pa.Array) -> np.ndarray:
        scores = np.zeros(len(statistics))
        scores[np.asarray(statistics.is_valid())] = model.scores(
            statistics.flatten().to_numpy().reshape(-1, NUM_STATISTICS)
        )
        return scores

    score = make_batch_udf(docs.sparkSession, quality, "double")("statistics")
    return model, features_df.select("doc_id", score.alias("score"))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is good. Null, empty and blank texts score 0.

    Rows are scored independently, regardless of id or length. An existing `score` column is replaced, and other
    columns are preserved. Empty input produces empty output.
    """

    def quality(texts: pa.Array) -> list[float]:
        return [model.score(text) for text in arrow_to_strings(texts)]

    return docs.withColumn(
        "score", make_batch_udf(docs.sparkSession, quality, "double")("text")
    )


def _extract_features(
    docs: DataFrame, trusted: DataFrame
) -> tuple[CharNgramModel, DataFrame]:
    """Return an n-gram model of the trusted texts and a materialized table of `doc_id`, `statistics` and `trusted`."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    trusted_ids = stored(
        trusted.selectExpr("bigint(doc_id) AS doc_id", "true AS trusted").distinct()
    )
    ngram_model = CharNgramModel.learn(KeyFilter(trusted_ids, "doc_id").only(texts))

    def text_statistics(batch: pa.Array) -> list[list[float] | None]:
        return [
            compute_quality_statistics(text, ngram_model)
            for text in arrow_to_strings(batch)
        ]

    statistics = make_batch_udf(docs.sparkSession, text_statistics, "array<float>")(
        "text"
    ).alias("statistics")
    features_df = stored(
        skew_join(
            texts.select("doc_id", statistics), trusted_ids, "doc_id", "left"
        ).fillna({"trusted": False})
    )
    discard(trusted_ids)
    return ngram_model, features_df


def _fit_model(
    ngram_model: CharNgramModel, features_df: DataFrame, ridge: float, max_passes: int
) -> QualityModel:
    corpus = features_df.where("statistics IS NOT NULL").drop("doc_id")
    moments = _sum_over_batches(
        corpus,
        (3, NUM_STATISTICS),
        lambda _, trusted: [(trusted**power).sum(axis=0) for power in range(3)],
    )
    if not moments.any():
        return QualityModel(
            ngram_model,
            FeatureScaler(np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)),
            np.zeros(NUM_FEATURES),
            0.5,
            True,
        )
    _, mean, mean_square = moments / moments[0]
    scaler = FeatureScaler(
        mean, np.sqrt(np.maximum(mean_square - mean**2, MIN_STDDEV**2))
    )
    prior = _estimate_prior(corpus, scaler)
    weight_delta, converged = minimise_risk(
        lambda delta: _compute_risks(corpus, scaler, prior, PRIOR_WEIGHTS + delta),
        ridge,
        max_passes,
    )
    return QualityModel(
        ngram_model, scaler, PRIOR_WEIGHTS + weight_delta, prior, converged
    )


def _estimate_prior(corpus: DataFrame, scaler: FeatureScaler) -> float:
    """Estimate the class prior from the fractions of corpus and trusted text above a least-squares score threshold.

    If only positives exceed the threshold, their ratio is the prior. Uses the threshold with the lowest upper
    confidence bound.
    """

    def compute_gram_matrices(*subsets: np.ndarray) -> list[np.ndarray]:
        return [features.T @ features for features in map(scaler.features, subsets)]

    corpus_gram, trusted_gram = _sum_over_batches(
        corpus, (2, NUM_FEATURES, NUM_FEATURES), compute_gram_matrices
    )
    trusted_mean = trusted_gram[0] / trusted_gram[0, 0]
    direction = np.linalg.solve(
        corpus_gram / corpus_gram[0, 0] + 1e-3 * np.eye(NUM_FEATURES), trusted_mean
    )
    direction /= direction @ trusted_mean

    def compute_histograms(*subsets: np.ndarray) -> list[np.ndarray]:
        bins = (
            np.searchsorted(SCORE_BINS, scaler.features(subset) @ direction)
            for subset in subsets
        )
        return [np.bincount(indices, minlength=len(SCORE_BINS) + 1) for indices in bins]

    tail_counts = _sum_over_batches(
        corpus, (2, len(SCORE_BINS) + 1), compute_histograms
    )[:, ::-1].cumsum(axis=1)
    corpus_fraction, trusted_fraction = (
        tail_counts[:, tail_counts[1] > 0] / tail_counts[:, -1:]
    )
    margin = sum(math.sqrt(math.log(40) / (2 * count)) for count in tail_counts[:, -1])
    best = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return float(min(corpus_fraction[best] / trusted_fraction[best], 1))


class Risk(NamedTuple):
    """The value, gradient (`slope`) and Hessian (`curvature`) of a convex risk at one weight vector."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def plus(self, other: Risk, factor: float = 1) -> Risk:
        return Risk(*(left + factor * right for left, right in zip(self, other)))

    def after(self, step: np.ndarray) -> float:
        """Return the quadratic approximation of the value after `step`."""
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


def _compute_risks(
    corpus: DataFrame, scaler: FeatureScaler, prior: float, weights: np.ndarray
) -> tuple[Risk, Risk]:
    """Return the positive-class risk and the unbiased PU risk. The non-negative risk is their maximum.

    For the logistic loss, loss(z) - loss(-z) = -z. The unbiased risk therefore depends on the trusted text only through
    its mean, and both risks are convex.
    """

    def sum_loss_terms(statistics: np.ndarray, label: int) -> np.ndarray:
        signed_features = label * scaler.features(statistics)
        margins = signed_features @ weights
        error_prob = _sigmoid(-margins)
        loss = np.full(NUM_FEATURES, np.logaddexp(0, -margins).sum())
        return np.vstack(
            [
                label * signed_features.sum(axis=0),
                loss,
                -error_prob @ signed_features,
                signed_features.T * (error_prob - error_prob**2) @ signed_features,
            ]
        )

    sums = _sum_over_batches(
        corpus,
        (2, NUM_FEATURES + 3, NUM_FEATURES),
        lambda unlabelled, trusted: [
            sum_loss_terms(unlabelled, -1),
            sum_loss_terms(trusted, 1),
        ],
    )
    negative_terms = sums[0] / sums[0, 0, 0]
    positive_terms = prior * sums[1] / sums[1, 0, 0]
    unbiased = Risk(
        negative_terms[1, 0] - positive_terms[0] @ weights,
        negative_terms[2] - positive_terms[0],
        negative_terms[3:],
    )
    return Risk(positive_terms[1, 0], positive_terms[2], positive_terms[3:]), unbiased


def minimise_risk(
    risk_fn: Callable[[np.ndarray], tuple[Risk, Risk]], ridge: float, max_passes: int
) -> tuple[np.ndarray, bool]:
    """Minimise the maximum of two convex risks plus a ridge penalty by Newton's method. Return (weights, converged)."""
    weights, step, best_loss = np.zeros(NUM_FEATURES), np.zeros(NUM_FEATURES), math.inf
    for _ in range(max_passes):
        candidate = weights + step
        penalty = Risk(
            ridge / 2 * candidate @ candidate,
            ridge * candidate,
            ridge * np.eye(NUM_FEATURES),
        )
        risks = [risk.plus(penalty) for risk in risk_fn(candidate)]
        if (loss := max(risk.value for risk in risks)) >= best_loss:
            step /= 2
            continue
        weights, best_loss, step = candidate, loss, _newton_step(*risks)
        if best_loss - max(risk.after(step) for risk in risks) < TOLERANCE:
            return weights, True
    return weights, False


def _newton_step(first: Risk, second: Risk) -> np.ndarray:
    """Find the minimax Newton step by bisecting over convex combinations of the risks, towards the larger prediction."""
    low = 0.0
    high = 1.0
    difference = second.plus(first, -1)
    for _ in range(40):
        mid = (low + high) / 2
        combined = first.plus(difference, mid)
        step = -np.linalg.solve(combined.curvature, combined.slope)
        low, high = (
            (mid, high) if second.after(step) > first.after(step) else (low, mid)
        )
    return step


def _sum_over_batches(
    corpus: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[np.ndarray, np.ndarray], list],
) -> np.ndarray:
    """Sum `batch_fn(all_statistics, trusted_statistics)` over the batches of `corpus`."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            statistics = (
                batch["statistics"]
                .flatten()
                .to_numpy()
                .astype(float)
                .reshape(-1, NUM_STATISTICS)
            )
            total += batch_fn(
                statistics, statistics[batch["trusted"].to_numpy(zero_copy_only=False)]
            )
        yield {"cell": np.flatnonzero(total), "value": total[total != 0]}

    indices, values = (
        map_batches(corpus, partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
