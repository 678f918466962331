"""Tests for model performance on holdout data, temporal data leakage, and edge-case datasets."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.comparison import as_tuples, run_reference_sql, sorted_tuples
from tests.messy_shop import MessyShopGenerator
from tests.shops import at, rows
from tillbook import Target
from tillbook.distributed.frames import create_small_df
from tillbook.models import clusters, recommendations
from tillbook.models.recommendations import PRIOR_PURCHASES
from tillbook.plans import predictions


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def read_reported_auc(spark, target: str) -> dict[str, float]:
    return dict(
        as_tuples(Target(spark, target).read("quality").select("ranking", "roc_auc"))
    )


def before(table: list[dict], column: str, cutoff: str) -> list[dict]:
    return [row for row in table if row.get(column) is None or row[column] < at(cutoff)]


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    return MessyShopGenerator(seed=1).tables()


def test_return_risk_is_calibrated_and_beats_line_count_baseline(spark, large, target):
    scored = predictions.return_risk_model(spark, large, target).toArrow().to_pandas()
    auc = roc_auc(scored.return_probability, scored.returned)
    reported_auc = read_reported_auc(spark, target)
    assert auc == pytest.approx(reported_auc["model"], abs=1e-9)
    assert Target(spark, target).read("fit").first().converged
    assert auc > max(0.7, reported_auc["line_count"] + 0.02)
    assert scored.return_probability.mean() == pytest.approx(
        scored.returned.mean(), abs=0.01
    )


def test_return_risk_does_not_leak_future_returns(spark, tables, messy, source_of):
    truncated_source = source_of(
        **tables | {"returns": before(tables["returns"], "return_date", "2025-07-15")}
    )
    earlier_order_ids = {
        order["order_id"]
        for order in before(tables["orders"], "order_date", "2025-07-15")
    }

    def get_risk_scores(source: str) -> dict[int, float]:
        scored = as_tuples(predictions.return_risk_model(spark, source))
        assert all(0 <= risk <= 1 for _, _, risk in scored)
        return {
            order_id: risk
            for order_id, _, risk in scored
            if order_id in earlier_order_ids
        }

    assert get_risk_scores(messy) == get_risk_scores(truncated_source) != {}


def test_churn_is_calibrated_and_beats_recency_baseline(spark, large, target):
    scored = predictions.churn_model(spark, large, target).toArrow()
    labels_sql = """
        SELECT customer_id, count(*) FILTER (order_date >= '2025-10-01' AND order_date < '2026-01-01') = 0
        FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(order_date) < '2025-10-01'"""
    assert sorted_tuples(scored.select([0, 1])) == sorted_tuples(
        run_reference_sql(labels_sql, large)
    )
    scored = scored.to_pandas()
    assert (
        roc_auc(scored.churn_probability, scored.churned)
        > read_reported_auc(spark, target)["recency"]
    )
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (predictions.churn_model, "2025-10-01", "churned"),
        (predictions.category_demand_forecast, "2025-12-01", "actual_units"),
    ],
)
def test_orders_after_cutoff_do_not_affect_predictions(
    spark, tables, messy, source_of, job, cutoff, outcome
):
    truncated_source = source_of(
        **tables | {"orders": before(tables["orders"], "order_date", cutoff)}
    )
    predicted = sorted_tuples(job(spark, messy).drop(outcome))
    assert predicted == sorted_tuples(job(spark, truncated_source).drop(outcome)) != []
    assert all(0 <= row[-1] < math.inf for row in predicted)


def test_models_return_default_scores_without_training_data(spark, source_of):
    orders = [(1, 1, "2025-09-01", "completed"), (2, None, "2025-09-02", "completed")]
    source = source_of(orders=rows("order_id customer_id order_date status", *orders))
    assert sorted_tuples(predictions.return_risk_model(spark, source)) == [
        (1, False, 0.5),
        (2, False, 0.5),
    ]
    assert sorted_tuples(predictions.churn_model(spark, source)) == [(1, True, 0.5)]


def test_forecast_beats_four_week_average_baseline(spark, large):
    daily_units_sql = """
        SELECT category_id, order_date::DATE AS day, sum(quantity)::BIGINT AS units
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        JOIN shop_categories USING (category_id)
        WHERE status = 'completed' AND quantity > 0 AND order_date >= '2025-11-03'
        GROUP BY ALL"""
    units_sold = {
        (category, day): units
        for category, day, units in as_tuples(run_reference_sql(daily_units_sql, large))
    }
    baseline = Counter()
    for (category, day), units in units_sold.items():
        baseline[category] += units / 28 if day.month == 11 else 0
    forecast = as_tuples(predictions.category_demand_forecast(spark, large))
    assert len(forecast) == 31 * len(baseline)
    assert all(
        actual == units_sold.get((category, day), 0)
        for category, day, actual, _ in forecast
    )
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert error < 0.8 * sum(
        abs(actual - baseline[category]) for category, _, actual, _ in forecast
    )


def test_clustering_has_low_inertia_and_assigns_new_customers(spark, typical, target):
    clustered = (
        predictions.customer_clusters(spark, typical, target).toArrow().to_pandas()
    )
    features = np.log1p(clustered[list(clusters.MEASURES)].to_numpy(float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[clustered.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(1, 6)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == clustered.cluster_id).mean() > 0.98
    assert squared_distances.min(axis=1).sum() < 0.33 * (features**2).sum()

    new_customer_df = create_small_df(
        spark, [(3, 60, 9000)], "recency_days INT, frequency BIGINT, monetary BIGINT"
    )
    assert (
        clusters.assign_clusters(new_customer_df, Target(spark, target).current())
        .first()
        .cluster_id
        == 1
    )


def test_identical_customers_form_one_cluster(spark, source_of):
    source = source_of(
        orders=rows(
            "order_id customer_id order_date status",
            *((n, n, "2025-01-01", "completed") for n in range(9)),
        ),
        payments=rows(
            "payment_id order_id status paid_amount",
            *((n, n, "captured", "0.10") for n in range(9)),
        ),
    )
    assert {
        row[-1] for row in as_tuples(predictions.customer_clusters(spark, source))
    } == {1}


def test_recommendations_beat_best_sellers_on_hit_rate_and_coverage(
    spark, large, target
):
    predictions.product_recommendations(spark, large, target)
    baseline, model = Target(spark, target).read("quality").orderBy("method").collect()
    assert model.hit_rate > baseline.hit_rate > 0
    assert model.distinct_products > 2 * baseline.distinct_products


@pytest.mark.usefixtures("many_partitions")
def test_recommendations_match_brute_force_scoring(spark, messy, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_BLOCK", 7)
    purchases_sql = """
        SELECT DISTINCT customer_id, product_id, category_id, is_active
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date < '2025-10-01'"""
    purchases = as_tuples(run_reference_sql(purchases_sql, messy))
    buyer_counts = Counter(
        (product, category)
        for _, product, category, is_active in purchases
        if is_active
    )
    category_counts = Counter(category for _, _, category, _ in purchases)
    histories = defaultdict(dict)
    for customer, product, category, _ in purchases:
        histories[customer][product] = category

    expected = []
    for customer, history in sorted(histories.items()):
        affinity = Counter(
            category for category in history.values() if category is not None
        )
        ranking = sorted(
            (
                -count
                * (
                    1
                    + affinity[category]
                    / (PRIOR_PURCHASES * (category_counts[category] / len(purchases)))
                ),
                product,
            )
            for (product, category), count in buyer_counts.items()
            if product not in history
        )
        expected += [
            (customer, rank, product, -score)
            for rank, (score, product) in enumerate(ranking[:10], start=1)
        ]
    assert sorted_tuples(predictions.product_recommendations(spark, messy)) == expected


def test_elasticity_handles_constant_price_or_quantity(spark, source_of):
    line_items = [
        (1, 1, 0.1),
        (1, 3, 0.1),
        (1, 7, 0.1),
        (2, 2, 0.1),
        (2, 2, 0.2),
        (3, 1, 0.3),
        (3, 9, 0.1),
    ]
    source = source_of(
        categories=rows("category_id", (1,), (2,), (3,)),
        products=rows(
            "product_id category_id list_price", *((n, n, "0.30") for n in (1, 2, 3))
        ),
        orders=rows("order_id status", (1, "completed")),
        order_items=rows(
            "order_item_id order_id discount_amount product_id quantity unit_price",
            *((n, 1, 0, *item) for n, item in enumerate(line_items)),
        ),
    )
    assert sorted_tuples(predictions.price_elasticity(spark, source)) == [
        (1, 3, None, None, None),
        (2, 2, 0, pytest.approx(math.log(2)), None),
        (3, 2, pytest.approx(-2), pytest.approx(0), pytest.approx(1)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        predictions.customer_clusters,
        predictions.product_recommendations,
        predictions.category_demand_forecast,
    ],
)
def test_empty_source_returns_no_predictions(spark, empty, job):
    assert job(spark, empty).count() == 0
