"""Customer segmentation by recency, frequency and monetary value (RFM).

Customers are split into quintiles on each measure, best first. There are two ways to map quintiles to scores:

* `Scoring.RANK` scores the top quintile as 1. The segment rules treat high scores as good, so **the best
  customers are labelled "Lost" and the weakest "VIP"**. It is the default, to keep existing reports comparable.
* `Scoring.CONVENTIONAL` scores the top quintile as 5, so segment labels match customer behaviour.
"""

from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ordering import with_ntiles
from tillbook.functions import exprs
from tillbook.functions.dates import days_before, utc_midnight
from tillbook.functions.money import ratio
from tillbook.operators.facts import purchases
from tillbook.session import run_concurrently
from tillbook.sources.workspace import materialize

NUM_QUINTILES = 5

# Sort key for each score. Ascending order puts the best customers first.
SCORE_SORT_KEYS = {
    "r_score": "recency_days",
    "f_score": "-frequency",
    "m_score": "-monetary",
}

# Segments and their score thresholds. The first matching rule applies.
SEGMENTS = {
    "VIP": "least(r_score, f_score, m_score) >= 4",
    "Loyal": "r_score >= 4 AND greatest(f_score, m_score) >= 3",
    "At Risk": "r_score <= 2 AND greatest(f_score, m_score) >= 4",
    "Lost": "greatest(r_score, f_score, m_score) <= 2",
    "Potential": "true",
}


class Scoring(Enum):
    RANK = "rank"
    CONVENTIONAL = "conventional"


def rfm_base(balances: DataFrame, *group_exprs: str) -> DataFrame:
    """Compute each customer's last order date, order count and net spend over completed orders with a settled payment.

    `balances` is `facts.order_balances` and may be a streaming DataFrame. `group_exprs` adds grouping expressions.
    """
    measures = exprs(
        "max(order_date) AS last_order_date",
        "count(*) AS frequency",
        "sum(entries_net) AS monetary",
    )
    return (
        purchases(balances)
        .where("settled_payments > 0")
        .groupBy(*exprs("customer_id", *group_exprs))
        .agg(*measures)
    )


def with_recency(metrics: DataFrame, as_of: date) -> DataFrame:
    """Add `recency_days`, the calendar days from the last order to `as_of`. Later orders give a negative value."""
    recency = f"{days_before(as_of, 'last_order_date')} AS recency_days"
    return metrics.selectExpr(
        "customer_id", "last_order_date", recency, "frequency", "monetary"
    )


def rfm_scores(
    metrics: DataFrame, as_of: date, scoring: Scoring = Scoring.RANK
) -> DataFrame:
    """Score every customer from 1 to 5 on each measure using exact quintiles, breaking ties by customer id."""
    quintiles = with_ntiles(
        with_recency(metrics, as_of), "customer_id", NUM_QUINTILES, SCORE_SORT_KEYS
    )
    if scoring is Scoring.RANK:
        return quintiles
    return quintiles.withColumns(
        {score: F.expr(f"{NUM_QUINTILES + 1} - {score}") for score in SCORE_SORT_KEYS}
    )


def rfm_segments(
    metrics: DataFrame, as_of: date, scoring: Scoring = Scoring.RANK
) -> DataFrame:
    """Compute `rfm_scores` and assign each customer a segment."""
    cases = " ".join(f"WHEN {rule} THEN '{name}'" for name, rule in SEGMENTS.items())
    return rfm_scores(metrics, as_of, scoring).selectExpr(
        "*", f"CASE {cases} END AS segment"
    )


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Compute the customer count and average RFM measures of each segment, largest first."""
    measures = exprs(
        "count(*) AS customers",
        f"{ratio('sum(recency_days)', 'count(*)', places=1)} AS avg_recency_days",
        f"{ratio('sum(frequency)', 'count(*)')} AS avg_frequency",
        f"{ratio('sum(monetary)', 'count(*)')} AS avg_monetary",
    )
    return (
        segments.groupBy("segment")
        .agg(*measures)
        .orderBy(F.desc("customers"), "segment")
    )


def rfm_segment_migration(
    balances: DataFrame, since: date, as_of: date, scoring: Scoring = Scoring.RANK
) -> DataFrame:
    """Count customers by segment transition between `since` and `as_of`.

    Each snapshot uses only orders before its date. Customers not yet scored at `since` get the segment "None".
    """
    if since > as_of:
        raise ValueError(f"since ({since}) must not be after as_of ({as_of})")
    prior_orders = balances.where(f"order_date < {utc_midnight(as_of)}")
    per_period = materialize(
        rfm_base(prior_orders, f"order_date < {utc_midnight(since)} AS early")
    )
    measures = (
        "max(last_order_date) AS last_order_date",
        "sum(frequency) AS frequency",
        "sum(monetary) AS monetary",
    )
    snapshots = {
        "from_segment": per_period.where("early"),
        "to_segment": per_period.groupBy("customer_id").agg(*exprs(*measures)),
    }

    def compute_segments(name: str) -> DataFrame:
        # Changing the date shifts all recency values equally, so both snapshots can be ranked using `as_of`.
        return rfm_segments(snapshots[name], as_of, scoring).selectExpr(
            "customer_id", f"segment AS {name}"
        )

    from_segments, to_segments = run_concurrently(
        balances.sparkSession, compute_segments, snapshots
    ).values()
    transitions = to_segments.join(from_segments, "customer_id", "left").fillna(
        {"from_segment": "None"}
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        F.expr("count(*) AS customers")
    )
