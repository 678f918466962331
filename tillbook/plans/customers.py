"""Customer segmentation, cohort analysis and identity resolution jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cohorts, identity, loyalty, rfm, sketches
from tillbook.operators.facts import order_balances
from tillbook.operators.rfm import Scoring
from tillbook.plans.defaults import LAST_HALF_YEAR_START, REPORT_DATE
from tillbook.shop import Shop
from tillbook.sources.releases import Target
from tillbook.sources.workspace import frees_scratch


def rfm_base(spark: SparkSession, source: str) -> DataFrame:
    """Return each paying customer's last order date, order count and net spend."""
    return rfm.rfm_base(order_balances(Shop.read(spark, source)))


def rfm_scores(
    spark: SparkSession,
    source: str,
    as_of: date = REPORT_DATE,
    scoring: Scoring = Scoring.RANK,
) -> DataFrame:
    """Assign each paying customer exact recency, frequency and spend quintiles. With rank scoring, 1 is best."""
    return rfm.rfm_scores(rfm_base(spark, source), as_of, scoring)


def rfm_segments(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score and segment paying customers using rank scoring, which labels the best customers "Lost"."""
    return rfm.rfm_segments(rfm_base(spark, source), as_of, Scoring.RANK)


def rfm_segments_conventional(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score and segment paying customers so that the best customers score 5 and are labelled "VIP"."""
    return rfm.rfm_segments(rfm_base(spark, source), as_of, Scoring.CONVENTIONAL)


def rfm_summary(
    spark: SparkSession,
    source: str,
    as_of: date = REPORT_DATE,
    scoring: Scoring = Scoring.RANK,
) -> DataFrame:
    """Return the size and averages of the five segments. With rank scoring, "Lost" contains the best customers."""
    return rfm.rfm_summary(rfm.rfm_segments(rfm_base(spark, source), as_of, scoring))


@frees_scratch
def rfm_segment_migration(
    spark: SparkSession,
    source: str,
    since: date = LAST_HALF_YEAR_START,
    as_of: date = REPORT_DATE,
    scoring: Scoring = Scoring.RANK,
) -> DataFrame:
    """Count customers for each segment transition between `since` and `as_of`.

    Scores at each date use only earlier orders. Customers acquired between the dates start in the segment "None".
    """
    return rfm.rfm_segment_migration(
        order_balances(Shop.read(spark, source)), since, as_of, scoring
    )


def approx_rfm_scores(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries. Cheaper than exact quintiles, and ties score equally."""
    return sketches.rfm_scores(rfm.with_recency(rfm_base(spark, source), as_of))


def signup_conversion(
    spark: SparkSession, source: str, within_days: int = 30
) -> DataFrame:
    """Count each month's sign-ups who converted to buyers, both within `within_days` days and overall."""
    shop = Shop.read(spark, source)
    return cohorts.signup_conversion(shop.customers, shop.orders, within_days)


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's first completed order and the corresponding monthly cohort."""
    return cohorts.customer_cohorts(Shop.read(spark, source).orders)


def cohort_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by month of first purchase."""
    return cohorts.cohort_sizes(Shop.read(spark, source).orders)


def cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count active buyers by cohort and month over the full date range."""
    return cohorts.cohort_activity(Shop.read(spark, source).orders)


def cohort_retention(spark: SparkSession, source: str, max_index: int = 6) -> DataFrame:
    """Compute the share of each cohort that buys in its first month and in each subsequent month.

    Cohorts are defined by month of first completed order. Customers who skip a month remain in their cohort.
    """
    return cohorts.cohort_retention(Shop.read(spark, source).orders, max_index)


def month1_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute new-customer retention in the next calendar month, both averaged across cohorts and pooled."""
    return cohorts.month1_retention(Shop.read(spark, source).orders)


def second_purchase_30d(spark: SparkSession, source: str) -> DataFrame:
    """Count customers per cohort who buy again within 30 days, the audience for a second-purchase coupon."""
    return cohorts.second_purchase_30d(Shop.read(spark, source).orders)


def customer_growth_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month, to attribute growth to acquisition or retention."""
    return cohorts.customer_growth_monthly(Shop.read(spark, source).orders)


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative net revenue per acquired customer, by cohort and months since acquisition."""
    return cohorts.cohort_lifetime_value(order_balances(Shop.read(spark, source)))


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of each month's buyers and merge them to estimate distinct buyers for longer periods.

    Publishes `monthly_buyers`. Estimates are typically within 1%, and order counts are exact.
    """
    monthly = sketches.monthly_buyer_sketches(Shop.read(spark, source).orders)
    return sketches.active_customers(
        Target(spark, target)
        .publish({"monthly_buyers": monthly})
        .read("monthly_buyers")
    )


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts by email or by name and city, so that duplicate sign-ups are not counted as growth.

    Matching is transitive, and shared placeholder emails also link accounts, so review the largest clusters.
    """
    return identity.identity_clusters(Shop.read(spark, source).customers)


def cohort_retention_by_person(
    spark: SparkSession, source: str, max_index: int = 6
) -> DataFrame:
    """Compute cohort retention after identity resolution, so a person buying under a new account counts as retained."""
    shop = Shop.read(spark, source)
    orders = identity.orders_by_person(
        shop.orders, identity.identity_clusters(shop.customers)
    )
    return cohorts.cohort_retention(orders, max_index)


@frees_scratch
def email_typo_pairs(spark: SparkSession, source: str, max_edits: int = 2) -> DataFrame:
    """Find email pairs within edit distance `max_edits`: possible duplicates that the unique constraint misses."""
    return identity.email_typo_pairs(Shop.read(spark, source).customers, max_edits)


def approx_category_overlap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a theta sketch of each category's buyers and estimate the overlap for each category pair.

    Publishes `category_buyers`. Counts are exact up to 65,536 buyers, then typically within 1% of the larger category.
    """
    buyers = sketches.category_buyer_sketches(Shop.read(spark, source))
    return sketches.category_overlap(
        Target(spark, target)
        .publish({"category_buyers": buyers})
        .read("category_buyers")
    )


@frees_scratch
def loyalty_points_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish `loyalty_statements`: each customer's points earned and refunded, with the balance floored at zero."""
    statements = loyalty.build_statements(
        loyalty.point_entries(Shop.read(spark, source))
    )
    return (
        Target(spark, target)
        .publish({"loyalty_statements": statements})
        .read("loyalty_statements")
    )
