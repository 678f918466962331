"""Identity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import DataFrame

from tillbook.distributed.components import connected_components
from tillbook.distributed.edit_join import find_similar_pairs
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.text import ascii_lower, folded
from tillbook.sources.workspace import materialize


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each account's `person_id` (the lowest customer id in its cluster) and the cluster size.

    Accounts are clustered transitively when they share an email, or both a name and a city. Matching ignores case
    and surrounding spaces, and blank values never match. Each account is linked only to the lowest id with the same
    match key, so the edge count stays linear even when many accounts share a placeholder email.
    """
    key_cols = ["by_email", "who", "place"]
    stack_expr = f"stack(2, true, {folded('email')}, '', false, {folded('full_name')}, {folded('city')})"
    match_keys = customers.selectExpr(
        "customer_id", f"{stack_expr} AS ({', '.join(key_cols)})"
    ).dropna()
    key_stats = match_keys.groupBy(*key_cols).agg(
        *exprs("min(customer_id) AS first_id", "count(*) AS holders")
    )
    edges = skew_join(match_keys, key_stats.where("holders > 1"), key_cols).selectExpr(
        "first_id AS a", "customer_id AS b"
    )
    clusters = connected_components(customers.selectExpr("customer_id AS node"), edges)
    return clusters.selectExpr(
        "node AS customer_id", "component AS person_id", "size AS accounts"
    )


def orders_by_person(orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each order's `customer_id` with its `person_id` from `identity_clusters`. Unmatched ids are unchanged."""
    id_mapping = clusters.where("person_id <> customer_id").selectExpr(
        "customer_id", "person_id"
    )
    select_exprs = (
        "coalesce(person_id, customer_id) AS customer_id",
        "* EXCEPT (customer_id, person_id)",
    )
    return skew_join(orders, id_mapping, "customer_id", "left").selectExpr(
        *select_exprs
    )


def email_typo_pairs(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs of email addresses with a Levenshtein distance of 1 to `max_edits`.

    The only normalisation is ASCII lowercasing. Each address is reported as its lowest customer id and its account
    count. Addresses are deduplicated before the search, so a placeholder shared by many accounts is a single row.
    """
    addresses = (
        customers.where("email <> ''")
        .groupBy(*exprs(f"{ascii_lower('email')} AS text"))
        .agg(*exprs("struct(min(customer_id) AS customer, count(*) AS accounts) AS id"))
    )
    return find_similar_pairs(materialize(addresses), max_edits).selectExpr(
        "a.customer AS customer_a",
        "b.customer AS customer_b",
        "distance",
        "a.accounts AS accounts_a",
        "b.accounts AS accounts_b",
    )
