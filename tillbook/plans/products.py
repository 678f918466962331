"""Product ranking and market basket analysis jobs."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, centrality, profit, returns, sketches
from tillbook.operators.baskets import Baskets
from tillbook.operators.facts import product_sales
from tillbook.shop import Shop
from tillbook.sources.workspace import frees_scratch


def top_products(spark: SparkSession, source: str, limit: int = 20) -> DataFrame:
    """Return the top products by gross profit."""
    return profit.top_products(product_sales(Shop.read(spark, source)), limit)


def product_abc_classes(
    spark: SparkSession, source: str, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share, to show revenue concentration.

    Class A contains the products needed to reach `a_pct` of revenue, and B the additional ones needed to reach `b_pct`.
    """
    return profit.product_abc_classes(
        product_sales(Shop.read(spark, source)), a_pct, b_pct
    )


def sku_return_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's unit return rate and rank it within its category."""
    return returns.sku_return_rate(Shop.read(spark, source))


def approx_best_sellers(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Find products with at least `min_share` of all order lines, using a fixed-size heavy hitters sketch."""
    return sketches.best_sellers(Shop.read(spark, source).order_items, min_share)


def product_pairs(spark: SparkSession, source: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs bought in the same order, with confidence and lift, for cross-sell offers.

    Confidence is the share of one product's baskets that contain the other. Lift above 1 means the pair co-occurs more
    often than expected by chance.
    """
    return baskets.product_pairs(Baskets.of(Shop.read(spark, source)), min_baskets)


@frees_scratch
def frequent_baskets(
    spark: SparkSession,
    source: str,
    min_baskets: int = 10,
    min_share: Decimal = Decimal("0.0001"),
) -> DataFrame:
    """Find frequent itemsets of two or more products, as candidates for bundles.

    An itemset must occur in at least `min_baskets` completed orders and in at least `min_share` of all of them.
    """
    return baskets.find_frequent_itemsets(
        Baskets.of(Shop.read(spark, source)), min_baskets, min_share
    )


@frees_scratch
def product_families(
    spark: SparkSession, source: str, min_baskets: int = 3, min_overlap_pct: int = 5
) -> DataFrame:
    """Group products into families: the connected components of the graph of strong co-purchase links."""
    return baskets.product_families(
        Baskets.of(Shop.read(spark, source)), min_baskets, min_overlap_pct
    )


@frees_scratch
def product_copurchase_rank(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Rank products by PageRank on the co-purchase graph.

    Scores sum to 1, and `neighbours` is the number of other products that have appeared in an order with the product.
    """
    return centrality.copurchase_rank(Baskets.of(Shop.read(spark, source)), iterations)
