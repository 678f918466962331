"""Market basket analysis. A basket is the set of distinct products in one completed order.

Baskets are never truncated, and none is collected into a single row or task. Generating pairs for a regular-sized
basket produces a bounded number of rows per line. A bulk order may contain the whole catalogue, so it is probed with
lookups instead of being expanded into pairs: see `count_cooccurrences`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.distributed.frames import union_by_name
from tillbook.distributed.grouping import pre_aggregate, scattered, spread
from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import top_n_per_group
from tillbook.operators.facts import COMPLETED
from tillbook.shop import Shop
from tillbook.sources.workspace import materialize

MAX_REGULAR_BASKET_SIZE = 256

# Each basket excluded from pair generation costs one lookup per partner, so only the largest few are worth excluding.
MAX_SET_ASIDE = 8


@dataclass(frozen=True)
class Baskets:
    """Basket membership rows and their size statistics.

    `members` has the columns `order_id`, `product_id` and `bulk_size` (the size of a bulk basket, otherwise null).
    Tasks are sized by `member_count` and by `pair_count`, the number of ordered pairs within regular baskets.
    """

    members: DataFrame
    count: int
    has_bulk: bool
    max_ordinary_size: int
    member_count: int
    pair_count: int

    @classmethod
    def of(
        cls, shop: Shop, max_ordinary_size: int = MAX_REGULAR_BASKET_SIZE
    ) -> Baskets:
        lines = shop.order_items.where("product_id IS NOT NULL").selectExpr(
            "order_id", "product_id"
        )
        sold_lines = skew_join(
            lines, shop.orders.where(COMPLETED), "order_id", "left_semi"
        )
        line_count = lines.count()
        members = materialize(
            spread(sold_lines, line_count, "order_id", "product_id").distinct()
        )
        sizes = scattered(members, line_count, "order_id").groupBy("order_id").count()
        pair_count_expr = (
            f"sum(count * (count - 1)) FILTER (WHERE count <= {max_ordinary_size:d})"
        )
        aggregates = (
            f"coalesce({agg}, 0)"
            for agg in ("count(*)", "max(count)", "sum(count)", pair_count_expr)
        )
        count, max_size, member_count, pair_count = sizes.selectExpr(
            *aggregates
        ).first()
        has_bulk = max_size > max_ordinary_size
        if has_bulk:
            bulk_sizes = sizes.where(f"count > {max_ordinary_size:d}").toDF(
                "order_id", "bulk_size"
            )
            members = materialize(skew_join(members, bulk_sizes, "order_id", "left"))
        else:
            members = members.selectExpr("*", "bigint(NULL) AS bulk_size")
        return cls(
            members, count, has_bulk, max_ordinary_size, member_count, pair_count
        )

    def products(self) -> DataFrame:
        """Count the `baskets` that contain each product."""
        return self.members.groupBy("product_id").agg(F.expr("count(*) AS baskets"))

    def ordinary(self) -> Baskets:
        """Return a copy with bulk baskets filtered out of `members`."""
        return replace(
            self, members=self.members.where("bulk_size IS NULL"), has_bulk=False
        )

    def bulk_members(self) -> DataFrame:
        return self.members.where("bulk_size IS NOT NULL")

    def set_aside(self, max_per_product: int) -> DataFrame:
        """Return the membership rows for each product's largest bulk baskets, with a `rank` by descending size."""
        largest_first = "bulk_size DESC, order_id"
        return top_n_per_group(
            self.bulk_members(), ["product_id"], largest_first, max_per_product, "rank"
        )


def count_cooccurrences(baskets: Baskets, set_aside: int, wanted: str) -> DataFrame:
    """Count the shared baskets (`together`) of each `product_id`, `partner_id` pair matching SQL predicate `wanted`.

    Candidate pairs are generated from all of a product's baskets except its `set_aside` largest bulk baskets. Those
    are only probed for existing candidates, and `looked_up` counts the matches. Counts are therefore exact, and a pair
    is omitted only if it co-occurs solely in excluded baskets. This is the prefix filter of Chaudhuri, Ganti and
    Kaushik (2006). The remaining bulk baskets are split into blocks to distribute the join across the cluster.
    """
    prefix_members = baskets.members
    pair_count = baskets.pair_count
    if baskets.has_bulk:
        excluded = materialize(baskets.set_aside(set_aside).drop("bulk_size", "rank"))
        prefix_members = prefix_members.join(
            excluded, ["order_id", "product_id"], "left_anti"
        )
        pair_count += prefix_members.selectExpr("coalesce(sum(bulk_size), 0)").first()[
            0
        ]

    block_count = f"(coalesce(bulk_size - 1, 0) div {baskets.max_ordinary_size} + 1)"
    left = prefix_members.selectExpr(
        "order_id", "product_id", f"explode(sequence(0, {block_count} - 1)) AS block"
    )
    right = baskets.members.selectExpr(
        "order_id",
        "product_id AS partner_id",
        f"pmod(xxhash64(product_id), {block_count}) AS block",
    )
    join_keys = ["order_id", "block"]
    pair_keys = ["product_id", "partner_id"]
    sum_expr = "sum(found) AS found"
    left, right = (
        spread(side, baskets.member_count, *join_keys) for side in (left, right)
    )
    pairs = (
        left.join(right, join_keys).where(wanted).selectExpr(*pair_keys, "1L AS found")
    )
    candidates = (
        spread(
            pre_aggregate(pairs, pair_count, pair_keys, sum_expr),
            pair_count,
            *pair_keys,
        )
        .groupBy(*pair_keys)
        .agg(F.expr(sum_expr))
    )
    if not baskets.has_bulk:
        return candidates.selectExpr(*pair_keys, "found AS together", "0L AS looked_up")

    candidates = materialize(candidates)
    bulk_partners = baskets.bulk_members().selectExpr(
        "order_id", "product_id AS partner_id"
    )
    lookup_counts = (
        candidates.join(excluded, "product_id")
        .join(bulk_partners, ["order_id", "partner_id"])
        .groupBy(*pair_keys)
        .count()
    )
    return candidates.join(lookup_counts, pair_keys, "left").selectExpr(
        *pair_keys,
        "found + coalesce(count, 0) AS together",
        "coalesce(count, 0) AS looked_up",
    )


def product_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that share at least `min_baskets` baskets, with lift and confidence in both directions."""
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    products = baskets.products()
    return (
        count_cooccurrences(
            baskets, min(min_baskets - 1, MAX_SET_ASIDE), "product_id < partner_id"
        )
        .where(f"together >= {min_baskets:d}")
        .join(products.toDF("product_id", "baskets_a"), "product_id")
        .join(products.toDF("partner_id", "baskets_b"), "partner_id")
        .selectExpr(
            "product_id AS product_a",
            "partner_id AS product_b",
            "together",
            "baskets_a",
            "baskets_b",
            "together / baskets_a AS confidence_ab",
            "together / baskets_b AS confidence_ba",
            f"{baskets.count}D * together / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def product_families(
    baskets: Baskets, min_baskets: int = 3, min_overlap_pct: int = 5
) -> DataFrame:
    """Assign each product to a family: its connected component, identified by the lowest product id.

    Two products have an edge if they share at least `min_baskets` baskets and the Jaccard similarity of their basket
    sets is at least `min_overlap_pct` percent.
    """
    edges = (
        product_pairs(baskets, min_baskets)
        .where(
            f"100 * together >= {min_overlap_pct:d} * (baskets_a + baskets_b - together)"
        )
        .selectExpr("product_a AS a", "product_b AS b")
    )
    families = connected_components(
        baskets.products().selectExpr("product_id AS node"), edges
    )
    return families.selectExpr(
        "node AS product_id", "component AS family_id", "size AS family_size"
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 10, min_support: Decimal = Decimal("0.0001")
) -> DataFrame:
    """Find all itemsets of two or more products in at least `min_baskets` baskets and `min_support` of all baskets.

    Itemsets are extended one product at a time in ascending order of frequency, so best sellers come last and don't
    fan out. A successor is a more frequent product that forms a frequent pair with an itemset's last product. Regular
    baskets are small enough to use their members as candidates; bulk baskets are only probed for known successors.
    """
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    frequent = baskets.products().where(f"baskets >= {min_count}")
    baskets = replace(
        baskets,
        members=materialize(
            skew_join(baskets.members, frequent, "product_id", "left_semi")
        ),
    )
    pairs = materialize(
        product_pairs(baskets, min_count).selectExpr(
            "if(baskets_a <= baskets_b, array(product_a, product_b), array(product_b, product_a)) AS products",
            "together AS baskets",
        )
    )
    successors = pairs.selectExpr("products[0] AS last_id", "products[1] AS product_id")
    extension_items = skew_join(
        baskets.ordinary().members,
        successors.select("product_id").distinct(),
        "product_id",
    )
    extension_items = materialize(extension_items.drop("bulk_size"))

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        prefixes = occurrences.selectExpr("*", "element_at(products, -1) AS last_id")
        regular_candidates = prefixes.where("bulk_size IS NULL").join(
            extension_items, "order_id"
        )
        matches = [
            regular_candidates.join(successors, ["last_id", "product_id"], "left_semi")
        ]
        if baskets.has_bulk:
            bulk_candidates = prefixes.where("bulk_size IS NOT NULL").join(
                successors, "last_id"
            )
            matches.append(
                bulk_candidates.join(
                    baskets.bulk_members(), ["order_id", "product_id"], "left_semi"
                )
            )
        return union_by_name(matches).selectExpr(
            "order_id", "bulk_size", "array_append(products, product_id) AS products"
        )

    levels = [pairs]
    occurrences = extend_itemsets(
        baskets.members.selectExpr(
            "order_id", "bulk_size", "array(product_id) AS products"
        )
    )
    while not (candidates := materialize(extend_itemsets(occurrences))).isEmpty():
        levels.append(
            candidates.groupBy("products")
            .agg(F.expr("count(*) AS baskets"))
            .where(f"baskets >= {min_count}")
        )
        occurrences = skew_join(candidates, levels[-1], "products", "left_semi")
    return union_by_name(levels).selectExpr(
        "sort_array(products) AS product_ids", "size(products) AS set_size", "baskets"
    )
