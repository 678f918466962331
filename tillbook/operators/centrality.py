"""PageRank on the co-purchase graph, where each edge is weighted by the number of baskets two products share.

The products in a bulk order form a clique with too many edges to enumerate. Instead, each bulk basket becomes a virtual
pool node that sums its members' contributions and sends the total to every member, which gives the same result. Pool
nodes are part of the edge table, so each iteration reads the scores only once, with or without them.

Scores are broadcast only for small catalogues. Otherwise they are shuffle-joined to the edges, which are grouped into
adjacency lists by source product so that each iteration's join has about one row per product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed import joins
from tillbook.distributed.frames import union_by_name
from tillbook.distributed.grouping import spread
from tillbook.distributed.ordering import with_global_row_number
from tillbook.functions import exprs
from tillbook.operators.baskets import Baskets, count_cooccurrences
from tillbook.sources.workspace import discard, materialize

ITERATIONS_PER_CHECKPOINT = 5

# A bulk basket's bitsets are merged in blocks, with one block per this many products.
PRODUCTS_PER_BLOCK = 10_000

# Approximate maximum length of an adjacency list. Products with more edges are split across several lists.
LINKS_PER_LIST = 1000


def copurchase_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree (`neighbours`) and its weighted PageRank `score` after `iterations` steps."""
    cooccurrences = count_cooccurrences(
        baskets.ordinary(), set_aside=0, wanted="product_id < partner_id"
    )
    pairs = materialize(cooccurrences.drop("looked_up"))
    bulk_members = baskets.bulk_members()
    both_directions = "stack(2, product_id, partner_id, partner_id, product_id) AS (product_id, partner_id)"
    links = pairs.selectExpr(both_directions, "together AS weight")
    degree_parts = [
        baskets.members.selectExpr(
            "product_id", "coalesce(bulk_size - 1, 0) AS weight", "0L AS neighbours"
        ),
        links.selectExpr("*", "1L AS neighbours", "1L AS payees"),
    ]
    if baskets.has_bulk:
        degree_parts += [
            bulk_members.selectExpr("product_id", "1L AS payees"),
            *_bulk_neighbours(bulk_members, links),
        ]
    degree_sums = exprs(
        "sum(neighbours) AS neighbours",
        "sum(weight) AS out_weight",
        "sum(payees) AS payees",
    )
    products = materialize(
        union_by_name(degree_parts).groupBy("product_id").agg(*degree_sums)
    )
    product_count, isolated_count = products.selectExpr(
        "greatest(count(*), 1)", "count_if(out_weight = 0)"
    ).first()
    if baskets.has_bulk:
        out_edges, node_members = _with_pools(links, bulk_members, products)
        node_count = product_count + bulk_members.select("order_id").distinct().count()
    else:
        out_edges = links.selectExpr("product_id", "partner_id AS node", "weight")
    out_edges = _build_adjacency_lists(out_edges, products)
    discard(pairs)

    # Isolated products (dangling nodes) distribute their score uniformly and have no incoming edges. Their score equals
    # the base score that every product receives, so it can be computed on the driver without a Spark job.
    base_score = 1 / product_count
    scores = checkpoint = products.selectExpr(
        "* EXCEPT (payees)", f"{base_score!r}D AS score"
    )
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * isolated_count * base_score
        ) / product_count
        shares = scores.selectExpr(
            "product_id", "try_divide(score, out_weight) AS share"
        )
        contribs = _join_with_size_hint(
            out_edges, shares, product_count * iterations
        ).selectExpr("*", "posexplode(nodes) AS (place, node)")
        contribs = contribs.selectExpr("node", "weights[place] * share AS received")
        if baskets.has_bulk:
            node_totals = contribs.groupBy("node").agg(
                F.expr("sum(received) AS received")
            )
            contribs = _join_with_size_hint(
                node_members, node_totals, node_count * iterations
            ).select("product_id", "received")
        aggregates = exprs(
            "max(neighbours) AS neighbours",
            "max(out_weight) AS out_weight",
            f"{base_score!r}D + {damping!r}D * coalesce(sum(received), 0) AS score",
        )
        scores = (
            union_by_name([products, contribs.toDF("product_id", "received")])
            .groupBy("product_id")
            .agg(*aggregates)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores)
            discard(checkpoint)
            checkpoint = scores
    discard(out_edges)
    return scores.drop("out_weight")


def _bulk_neighbours(bulk_members: DataFrame, links: DataFrame) -> list[DataFrame]:
    """Return partial `neighbours` counts that sum to each product's number of neighbours found only in bulk baskets.

    Products in the same set of bulk baskets have the same bulk neighbours, so they form an equivalence class with one
    representative (`leader`). Each basket's classes are encoded as a bitset, one 64-bit word per row, and a class's
    neighbourhood is the union of its baskets' bitsets. Only classes of equal size share a row, so the product count is
    the bit count times that size. Sets of baskets are identified by a 128-bit hash.
    """
    signature_keys = ["low", "high"]
    hashes = exprs(
        *(f"bit_xor(xxhash64('{half}', order_id)) AS {half}" for half in signature_keys)
    )
    signatures = materialize(bulk_members.groupBy("product_id").agg(*hashes))
    classes = signatures.groupBy(*signature_keys).agg(
        *exprs("count(*) AS size", "min(product_id) AS leader")
    )
    classes, _ = with_global_row_number(classes, ["size", "leader"])
    class_bits = classes.selectExpr(
        "*", "position div 64 AS word", "shiftleft(1L, int(position % 64)) AS bit"
    )
    word_keys = ["size", "word"]

    leaders = joins.skew_join(
        bulk_members.withColumnRenamed("product_id", "leader"), class_bits, "leader"
    )
    leaders = leaders.selectExpr(
        "*", f"bulk_size div {PRODUCTS_PER_BLOCK} + 1 AS blocks"
    )
    bitsets = leaders.groupBy(
        "order_id", *word_keys, F.expr("word % blocks AS block")
    ).agg(F.expr("bit_or(bit) AS bits"))
    probes = leaders.selectExpr(
        "leader", "order_id", "explode(sequence(0L, blocks - 1)) AS block"
    )
    neighbour_bits = (
        probes.join(bitsets, ["order_id", "block"])
        .groupBy("leader", *word_keys)
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    neighbour_bits = materialize(neighbour_bits)
    product_classes = joins.skew_join(signatures, class_bits, signature_keys)

    product_leaders = product_classes.selectExpr("product_id", "leader")
    partners = product_classes.withColumnRenamed("product_id", "partner_id")
    class_degrees = neighbour_bits.groupBy("leader").agg(
        F.expr("sum(size * bit_count(bits)) - 1 AS neighbours")
    )
    edge_bits = links.join(product_leaders, "product_id").join(
        partners.selectExpr("partner_id", *word_keys, "bit"), "partner_id"
    )
    double_counted = joins.skew_join(
        edge_bits, neighbour_bits, ["leader", *word_keys]
    ).where("bits & bit <> 0")
    return [
        joins.skew_join(product_leaders, class_degrees, "leader").selectExpr(
            "product_id", "neighbours"
        ),
        double_counted.selectExpr("product_id", "-1L AS neighbours"),
    ]


def _with_pools(
    links: DataFrame, bulk_members: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a pool node per bulk basket; return the weighted product-to-node edges and the node-to-product mapping.

    Every member of a bulk basket receives the pool's total, so a negative self-loop cancels its own contribution.
    """
    pool_node, self_node, partner_node = (
        f"struct({is_pool} AS is_pool, bigint({id_column}) AS id) AS node"
        for is_pool, id_column in (
            (True, "order_id"),
            (False, "product_id"),
            (False, "partner_id"),
        )
    )
    out_edges = [
        links.selectExpr("product_id", partner_node, "weight"),
        bulk_members.selectExpr("product_id", pool_node, "1L AS weight"),
        bulk_members.groupBy("product_id")
        .count()
        .selectExpr("product_id", self_node, "-count AS weight"),
    ]
    node_members = [
        products.selectExpr("product_id", self_node),
        bulk_members.selectExpr("product_id", pool_node),
    ]
    return union_by_name(out_edges), union_by_name(node_members)


def _build_adjacency_lists(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize each product's outgoing edges (`payments`) as adjacency lists of `nodes` and `weights`.

    The `payees` column of `products` holds each product's out-degree.
    """
    edge_count = products.selectExpr("coalesce(sum(payees), 0)").first()[0]
    hubs = products.selectExpr(
        "product_id", f"payees div {LINKS_PER_LIST} + 1 AS lists"
    ).where("lists > 1")
    salted_edges = payments.join(
        joins.broadcast_if_small(hubs), "product_id", "left"
    ).selectExpr(
        "product_id",
        "pmod(xxhash64(node), coalesce(lists, 1)) AS list",
        "node",
        "weight",
    )
    grouped = spread(salted_edges, edge_count, "product_id", "list").groupBy(
        "product_id", "list"
    )
    adjacency_lists = grouped.agg(F.expr("collect_list(struct(node, weight)) AS paid"))
    return materialize(
        adjacency_lists.selectExpr(
            "product_id", "paid.node AS nodes", "paid.weight AS weights"
        )
    )


def _join_with_size_hint(
    df: DataFrame, lookup_df: DataFrame, total_lookup_rows: int
) -> DataFrame:
    """Join on the first column of `lookup_df`, broadcasting it only if its row count across all iterations is small.

    Every broadcast passes through the driver. The shuffle hint stops Spark from choosing a broadcast join based on the
    size of a single iteration.
    """
    join_key = lookup_df.columns[0]
    if total_lookup_rows <= joins.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key)
    return joins.skew_join(df, lookup_df.hint("shuffle_hash"), join_key)
