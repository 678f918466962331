"""Connected components by iterative local contraction.

Implements Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
Each iteration assigns the nodes a new pseudo-random order and merges every node into the minimum node within two hops.
Stars and cliques converge in one iteration, and paths in a logarithmic number of iterations. Neighbours are aggregated
rather than collected into lists, so the cost of a high-degree node is linear in its edge count.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.sources.workspace import discard, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the minimum node ID, and the component's `size`.

    `edges` has columns `a` and `b`. Direction and duplicates are ignored, and both endpoints must exist in `nodes`.
    """
    label_mappings = []
    edges = materialize(edges.where("a <> b").select("a", "b"))
    while not edges.isEmpty():
        label_mappings.append(
            materialize(label_by_two_hop_min(edges, seed=len(label_mappings)))
        )
        previous_edges = edges
        edges = materialize(_contract_edges(edges, label_mappings[-1]))
        discard(previous_edges)
    discard(edges)

    singletons = nodes.selectExpr("node", "node AS component", "1L AS size")
    if not label_mappings:
        return singletons
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        labels = _compose_labels(mapping, labels)
    labels = materialize(labels)
    discard(*label_mappings)
    components = labels.groupBy("label").agg(
        *exprs("min(node) AS component", "count(*) AS size")
    )
    return union_by_name(
        [
            singletons.join(labels, "node", "left_anti"),
            skew_join(labels, components, "label").drop("label"),
        ]
    )


def label_by_two_hop_min(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` in `edges` with the node that has the minimum seeded hash within two hops."""
    min_endpoint_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS label"
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", min_endpoint_expr
    )
    min_label_agg = exprs(f"min_by(label, xxhash64({seed}, label)) AS label")
    one_hop_labels = directed_edges.groupBy("neighbour").agg(*min_label_agg)
    return (
        skew_join(directed_edges.drop("label"), one_hop_labels, "neighbour")
        .groupBy("node")
        .agg(*min_label_agg)
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "label_a"), "a")
        .join(labels.toDF("b", "label_b"), "b")
        .where("label_a <> label_b")
        .selectExpr("least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b")
        .distinct()
    )


def _compose_labels(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Map one iteration's labels through those of later iterations. Unmatched labels are already final."""
    joined_df = skew_join(
        labels, later_labels.toDF("label", "final_label"), "label", "left"
    )
    return joined_df.selectExpr("node", "coalesce(final_label, label) AS label")
