"""Exact Jaccard similarity verification within each candidate group.

Each group is split into blocks, and a task compares one pair of blocks (a tile) by multiplying their text-by-shingle
matrices. It emits a root and a link count per text, never the pairs themselves. Groups too large for one block are
first reduced by two exact pruning rules, so that neither a common passage nor a large set of near-duplicates causes
quadratic work. A text is then compared only with blocks that contain one of its rare shingles, so a chain of revisions
also takes linear work.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.distributed.components import label_by_two_hop_min
from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.llm.graphs import find_connected_components, find_component_roots
from tillbook.llm.shingles import hashed_shingles, factorize_shingles
from tillbook.llm.tasks import (
    Columns,
    make_batch_udf,
    map_groups,
    stored,
    arrow_to_strings,
)
from tillbook.sources.workspace import discard

BLOCK_TEXTS = 1024
BLOCK_BYTES = 2**21
SHINGLES_PER_PRODUCT = 2048
# A cluster (the `flock` column) is kept in one block if this many clusters of its size would fit there.
CLUSTERS_PER_BLOCK = 4


def verify_candidate_links(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compare the texts within each `component` of a materialized table of `node`, `text`, `n_bytes` and `copies`.

    A `node` may have several rows in the result. Its `links` sum to the total `copies` of all other texts similar
    to it, and the edges from `node` to `root` form the same connected components as the similar pairs do.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    group_sizes = members.groupBy("component").agg(
        *exprs("count(*) AS texts", f"{_block_count_expr('true')} AS blocks")
    )
    large_groups = stored(group_sizes.where("blocks > 1").drop("blocks"))
    assigned = members.join(large_groups, "component", "left_anti").selectExpr(
        "*", "0 AS block", "array(0) AS partners"
    )
    temp_tables, core_links = [large_groups], []
    if not large_groups.isEmpty():
        regrouped, rare_shingles = _split_large_groups(
            skew_join(members, large_groups, "component"), min_similarity, shingle_words
        )
        blocks = stored(_assign_blocks(regrouped))
        temp_tables += [regrouped, rare_shingles, blocks]
        assigned = union_by_name(
            [
                assigned,
                regrouped.join(_find_candidate_blocks(blocks, rare_shingles), "node"),
            ]
        )
        core_links.append(_link_core_members(regrouped.where("core")))

    def compare_blocks(tile: pa.Table) -> Columns:
        return _compare_tile(tile, min_similarity, shingle_words)

    tile_links = map_groups(
        _tiled(assigned),
        ["component", "low", "high"],
        compare_blocks,
        "node long, root long, links long",
    )
    result = stored(union_by_name([tile_links, *core_links]))
    discard(*temp_tables)
    return result


def _block_count_expr(condition: str) -> str:
    text_count = f"count_if({condition})"
    total_bytes = f"sum(if({condition}, n_bytes, 0))"
    return f"int(least({text_count}, ceil(greatest({text_count} / {BLOCK_TEXTS}, {total_bytes} / {BLOCK_BYTES}))))"


def _split_large_groups(
    members: DataFrame, min_similarity: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split large groups without separating any similar pair. Return the regrouped members and their rare shingles.

    Prefix filtering: a text of n shingles shares at least t * n with any text of similarity t or more. With shingles
    ranked by descending frequency, the last shared one therefore has a rank of at least t * n in both, so texts with
    no such rare shingle in common can be separated.

    Let C be the shingles found in a majority of a group's texts. A text that lacks m of them and has e others is `core`
    if |C| - 2m >= t * (|C| + 2e). Any two core texts are similar and need not be compared.

    `flock` is a cluster label that a text shares with some of the texts reachable through its rare shingles.
    """

    def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        hashes, text_indices = hashed_shingles(arrow_to_strings(texts), shingle_words)
        hashes_by_text = np.split(
            hashes.view(np.int64), np.searchsorted(text_indices, range(1, len(texts)))
        )
        return [np.unique_counts(text_hashes).values for text_hashes in hashes_by_text]

    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    shingle_sets = members.withColumn(
        "shingles",
        make_batch_udf(members.sparkSession, compute_shingle_sets, "array<long>")(
            "text"
        ),
    )
    shingle_sets = stored(
        shingle_sets.selectExpr(
            "component", "texts", "node", "bigint(size(shingles)) AS size", "shingles"
        )
    )
    shingles = shingle_sets.selectExpr("*", "explode(shingles) AS shingle").drop(
        "shingles"
    )
    join_keys = ["component", "shingle"]
    shingle_counts = stored(
        shingles.groupBy(*join_keys, "texts").count().where("count > 1")
    )
    ranked = skew_join(shingles.drop("texts"), shingle_counts, join_keys).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS rank",
        "count_if(2 * count > texts) OVER (PARTITION BY node) AS usual",
    )
    rare_shingles = stored(
        ranked.where(f"{denominator}L * rank >= {numerator} * size").select(
            *join_keys, "node", "size", "usual"
        )
    )

    min_nodes = rare_shingles.groupBy(*join_keys).agg(*exprs("min(node) AS a"))
    edges = stored(
        skew_join(rare_shingles, min_nodes, join_keys)
        .selectExpr("a", "node AS b")
        .where("a <> b")
        .distinct()
    )
    components = find_connected_components(edges)
    majority_counts = shingle_counts.groupBy("component").agg(
        *exprs("count_if(2 * count > texts) AS majority")
    )
    core_expr = f"{denominator} * (2 * usual - majority) >= {numerator} * (majority + 2 * (size - usual)) AS core"
    core_flags = skew_join(
        rare_shingles.drop("shingle").distinct(), majority_counts, "component"
    ).selectExpr("node", core_expr)
    clusters = label_by_two_hop_min(edges, seed=0).toDF("node", "flock")
    # The new groups are labeled by node id. A collision with the label of an unsplit group would only add candidates.
    result = stored(
        members.drop("component", "texts")
        .join(components, "node")
        .join(core_flags, "node")
        .join(clusters, "node")
    )
    discard(shingle_sets, shingle_counts, edges, components)
    return result, rare_shingles


def _link_core_members(core_members: DataFrame) -> DataFrame:
    totals = core_members.groupBy("component").agg(
        *exprs("min(node) AS root", "sum(copies) AS total")
    )
    return skew_join(core_members, totals, "component").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign a `block` to each `node`, skipping all-`core` groups. The last blocks are reserved for core texts."""
    block_counts = members.groupBy("component").agg(
        *exprs(
            f"{_block_count_expr('NOT core')} AS fringes",
            f"{_block_count_expr('core')} AS cores",
        )
    )
    block_fraction = f"greatest(count(*) / {BLOCK_TEXTS}, sum(n_bytes) / {BLOCK_BYTES})"
    clusters = members.groupBy("flock").agg(
        *exprs(f"{block_fraction} * {CLUSTERS_PER_BLOCK} <= 1 AS is_small")
    )
    hash_expr = "hash(if(is_small, flock, node))"
    joined = skew_join(
        skew_join(members, block_counts.where("fringes > 0"), "component"),
        clusters,
        "flock",
    )
    return joined.selectExpr(
        "node",
        "core",
        f"if(core, fringes + pmod({hash_expr}, cores), pmod({hash_expr}, fringes)) AS block",
    )


def _find_candidate_blocks(blocks: DataFrame, rare_shingles: DataFrame) -> DataFrame:
    """Return each `node` with its `block` and `partners`, the blocks that contain one of its rare shingles.

    Core blocks are never paired with each other.
    """
    node_shingles = rare_shingles.join(blocks, "node")
    allowed_core_expr = "explode(if(core, array(false), array(false, true))) AS core"
    inverted_index = node_shingles.selectExpr(
        "component", "shingle", "block AS partner", allowed_core_expr
    ).distinct()
    candidates = skew_join(
        node_shingles, inverted_index, ["component", "shingle", "core"]
    )
    return candidates.groupBy("node", "block").agg(
        *exprs("collect_set(partner) AS partners")
    )


def _tiled(members: DataFrame) -> DataFrame:
    """Replicate each text to one tile per (block, partner) pair. Any two texts are compared in at most one tile."""
    exploded = members.selectExpr("*", "explode(partners) AS partner")
    tile_keys = (
        "component",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return exploded.selectExpr(*tile_keys, "block", "node", "copies", "text")


def _compare_tile(
    tile: pa.Table, min_similarity: Fraction, shingle_words: int
) -> Columns:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    sizes, overlaps = _count_shingle_overlaps(
        arrow_to_strings(tile["text"]), left, right, shingle_words
    )
    is_similar = (
        overlaps * min_similarity.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * min_similarity.numerator
    )
    left_matches, right_matches = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    a, b = left[left_matches], right[right_matches]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, a, copies[b])
    np.add.at(link_counts, b, copies[a])
    roots = nodes[find_component_roots(len(nodes), a, b)]
    has_links = link_counts > 0
    return {
        "node": nodes[has_links],
        "root": roots[has_links],
        "links": link_counts[has_links],
    }


def _count_shingle_overlaps(
    texts: list[str], left: np.ndarray, right: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count of each text and the intersection size of each (left, right) pair."""
    shingles, text_indices = factorize_shingles(texts, length)
    flat_indices = np.unique_counts(
        np.unique_inverse(shingles).inverse_indices * len(texts) + text_indices
    ).values
    shingles, text_indices = np.divmod(flat_indices, len(texts))
    sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    text_indices = text_indices[is_shared[shingles]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT]))
        matrix = np.zeros((len(texts), SHINGLES_PER_PRODUCT), np.float32)
        matrix[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return sizes, overlaps
