"""Near-duplicate detection by a Jaccard similarity self-join on word shingles, reported as clusters and counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import broadcast_if_small, skew_join
from tillbook.functions import exprs
from tillbook.llm.documents import (
    DIGEST_EXPR,
    DOC_KEY_COLUMNS,
    select_key_and_text,
    explode_occurrences,
)
from tillbook.llm.graphs import find_connected_components
from tillbook.llm.jaccard import verify_candidate_links
from tillbook.llm.lsh_forest import LshForest, find_candidate_groups, signature
from tillbook.llm.tasks import stored
from tillbook.sources.workspace import discard


def find_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return one row per input row, with `doc_id`, `text_hash`, `class_id`, `class_size`, `n_links` and `kept`.

    Two rows are linked if the similarity of their full texts is at least the forest's threshold. The forest generates
    candidate groups at its target recall, and every link within them is verified. `n_links` counts the other rows that
    a row is linked to, including exact copies and duplicate rows. A cluster is a connected component of the links.
    Its `class_id` is its lowest id, and exactly one row with that id is `kept`.

    Null ids sort last, and ties on id are broken by lowest text hash. A null, empty or blank text has no links and
    forms a singleton cluster. Other columns are ignored, and empty input yields empty output.
    """
    texts = select_key_and_text(docs)
    signatures = texts.withColumn("signature", signature(docs.sparkSession, forest))
    signatures = stored(
        signatures.selectExpr(*DOC_KEY_COLUMNS, f"{DIGEST_EXPR} AS digest", "signature")
    )
    groups = find_candidate_groups(
        signatures.selectExpr("text_hash AS node", "signature"), forest
    )
    candidates = stored(
        texts.join(
            broadcast_if_small(groups.toDF("text_hash", "component")), "text_hash"
        )
        .groupBy("component", "text")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("*", f"{DIGEST_EXPR} AS digest", "octet_length(text) AS n_bytes")
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = verify_candidate_links(candidates, forest.threshold, forest.shingle_words)
    clusters = find_connected_components(links.selectExpr("node AS a", "root AS b"))

    link_counts = (
        links.groupBy("node").agg(F.expr("sum(links) AS links")).join(clusters, "node")
    )
    link_counts = link_counts.join(
        candidates.select("node", "digest", "copies"), "node"
    ).drop("node")
    row_counts = (
        signatures.where("signature.sketch IS NOT NULL")
        .groupBy(*DOC_KEY_COLUMNS, "digest")
        .agg(F.expr("count(*) AS repeats"))
    )
    documents = stored(skew_join(row_counts, link_counts, "digest", "left"))
    singleton_exprs = (
        "doc_id AS class_id",
        "1L AS class_size",
        "0L AS n_links",
        "true AS kept",
    )
    result = stored(
        _build_dedup_results(documents).unionByName(
            signatures.where("signature.sketch IS NULL").selectExpr(
                *DOC_KEY_COLUMNS, *singleton_exprs
            )
        )
    )
    discard(signatures, groups, candidates, links, clusters, documents)
    return result


def _build_dedup_results(documents: DataFrame) -> DataFrame:
    """Build the per-row results. An unlinked text has no `component` and clusters only with its exact duplicates."""
    clustered = documents.withColumn(
        "class", F.expr("coalesce(binary(string(component)), digest)")
    )
    canonical_expr = "min(struct(doc_id IS NULL, doc_id, text_hash, digest)) AS first"
    clusters = clustered.groupBy("class").agg(
        *exprs(canonical_expr, "sum(repeats) AS class_size")
    )
    return explode_occurrences(skew_join(clustered, clusters, "class")).selectExpr(
        *DOC_KEY_COLUMNS,
        "first.doc_id AS class_id",
        "class_size",
        "coalesce(copies + links, class_size) - 1 AS n_links",
        "doc_id <=> first.doc_id AND digest = first.digest AND occurrence = 1 AS kept",
    )
