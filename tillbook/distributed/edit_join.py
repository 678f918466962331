"""Edit-distance similarity join using a segment filter (Li, Deng, Wang and Feng, "Pass-Join", 2011).

If a string is split into `max_edits + 1` segments, at least one is unaffected by the edits. A similar string contains
that segment at nearly the same offset, so only strings in the same *group*, which share a segment, need to be compared.

A very common segment, such as an email domain, produces an oversized group. Removing a shared segment from two similar
strings leaves them equally similar, so oversized groups are filtered again on the remainders. This repeats until every
group is small or its remainders are so short that nearly all of its pairs match.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.text import (
    common_prefix_length,
    edit_distance,
    may_be_within_edits,
)
from tillbook.sources.workspace import materialize

# A group is oversized above this many candidate pairs per row, which is roughly the cost of another filter pass.
PAIRS_PER_ROW = 32

_AFFIX_EXPRS = {"head": "rest", "tail": "reverse(rest)"}


def find_similar_pairs(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the ID pairs `a` < `b` whose texts are 1 to `max_edits` edits apart, with their edit `distance`.

    `texts_df` must be materialized and have an `id` of any sortable type and a `text`, both unique and non-null. An
    edit inserts, deletes or substitutes one code point.
    """
    candidate_pairs = candidates(texts_df, max_edits).where(
        may_be_within_edits("text", "other_text", max_edits)
    )
    return (
        materialize(candidate_pairs.distinct())
        .selectExpr(
            "least(id, other_id) AS a",
            "greatest(id, other_id) AS b",
            f"{edit_distance('text', 'other_text', max_edits)} AS distance",
        )
        .where("distance IS NOT NULL")
    )


def candidates(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return pairs that pass the segment filter as `id`, `text`, `other_id` and `other_text`. May contain duplicates.

    The shorter string of a pair is the one that is segmented. Each string therefore appears once on the `indexed` side,
    and once on the probe side for each possible `size` of the shorter string.
    """
    if max_edits < 1:
        raise ValueError("at least one edit must be allowed")
    base_df = texts_df.selectExpr("id", "text", "text AS rest", "0L AS group")
    probe_sizes_expr = f"explode(sequence(greatest(length(text) - {max_edits:d}, 0), length(text))) AS size"
    projections = (
        ("true AS indexed", "length(text) AS size"),
        ("false AS indexed", probe_sizes_expr),
    )
    members = union_by_name(
        base_df.selectExpr("*", *projection) for projection in projections
    )
    finalized_dfs = []
    while True:
        segmented_df = _split_by_segment(members, max_edits)
        oversized_groups = materialize(_find_oversized_groups(segmented_df, max_edits))
        if oversized_groups.isEmpty():
            break
        finalized_dfs.append(
            skew_join(segmented_df, oversized_groups, "group", "left_anti")
        )
        members = _strip_common_affixes(
            materialize(skew_join(segmented_df, oversized_groups, "group", "left_semi"))
        )

    entries_df = union_by_name([*finalized_dfs, segmented_df])
    index_df = entries_df.where("indexed").selectExpr("group", "id", "text")
    probe_df = entries_df.where("NOT indexed").selectExpr(
        "group", "id AS other_id", "text AS other_text"
    )
    return (
        index_df.join(probe_df, "group")
        .where("text < other_text OR length(text) < length(other_text)")
        .drop("group")
    )


def _split_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to a subgroup per segment, and remove that segment from its remainder (`rest`).

    At least one unedited segment is preceded by exactly as many edits as segments, which bounds the offsets to probe.
    """
    segment_count = max_edits + 1
    length_diff = "length(rest) - size"
    segments_after = f"({max_edits} - segment)"
    offsets = f"sequence(greatest(-segment, {length_diff} - {segments_after}), least(segment, {length_diff} + {segments_after}))"
    return (
        members.selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment")
        .selectExpr("*", f"explode(if(indexed, array(0), {offsets})) AS moved")
        .selectExpr(
            "*",
            f"int(size * segment div {segment_count}) + moved AS start",
            f"int(size * (segment + 1) div {segment_count} - size * segment div {segment_count}) AS width",
        )
        .where("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "id",
            "text",
            "indexed",
            "xxhash64(group, size, segment, substr(rest, start + 1, width)) AS group",
            "left(rest, start) || substr(rest, start + width + 1) AS rest",
            "size - width AS size",
        )
    )


def _find_oversized_groups(segmented_df: DataFrame, max_edits: int) -> DataFrame:
    count_exprs = exprs(
        "double(count_if(indexed)) AS indexed", "count_if(NOT indexed) AS probing"
    )
    group_counts = (
        segmented_df.where(f"size > {max_edits}").groupBy("group").agg(*count_exprs)
    )
    return group_counts.where(
        f"indexed * probing > {PAIRS_PER_ROW} * (indexed + probing)"
    ).selectExpr("group")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip the prefix and suffix shared by a group's remainders. They neither affect distances nor add selectivity."""
    min_max_exprs = (
        f"{agg}({expr}) AS {agg}_{name}"
        for name, expr in _AFFIX_EXPRS.items()
        for agg in ("min", "max")
    )
    length_exprs = (
        f"{common_prefix_length(f'min_{name}', f'max_{name}')} AS {name}"
        for name in _AFFIX_EXPRS
    )
    affix_lengths = (
        members.groupBy("group")
        .agg(*exprs("min(size) AS shortest", *min_max_exprs))
        .selectExpr("group", "shortest", *length_exprs)
        .selectExpr("group", "head", "least(head + tail, shortest) AS cut")
    )
    return skew_join(members, materialize(affix_lengths), "group").selectExpr(
        "id",
        "text",
        "indexed",
        "group",
        "substr(rest, head + 1, length(rest) - cut) AS rest",
        "size - cut AS size",
    )
