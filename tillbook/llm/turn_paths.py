"""Encode conversations as paths of turn digests, segmented so that no row or task has to hold a whole conversation.

Depths are grouped into *bands*. A conversation has a segment in every band it reaches, plus an empty one if it ends
exactly on a band boundary. A segment's path starts with a *base*, a digest of all earlier turns, so segments that share
a base form the subtree under one trie node.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import skew_join
from tillbook.distributed.ordering import (
    RunningAggregate,
    range_partition,
    with_running_aggregates,
)
from tillbook.functions import exprs
from tillbook.llm.tasks import stored
from tillbook.sources.workspace import discard, transfer_ownership

SYMBOL_BYTES = 16
BAND_TURNS = 256
# Ties on turn number are broken by a text prefix of this length, then by digest, to avoid shuffling full texts.
TIEBREAK_CHARACTERS = 32

_SORT_COLUMNS = ("turn", "opening", "symbol")
_STEP_STRUCT = f"struct({', '.join(_SORT_COLUMNS)}, wanted.words AS words)"


def number_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth` and `symbol`, plus SQL `columns` derived from `role` and `text`.

    Turns are ordered by `turn` (nulls first), then by role and text (null treated as empty). Duplicate rows count as
    separate turns, and rows with a null `conv_id` are dropped. The result can be passed to `discard`.
    """
    fingerprints = _fingerprint_turns(turns, *columns)
    numbered = _with_depth(fingerprints)
    discard(fingerprints)
    return transfer_ownership(
        numbered, numbered.select("conv_id", "depth", "symbol", "wanted.*")
    )


def build_segments(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """Materialise one segment per `conv_id` and `band`, with its `path` (without a base yet) and `words`.

    A segment `is_full` if it reaches the end of its band, and `is_last` if the conversation has no later turns. Turns
    are sorted within each segment, so only conversations that fill a band need their turns numbered first.
    """
    fingerprints = _fingerprint_turns(
        turns, r"regexp_count(text, r'[^\x20\x09-\x0D]+') AS words"
    )
    long_conv_ids = stored(
        fingerprints.groupBy("conv_id")
        .count()
        .where(f"count >= {BAND_TURNS}")
        .select("conv_id")
    )
    short_conv_turns = skew_join(fingerprints, long_conv_ids, "conv_id", "left_anti")
    intermediates = [fingerprints, long_conv_ids]
    step_dfs = [
        short_conv_turns.selectExpr(
            "conv_id", "0L AS band", f"{_STEP_STRUCT} AS step", "false AS goes_on"
        )
    ]
    if not long_conv_ids.isEmpty():
        intermediates.append(
            numbered := _with_depth(
                skew_join(fingerprints, long_conv_ids, "conv_id", "left_semi")
            )
        )
        step_dfs.append(_assign_bands(numbered))
    if also is not None:
        step_dfs.append(
            also.selectExpr("bigint(conv_id) AS conv_id", "0L AS band").dropna()
        )
    aggregates = exprs(
        "sort_array(collect_list(step)) AS steps", "count_if(goes_on) = 0 AS is_last"
    )
    path_expr = (
        "unhex(array_join(transform(steps, step -> hex(step.symbol)), '')) AS path"
    )
    segments = stored(
        union_by_name(step_dfs)
        .groupBy("conv_id", "band")
        .agg(*aggregates)
        .selectExpr(
            "conv_id",
            "band",
            path_expr,
            "steps.words",
            f"size(steps) = {BAND_TURNS} AS is_full",
            "is_last",
        )
    )
    discard(*intermediates)
    return segments


def with_first_base(segments: DataFrame) -> DataFrame:
    """Prepend the base to the path of each band 0 segment, and add `base_depth`."""
    return _prepend_base(segments.selectExpr("*", "0 AS upper", "0 AS lower"))


def with_bases(segments: DataFrame) -> DataFrame:
    """Prepend each segment's base to its path, and add `base_depth`.

    A base is derived from the sum of the preceding segments' digests, so all segments of a conversation are required.
    """
    digest = "sha2(concat(band, ':', hex(path)), 256)"
    digest_sums = {
        name: RunningAggregate(
            "sum", f"CAST(conv(substr({digest}, {start}, 16), 16, 10) AS DECIMAL(20))"
        )
        for name, start in (("upper", 1), ("lower", 17))
    }
    return _prepend_base(
        with_running_aggregates(
            range_partition(segments, ["conv_id"], ["band"]),
            ["conv_id"],
            ["band"],
            **digest_sums,
        )
    )


def _fingerprint_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """Materialise each turn's sort key and digest, so that the full text is read once and then dropped."""
    coalesce_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    valid_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *coalesce_exprs
    )
    fingerprints = valid_turns.selectExpr(
        "conv_id",
        "turn",
        f"struct(role, left(text, {TIEBREAK_CHARACTERS})) AS opening",
        f"""{_digest_expr("length(role), ':', role, text")} AS symbol""",
        f"struct({', '.join(columns)}) AS wanted",
    )
    return stored(fingerprints)


def _with_depth(fingerprints: DataFrame) -> DataFrame:
    partitioned = range_partition(fingerprints, ["conv_id"], _SORT_COLUMNS)
    counted = with_running_aggregates(
        partitioned, ["conv_id"], _SORT_COLUMNS, earlier=RunningAggregate("sum", "1")
    )
    return transfer_ownership(
        partitioned, counted.selectExpr("*", "earlier + 1 AS depth")
    )


def _assign_bands(numbered: DataFrame) -> DataFrame:
    band = f"(depth - 1) div {BAND_TURNS}"
    offset = f"(depth - 1) % {BAND_TURNS}"
    # The last turn of a band creates the next segment, and the first marks the previous segment as continuing.
    adjacent_band = f"CASE {offset} WHEN 0 THEN {band} - 1 WHEN {BAND_TURNS - 1} THEN {band} + 1 END"
    stack_expr = (
        f"stack(2, {band}, {_STEP_STRUCT}, false, {adjacent_band}, NULL, {offset} = 0)"
    )
    return numbered.selectExpr(
        "conv_id", f"{stack_expr} AS (band, step, goes_on)"
    ).where("band >= 0")


def _prepend_base(summed: DataFrame) -> DataFrame:
    path_expr = (
        f"""concat({_digest_expr("band, ':', upper, ':', lower")}, path) AS path"""
    )
    return summed.selectExpr(
        "conv_id",
        f"band * {BAND_TURNS} AS base_depth",
        path_expr,
        "words",
        "is_full",
        "is_last",
    )


def _digest_expr(parts: str) -> str:
    return f"left(unhex(sha2(concat({parts}), 256)), {SYMBOL_BYTES})"
