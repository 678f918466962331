"""Reassemble CSV records whose quoted fields span lines, while still reading files in parallel splits.

Whether a line starts inside quotes depends on all preceding lines. However, each line either preserves that state,
flips it, or sets it unconditionally, and the same holds for any sequence of lines. Each split is therefore summarized
independently, and the summaries give the state at the start of each split, so no task has to scan a whole file. Most
files have no line that leaves a quote open, and those are not shuffled at all.
"""

from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import broadcast_if_small
from tillbook.functions import exprs
from tillbook.sources.workspace import discard, materialize

# A quote opens a quoted field only at the start of the field, so a stray quote corrupts only its own record.
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'
)
_OPENS_QUOTE_CONDITION = (
    f"contains(value, '\"') AND value RLIKE r'{_ENDS_IN_QUOTES_PATTERN}'"
)

# Line serials are never negative, so the serials of merged records start far below zero to avoid collisions.
_BASE_SERIAL = -(2**62)

_SPLIT_WINDOW = "OVER (PARTITION BY path, start ORDER BY serial)"
_FILE_WINDOW = "OVER (PARTITION BY path ORDER BY start)"


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines with `path`, `start`, `serial` and `value` columns into one row per record.

    A file containing a multiline record is returned as a single split, in which `serial` increases by one per line.
    If a file ends inside quotes, the lines of the unterminated record are left unmerged and flagged as `cut_off`.
    """
    multiline_paths = materialize(
        lines.select("path", "value")
        .where(_OPENS_QUOTE_CONDITION)
        .select("path")
        .distinct()
    )
    unmerged_df = lines.selectExpr("*", "false AS cut_off")
    if multiline_paths.isEmpty():
        discard(multiline_paths)
        return unmerged_df
    multiline_paths = broadcast_if_small(multiline_paths)
    return union_by_name(
        [
            unmerged_df.join(multiline_paths, "path", "left_anti"),
            _merge_lines(lines.join(multiline_paths, "path", "left_semi")),
        ]
    )


def _merge_lines(lines: DataFrame) -> DataFrame:
    opens_expr = f"int({_OPENS_QUOTE_CONDITION}) AS if_closed"
    stays_open_expr = f"int(NOT contains(value, '\"') OR '\"' || value RLIKE r'{_ENDS_IN_QUOTES_PATTERN}') AS if_open"
    lines = _accumulate_quote_state(
        lines.selectExpr("*", opens_expr, stays_open_expr), _SPLIT_WINDOW
    )
    flagged_df = (
        lines.join(
            broadcast_if_small(materialize(_compute_split_start_states(lines))),
            ["path", "start"],
        )
        .selectExpr("*", f"{_ends_in_quotes_expr('starts_open')} AS ends_open")
        .selectExpr(
            "*",
            f"ends_open + coalesce(lag(ends_open) {_SPLIT_WINDOW}, starts_open) > 0 AS is_piece",
            f"records_before + sum(1 - ends_open) {_SPLIT_WINDOW} + ends_open AS record",
            f"lines_before + row_number() {_SPLIT_WINDOW} AS line",
        )
        .selectExpr(
            "path",
            "line AS serial",
            "value",
            "record",
            "is_piece",
            "record > records AS cut_off",
        )
    )
    text_expr = r"array_join(sort_array(collect_list(struct(serial, value))).value, '\n') AS value"
    fragments = flagged_df.where("is_piece AND NOT cut_off")
    merged_df = fragments.groupBy("path", "record", "cut_off").agg(
        *exprs("min(serial) AS serial", text_expr)
    )
    records = union_by_name([flagged_df.where("cut_off OR NOT is_piece"), merged_df])
    return records.selectExpr(
        "path", "0L AS start", f"{_BASE_SERIAL}L + serial AS serial", "value", "cut_off"
    )


def _accumulate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Compose each quote state transition with those preceding it in `window`.

    `if_closed` and `if_open` say whether a transition ends inside quotes when it starts outside or inside them.
    """
    return transitions.selectExpr(
        "*", f"int(sum(int(if_closed > if_open)) {window} % 2) AS flips"
    ).selectExpr(
        "*",
        f"last(if(if_closed = if_open, if_closed ^ flips, NULL), true) {window} AS last_set",
    )


def _ends_in_quotes_expr(starts_open: object) -> str:
    """Build a SQL expression that is 1 if an `_accumulate_quote_state` row ends in quotes, given the initial state."""
    return f"(coalesce(last_set, {starts_open}) ^ flips)"


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, the line and record counts before it, and its file's record count."""
    agg_exprs = ["count(*) AS lines"]
    for state, name in enumerate(("if_closed", "if_open")):
        agg_exprs += [
            f"max_by({_ends_in_quotes_expr(state)}, serial) AS {name}",
            f"sum(1 - {_ends_in_quotes_expr(state)}) AS ends_{name}",
        ]
    return (
        _accumulate_quote_state(
            lines.groupBy("path", "start").agg(*exprs(*agg_exprs)), _FILE_WINDOW
        )
        .selectExpr(
            "*", f"lag({_ends_in_quotes_expr(0)}, 1, 0) {_FILE_WINDOW} AS starts_open"
        )
        .selectExpr("*", "if(starts_open = 1, ends_if_open, ends_if_closed) AS ends")
        .selectExpr(
            "path",
            "start",
            "starts_open",
            f"sum(lines) {_FILE_WINDOW} - lines AS lines_before",
            f"sum(ends) {_FILE_WINDOW} - ends AS records_before",
            "sum(ends) OVER (PARTITION BY path) AS records",
        )
    )
