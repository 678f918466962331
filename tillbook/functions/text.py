"""Text normalisation, edit distances and deterministic hashing."""

from string import ascii_lowercase, ascii_uppercase

# Maximum string length passed to Spark's `levenshtein`, which takes quadratic time even with a threshold.
SHORT_TEXT = 200


def folded(text: str) -> str:
    """Trim spaces and lowercase the text. Return null if the result is empty."""
    return f"nullif(lower(trim({text})), '')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def common_prefix_length(a: str, b: str) -> str:
    """Return the length of the common prefix of two strings in code points, using binary search."""
    min_length = f"least(length({a}), length({b}))"
    next_length = "agreed + shiftleft(1, power)"
    is_match = f"{next_length} <= {min_length} AND left({a}, {next_length}) = left({b}, {next_length})"
    return f"aggregate(sequence(int(log2({min_length} + 1)), 0, -1), 0, (agreed, power) -> if({is_match}, {next_length}, agreed))"


def may_be_within_edits(a: str, b: str, limit: int) -> str:
    """Build a cheap join prefilter that is false only if `edit_distance` is null. It is exact for short strings."""
    return (
        f"if(length({a}) > {SHORT_TEXT}, true, levenshtein({a}, {b}, {limit:d}) >= 0)"
    )


def edit_distance(a: str, b: str, limit: int) -> str:
    """Return the Levenshtein distance between `a` and `b` in code points, or null if it exceeds `limit`."""
    builtin_distance = f"nullif(levenshtein({a}, {b}, {limit:d}), -1)"
    return f"if(length({a}) > {SHORT_TEXT}, {_edits_after_common_prefix(a, b, limit)}, {builtin_distance})"


def _edits_after_common_prefix(a: str, b: str, limit: int) -> str:
    """Try a substitution, insertion and deletion at the first mismatch, then recurse on the suffixes."""
    if limit == 0:
        return f"if({a} = {b}, 0, NULL)"
    prefix_length = f"agreed_{limit}"
    suffixes = (
        (f"substr({a}, {prefix_length} + {i})", f"substr({b}, {prefix_length} + {j})")
        for i, j in ((2, 2), (1, 2), (2, 1))
    )
    min_edits = f"least({', '.join(_edits_after_common_prefix(*pair, limit - 1) for pair in suffixes)})"
    return f"if({a} = {b}, 0, transform(array({common_prefix_length(a, b)}), {prefix_length} -> 1 + {min_edits})[0])"


def seeded_hash(key: str, seed: int) -> str:
    """Return a uniformly distributed hash of a key that is deterministic across runs, engines and partitionings."""
    return f"md5(concat('{seed:d}:', CAST({key} AS STRING)))"
