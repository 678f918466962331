"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_join
from tillbook.functions import exprs
from tillbook.functions.text import ascii_lower
from tillbook.llm.pivotal_grams import MIN_LENGTH, find_one_edit_pairs
from tillbook.llm.tasks import stored
from tillbook.sources.workspace import discard

LATIN_LETTERS = "[A-Za-zÀ-ÿ]"

# Shorter words are too often a single edit away from an unrelated word.
MIN_WORD_LENGTH = 7


def word_occurrences(
    docs: DataFrame,
    letter_pattern: str = LATIN_LETTERS,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Return one (`doc_id`, `word`) row per maximal run of at least `min_length` letters, with ASCII lowercased.

    Texts are scanned in full, and null or empty texts produce no words. Ids are preserved, including nulls. Rows are
    not deduplicated, other columns are ignored, and empty input produces empty output.
    """
    matches = F.regexp_extract_all(
        F.expr("string(text)"), F.lit(f"{letter_pattern}{{{min_length:d},}}"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id", f"{ascii_lower('run')} AS word"
    )


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    min_ratio: int = 10,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and a count `n` of at least `min_count`.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point, and `n_near` counts
    a word's neighbours. `form` is its most frequent neighbour, provided that neighbour's count `form_n` is at least
    `min_ratio` times `n`; otherwise both are null. `root` is the end of the `form` chain and identifies the group.

    Ties for `form` go to the first word in code point order. There is no maximum word length. Null words are
    skipped, duplicate rows each count, other columns are ignored, and empty input produces empty output.
    """
    if min_length < MIN_LENGTH or min_ratio < 2:
        raise ValueError(
            f"words must have {MIN_LENGTH} or more code points, and a form be at least twice as frequent"
        )
    counts = (
        occurrences.selectExpr("string(word) AS word")
        .groupBy("word")
        .agg(F.expr("count(*) AS n"))
    )
    vocabulary = stored(
        counts.where(f"length(word) >= {min_length:d} AND n >= {min_count:d}")
    )
    pairs = find_one_edit_pairs(vocabulary)

    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        *exprs("count(*) AS n_near", "min(struct(-near_n, near, near_n)) AS top")
    )
    is_variant = f"top.near_n div {min_ratio:d} >= n"
    words = stored(
        vocabulary.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"if({is_variant}, top.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({is_variant}, top.near_n, NULL) AS form_n",
        )
    )
    discard(vocabulary, pairs)
    with_roots = words.join(_resolve_roots(words, min_ratio), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(words: DataFrame, min_ratio: int) -> DataFrame:
    """Find the `root` of each `word` that has a `form` by pointer jumping: each self-join doubles the hops followed.

    Each hop multiplies the count by at least `min_ratio`, so the range of the counts bounds the number of hops.
    """
    variants = words.where("form IS NOT NULL")
    min_count, max_count = variants.selectExpr("min(n)", "max(form_n)").first()
    roots = variants.selectExpr("word", "form AS root")
    hops = 1
    while min_count and min_count * min_ratio ** (hops + 1) <= max_count:
        joined = skew_join(roots, roots.toDF("root", "next"), "root", "left")
        previous_roots = roots
        roots = stored(joined.selectExpr("word", "coalesce(next, root) AS root"))
        hops = 2 * hops
        discard(previous_roots)
    return roots
