"""Small, fully synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.frames import create_small_df

SYLLABLES = {
    "north": "th sk ing and wor ly er ght ou be".split(),
    "south": "la ñe ción ta os ri mé qu ia do".split(),
    "east": "ka zu mi ky ho ts ne wa fu ji".split(),
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"text_hash digest name value position length node component signature score ids decoded spans".split(),
    *"lang_pred shard slot row kept repeats statistics trusted origin page host runs start docs keys".split(),
    "with space",
    "with.dot",
)


def prose(seed: int, words: int = 120, language: str = "north") -> str:
    """Generate sentences of synthetic words, in which short words recur most often."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{index}x{mark}" if index in positions else word
        for index, word in enumerate(text.split())
    )


LONG_TEXT = prose(99, 150_000)

# Covers null ids; null, empty, blank and very long texts; two texts sharing an id; and duplicate rows.
EDGE_CASE_ROWS = [
    (None, prose(1)),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, prose(2)),
    (5, prose(3)),
    (6, prose(4)),
    (6, prose(4)),
    (7, "\0 😀 İ x"),
    (-(2**63), "word"),
    (2**63 - 1, "word"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `sorted_tuples`: ascending, nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
