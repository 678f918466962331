"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.ordering import top_n_per_group
from tillbook.llm.tasks import Columns, make_batch_udf, map_batches, arrow_to_strings
from tillbook.llm.words import HASH_BASE, LETTERS, code_points, folding

UNDETERMINED = "und"

# A task flushes its partial counts to the shuffle once it has buffered this many.
MAX_PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """`ranks[i, j]` is the rank of `ngrams[i]` in `languages[j]`, or -1. The last row represents unknown n-grams."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int
    longest_ngram: int

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and a score: 1 if all ranks match, 0 if no n-gram is in its profile."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text, self.longest_ngram)
        profile = np.argsort(-counts, kind="stable")[: self.size]
        row_indices = np.searchsorted(self.ngrams, ngrams)
        row_indices[self.ngrams.take(row_indices, mode="clip") != ngrams] = -1
        ranks = self.ranks[row_indices[profile]].T
        distances = np.where(
            ranks < 0, self.size, np.abs(ranks - np.arange(len(profile)))
        ).sum(axis=1)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.size * len(profile)
        )


def fit_profiles(
    labelled: DataFrame,
    size: int = 1000,
    longest_ngram: int = 3,
    max_languages: int = 300,
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams for each `lang`, using the full `text` of every row.

    Rows with a null in either column are skipped, and duplicate rows each count. Frequency ties are broken by n-gram
    hash, as in document profiles. An empty DataFrame, or one without a `lang` column, yields no languages.

    A matrix of all profile n-grams by language is broadcast to every task, so more than `max_languages` distinct
    labels (e.g. from an id column) raise a ValueError. Increase the limit if there really are more languages.
    """

    def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            texts_by_language = defaultdict(list)
            for row in batch.to_pylist():
                texts_by_language[row["lang"]].append(row["text"])
            for language, texts in texts_by_language.items():
                ngrams, counts = count_ngrams(" ".join(texts), longest_ngram)
                pending.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )
                )
            if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
                yield _sum_counts(pending)
                pending = []
        if pending:
            yield _sum_counts(pending)

    label_expr = "lang" if "lang" in map(str.lower, labelled.columns) else "NULL"
    training_docs = labelled.selectExpr(
        f"string({label_expr}) AS lang", "text"
    ).dropna()
    counts = map_batches(
        training_docs, count_by_language, "lang string, ngram long, n long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.expr("sum(n) AS n"))
    top = (
        top_n_per_group(totals, ["lang"], "n DESC, ngram", size, "rank")
        .limit(max_languages * size + 1)
        .toArrow()
    )
    languages, col_indices = np.unique(top["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} different values; see max_languages"
        )
    ngrams, row_indices = np.unique(top["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size))
    ranks[row_indices, col_indices] = top["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size, longest_ngram)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, predicted solely from the full `text`.

    Text that is null or has no letters gets "und" with score 0, as does all text if the profiles are empty. Ties
    between languages are broken alphabetically. Rows are processed independently, regardless of id or length. Existing
    `lang_pred` and `score` columns are overwritten, and other columns pass through. Empty input yields empty output.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least `min_score` for a known language.

    The default threshold rejects text in other scripts but accepts even single words. If the profiles are empty, only
    text without letters is dropped. If `wanted` is given, the predicted language must also be in it, and every
    language in it must have a profile.
    """
    if unknown := set(wanted or ()) - set(profiles.languages):
        raise ValueError(f"no text was labelled as {', '.join(sorted(unknown))}")
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, profiles)
    is_allowed = (
        prediction["language"] != UNDETERMINED
        if wanted is None
        else prediction["language"].isin(*wanted)
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def count_ngrams(text: str, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and counts of the character n-grams in each lowercased, space-padded word."""
    codes = folding(LETTERS).take(code_points(f" {text} ")).astype(np.uint64)
    is_letter = codes != 0
    hashes = codes
    ngram_hashes = [codes[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, max_length + 1):
        hashes = hashes[:-1] * HASH_BASE + codes[length - 1 :] + np.uint64(length << 32)
        ngram_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[length - 1 : -1]
    return np.unique(np.concatenate(ngram_hashes).view(np.int64), return_counts=True)


def _sum_counts(counts: list[pa.Table]) -> Columns:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "ngram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return {
        name.removesuffix("_sum"): totals[name].combine_chunks()
        for name in totals.column_names
    }


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(profiles)

    def identify_language(texts: pa.Array) -> list[tuple[str, float]]:
        return [
            broadcast_profiles.value.identify(text) for text in arrow_to_strings(texts)
        ]

    return make_batch_udf(
        spark, identify_language, "struct<language: string, score: double>"
    )("text")
