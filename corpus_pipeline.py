"""From raw documents to training tokens: language filter, exact and near deduplication, decontamination, BPE.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last filter `docs`, preserving the retained rows and
all their columns, regardless of column names. Null ids are valid ids, null text is treated as empty, and empty input
produces empty output. Text is never truncated. Identical rows are kept or dropped together, except in the two
deduplication stages, which keep one of them.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import bpe, language
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.documents import filter_kept_documents, without
from tillbook.llm.exact_duplicates import find_exact_duplicates
from tillbook.llm.jobs import get_default_tokenizer_path, read_table
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.tasks import stored
from tillbook.sources.workspace import discard, frees_scratch


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
    **profile_options: int
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column of `docs`.

    If `languages` is given, the detected language must be one of them, regardless of the document's label. Without a
    `lang` column, only documents with no letters are dropped. Other options, such as `max_languages`, are passed to
    `fit_profiles`.
    """
    return language.filter_known_languages(
        docs, language.fit_profiles(docs, **profile_options), wanted=languages
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping one row per group: the one with the largest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row per cluster: the one with the lowest id."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of an item in the source's benchmark table."""
    return without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids` and `n_tokens`, decoding once to verify a lossless round trip."""
    encoded_df = bpe.with_token_ids(
        docs.select("doc_id", "text"),
        bpe.Vocabulary.load(get_default_tokenizer_path()),
        verify=True,
    )
    return encoded_df.selectExpr("doc_id", "ids", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str, **language_options) -> DataFrame:
    """Run all stages on the documents in a source directory. Each stage reads the previous stage's Parquet output.

    Options such as `languages=["en"]` are passed to `keep_known_languages`.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = language_options if stage is keep_known_languages else {}
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir, **options))
        discard(previous_docs)
    return docs
