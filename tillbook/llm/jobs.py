"""Jobs that apply each operator to a full table in a source directory and return a compact, auditable result.

A source directory contains `documents.parquet` (doc_id, text, lang, source). Some jobs use `labels.parquet` (doc_id,
quality), `benchmark.parquet` (item_id, text), `pages.parquet` (page_id, url, html) or `conversations.parquet` (conv_id,
turn, role, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, language, personal_data, quality, token_files
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.documents import select_key_and_text
from tillbook.llm.exact_duplicates import find_exact_duplicates
from tillbook.llm.host_rules import evaluate_by_host
from tillbook.llm.main_text import extract_main_text
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.prefix_trie import build_prefix_trie, with_last_turns
from tillbook.llm.sharding import with_shards
from tillbook.llm.spelling import spelling_variants, word_occurrences
from tillbook.llm.token_ids import packed
from tillbook.sources.workspace import new_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
# PII types that can be detected by pattern alone, without a context keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB SQL equivalent of `exact_duplicate_report`, over a view named documents.
EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB SQL equivalent of the `host_rule_report` columns that depend only on each text, over the same view.
TEXT_METRICS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, list(word) OVER (
                   PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
               ) AS five
        FROM placed
    ),
    covered AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 5))
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
"""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level vocabulary, in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def _in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate for the rows in a holdout fold. Rows with a null id are never held out."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text, its length and the amount of boilerplate removed."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    length_expr = "bigint(length(text)) AS n_chars"
    return extracted.selectExpr(
        "page_id", "url", "text", length_expr, "n_repeated_chars", "n_marked_chars"
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, fitting profiles on three quarters of the data. The rest is `held_out`."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", F.expr(_in_fold(2, 4))
    )
    profiles = language.fit_profiles(docs.where("NOT held_out"))
    return language.with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, training on positive labels in two thirds of the data. The rest is `held_out`."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, 3)
    positive_labels = read_table(spark, source, "labels").where(
        f"quality = 1 AND NOT {held_out}"
    )
    _, scored = quality.fit_and_score(docs, positive_labels)
    return scored.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def host_rule_report(
    spark: SparkSession, source: str, origin: str = "source"
) -> DataFrame:
    """Report each document's metrics, failed quality rules, host verdict and whether it is kept."""
    evaluated = evaluate_by_host(
        read_table(spark, source, "documents"), origin
    ).documents
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_exprs = (
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
        "host_verdict",
    )
    return evaluated.selectExpr(
        "doc_id", *metric_cols, "base_failed", "kept", *reason_exprs
    )


def spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each long, repeated word to the much more frequent word that it likely misspells."""
    return spelling_variants(word_occurrences(read_table(spark, source, "documents")))


def conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """Build a trie that stores each shared conversation prefix once, with the savings for each subtree."""
    turns = read_table(spark, source, "conversations")
    return with_last_turns(build_prefix_trie(turns), turns)


def exact_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which member is kept."""
    dedup_results = find_exact_duplicates(read_table(spark, source, "documents"))
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    dedup_results = find_near_duplicates(read_table(spark, source, "documents"))
    return dedup_results.select("doc_id", "class_id", "n_links", "class_size", "kept")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report each document that contains a benchmark item, with the item, alignment score and match position."""
    return find_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    ).drop("text_hash")


def shard_plan(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and keeping identical texts together."""
    metric_exprs = ("octet_length(text) + 1L AS size", "crc32(text) AS text_crc32")
    docs = select_key_and_text(read_table(spark, source, "documents")).selectExpr(
        "doc_id", "text_hash", *metric_exprs
    )
    sharded = with_shards(docs, link_by=["text_hash"], shards=shards)
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_files_round_trip(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files with end-of-document id 0, then read them back and summarize each one."""
    output_dir = target or new_scratch_path(spark, "tokens")
    docs = read_table(spark, source, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer or get_default_tokenizer_path(), end_id=0
    )
    reloaded = token_files.read_token_files(spark, output_dir).withColumn(
        "packed", packed(spark, "ids")
    )
    return reloaded.selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "crc32(packed) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer or get_default_tokenizer_path())
    encoded = bpe.with_token_ids(read_table(spark, source, "documents"), vocabulary)
    decoded = bpe.with_decoded_text(encoded, vocabulary).withColumn(
        "packed", packed(spark, "ids")
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a digest for `BASE_PII_KINDS`."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans_expr = f"filter(spans, span -> span.kind IN {BASE_PII_KINDS})"
    return personal_data.with_pii_spans(
        read_table(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_KINDS
        ),
        f"sha2({format_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


JOBS = (
    page_texts,
    language_id,
    quality_scores,
    host_rule_report,
    spelling_groups,
    conversation_trie,
    personal_data_report,
    exact_duplicate_report,
    near_duplicate_report,
    benchmark_leaks,
    shard_plan,
    bpe_round_trip,
    token_files_round_trip,
)
