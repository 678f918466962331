"""Document keys, and helpers that filter full document rows by key.

Ids can be null or duplicated, so a document is identified by a composite key of its id and a hash of its text. Rows
with the same key are duplicates of one document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import broadcast_if_small

TEXT_EXPR = "coalesce(string(text), '')"
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
DIGEST_EXPR = "unhex(sha2(text, 256))"

OCCURRENCE_BATCH_SIZE = 2**16


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"xxhash64({TEXT_EXPR}) AS text_hash",
        f"{TEXT_EXPR} AS text",
    )


def explode_occurrences(df: DataFrame) -> DataFrame:
    """Explode each row into `repeats` rows, numbered from 1 in the `occurrence` column."""
    step = OCCURRENCE_BATCH_SIZE
    batches = df.selectExpr("*", f"explode(sequence(1L, repeats, {step}L)) AS run")
    return batches.selectExpr(
        "*", f"explode(sequence(run, least(run + {step - 1}, repeats))) AS occurrence"
    ).drop("run")


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is in the materialized table `keys`, unchanged."""
    return _join_on_doc_key(docs, keys, "left_semi")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in the materialized table `keys`, unchanged."""
    return _join_on_doc_key(docs, keys, "left_anti")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `decisions`, a materialized table with one row per row of `docs`.

    If one of a document's duplicate rows is kept, the row with the lowest hash over all columns is chosen.
    """
    dropped = decisions.where("NOT kept")
    kept_keys = decisions.where("kept").alias("kept")
    dropped_keys = dropped.alias("gone")
    duplicate_keys = kept_keys.join(
        dropped_keys,
        F.expr("kept.doc_id <=> gone.doc_id AND kept.text_hash = gone.text_hash"),
        "left_semi",
    )
    if duplicate_keys.isEmpty():
        return without(docs, dropped)
    duplicates = only(docs, duplicate_keys).selectExpr(
        "doc_id", f"xxhash64({TEXT_EXPR}) AS text_hash", "struct(*) AS row"
    )
    deduplicated = (
        duplicates.groupBy(*DOC_KEY_COLUMNS)
        .agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
        .select("row.*")
    )
    return without(docs, dropped).union(deduplicated)


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    condition = F.expr(
        f"docs.doc_id <=> keys.doc_id AND xxhash64({TEXT_EXPR}) = keys.text_hash"
    )
    return docs.alias("docs").join(
        broadcast_if_small(keys.select(*DOC_KEY_COLUMNS)).alias("keys"), condition, how
    )
