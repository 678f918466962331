"""Benchmark contamination detection: join on rare word n-grams (seeds), then extend with Smith-Waterman alignment.

The first scan computes the document frequency of each benchmark seed. Each item is then indexed by its rare seeds, its
rarest seed regardless of frequency, and pairs of its common seeds. An item is therefore detected no matter how many
documents it has leaked into, and independently of other items. A second scan looks up those keys.

A small benchmark is broadcast, and alignment runs in the second scan. For a larger one, tasks get only a Bloom filter:
hits are joined with the postings, and a third scan fetches the texts with candidates. Both paths give the same result.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillbook.distributed.frames import union_by_name
from tillbook.distributed.joins import build_prefilter, skew_join
from tillbook.functions import exprs
from tillbook.llm.alignment import TextMatch, LeakCriteria, QueryTexts
from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    select_key_and_text,
    explode_occurrences,
)
from tillbook.llm.seeds import (
    PAIR_DISTANCES,
    PAIR_KEY,
    SeedExtractor,
    SeedFilter,
    extract_item_seeds,
)
from tillbook.llm.tasks import (
    Columns,
    make_batch_udf,
    map_batches,
    stored,
    arrow_to_strings,
)
from tillbook.llm.words import WordBatch, loose_folding, concat_ranges, split_words
from tillbook.sources.workspace import discard

# An n-gram is common if its document frequency exceeds both this count and the `rare_share` fraction of the corpus.
RARE_DOC_COUNT_FLOOR = 10

# Alignment is O(m * n) in the sequence lengths, so long items are split into overlapping parts.
PART_WORDS, PART_OVERLAP = 512, 64

# Limits on how much benchmark data is held at once, either in the broadcast or joined to a single text.
BLOCK_CHARACTERS = 4_000_000
MAX_BROADCAST_POSTINGS = 4_000_000
POSTINGS_AT_A_TIME = 1_000_000

MATCH_SCHEMA = "doc_id long, text_hash long, part long, score int, similarity double, start int, end int"


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row for each row of `docs_df` and each item of `benchmark_df` (item_id, text) found in it.

    The output has `doc_id`, `text_hash` and `item_id`, plus the best alignment's `score`, `similarity` (1 for an exact
    match of the entire item), and `start` and exclusive `end` in code points. Ties go to the earliest passage.
    For items longer than `PART_WORDS` words, score and similarity come from the best part, and the span covers
    all matched parts. Documents are searched without truncation.

    Texts and items that are null or have no words never match. Null ids are preserved. Duplicate documents are each
    reported, while duplicate items are deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    sc = docs_df.sparkSession.sparkContext
    texts_df = select_key_and_text(docs_df)
    parts_df = stored(_split_items(benchmark_df, criteria))
    seeds_df = stored(_extract_seeds(parts_df, criteria))
    short_lengths = (
        seeds_df.where(f"length < {criteria.seed_words:d}")
        .selectExpr("collect_set(length)")
        .first()[0]
    )
    extractor_bc = sc.broadcast(
        SeedExtractor(
            criteria.seed_words, short_lengths, SeedFilter.of(seeds_df, "seed")
        )
    )
    doc_freqs_df = stored(_count_document_frequencies(texts_df, extractor_bc))
    postings_df = stored(_build_postings(seeds_df, doc_freqs_df, criteria))
    key_filter_bc = sc.broadcast(SeedFilter.of(postings_df, "key"))

    num_blocks = parts_df.selectExpr(
        f"coalesce(sum(length(text)), 0) div {BLOCK_CHARACTERS} + 1"
    ).first()[0]
    if num_blocks == 1 and postings_df.count() <= MAX_BROADCAST_POSTINGS:
        matches_df = _find_matches_by_broadcast(
            texts_df, parts_df, postings_df, extractor_bc, key_filter_bc, criteria
        )
    else:
        matches_df = _find_matches_by_join(
            texts_df,
            _find_candidates(
                texts_df, parts_df, postings_df, extractor_bc, key_filter_bc, num_blocks
            ),
            criteria,
        )
    leaks_df = stored(_aggregate_by_item(matches_df, parts_df))
    discard(parts_df, seeds_df, doc_freqs_df, postings_df, matches_df)
    extractor_bc.unpersist()
    key_filter_bc.unpersist()
    return leaks_df


def _split_items(benchmark_df: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Deduplicate items and split them into overlapping parts, one `text` per row. `item` and `part` are hash keys."""

    def split_into_parts(items: pa.Array) -> Iterator[list[str]]:
        words = _words(items)
        for text, (first, end) in zip(
            arrow_to_strings(items), pairwise(words.bounds), strict=True
        ):
            is_long_enough = end - first >= max(criteria.shortest_item, 1)
            starts = (
                range(
                    first, max(end - PART_OVERLAP, first + 1), PART_WORDS - PART_OVERLAP
                )
                if is_long_enough
                else ()
            )
            yield [
                text[words.starts[start] : words.ends[min(start + PART_WORDS, end) - 1]]
                for start in starts
            ]

    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS whole"
    ).distinct()
    split_df = items_df.withColumn(
        "parts",
        make_batch_udf(benchmark_df.sparkSession, split_into_parts, "array<string>")(
            "whole"
        ),
    )
    parts_df = split_df.selectExpr(
        "item_id", "xxhash64(item_id, whole) AS item", "parts"
    )
    parts_df = parts_df.selectExpr(
        "item_id", "item", "posexplode(parts) AS (number, text)"
    )
    return parts_df.selectExpr(
        "item_id", "item", "xxhash64(item, number) AS part", "text"
    )


def _extract_seeds(parts_df: DataFrame, criteria: LeakCriteria) -> DataFrame:
    def list_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _words(batch["text"])
            hashes, starts = extract_item_seeds(words, criteria.seed_words)
            row_indices = words.owners[starts]
            position_cols = {
                "position": starts - words.bounds[row_indices],
                "length": np.diff(words.bounds)[row_indices],
            }
            yield {
                "part": batch["part"].take(row_indices),
                "seed": hashes.view(np.int64),
            } | position_cols

    return map_batches(
        parts_df, list_seeds, "part long, seed long, position int, length int"
    )


def _count_document_frequencies(
    texts_df: DataFrame, extractor_bc: Broadcast
) -> DataFrame:
    """Count the `documents` containing each `seed`. The row with a null seed holds the total document count."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _words(batch["text"])
            hits, positions = extractor_bc.value.hits(words)
            seeds, seed_indices = np.unique_inverse(hits)
            deduped_indices = np.unique_counts(
                seed_indices * len(batch) + words.owners[positions]
            ).values // len(batch)
            yield {
                "seed": seeds.view(np.int64),
                "documents": np.bincount(deduped_indices),
            }
            yield {"seed": [None], "documents": [len(batch)]}

    partial_counts_df = map_batches(
        texts_df.select("text"), count_seeds, "seed long, documents long"
    )
    return partial_counts_df.groupBy("seed").agg(*exprs("sum(documents) AS documents"))


def _build_postings(
    seeds_df: DataFrame, doc_freqs_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Build an inverted index from lookup `key` to `part`.

    A seed missing from the corpus may have been edited out, so the rarest seed is chosen among those that occur. A
    missing seed rules out a part only if the part is short enough to require an exact match.
    """
    corpus_size = (
        doc_freqs_df.where("seed IS NULL")
        .selectExpr("coalesce(sum(documents), 0)")
        .first()[0]
    )
    is_rare = f"documents <= {int(max(RARE_DOC_COUNT_FLOOR, criteria.rare_share * corpus_size))}"
    min_doc_freq = f"min(if(length <= {criteria.necessary_words:d}, coalesce(documents, 0), documents)) OVER (PARTITION BY part)"
    seed_freqs_df = skew_join(seeds_df, doc_freqs_df, "seed", "left").selectExpr(
        "*", f"documents = {min_doc_freq} AS is_rarest"
    )
    single_seeds_df = seed_freqs_df.where(f"{is_rare} OR is_rarest").selectExpr(
        "seed AS key", "part"
    )

    common_df = seed_freqs_df.where(f"NOT ({is_rare} OR is_rarest)")
    pair_positions = f"explode(sequence(position + {PAIR_DISTANCES[0]}, position + {PAIR_DISTANCES[-1]})) AS position"
    next_seeds_df = common_df.selectExpr("part", "position", "seed AS next_seed")
    pairs_df = common_df.selectExpr("part", "seed", pair_positions).join(
        next_seeds_df, ["part", "position"]
    )
    return union_by_name(
        [single_seeds_df, pairs_df.selectExpr(f"{PAIR_KEY} AS key", "part")]
    ).distinct()


def _find_matches_by_broadcast(
    texts_df: DataFrame,
    parts_df: DataFrame,
    postings_df: DataFrame,
    extractor_bc: Broadcast,
    key_filter_bc: Broadcast,
    criteria: LeakCriteria,
) -> DataFrame:
    parts_table = parts_df.toArrow().sort_by("part")
    postings_table = postings_df.toArrow().sort_by("key")
    sorted_part_ids = parts_table["part"].to_numpy()
    index = postings_table["key"].to_numpy(), np.searchsorted(
        sorted_part_ids, postings_table["part"].to_numpy()
    )
    index_bc = texts_df.sparkSession.sparkContext.broadcast(
        (
            QueryTexts.of(arrow_to_strings(parts_table["text"]), criteria),
            sorted_part_ids,
            *index,
        )
    )

    def look_up_and_align(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        queries, part_ids, posting_keys, posting_parts = index_bc.value
        for batch in batches:
            words = _words(batch["text"])
            keys, positions = extractor_bc.value.keys(words, key_filter_bc.value)
            starts = np.searchsorted(posting_keys, keys)
            row_indices = words.owners[positions]
            fan_out = np.searchsorted(posting_keys, keys, "right") - starts
            chunk_ids = (
                np.cumsum(np.bincount(row_indices, fan_out))[row_indices]
                // POSTINGS_AT_A_TIME
            )
            for mask in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
                query_indices = posting_parts[
                    concat_ranges(starts[mask], fan_out[mask])
                ]
                yield from _rows(
                    batch,
                    part_ids,
                    queries.copies(
                        words, positions[mask].repeat(fan_out[mask]), query_indices
                    ),
                )

    matches_df = stored(map_batches(texts_df, look_up_and_align, MATCH_SCHEMA))
    index_bc.unpersist()
    return matches_df


def _find_candidates(
    texts_df: DataFrame,
    parts_df: DataFrame,
    postings_df: DataFrame,
    extractor_bc: Broadcast,
    key_filter_bc: Broadcast,
    num_blocks: int,
) -> DataFrame:
    """Collect the `candidates` per `text_hash` and benchmark block: parts, with the `positions` where their keys hit."""

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _words(batch["text"])
            keys, positions = extractor_bc.value.keys(words, key_filter_bc.value)
            row_indices = words.owners[positions]
            yield {
                "text_hash": batch["text_hash"].take(row_indices),
                "key": keys,
                "word": positions - words.bounds[row_indices],
            }

    hits_df = skew_join(
        map_batches(texts_df, find_keys, "text_hash long, key long, word int"),
        postings_df,
        "key",
    )
    positions_df = hits_df.groupBy("text_hash", "part").agg(
        *exprs("collect_set(word) AS positions")
    )
    by_block = skew_join(positions_df, parts_df, "part").groupBy(
        *exprs("text_hash", f"pmod(part, {num_blocks:d}) AS block")
    )
    return by_block.agg(
        *exprs("collect_list(struct(part, text, positions)) AS candidates")
    )


def _find_matches_by_join(
    texts_df: DataFrame, candidates_df: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    def align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words, (part_ids, part_texts, positions) = (
                _words(batch["text"]),
                batch["candidates"].flatten().flatten(),
            )
            query_indices = np.arange(len(part_ids)).repeat(positions.value_lengths())
            doc_offsets = words.bounds[:-1].repeat(batch["candidates"].value_lengths())[
                query_indices
            ]
            batch_positions = doc_offsets + positions.flatten().to_numpy()
            yield from _rows(
                batch,
                part_ids,
                QueryTexts.of(arrow_to_strings(part_texts), criteria).copies(
                    words, batch_positions, query_indices
                ),
            )

    candidates_df = stored(candidates_df)
    candidate_texts_df = skew_join(
        build_prefilter(candidates_df, "text_hash")(texts_df),
        candidates_df,
        "text_hash",
    )
    matches_df = stored(map_batches(candidate_texts_df, align_candidates, MATCH_SCHEMA))
    discard(candidates_df)
    return matches_df


def _aggregate_by_item(matches_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Aggregate part matches by document and item. Each duplicate of a document contributes every match once."""
    deduped_df = matches_df.groupBy(*matches_df.columns).agg(
        *exprs("count(*) AS repeats")
    )
    max_exprs = (
        f"max(`{name}`) AS `{name}`"
        for name in ("score", "similarity", "end", "repeats")
    )
    items_df = (
        skew_join(deduped_df, parts_df, "part")
        .groupBy(*DOC_KEY_COLUMNS, "item", "item_id")
        .agg(*exprs(*max_exprs, "min(start) AS start"))
    )
    return explode_occurrences(items_df).select(
        *DOC_KEY_COLUMNS, "item_id", "score", "similarity", "start", "end"
    )


def _words(texts: pa.Array) -> WordBatch:
    return split_words(arrow_to_strings(texts), loose_folding())


def _rows(
    batch: pa.RecordBatch, part_ids: np.ndarray | pa.Array, matches: list[TextMatch]
) -> Iterator[Columns]:
    if matches:
        row_indices, query_indices, *values = map(list, zip(*matches))
        key_cols = {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS} | {
            "part": part_ids.take(query_indices)
        }
        yield key_cols | dict(zip(TextMatch._fields[2:], values))
