"""A character n-gram model that scores how unusual a text's spelling is relative to a trusted corpus.

Scoring a trusted text against its own n-grams would make it look more typical than other good text, leaking the label
to a classifier. Texts are therefore assigned to folds by hash and scored against the trusted texts of the other folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillbook.llm.tasks import Columns, map_batches, arrow_to_strings
from tillbook.llm.words import code_points

# N-grams of each length up to LONGEST_NGRAM are hashed into 2^16 buckets, which bounds the model size.
LONGEST_NGRAM = 3
CELL_BITS = 16
FOLDS = 4
SHAPE = (FOLDS, LONGEST_NGRAM, 2**CELL_BITS)

MULTIPLIER = np.uint32(0x9E3779B1)

# N-grams below this relative frequency count as equally rare, whether or not they occur in the trusted corpus.
RARE_NGRAM_FREQUENCY = 1e-5


@dataclass(frozen=True)
class CharNgramModel:
    """`surprise[fold, n - 1, bucket]` is the normalized surprisal, from 0 for a ubiquitous n-gram to 1 if rare."""

    surprise: np.ndarray

    @classmethod
    def learn(cls, trusted_docs: DataFrame) -> CharNgramModel:
        """Fit the model by counting the n-grams in the full `text` of every row."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(SHAPE, np.int64)
            for text in (
                text for batch in batches for text in arrow_to_strings(batch["text"])
            ):
                for bucket_counts, buckets in zip(
                    counts[_assign_fold(text)], _hash_ngrams(text)
                ):
                    np.add.at(bucket_counts, buckets, 1)
            yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

        partial_counts = map_batches(
            trusted_docs.select("text"), count_ngrams, "cell long, n long"
        )
        buckets, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
        counts = np.zeros(SHAPE)
        counts.flat[buckets.to_numpy()] = totals.to_numpy()
        out_of_fold_counts = counts.sum(axis=0) - counts
        freqs = out_of_fold_counts / np.maximum(
            out_of_fold_counts.sum(axis=-1, keepdims=True), 1
        )
        return cls(
            (
                np.log(np.maximum(freqs, RARE_NGRAM_FREQUENCY))
                / np.log(RARE_NGRAM_FREQUENCY)
            ).astype(np.float32)
        )

    def evidence(self, text: str) -> list[float]:
        """Return the text's mean surprisal and fraction of rare n-grams for each n-gram length."""
        surprisals = [
            row.take(buckets)
            for row, buckets in zip(
                self.surprise[_assign_fold(text)], _hash_ngrams(text)
            )
        ]
        return [
            total / len(row)
            for row in surprisals
            for total in (float(row.sum()), np.count_nonzero(row == 1))
        ]


def _assign_fold(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) % FOLDS


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    codes = code_points(f" {text} ")
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + codes[offset:]) * MULTIPLIER
        yield hashes >> (32 - CELL_BITS)
