"""Word shingles for comparing texts: n-grams of lowercased, whitespace-separated words.

A text shorter than the shingle length produces one padded shingle, and a text without words produces none.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from tillbook.llm.words import NOT_SPACE, folding, ngrams, split_words

# U+FFFF is a Unicode noncharacter, so it will never be assigned.
PADDING_TOKEN = " \uffff"


def hashed_shingles(texts: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of every shingle, including duplicates."""
    words = split_words(
        [_lowercase_and_pad(text, length) for text in texts], folding(NOT_SPACE)
    )
    hashes, starts = ngrams(words, length)
    return hashes, words.owners[starts]


def factorize_shingles(
    texts: Sequence[str], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `hashed_shingles`, but return collision-free integer codes that are only comparable within one call."""
    words = [_lowercase_and_pad(text, length).split() for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_words) for text_words in words]
    )
    encoded = pa.array(
        list(chain.from_iterable(words)), pa.string()
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    codes = word_ids
    for offset in range(1, length):
        if int(codes.max(initial=0)) * vocab_size >= 2**62:
            codes = np.unique_inverse(codes).inverse_indices
        codes = codes[:-1] * vocab_size + word_ids[offset:]
    within_text = text_indices[: len(codes)] == text_indices[length - 1 :]
    return codes[within_text], text_indices[length - 1 :][within_text]


def _lowercase_and_pad(text: str, length: int) -> str:
    num_words = len(text.split(None, length))
    return text.lower() + PADDING_TOKEN * (length - num_words if num_words else 0)
