"""Extract words and word n-grams from a batch of texts as flat arrays of 64-bit hashes."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

# Word character classes. `NOT_SPACE` matches the characters that `str.split` keeps.
LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
NOT_SPACE = r"[^\p{White_Space}\x1c-\x1f]"

# Combining accents and invisible characters such as the soft hyphen; and the scripts that are written without spaces.
IGNORABLE_CHARACTERS = r"[\p{Script=Inherited}\p{Cf}]"
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Folding table markers: a flag for characters that form a word on their own, and a sentinel for characters to skip.
STANDALONE_FLAG = 2**30
IGNORED_FLAG = 2**31

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def members(characters: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.zeros(len(all_code_points), bool)
    for match in regex.finditer(
        f"{characters}+", all_code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = True
    return table


@cache
def folding(characters: str) -> np.ndarray:
    """Build a case-folding table: characters in the class map to their lowercase code point plus 1, others to 0."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    for code in np.flatnonzero(members(r"\p{Changes_When_Lowercased}")):
        table[code] = ord(chr(code).lower()[0]) + 1
    return table * members(characters)


@cache
def loose_folding() -> np.ndarray:
    """Build a `folding` table for letters and digits that also ignores `IGNORABLE_CHARACTERS` and character width.

    Each character in `UNSPACED_SCRIPTS` is treated as a separate word.
    """
    case_table = folding(LETTERS_AND_DIGITS)
    is_ignorable = members(IGNORABLE_CHARACTERS)
    table = case_table.copy()
    for code in np.flatnonzero(
        members(r"\P{Decomposition_Type=None}") & (case_table != 0)
    ):
        base_codes = [
            part
            for part in map(ord, unicodedata.normalize("NFKD", chr(code)))
            if not is_ignorable[part]
        ]
        if len(base_codes) == 1:
            table[code] = case_table[base_codes[0]]
    table[members(UNSPACED_SCRIPTS) & (table != 0)] |= STANDALONE_FLAG
    table[is_ignorable] = IGNORED_FLAG
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * HASH_BASE
    values = (values ^ (values >> 29)) * HASH_BASE
    return values ^ (values >> 32)


def split_words(texts: Sequence[str], folding_table: np.ndarray) -> WordBatch:
    """Split texts into words using `folding_table`. Starts and ends are code point offsets into the original text."""
    codes = folding_table.take(code_points(" ".join(["", *texts, ""])))
    if len(ignored := np.flatnonzero(codes == IGNORED_FLAG)):
        codes = np.delete(codes, ignored)
    in_word = codes != 0
    joinable = in_word & (codes < STANDALONE_FLAG)
    is_boundary = ~(joinable[:-1] & joinable[1:])
    starts, ends = (
        np.flatnonzero(is_boundary & in_word[1:]) + 1,
        np.flatnonzero(is_boundary & in_word[:-1]) + 1,
    )
    # Polynomial hash: weight each character by its position in the batch, then rebase to the start of its word.
    weighted = np.cumprod(np.broadcast_to(HASH_BASE, len(codes)))
    weighted *= codes
    inverse_powers = np.cumprod(
        _INVERSE_HASH_BASE ** np.diff(starts, prepend=0).astype(np.uint64)
    )
    hashes = mix64(np.add.reduceat(weighted, starts) * inverse_powers)

    if len(ignored):
        gaps = ignored - np.arange(len(ignored))
        starts, ends = (
            offsets + np.searchsorted(gaps, offsets, "right")
            for offsets in (starts, ends)
        )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return WordBatch(
        hashes,
        text_indices,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        bounds,
    )


def ngrams(
    words: WordBatch, length: int, skip: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of every n-gram of `length` words. N-grams never span texts.

    `skip` words are skipped before the last word, forming a skip-gram. Different `skip` values give different hashes.
    """
    span = length - 1 + skip
    count = max(len(words.hashes) - span, 0)
    hashes = words.hashes[:count] + np.uint64(skip)
    for offset in [*range(1, length - 1), span][: length - 1]:
        hashes = hashes * HASH_BASE + words.hashes[offset : offset + count]
    starts = np.flatnonzero(words.owners[:count] == words.owners[span:])
    return mix64(hashes[starts]), starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
