"""Encode texts with a per-word cache, so that the tokenizer only runs on cache misses.

This is exact for byte-level tokenizers. They always start a new token where whitespace follows non-whitespace and where
a full stop or comma follows a letter, and texts are only split at those points. Words are stored in flat arrays rather
than as Python objects, using about 40 bytes per word including its token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import HASH_BASE, mix64

MAX_REMEMBERED_BYTES = 2**26
SLOT_BITS = 23
WORDS_PER_STRING = 200

# Matches words that can be concatenated without tokens merging across their boundaries.
JOINABLE_PATTERN = r"(?s)^[ \n].*[^\pZ\pC]$"


class WordTokenCache:
    """A cache of token ids by word.

    `encode_strings` returns the concatenated ids of a list of strings, and `token_sizes` maps ids to lengths in bytes.
    """

    def __init__(
        self, encode_strings: Callable[[list[str]], np.ndarray], token_sizes: np.ndarray
    ):
        self._encode_strings = encode_strings
        self._token_sizes = token_sizes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        if self._words.n_bytes + self._ids.n_bytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words, first_word_indices = _split_into_words(
            texts.fill_null("").cast(pa.string())
        )
        dict_encoded = words.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        id_lists = self._ids.as_lists().take(entries).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(first_word_indices), id_lists.values
        )

    def _forget(self) -> None:
        self._words, self._ids = AppendableColumn(), AppendableColumn()
        self._entry_in_slot = np.zeros(2**SLOT_BITS, np.int32)

    def _entries(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, encoding and adding any misses. Slots can collide, so hits are verified."""
        slots = _hash_words(words) >> (64 - SLOT_BITS)
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.as_strings().take(entries), words)
        )
        if len(misses):
            joinable = np.asarray(
                pc.match_substring_regex(words.take(misses), JOINABLE_PATTERN)
            )
            misses = np.concatenate([misses[joinable], misses[~joinable]])
            entries[misses] = self._entry_in_slot[slots[misses]] = len(
                self._words
            ) + np.arange(len(misses))
            self._learn(words.take(misses), joinable.sum())
        return entries

    def _learn(self, words: pa.StringArray, n_joinable: int) -> None:
        """Encode the words as a few concatenated strings, then split and cache the ids per word by byte offset."""
        content, offsets = get_string_buffers(words)
        chunk_offsets = np.concatenate(
            [offsets[:n_joinable:WORDS_PER_STRING], offsets[n_joinable:]]
        )
        ids = self._encode_strings(
            _strings_from_buffers(content, chunk_offsets).to_pylist()
        )
        self._words.extend(content, offsets[1:])
        self._ids.extend(
            ids.astype(np.int32),
            np.searchsorted(np.cumsum(self._token_sizes[ids]), offsets[1:], "right"),
        )


class AppendableColumn:
    """An append-only column of strings or id lists in Arrow's memory layout. Row 0 is empty."""

    def __init__(self) -> None:
        self._values = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def n_bytes(self) -> int:
        return len(self._values) + len(self._offsets)

    def extend(self, values: np.ndarray, ends: np.ndarray) -> None:
        self._offsets += (
            (len(self._values) // values.itemsize + ends).astype(np.int32).tobytes()
        )
        self._values += values.tobytes()

    def as_strings(self) -> pa.StringArray:
        return _strings_from_buffers(
            np.frombuffer(self._values, np.uint8),
            np.frombuffer(self._offsets, np.int32),
        )

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.frombuffer(self._offsets, np.int32),
            np.frombuffer(self._values, np.int32),
        )


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's UTF-8 data buffer and zero-based offsets, including the final end offset."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(content: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words of all texts as a zero-copy view, and the index of each text's first word."""
    content, offsets = get_string_buffers(texts)
    breaks = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    last, second_last, third_last = (
        content.take(breaks - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with 0xC2, or three bytes starting with 0xE1 to 0xE3.
    may_follow_space = (
        (last <= ord(" "))
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_punct = (content == ord(".")) | (content == ord(","))
    is_letter = (content >= ord("a")) & (content <= ord("z"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_punct[1:]
    is_boundary[breaks[~may_follow_space]] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return _strings_from_buffers(content, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Hash each word by its length and its first, middle and last eight bytes."""
    content, offsets = get_string_buffers(words)
    byte_windows = np.ndarray(len(content), "<u8", np.pad(content, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    max_offsets = np.maximum(lengths - 8, 0)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for window_offset in (0, max_offsets // 2, max_offsets):
        hashes = mix64(
            hashes * HASH_BASE
            + (byte_windows[offsets[:-1] + window_offset] << excess_bits)
        )
    return hashes
