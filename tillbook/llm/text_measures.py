"""Exact word, symbol and repetition counts for each text in a batch, used by the quality rules.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

SPACES = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `MEASURES` over each full text, treating null as empty.

    `word_chars` counts the code points in words, `n_lines` the non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts the words covered by a repeated 5-gram, including its first occurrence.
    """
    texts = texts.fill_null("")
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), tokens.value_lengths())[lengths > 0]
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()[lengths > 0]
    n_lines, n_distinct_lines = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "word_chars": np.bincount(
            text_indices, lengths[lengths > 0], len(texts)
        ).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(
            text_indices[_in_repeated_window(word_ids, text_indices)],
            minlength=len(texts),
        ),
    }


def _count_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines), len(set(lines))


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Each window is encoded as an integer whose digits are its text index and word ids, so keys cannot collide.
    """
    window_starts = np.flatnonzero(
        text_indices[: 1 - WINDOW_WORDS] == text_indices[WINDOW_WORDS - 1 :]
    )
    window_keys = text_indices[window_starts]
    base = int(word_ids.max(initial=0)) + 1
    for offset in range(WINDOW_WORDS):
        if int(window_keys.max(initial=0)) * base >= 2**62:
            window_keys = np.unique_inverse(window_keys).inverse_indices
        window_keys = window_keys * base + word_ids[window_starts + offset]
    order = np.argsort(window_keys)
    duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = window_starts[
        np.concatenate([order[duplicates], order[duplicates + 1]])
    ]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return covered
