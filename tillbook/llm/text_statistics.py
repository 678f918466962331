"""Language-independent surface features that distinguish prose from low-quality text."""

import math
import operator
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np

from tillbook.llm.words import code_points, members

# Later classes take precedence. All other characters are symbols.
CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"\p{White_Space}",
    "[.。]",
    "[,;:，、]",
    "[!?]",
)

# Smoothing terms added to the denominators, so that very short texts don't get extreme ratios by chance.
PRIOR_CHARACTERS = 50
PRIOR_WORDS = 10
PRIOR_LINES = 2


class TextStatistics(NamedTuple):
    """Character, word and line ratios of a text, plus two log-scaled length features."""

    symbols: float
    capitals: float
    digits: float
    spaces: float
    full_stops: float
    commas: float
    exclamations: float
    short_words: float
    repeated_words: float
    commonest_word: float
    stuttered_words: float
    repeated_phrases: float
    repeated_lines: float
    unfinished_lines: float
    log_word_length: float
    log_words: float


def compute_text_statistics(text: str) -> TextStatistics | None:
    """Compute statistics over the full text, or return None if it has no words."""
    words = text.lower().split()
    if not words:
        return None
    class_counts = np.bincount(
        _character_classes().take(code_points(text)),
        minlength=len(CHARACTER_CLASSES) + 1,
    )
    symbol_ratio, _, *other_ratios = class_counts / (len(text) + PRIOR_CHARACTERS)
    word_counts = Counter(words)
    word_weight = 1 / (len(words) + PRIOR_WORDS)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    line_weight = 1 / (len(lines) + PRIOR_LINES)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return TextStatistics(
        symbol_ratio,
        *other_ratios,
        short_words=np.count_nonzero(lengths <= 3) * word_weight,
        repeated_words=(len(words) - len(word_counts)) * word_weight,
        commonest_word=(max(word_counts.values()) - 1) * word_weight,
        stuttered_words=sum(map(operator.eq, words, words[1:])) * word_weight,
        repeated_phrases=(len(words[2:]) - len(set(zip(words, words[1:], words[2:]))))
        * word_weight,
        repeated_lines=(len(lines) - len(set(lines))) * line_weight,
        unfinished_lines=sum(line[-1] not in ".!?。\"'" for line in lines)
        * line_weight,
        log_word_length=math.log(lengths.mean()),
        log_words=math.log(len(words)),
    )


@cache
def _character_classes() -> np.ndarray:
    return np.max(
        [
            members(pattern) * np.uint8(class_id)
            for class_id, pattern in enumerate(CHARACTER_CLASSES, 1)
        ],
        axis=0,
    )
