"""Extract a page's text blocks (paragraphs, headings, cells), encode them as symbol streams and mark repeated ones."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import xxhash

from tillbook.llm.html_tokens import (
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    LINK,
    Token,
    tokenize,
)
from tillbook.llm.suffix_array import BOUNDARY, word_symbols
from tillbook.llm.words import NOT_SPACE, folding, mix64, split_words

SENTENCE_ENDS = tuple('.!?…。"”»')
# Blocks with at least this many characters count as prose regardless of their final punctuation.
LONG_BLOCK_LENGTH = 100
# A block with this many consecutive non-repeated words is unique to its page, regardless of its other content.
UNIQUE_RUN_LENGTH = 16


class Block(NamedTuple):
    """A paragraph, heading or cell. More than half of its words are in runs that occur on at least `pages` pages.

    `within` has the link flag if at least half the text is linked. Other flags and fields come from the longest token.
    """

    text: str
    look: str
    within: int
    article: int
    suspect: int
    pages: int = 1

    @property
    def element(self) -> str:
        return self.look.partition(".")[0]

    @property
    def is_prose(self) -> bool:
        """Whether the block looks like prose rather than a label, byline or link."""
        if self.within & LINK or self.element in HEADING_TAGS:
            return False
        return (
            self.look == "p."
            or self.text.endswith(SENTENCE_ENDS)
            or len(self.text) >= LONG_BLOCK_LENGTH
        )


def extract_blocks(page: str) -> Iterator[Block]:
    """Group tokens into blocks and collapse whitespace. Boilerplate inside a paragraph becomes a separate block."""
    tokens_by_block = defaultdict(list)
    for token in tokenize(page):
        tokens_by_block[token.block, token.within & (HEADER | FURNITURE)].append(token)
    for tokens in tokens_by_block.values():
        if text := " ".join("".join([token.text for token in tokens]).split()):
            yield _block(text, tokens)


def build_symbol_streams(pages: Sequence[str]) -> list[bytes]:
    """Encode each page as one symbol per word, hashed with its block's tag, with boundary symbols around each block."""
    blocks_by_page = [list(extract_blocks(page)) for page in pages]
    blocks = [block for page_blocks in blocks_by_page for block in page_blocks]
    words = split_words([block.text for block in blocks], folding(NOT_SPACE))
    tag_hashes = np.array(
        [xxhash.xxh3_64_intdigest(block.look) for block in blocks], np.uint64
    )
    symbols = np.insert(
        word_symbols(mix64(words.hashes + tag_hashes[words.owners])),
        words.bounds,
        BOUNDARY,
    )
    block_offsets = np.cumsum([0, *map(len, blocks_by_page)])
    return [
        symbols[first : last + 1].tobytes()
        for first, last in pairwise(words.bounds[block_offsets] + block_offsets)
    ]


def with_page_counts(blocks: list[Block], runs: Sequence[dict]) -> list[Block]:
    """Set each block's `pages` from the `find_shared_runs` output for the page's symbol stream."""
    word_counts = [block.text.count(" ") + 1 for block in blocks]
    page_counts = [1] * (sum(word_counts) + len(blocks) + 1)
    for run in sorted(runs, key=itemgetter("pages")):
        page_counts[run["position"] : run["position"] + run["tokens"]] = [
            run["pages"]
        ] * run["tokens"]
    annotated, offset = [], 1
    for block, num_words in zip(blocks, word_counts):
        block_page_counts, offset = (
            page_counts[offset : offset + num_words],
            offset + num_words + 1,
        )
        median_pages = sorted(block_page_counts)[(num_words - 1) // 2]
        is_repeat = median_pages > 1 and bytes(UNIQUE_RUN_LENGTH) not in bytes(
            count > 1 for count in block_page_counts
        )
        annotated.append(block._replace(pages=median_pages) if is_repeat else block)
    return annotated


def weighted_median(weighted_values: list[tuple[int, int]]) -> int:
    """Return the upper weighted median of (value, weight) pairs."""
    remaining = sum(weight for _, weight in weighted_values) / 2
    for value, weight in sorted(weighted_values, reverse=True):
        remaining -= weight
        if remaining <= 0:
            break
    return value


def _block(text: str, tokens: list[Token]) -> Block:
    longest, within = tokens[0], tokens[0].within
    if len(tokens) > 1:
        lengths = [len(token.text.strip()) for token in tokens]
        longest = tokens[lengths.index(max(lengths))]
        within = longest.within & ~LINK | weighted_median(
            [(token.within & LINK, length) for token, length in zip(tokens, lengths)]
        )
    return Block(text, longest.look, within, longest.article, longest.suspect)
