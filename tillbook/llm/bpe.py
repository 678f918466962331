"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

Merges are applied using the segment trees in `merge_trees`. The library is used only to classify characters as
letters or numbers, because that depends on the Unicode version it was built with.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tillbook.llm.merge_trees import MergeTable
from tillbook.llm.tasks import make_batch_udf, arrow_to_strings
from tillbook.llm.token_ids import to_id_arrays
from tillbook.llm.word_memory import WordTokenCache, get_string_buffers
from tillbook.llm.words import code_points, concat_ranges

# Unicode whitespace characters.
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SURROGATES = range(0xD800, 0xE000)


def with_token_ids(
    docs_df: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add `ids`, the token ids of the full `text`. Special tokens that appear in the text are mapped to their ids.

    Rows are encoded independently, regardless of id or length. Null and empty texts have no tokens. Other columns pass
    through, but an existing `ids` column is replaced. With `verify`, the same task runs a round-trip check and fails if
    the ids don't decode to the original text. Empty input produces empty output.
    """
    vocab_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def bpe_encode(texts: pa.Array) -> pa.Array:
        ids = vocab_bc.value.encode(texts)
        if verify and list(
            map(vocab_bc.value.spellings.decode, to_id_arrays(ids))
        ) != arrow_to_strings(texts):
            raise ValueError(
                "the vocabulary does not decode its own tokens to the same text"
            )
        return ids

    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every expression that uses `ids`.
    encode_udf = make_batch_udf(
        docs_df.sparkSession, bpe_encode, "array<int>"
    ).asNondeterministic()
    return docs_df.withColumn("ids", encode_udf("text"))


def with_decoded_text(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the text decoded from `ids`, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes_bc = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.spellings
    )

    def bpe_decode(id_lists: pa.Array) -> list[str]:
        return [token_bytes_bc.value.decode(ids) for ids in to_id_arrays(id_lists)]

    return encoded_df.withColumn(
        "decoded", make_batch_udf(encoded_df.sparkSession, bpe_decode, "string")("ids")
    )


@dataclass(frozen=True)
class TokenBytes:
    """The bytes of all tokens, concatenated in token id order."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: dict[int, bytes]) -> TokenBytes:
        ordered_tokens = [
            tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)
        ]
        lengths = np.array([len(token) for token in ordered_tokens])
        return cls(
            np.frombuffer(b"".join(ordered_tokens), np.uint8),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self.starts))]
        content = self.content.take(
            concat_ranges(self.starts.take(valid_ids), self.lengths.take(valid_ids))
        )
        return content.tobytes().decode(errors="replace")


@dataclass
class Vocabulary:
    """A byte-level BPE model. Merges apply only within each match of the pre-tokenizer regex `piece`."""

    piece: re.Pattern
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[str, int]
    spellings: TokenBytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a `tokenizers` JSON file. Raise ValueError if it is not plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            not is_plain_byte_level(config)
            or model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        alphabet = _build_byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            ids[token]: bytes(map(char_to_byte.get, token))
            for token in ids
            if token not in special_ids
        }
        return cls(
            piece=_build_pretokenizer_pattern(),
            byte_ids=np.array([ids[character] for character in alphabet]),
            merges=MergeTable(
                ranks={
                    (ids[left], ids[right]): rank
                    for rank, (left, right) in enumerate(merge_pairs)
                },
                results=[ids[left + right] for left, right in merge_pairs],
            ),
            special_ids=special_ids,
            spellings=TokenBytes.of(
                tokens
                | {token_id: token.encode() for token, token_id in special_ids.items()}
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memory.encode(texts)

    @cached_property
    def _memory(self) -> WordTokenCache:
        return WordTokenCache(self._encode_strings, self.spellings.lengths)

    @cached_property
    def _special_token(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _encode_strings(self, strings: list[str]) -> np.ndarray:
        """Encode strings to token ids. Each special token uses a one-byte placeholder so that it is never merged."""
        pretokens, special_ids_by_index = [], {}
        for string in strings:
            for part in self._special_token.split(string):
                if part in self.special_ids:
                    special_ids_by_index[len(pretokens)] = self.special_ids[part]
                    pretokens.append(" ")
                else:
                    pretokens += self.piece.findall(part)
        content, offsets = get_string_buffers(pa.array(pretokens, pa.string()))
        symbols = self.byte_ids[content]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        return self.merges.apply(symbols, offsets)


def is_plain_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenisation of unmodified text, which lets words be encoded independently."""
    pretokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not (
            pretokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            re.search(f"[{WHITESPACE_CHARS}.,]", token["content"])
            for token in added_tokens
        )
    )


@cache
def _build_pretokenizer_pattern() -> re.Pattern:
    """Build the regex that splits text before merging: contractions, letters, numbers, other symbols and whitespace."""
    letters = _build_character_class("L")
    numbers = _build_character_class("N")
    runs = f" ?[{letters}]+| ?[{numbers}]+| ?[^{WHITESPACE_CHARS}{letters}{numbers}]+"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d|{runs}|[{WHITESPACE_CHARS}]+(?![^{WHITESPACE_CHARS}])|[{WHITESPACE_CHARS}]+"
    )


def _build_character_class(category: str) -> str:
    """Build the regex character ranges for a Unicode category, as defined by the `tokenizers` library."""
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    codes = code_points(
        Replace(Regex(rf"\P{{{category}}}+"), "").normalize_str(all_chars)
    )
    return "".join(
        f"{chr(run[0])}-{chr(run[-1])}"
        for run in np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]
