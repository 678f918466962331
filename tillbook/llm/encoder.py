"""A wrapper around a `tokenizers` tokenizer for use inside Spark tasks."""

import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.bpe import is_plain_byte_level
from tillbook.llm.tasks import arrow_to_strings
from tillbook.llm.word_memory import WordTokenCache


@dataclass
class Encoder:
    """Encodes text without special tokens, truncation or padding. Serialized as the tokenizer's JSON `definition`."""

    definition: str

    @property
    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, using a word cache if the tokenizer encodes words independently."""
        if self._memory:
            return self._memory.encode(texts)
        return pa.array(map(self._ids, arrow_to_strings(texts)), pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library must not start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> WordTokenCache | None:
        if not is_plain_byte_level(json.loads(self.definition)):
            return None
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        byte_lengths = np.zeros(self.highest_id + 1, np.int64)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        for token, token_id in self._tokenizer.get_vocab().items():
            byte_lengths[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
        return WordTokenCache(
            lambda strings: np.concatenate([self._ids(string) for string in strings]),
            byte_lengths,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
