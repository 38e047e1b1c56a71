"""Encode texts with a ``tokenizers`` model whose pre-tokenizer drops white space."""

from __future__ import annotations

from struct import pack

import numpy as np


class WordIds(dict):
    """Token ids (serialized) of words, filled as words are met and emptied when full.

    White space separates tokens in such a model, so a text's ids are those of
    its space-separated parts, one after the other.
    """

    def __init__(self, model: str, limit: int = 1_200_000) -> None:
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer, self.limit = Tokenizer.from_str(model), limit
        self.tokenizer.encode_special_tokens = True
        self.dtype, self.code = ("<u2", "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")

    def __missing__(self, word: str) -> bytes:
        # A full stop or comma after a letter is a word of its own, unless the letter ends in an accent once lower-cased.
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha() and word[-2].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and not word.islower() and word.lower() != word and self.lower_case:
            ids = self[word.lower()]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = pack(f"<{len(found)}{self.code}", *found)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self[""] = b""
            self[word] = ids
        return ids

    @property
    def lower_case(self) -> bool:
        """Whether the model takes words in lower case."""
        if not hasattr(self, "_lower"):
            self._lower = self.tokenizer.normalizer.normalize_str("Ab") == "ab"
        return self._lower

    def encode(self, text: str | None) -> np.ndarray:
        parts = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), dtype=self.dtype)
