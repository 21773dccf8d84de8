"""Token ids of whole texts, worked out once per distinct word."""

from __future__ import annotations

import string
import unicodedata
from array import array
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

PUNCTUATION = string.punctuation.encode()

# Words a task remembers the ids of; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000

# Byte-level vocabularies spell visible Latin-1 characters as themselves and the other bytes as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SPELLING = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordIds(dict):
    """Numbers of words (bytes without white space), given on first use; their token ids lie in one array.

    For tokenizers that drop white space and split letters from punctuation, such as BPE
    vocabularies with word ends: there a text's ids are its words' ids in a row.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.stops = array("I"), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        ids = self._tokenize(word)
        self[word] = number = len(self.stops) - 1
        self.ids.extend(ids)
        self.stops.append(len(self.ids))
        return number

    def of_word(self, word: bytes) -> array:
        number = self[word]
        return self.ids[self.stops[number] : self.stops[number + 1]]

    def _tokenize(self, word: bytes) -> Sequence[int]:
        stem = word if b"<|" in word else word.rstrip(PUNCTUATION)  # control tokens stay in one piece
        letters = stem.decode()
        if stem and len(stem) < len(word) and letters[-1].lower()[-1].isalpha():  # a capital may end in a loose accent
            return self.of_word(stem) + self.of_word(word[len(stem) :])
        low = letters.lower()
        if len(stem) == len(word) and low.isalpha() and "Σ" not in letters and unicodedata.is_normalized("NFC", letters):
            spelt = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_SPELLING)
            return [t.id for t in self.tokenizer.model.tokenize(spelt)]
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts in them, with the end of the last."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        raw = [t.encode() for t in texts]
        words = [(r if b"<|" in r else r.lower()).split() for r in raw]  # control tokens are spelt in lower case
        counts = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        ids, stops = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.stops, np.int64)
        lengths = stops[numbers + 1] - stops[numbers]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat(stops[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
        return ids[places], ends[np.concatenate(([0], np.cumsum(counts)))]
