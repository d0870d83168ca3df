"""Token ids of whole texts for tokenizers that drop white space."""

from __future__ import annotations

import json
import string
import unicodedata
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Characters that ``str.split`` takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Marks that never join the letters before them in one token.
SIDE_MARKS = string.punctuation


def _byte_alphabet() -> dict[int, str]:
    """The visible character that stands for each byte: itself if printable in Latin-1, else the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts word by word with a BPE tokenizer whose words never span white space.

    The ids equal those of encoding the whole text.  Words that were met are
    kept, and so are their stems: ``Word``, ``word,`` and ``word`` are
    tokenised once.  Of the rare ones only the last ``most_words`` or so stay,
    so memory stays bounded however many words a corpus has.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 300_000):
        with open(tokenizer_file, encoding="utf-8") as source:
            text = source.read()
        if json.loads(text)["pre_tokenizer"]["pretokenizers"][0]["behavior"] != "Removed":
            raise ValueError("this tokenizer keeps white space, so its words depend on each other")
        self.tokenizer, self.most_words = Tokenizer.from_str(text), most_words
        self.model, self.alphabet = self.tokenizer.model, _byte_alphabet()
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, stem: str) -> bytes:
        """The ids of lower-case letters: one unit of the tokenizer, so its normalisation and splitting can be skipped."""
        found = self.stems.get(stem)
        if found is None:
            units = stem if stem.isascii() else unicodedata.normalize("NFC", stem).encode().decode("latin-1").translate(self.alphabet)
            self.stems[stem] = found = array("I", [t.id for t in self.model.tokenize(units)]).tobytes()
        return found

    def _learn(self, word: str) -> bytes:
        core = word.rstrip(SIDE_MARKS)
        plain = core.lower()
        if not plain.isalpha() or not core.isascii() and max(core) >= "Ͱ":
            return self._ids(word)
        stem = self._stem(plain)
        return stem + self.encode_word(word[len(core):]) if len(core) < len(word) else stem

    def encode_word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self.older.get(word)
            self.words[word] = found = self._learn(word) if found is None else found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null text has none."""
        if not text:
            return np.empty(0, np.uint32)
        if any(mark in text for mark in SEPARATORS):
            return np.frombuffer(self._ids(text), np.uint32)
        if len(self.words) > self.most_words:
            self.words, self.older = {}, self.words
        if len(self.stems) > 2 * self.most_words:
            self.stems = {}
        known, learn = self.words.get, self.encode_word
        return np.frombuffer(b"".join([known(w) or learn(w) for w in text.split()]), np.uint32)


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a worker process share, with the words it has met."""
    return WordEncoder(tokenizer_file)
