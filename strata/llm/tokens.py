"""Tokenise texts in Python workers, encoding each distinct word once.

Both byte-level vocabularies split a text where a non-space character meets
white space before they merge anything, so a text's ids are the ids of its
space-led words in order.  A worker keeps the words it has met.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A word of Latin letters with at most one space or line break before it and marks after it.
PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|)]*)")
#: Words a worker keeps before it starts afresh (about 200 bytes each).
WORDS_KEPT = 600_000


class WordIds(dict):
    """Ids by space-led word, each as little-endian unsigned 32-bit integers; fills itself on demand."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: number for number, t in self.tokenizer.get_added_tokens_decoder().items()}
        #: Names of special tokens stand for their ids wherever a text has them, also within a word.
        self.special = {name: np.array([number], "<u4").tobytes() for name, number in special.items()}
        self.names = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode(
            "a", add_special_tokens=False).ids
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.space = split(" a")[0][0].removesuffix("a")
        # The character by which a byte-level vocabulary writes each byte of a Latin letter.
        self.bytes = {b: split(chr(b))[0][0] for b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"}
        for c in map(chr, range(0xC0, 0x100)):
            if c not in "×÷":
                self.bytes.update(zip(c.encode(), split(c)[0][0]))

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, unit: str) -> bytes:
        plain = PLAIN.fullmatch(unit)
        if not plain:
            ids = self.encoded(unit)
        elif plain[3]:
            ids = self[plain[1] + plain[2]] + self[plain[3]]
        elif plain[1] == "\n":
            ids = self["\n"] + self[plain[2]]
        else:
            word = plain[2].lower() if self.lowers else plain[2]
            written = (self.space if plain[1] else "") + word.encode().decode("latin-1").translate(self.bytes)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(written)], "<u4").tobytes()
        self[unit] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text (null counts as empty)."""
        if len(self) > WORDS_KEPT:
            self.clear()
        text = text or ""
        if any(name in text for name in self.special):
            return b"".join(self.special.get(part) or b"".join(map(self.__getitem__, UNIT.findall(part)))
                            for part in self.names.split(text))
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """This worker's words of the vocabulary in file ``path``."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]
