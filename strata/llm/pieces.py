"""SentencePiece encoding and decoding as a weighted transducer.

The model's normaliser is compiled into rewriting arcs: the longest rule that fits at a
position is taken, and white space becomes a mark.  The pieces and the 256 byte
fallbacks are arcs too.  Composed with an input, they span a lattice over
its positions, and the shortest path in the tropical semiring is its encoding.

In a byte-pair vocabulary, an arc may follow another only if the two are what the
merges make of their joint text.  Such arcs weigh one, others infinity.  Every
prefix of a text then has exactly one path, which the merges would also find.  In a
unigram vocabulary, arcs weigh their pieces' negative log probabilities; of paths
that weigh the same, the library may take another one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: No piece has a mark after another character, so that marks begin a new word.
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
WORDS_KEPT = 700_000
#: Model types as the model file numbers them, and how far below the rarest piece unigram models score an unknown character.
UNIGRAM, BYTE_PAIR = 1, 2
USER_DEFINED = 4  # a type of piece
UNKNOWN = 10.0


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol-buffer message's fields."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at:at + size]
            at += size


def compiled_rules(packed: bytes) -> dict[str, str]:
    """All character rules of a normaliser, read from its packed trie level by level.

    The trie is an array of 32-bit units: the lowest byte (and the highest bit) label a
    unit, bit 8 says that a key ends there, and the upper bits lead to its children.
    """
    if not packed:
        return {}
    size = int.from_bytes(packed[:4], "little")
    units, texts = np.frombuffer(packed, "<u4", size // 4, 4).astype(np.int64), packed[4 + size:]

    def children(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    labels, rules = np.arange(1, 256), {}
    keys, at = [b""], children(units[:1])
    while keys:
        places = at[:, None] ^ labels
        held = units[np.minimum(places, len(units) - 1)]
        row, column = np.nonzero((places < len(units)) & (held & 0x800000FF == labels))
        unit = held[row, column]
        keys, at = [keys[r] + bytes([c + 1]) for r, c in zip(row, column)], places[row, column] ^ children(unit)
        for n in np.flatnonzero(unit >> 8 & 1):
            start = int(units[at[n]] & 0x7FFFFFFF)
            rules[keys[n].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return rules


class Normaliser:
    """Rewrites a text by the rules of a model: characters, white space and the mark in front."""

    def __init__(self, spec: bytes):
        parts = dict(fields(spec))  # 2: character rules, 3 to 5: switches, on by default
        self.front, self.tidy = MARK * parts.get(3, 1), bool(parts.get(4, 1))
        self.rules = compiled_rules(parts.get(2, b""))
        self.longest = max(map(len, self.rules), default=0)
        alone = "".join({key for key in self.rules if len(key) == 1})
        starts, seconds = ("".join({key[at] for key in self.rules if len(key) > 1}) for at in (0, 1))
        some = [f"[{re.escape(alone)}]"] * bool(alone) + [f"[{re.escape(starts)}](?=[{re.escape(seconds)}])"] * bool(starts)
        #: Where a rule may begin.
        self.places = re.compile("|".join(some)) if some else None
        if not parts.get(5, 1):
            raise ValueError("needs a model that marks white space")

    def rewritten(self, text: str) -> str:
        out, at = [], 0
        while found := self.places.search(text, at):
            start = found.start()
            keys = (text[start:start + n] for n in range(self.longest, 0, -1))
            key = next((key for key in keys if key in self.rules), None)
            out += text[at:start], text[start] if key is None else self.rules[key]
            at = start + len(key or " ")
        return "".join(out) + text[at:]

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self.places:
            text = self.rewritten(text)
        if not self.tidy:
            return self.front + text.replace(" ", MARK)
        return (self.front + re.sub("  +", " ", text).strip(" ").replace(" ", MARK)).rstrip(MARK)


class Transducer(dict):
    """Piece ids by marked word, as little-endian unsigned 32-bit integers; fills itself on demand."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.arcs = {model.id_to_piece(i): i for i in ids if not model.is_byte(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.arcs.items()}
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.longest = max(map(len, self.arcs))
        self.bytes = [b""] * model.vocab_size()  # what each id writes
        for piece, i in self.arcs.items():
            self.bytes[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.byte.items():
            self.bytes[i] = bytes([byte])
        # Marks that no piece has after a letter: the merges never cross that place.
        joined = {b for piece in self.arcs for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.marks = "".join(set(".,;:!?|#$%&*)") - joined)
        self.follows: dict[tuple[str, str], bool] = {}
        parts = {1: [], 2: [], 3: []}  # pieces, how it was trained, the normaliser
        for number, value in fields(model.serialized_model_proto()):
            parts.setdefault(number, []).append(value)
        trained = dict(fields(b"".join(parts[2])))
        self.kind = trained.get(3, UNIGRAM)
        self.normalise = Normaliser(b"".join(parts[3]))
        self.unknown = min(self.scores.values()) - UNKNOWN
        if self.kind not in (UNIGRAM, BYTE_PAIR):
            raise ValueError("needs a byte-pair or unigram model")
        if len(self.byte) < 256 or trained.get(24) or any(MARK in piece.lstrip(MARK) for piece in self.arcs) or any(
                dict(fields(piece)).get(3) == USER_DEFINED for piece in parts[1]):
            raise ValueError("needs a model with byte fallback, marks before words, no piece across words and none defined by users")

    def merged(self, text: str) -> list[str]:
        """What the merges make of a short text: the best-scored neighbours join first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def allowed(self, before: str, piece: str) -> bool:
        """Whether the arc of ``piece`` weighs one, not infinity, after that of ``before``."""
        joint = before + piece  # two pieces that make a third would have been merged
        found = self.follows[before, piece] = (not before or joint not in self.arcs) and self.merged(joint) == (
            [before, piece] if before else [piece])
        return found

    def lightest(self, word: str) -> tuple[list[str], list[int]]:
        """For each position of a word, the last piece of the best-scored path to it and where that piece starts."""
        best, last, back = [0.0] + [-inf] * len(word), [""] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                score = best[start] + self.scores.get(piece, self.unknown if end - start == 1 else -inf)
                if score > best[end]:
                    best[end], last[end], back[end] = score, piece, start
        return last, back

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.marks)
        if stem != word and stem[-1:].isalpha():
            ids = self[word] = self[stem] + self[word[len(stem):]]
            return ids
        arcs, follows, longest = self.arcs, self.follows, self.longest
        last, back = [""] * (len(word) + 1), [0] * (len(word) + 1)  # of the shortest path to each position
        if self.kind == UNIGRAM:
            last, back = self.lightest(word)
        for end in range(1, len(word) + 1) if self.kind == BYTE_PAIR else ():
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                piece = word[start:end]
                if piece in arcs or end - start == 1:
                    before = last[start]
                    fits = follows.get((before, piece))
                    if self.allowed(before, piece) if fits is None else fits:
                        last[end], back[end] = piece, start
                        break  # the only path of finite weight
        path, at = [], len(word)
        while at:
            piece = last[at]
            path.append([arcs[piece]] if piece in arcs else [self.byte[b] for b in piece.encode("utf-8", "replace")])
            at = back[at]
        self[word] = ids = np.array([i for part in reversed(path) for i in part], "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > WORDS_KEPT:
            self.clear()
        if len(self.follows) > WORDS_KEPT:
            self.follows.clear()
        return b"".join(map(self.__getitem__, WORD.findall(self.normalise(text))))

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the mark that the normaliser put in front."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" " * len(self.normalise.front))


_loaded: dict[str, Transducer] = {}


def transducer(path: str) -> Transducer:
    """This worker's transducer of the model in file ``path``."""
    if path not in _loaded:
        _loaded[path] = Transducer(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ids (array of int) of each whole text; a null text counts as empty and gives no ids.

    Repeated rows and ids each get a row; other columns are left behind.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = transducer(model)
        return pd.Series([np.frombuffer(encoder.encode(text or ""), "<i4") for text in texts])

    return docs.select(id_col, encode(F.col(text_col)).alias("ids"))


def decode_ids(encoded: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the texts of its ids as ``text``; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        decoder = transducer(model)
        return pd.Series([decoder.decode(np.asarray([] if ids is None else ids, "<u4").tobytes()) for ids in rows])

    return encoded.withColumn("text", decode(F.col(ids_col)))


def round_trips(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and decode it again: id, n_pieces, ids_crc32, n_chars, restored.

    ``restored`` tells whether the text came back; a text that holds the white-space
    mark itself gets spaces for it, and what a model's normaliser changed stays changed.
    """

    @F.pandas_udf("n_pieces long, ids_crc32 long, n_chars long, restored boolean")
    def both(texts: pd.Series) -> pd.DataFrame:
        coder, rows = transducer(model), []
        for text in texts:
            text = text or ""
            ids = coder.encode(text)
            rows.append((len(ids) // 4, zlib.crc32(ids), len(text), coder.decode(ids) == text))
        return pd.DataFrame(rows, columns=["n_pieces", "ids_crc32", "n_chars", "restored"])

    return docs.select(id_col, both(F.col(text_col)).alias("found")).select(id_col, "found.*")
