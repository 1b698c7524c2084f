"""Tell a text's language by multinomial naive Bayes over hashed character n-grams.

Workers count n-grams by language, Spark adds the counts up, and the table of log
probabilities (languages x buckets) is small enough to send to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets, as a power of two, and the lengths of the n-grams counted.
BITS = 15
LENGTHS = (2, 3)
#: Spreads by which a text's mean may fall below the usual one, and what is added over the root of its n-grams.
FAR, CHANCE = 1.0, 10.0
#: Characters looked at together; longer texts take several turns.
BLOCK = 1 << 20


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of the n-grams of the lower-cased letters of many texts, with a space for anything else."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(text) for text in lowered])
    for at in range(0, len(codes), BLOCK):
        block = codes[at:at + BLOCK + max(LENGTHS) - 1]
        block = np.where(letters()[block], block, np.uint32(32))
        places = np.arange(at, min(at + BLOCK, len(codes)))
        owner = np.searchsorted(ends, places, "right")
        for n in LENGTHS:
            gram = block[:max(len(block) - n + 1, 0)].copy()
            for k in range(1, n):
                gram = gram * np.uint32(0x01000193) ^ block[k:len(block) - n + 1 + k]
            gram = gram[:BLOCK]  # the n-grams that start in this block
            whole = places[:len(gram)] + n <= ends[owner[:len(gram)]]  # and end in their text
            yield owner[:len(gram)][whole], ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))[whole]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text[:200])) or any(map(str.isalpha, text[200:]))


@dataclass
class LanguageModel:
    """Languages in order of name; their log shares; log probabilities by language and bucket.

    ``usual`` and ``spread`` are the mean and the standard deviation of the log
    probability of one n-gram in a text of each language.
    """

    languages: list[str]
    shares: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def judged(self, texts: pd.Series) -> pd.DataFrame:
        """For each text: its likeliest language (ties: first by name), that one's posterior, and how far it reads unlike it.

        ``below`` is by how much the mean log probability of the text's n-grams falls
        below the language's usual one, in what is allowed for a text of its length.
        Without a letter, or without any language, it is "und", 0 and infinity.
        """
        found = pd.DataFrame({"lang_pred": "und", "score": 0.0, "below": np.inf}, index=texts.index)
        told = texts[[bool(self.languages) and bool(t) and has_letter(t) for t in texts]]
        if told.empty:
            return found
        # The batch is a sparse matrix of texts and buckets, multiplied by the log probabilities.
        odds, n = np.tile(self.shares, (len(told), 1)), np.zeros(len(told), np.int64)
        for owner, grams in buckets(told.tolist()):
            n += np.bincount(owner, minlength=len(told))
            for language in range(len(self.languages)):
                odds[:, language] += np.bincount(owner, self.weights[language][grams], len(told))
        best, row, n = odds.argmax(axis=1), np.arange(len(told)), np.maximum(n, 1)
        lacking = self.usual[best] - (odds[row, best] - self.shares[best]) / n
        found.loc[told.index, "lang_pred"] = np.array(self.languages, object)[best]
        found.loc[told.index, "score"] = 1 / np.exp(odds - odds[row, best][:, None]).sum(axis=1)
        found.loc[told.index, "below"] = lacking / (self.spread[best] * (FAR + CHANCE / n ** 0.5))
        return found


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a label and a text; with none, the model answers "und" to all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, n in seen.items():
                yield pd.DataFrame({"lang": lang, "bucket": np.flatnonzero(n), "n": n[n > 0]})
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in seen and len(seen) >= 100:
                    yield from rows()
                n = seen.setdefault(lang, np.zeros((1 << BITS) + 1, np.int64))
                n[-1] += 1  # the last place counts texts
                for _, grams in buckets([text]):
                    n[:-1] += np.bincount(grams, minlength=1 << BITS)
        yield from rows()

    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most languages x buckets rows; more than Spark's result limit fails here
    languages = sorted(found["lang"].unique())
    table = np.zeros(((1 << BITS) + 1, len(languages)))
    table[found["bucket"].to_numpy(int), np.searchsorted(languages, found["lang"])] = found["n"]
    texts, grams = table[-1], table[:-1] + 0.5
    chances = grams / grams.sum(axis=0)
    weights = np.log(chances)
    usual = (chances * weights).sum(axis=0)
    spread = np.sqrt((chances * (weights - usual) ** 2).sum(axis=0))
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.ascontiguousarray(weights.T), usual, spread)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return sent.value.judged(texts)[["lang_pred", "score"]]

    sent = SparkSession.active().sparkContext.broadcast(model)  # languages x buckets, whatever the corpus
    return predict(text)


def known(text: Column, model: LanguageModel, sure: float) -> Column:
    """Whether a text is in one of the learned languages, and in which is clear.

    The posterior only weighs the learned languages against each other.  A text in none
    of them shows in n-grams that are rare in the likeliest one too.
    """

    @F.pandas_udf("boolean")
    def know(texts: pd.Series) -> pd.Series:
        found = sent.value.judged(texts)
        return (found["score"] >= sure) & (found["below"] <= 1)

    sent = SparkSession.active().sparkContext.broadcast(model)
    return know(text)


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a row is kept from learning: one fold in ``folds``, by the checksum of its id as text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds == 0
