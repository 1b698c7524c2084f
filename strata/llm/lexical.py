"""Rank documents for a set of text items by the terms they share (BM25 in whole numbers).

Terms of the items are looked up in every text once, and what is found is stored.  Then
each task takes its documents in blocks.  Bitmaps say which terms each document of the
block holds; for an item, documents that hold the same of its terms form a group.  A
group's score is bounded by its terms, so groups are taken from the highest bound down
until no other can reach the best k any more.  Items are handled in sets small enough
for a task, each with a pass of its own over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

#: Bytes as they count in terms: digits, lower-cased letters and all beyond ASCII; others part terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes split at a time, documents of a block, groups scored at a time, and terms of a set of items.
SLICE, BLOCK, GROUPS, SET_TERMS = 1 << 20, 4096, 256, 1 << 19


def term_counts(text: str | None) -> Counter:
    """How often each term stands in a text."""
    data, found, at = (text or "").encode().translate(FOLDED), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        found.update(data[at:end].split())
        at = end
    return found


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and term, once each."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, t) for i, text in zip(batch["item_id"], batch["text"]) for t in term_counts(text)]
            yield pd.DataFrame(rows, columns=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInPandas(split, f"item_id {kind}, term binary").distinct()


def found_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each text with terms: n (all its terms), and the numbers and counts of those in the vocabulary."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                counts = term_counts(text)
                if counts:
                    held = sorted((vocabulary[t], n) for t, n in counts.items() if t in vocabulary)
                    out.append((doc, counts.total(), [t for t, _ in held], [n for _, n in held]))
            yield pd.DataFrame(out, columns=["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(look_up, f"doc_id {kind}, n long, terms array<int>, counts array<long>")


class Block:
    """Documents of a block: their ids, bitmaps of the terms they hold, and what each place of a term is worth."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.size, self.width = docs["doc_id"].to_numpy(), len(docs), len(weights)
        held = docs["terms"].map(len).to_numpy()
        doc, terms = np.repeat(np.arange(len(docs)), held), np.concatenate(docs["terms"].to_numpy()).astype(np.int64)
        counts = np.concatenate(docs["counts"].to_numpy())
        length = np.array([50 + 50 * n * n_docs // n_terms for n in docs["n"].tolist()])[doc]
        worth = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length))
        #: Sorted by document and term.
        self.places, self.worth = doc * self.width + terms, worth
        self.terms, row = np.unique(terms, return_inverse=True)
        self.bitmaps = np.zeros((len(self.terms), -(-len(docs) // 8)), np.uint8)
        np.add.at(self.bitmaps.reshape(-1), row * self.bitmaps.shape[1] + doc // 8, (128 >> doc % 8).astype(np.uint8))
        self.most = np.zeros(len(self.terms), np.int64)
        np.maximum.at(self.most, row, worth)

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) that may be among the best k, given that only scores from ``least`` on count."""
        at = np.flatnonzero(np.isin(self.terms, terms))
        if not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        held = np.unpackbits(self.bitmaps[at], axis=1, count=self.size)
        masks = np.packbits(np.pad(held, ((0, -len(held) % 64), (0, 0))), axis=0).T.copy()
        masks = masks.view("<u8" if masks.shape[1] == 8 else f"V{masks.shape[1]}").ravel()
        _, first, group = np.unique(masks, return_index=True, return_inverse=True)
        bounds = self.most[at] @ held[:, first].astype(np.int64)
        order, members = np.argsort(-bounds, kind="stable"), np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        docs, scores = [], np.zeros(0, np.int64)
        for start in range(0, len(order), GROUPS):
            taken = order[start:start + GROUPS]
            taken = taken[bounds[taken] >= max(least, 1)]
            if not len(taken):
                break
            new = np.concatenate([members[ends[g - 1] if g else 0:ends[g]] for g in taken])
            docs.append(new)
            scores = np.concatenate([scores, self.scores(new, self.terms[at])])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        docs = np.concatenate(docs) if docs else np.zeros(0, np.int64)
        kept = scores >= max(least, 1)
        return docs[kept], scores[kept]

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.width + terms
        at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        return np.where(self.places[at] == wanted, self.worth[at], 0).sum(axis=1)


def ranked_set(docs: DataFrame, pairs: pd.DataFrame, k: int, schema: str) -> DataFrame:
    """The best k documents of each task for each item of one set."""
    numbers, names = pd.factorize(pairs["term"])
    found = written(found_terms(docs, {t: n for n, t in enumerate(names)}), "terms")
    n_docs, n_terms = found.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(names), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    items = [(item, np.sort(own.to_numpy())) for item, own in pd.Series(numbers).groupby(pairs["item_id"].to_numpy())]

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in items}
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = Block(batch[at:at + BLOCK], weights, n_docs, n_terms)
                for item, terms in items:
                    ids, scores = best[item]
                    rows, new = block.best(terms, k, int(scores[-1]) if len(scores) == k else 1)
                    if len(rows):
                        ids, scores = np.concatenate([ids, block.ids[rows]]), np.concatenate([scores, new])
                        order = np.lexsort((ids, -scores))[:k]
                        best[item] = ids[order], scores[order]
        for item, (ids, scores) in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return found.mapInPandas(rank, schema)


def lexical_search(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest score above 0 for each item: item_id, rank (from 1), doc_id, score.

    ``items`` and ``docs`` have whole-number ids (item_id, doc_id) and text.  Terms are
    runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.  A
    shared term counts more the fewer documents hold it, the more often it stands in the
    document, and the shorter the document is.  Equal scores go by ascending doc_id.  Rows
    with the same item_id are one item; repeated documents are ranked each for itself.
    Rows without an id, and texts that are null or have no term, take no part.  Other
    columns are left behind.
    """
    docs, pairs = docs.where("doc_id is not null"), written(item_terms(items.where("item_id is not null")), "items")
    kinds = [table.schema[c].dataType.simpleString() for table, c in ((pairs, "item_id"), (docs, "doc_id"))]
    schema = f"item_id {kinds[0]}, doc_id {kinds[1]}, score long"
    sets, found = max(-(-pairs.count() // SET_TERMS), 1), None
    for number in range(sets):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == number).toPandas()
        part = ranked_set(docs, own, k, schema)
        found = part if found is None else found.union(part)
    ranks = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", ranks).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
