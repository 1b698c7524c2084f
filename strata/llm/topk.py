"""Exact top-k search by inner product of sparse integer rows.

Term-at-a-time: a block of candidates is turned into postings by term; each query
scatters its weights times the postings into a dense array of scores, of which a
partition selection keeps the k best.  Blocks of queries meet blocks of candidates,
so no task holds more than one block of each, and a window merges their results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block: small enough that its scores stay in the processor's cache.
CANDIDATES, QUERIES = 8192, 4096


class Postings:
    """Rows and weights by term; a term that a row repeats counts with its summed weight."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray]):
        rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        terms = np.concatenate([*terms, np.zeros(0)]).astype(np.int64)
        weights = np.concatenate([*weights, np.zeros(0)]).astype(np.int64)
        order = np.lexsort((rows, terms))
        terms, rows, weights = terms[order], rows[order], weights[order]
        first = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
        self.rows, terms = rows[first], terms[first]
        self.weights = np.add.reduceat(weights, first) if len(first) else weights
        terms, starts = np.unique(terms, return_index=True)
        self.ranges = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(first)])))

    def score(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        """Fill ``scores``, one for each row, with its inner product with a query."""
        scores[:] = 0
        for term, weight in zip(terms.tolist(), weights.tolist()):
            if term in self.ranges:
                lo, hi = self.ranges[term]
                scores[self.rows[lo:hi]] += np.int64(weight) * self.weights[lo:hi]


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the earlier position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        found = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((found, -scores[found]))]


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k highest inner products: query_id, rank (from 1), id, score.

    Both tables have id, terms (array of long) and weights (array of long, as many);
    other columns are left behind.  Candidates with the query's own id are passed
    over, ties go to the smaller id, and a query with fewer than k candidates gets
    them all.  Rows with a null take no part; ids are unique.  Scores wrap like
    Spark's longs.
    """
    fields = [F.col(c) for c in ("id", "terms", "weights")]
    queries, candidates = queries.select(*fields).dropna(), candidates.select(*fields).dropna()
    across = max(1, -(-candidates.count() // CANDIDATES))
    down = max(1, -(-queries.count() // QUERIES))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = queries.withColumn("row", block(down)).withColumn("column", every(across))
    candidates = candidates.withColumn("column", block(across)).withColumn("row", every(down))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        given = given.sort_values("id", ignore_index=True)
        ids, postings = given["id"].to_numpy(), Postings(list(given["terms"]), list(given["weights"]))
        scores, out = np.zeros(len(ids), np.int64), []
        for query, terms, weights in zip(asked["id"], asked["terms"], asked["weights"]):
            postings.score(scores, terms, weights)
            found = best(scores, k + 1)
            found = found[ids[found] != query][:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[found], "score": scores[found]}))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = queries.groupBy("row", "column").cogroup(candidates.groupBy("row", "column")).applyInPandas(
        search, "query_id long, id long, score long")
    return ranked(found, k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The first k rows of each query_id by descending score, then id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
