"""Approximate nearest neighbours by inner product: probed lists, scanned by blocks of dimensions.

Vectors are dealt to lists by their nearest centre.  A query scans the lists nearest
to it.  Vectors and queries are rotated at random, so that the distance over the
first dimensions estimates the whole; after each block of dimensions, a test drops
candidates that are very unlikely to reach the k best.  What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.topk import ranked

#: Rows of the sample that the centres are fitted on, those of them that recall is measured with, and rows that one task scans at most.
SAMPLE, PROBES, CELL = 20_000, 512, 4096
#: Dimensions of a block, and how many standard errors a candidate may look too far away.
STEP, TRUST = 32, 2.1


def fitted_centres(sample: np.ndarray, lists: int, turns: int = 12, seed: int = 7) -> np.ndarray:
    """Centres of a sample by Lloyd's algorithm."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(turns):
        near = nearest(sample, centres, 1)[:, 0]
        for c in range(len(centres)):
            if (near == c).any():
                centres[c] = sample[near == c].mean(axis=0)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The n nearest centres of each vector, nearest first."""
    far = (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def aimed(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries as points among the lifted vectors."""
    return np.column_stack([queries * (longest / np.linalg.norm(queries, axis=1))[:, None], np.zeros(len(queries))])


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more dimension, in which all vectors get the same length: the nearest then has the largest inner product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, longest: float, k: int, recall: float) -> int:
    """How many of the lists nearest to a query hold the share ``recall`` of its k nearest, measured within a sample.

    Within the whole table the k nearest are nearer still, so there the share is no smaller.
    """
    home, asked = nearest(lifted(sample, longest), centres, 1)[:, 0], sample[:PROBES]
    score = asked @ sample.T
    score[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-score, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    order = np.argsort(nearest(aimed(asked, longest), centres, len(centres)), axis=1)
    return int(np.quantile(np.take_along_axis(order, home[best], axis=1), recall, method="higher")) + 1


def scan(aim: np.ndarray, vectors: np.ndarray, far: np.ndarray, k: int) -> np.ndarray:
    """Positions that may be among the k nearest; ``far`` has the squared distances over the first block."""
    size, alive = vectors.shape[1], np.arange(len(vectors))
    if len(vectors) <= k:
        return alive
    # Of the rows that look nearest, the k-th sets the bound that all others must meet.
    close = np.argpartition(far, min(4 * k, len(far) - 1))[:4 * k]
    bound = np.partition(((vectors[close] - aim) ** 2).sum(axis=1), k - 1)[k - 1]
    for seen in range(STEP, size + STEP, STEP):
        slack = (1 + TRUST / np.sqrt(seen)) ** 2 * seen / size if seen < size else 1
        keep = far <= bound * slack + 1e-9
        alive, far = alive[keep], far[keep]
        if seen >= size or len(alive) <= k:
            break
        part = vectors[alive, seen:seen + STEP] - aim[seen:seen + STEP]
        far = far + np.einsum("ij,ij->i", part, part)
    return alive


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, lists: int | None = None,
                       recall: float = 0.96) -> DataFrame:
    """Each query's k largest inner products found: query_id, rank (from 1), id, score.

    Both tables have id (long) and vector (array of float or double); other columns
    are left behind.  There are ``lists`` lists (default: one for each 4096 vectors, at most
    1024).  A query scans as many of the nearest as hold the share ``recall`` of the k
    best, measured within the sample that the lists are fitted on, and more if those hold
    fewer than k others: few lists where vectors form clear groups, most of them where
    they don't.  Ids are unique, and a query passes over its own.  Vectors that are null,
    zero, of another length than most, or hold null or non-finite parts take no part.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    vectors, queries = (t.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable)
                        for t in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    total, size, longest = vectors.agg(F.count("*"), F.mode(F.size("vector")), F.sqrt(F.max(square))).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    vectors, queries = (t.where(F.size("vector") == size) for t in (vectors, queries))

    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, SAMPLE / total) * (1 << 30))
    sample = vectors.where(share).select("vector").toPandas()["vector"]  # about SAMPLE rows
    if sample.empty:
        sample = vectors.select("vector").limit(SAMPLE).toPandas()["vector"]
    sample = np.stack(sample)
    centres = fitted_centres(lifted(sample, longest), lists or min(1024, max(1, total // CELL)))
    probed = lists_to_probe(sample, centres, longest, k, recall)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["list"] = nearest(lifted(np.stack(batch["vector"]), longest), centres, 1)[:, 0]
                yield batch

    dealt = written(vectors.mapInPandas(deal, "id long, vector array<double>, list int"), "lists")
    held = np.zeros(len(centres), np.int64)
    for place, n in dealt.groupBy("list").count().collect():  # one row for each list
        held[place] = n
    cells = -(-held // CELL)  # long lists are cut into cells
    first = np.cumsum(cells) - cells
    down = max(1, -(-queries.count() // CELL))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            aims, taken = aimed(np.stack(batch["vector"]), longest), []
            for near in nearest(aims, centres, len(centres)):
                enough = int(np.searchsorted(held[near].cumsum(), k + 1)) + 1
                near = near[:max(probed, enough)]
                taken.append(np.concatenate([np.arange(first[c], first[c] + cells[c]) for c in near]))
            rows = np.repeat(np.arange(len(batch)), [len(t) for t in taken])
            yield batch.iloc[rows].assign(cell=np.concatenate(taken))

    row = F.pmod(F.xxhash64("id"), F.lit(down)).cast("int")
    asked = queries.mapInPandas(probe, "id long, vector array<double>, cell long").withColumn("row", row)
    table = dealt.sparkSession.createDataFrame([(i, int(a), int(n)) for i, (a, n) in enumerate(zip(first, cells))],
                                               "list int, first long, cells long")
    given = dealt.join(F.broadcast(table), "list").select(  # one row for each list
        "id", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("cells"))).alias("cell"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row"))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(given):
            turn = rotation(size + 1)
            ids, raw = given["id"].to_numpy(), np.stack(given["vector"])
            turned = lifted(raw, longest) @ turn
            first = np.ascontiguousarray(turned[:, :STEP])
            wanted = np.stack(asked["vector"])
            aims = aimed(wanted, longest) @ turn
            for at, (query, vector, aim) in enumerate(zip(asked["id"], wanted, aims)):
                if at % 256 == 0:  # the first block of dimensions, for many queries together
                    some = aims[at:at + 256, :STEP]
                    far = (some ** 2).sum(axis=1)[:, None] + (first ** 2).sum(axis=1) - 2 * some @ first.T
                near = scan(aim, turned, far[at % 256], k + 1)
                near = near[ids[near] != query]
                score = (raw[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    found = asked.groupBy("cell", "row").cogroup(given.groupBy("cell", "row")).applyInPandas(
        search, "query_id long, id long, score double")
    return ranked(found, k)
