"""Pack token sequences into fixed windows with little padding.

Lengths are counted in a histogram of ``GRID``-token classes.  All ways to fill
a window with up to three classes are enumerated, non-negative least squares
finds how often to use each, the solution is rounded, and what it leaves is
packed greedily.  Only the histogram (at most window / GRID rows) reaches the
driver; Spark deals the pieces to their windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.tokens import word_ids

#: Tokens by which length classes differ; a piece wastes less than this.
GRID = 8
#: Groups in which the pieces of one length class are numbered side by side.
SALTS = 1024


def cut_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                  text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut each into full windows and one shorter rest.

    Every row gives its own pieces, repeated ids and texts too; a null text counts
    as empty and gives its end id alone.  Columns: id, start, length, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers), doc_tokens, and with
    ``keep_ids`` those bytes as ``ids``.  Other columns are left behind.
    """
    end = np.uint32(end_id).astype("<u4").tobytes()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(tokenizer).of
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = ids_of(text) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    row = (None if pd.isna(doc) else doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append(row + (piece,) * keep_ids)
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, schema)


def fillings(size: int) -> np.ndarray:
    """One column per way to reach ``size`` exactly as a sum of up to three of 1..size; rows count each part."""
    found = [(size,)] + [(a, size - a) for a in range(1, size // 2 + 1)]
    found += [(a, b, size - a - b) for a in range(1, size // 3 + 1) for b in range(a, (size - a) // 2 + 1)]
    ways = np.zeros((size, len(found)))
    for column, parts in enumerate(found):
        for part in parts:
            ways[part - 1, column] += 1
    return ways


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 600) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method; after ``steps`` the best so far."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-7 * max(1.0, b.max()):
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += step * (trial - x)
            free &= x > 1e-9
            x[~free] = 0
        x = trial
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {class: how many}) that together use each length class exactly as often as it occurs."""
    left, plan, size = histogram.astype(np.int64).copy(), [], len(histogram)

    def use(parts: dict[int, int], repeats: int) -> None:
        repeats = min([repeats, *(int(left[p - 1]) // n for p, n in parts.items())])
        if repeats:
            plan.append((repeats, parts))
            for p, n in parts.items():
                left[p - 1] -= repeats * n

    if left.any():
        ways = fillings(size)
        repeats = non_negative_least_squares(ways, histogram / histogram.max()) * histogram.max()
        for column in np.argsort(-repeats, kind="stable"):
            if repeats[column] < 0.5:
                break
            use({int(p) + 1: int(ways[p, column]) for p in np.flatnonzero(ways[:, column])}, round(repeats[column]))
    while left.any():  # largest first; each turn uses up a class, or all of it but a few
        parts, room = {}, size
        for p in map(int, np.flatnonzero(left)[::-1] + 1):
            if p <= room:
                parts[p] = min(room // p, int(left[p - 1]))
                room -= parts[p] * p
        use(parts, int(left.max()))
    return plan


def pack(pieces: DataFrame, window: int = 2048, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset (gapless from 0 within a sequence) to rows of tokens.

    No sequence is longer than ``window``.  Rows keep all their columns; columns
    already called sequence_id or offset are replaced.  Rows whose length is null
    or outside 1..window keep null in both.  Give rows from a stored table: they
    are read once to count lengths and once to deal them out.
    """
    spark = pieces.sparkSession
    size = -(-window // GRID)
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")])
    length = F.col(f"`{length_col}`").cast("long")
    rows = pieces.select(
        row.alias("row"), length.alias("length"),
        F.when(length.between(1, window), F.ceil(length / GRID).cast("int")).alias("part"),
        F.pmod(F.xxhash64(row), F.lit(SALTS)).alias("salt"))
    counts = rows.groupBy("part", "salt").agg(F.count(F.lit(1)).alias("n"))

    histogram = np.zeros(size)
    for part, n in counts.where("part is not null").groupBy("part").agg(F.sum("n")).collect():
        histogram[part - 1] = n
    # Ranks [first, last) of a class fill `each` places a sequence, from sequence `base` on.
    places, used, base = [], [0] * (size + 1), 0
    for repeats, parts in plan_windows(histogram):
        for part, each in parts.items():
            places.append((part, used[part], used[part] + repeats * each, each, base))
            used[part] += repeats * each
        base += repeats
    places = spark.createDataFrame(places, "part int, first long, last long, each int, base long")

    before = Window.partitionBy("part").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("part", "salt").orderBy(F.xxhash64("row"))
    numbered = rows.withColumn("nth", F.row_number().over(within) - 1).join(
        counts.withColumnsRenamed({"part": "part_", "salt": "salt_"}),
        F.col("part").eqNullSafe(F.col("part_")) & (F.col("salt") == F.col("salt_")))
    rank = F.col("before") + F.col("nth")
    dealt = numbered.withColumn("rank", rank).drop("part_", "salt_").join(
        F.broadcast(places.withColumnRenamed("part", "of")),  # a few rows for each length class
        (F.col("part") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")), "left")
    dealt = dealt.withColumn("sequence_id", F.expr("base + (rank - first) div each"))
    # Rows without a sequence are spread out, as there may be many of them.
    group = [F.col("sequence_id"), F.when(F.col("sequence_id").isNull(), F.col("rank"))]
    earlier = Window.partitionBy(*group).orderBy(F.desc("part"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.when(F.col("sequence_id").isNotNull(), F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return dealt.withColumn("offset", offset).select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut ``docs`` into pieces, store them in the shared folder, and pack them."""
    return pack(written(cut_documents(docs, tokenizer, window, end_id), "pieces"), window)
