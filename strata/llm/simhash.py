"""Group texts whose SimHash fingerprints differ in few bits, by anchor points.

The anchors are the words of a covering code: every fingerprint lies within the
covering radius of one of them, its home.  Two fingerprints at most t bits apart
then meet at the home of either, if the other is copied to every anchor within
the radius plus t.  The code joins four perfect codes, so radius and threshold are
spent block by block: 64 bits have 2**36 anchors, and a fingerprint gets about 80
copies of 16 bytes, however many others there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.jaccard import components

#: Perfect cyclic codes that make up 64 bits: length, generator polynomial, covering radius.
CODES = ((3, 0b111, 1), (15, 0b10011, 1), (23, 0b110001110101, 3), (23, 0b110001110101, 3))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles hashed, and fingerprints copied, at a time.
SHINGLES, COPIES = 1 << 16, 1 << 12


def fingerprint(text: str | None, n: int = 3) -> int:
    """Fingerprint (signed) of a text: a bit is 1 if set in over half of its n-word shingles' hashes."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(len(words) - n + 1, 1)
    for at in range(0, total, SHINGLES):
        part = words[at:at + SHINGLES + n - 1]
        shingles = zip(*[part[k:] for k in range(n)]) if len(words) > n else [words]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in shingles])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def remainder(values: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of polynomials over two elements: zero for words of the code, and equal within a coset."""
    values, degree = values.copy(), generator.bit_length() - 1
    for at in range(length - 1, degree - 1, -1):
        values ^= ((values >> at) & 1) * (generator << (at - degree))
    return values


class Block:
    """One block's errors: what leads from a value to the words of its code, nearest first."""

    def __init__(self, length: int, generator: int, radius: int, threshold: int):
        self.length, self.generator = length, generator
        errors = [sum(1 << b for b in bits) for w in range(min(radius + threshold, length) + 1)
                  for bits in combinations(range(length), w)]
        errors = np.array(errors, np.int64)
        excess = np.maximum(np.bitwise_count(errors).astype(np.int64) - radius, 0)
        coset = remainder(errors, length, generator)
        order = np.lexsort((excess, coset))
        self.errors, self.excess = errors[order], excess[order]
        cosets = 1 << (generator.bit_length() - 1)
        self.start = np.searchsorted(coset[order], np.arange(cosets))
        #: How many errors of a coset lie within the radius plus 0, 1, ... bits.
        self.within = np.stack([np.bincount(coset[excess <= t], minlength=cosets) for t in range(threshold + 1)], axis=1)


def anchors_near(prints: np.ndarray, blocks: list[Block], threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, bits left) for every anchor within radius plus threshold; with all bits left it is the row's home."""
    rows, anchors = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    left, shift = np.full(len(prints), threshold), 0
    for block in blocks:
        values = (prints >> shift) & ((1 << block.length) - 1)
        coset = remainder(values, block.length, block.generator)[rows]
        counts = block.within[coset, left]
        ends = np.cumsum(counts)
        at = np.repeat(block.start[coset] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        rows, left = np.repeat(rows, counts), np.repeat(left, counts) - block.excess[at]
        anchors = np.repeat(anchors, counts) | ((values[rows] ^ block.errors[at]) << shift)
        shift += block.length
    return rows, anchors, left


def close_pairs(prints: DataFrame, threshold: int) -> DataFrame:
    """Pairs (row, root) of different values of ``print`` that differ in at most ``threshold`` bits."""
    blocks = [Block(*code, threshold) for code in CODES]

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), COPIES):
                values = batch["print"].to_numpy()[at:at + COPIES]
                rows, anchors, left = anchors_near(values, blocks, threshold)
                home = np.zeros(len(values), np.int64)
                home[rows[left == threshold]] = anchors[left == threshold]
                # A pair meets at both homes; the lower one is enough.
                kept = anchors <= home[rows]
                yield pd.DataFrame({"anchor": anchors[kept], "print": values[rows[kept]], "home": (left == threshold)[kept]})

    copies = written(prints.select("print").mapInPandas(copy, "anchor long, print long, home boolean"), "anchors")
    homes = copies.where("home").select("anchor", F.col("print").alias("other"))
    near = (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= threshold) & (F.col("print") != F.col("other"))
    return copies.join(homes, (copies["anchor"] == homes["anchor"]) & near).select(
        F.greatest("print", "other").alias("row"), F.least("print", "other").alias("root")).distinct()


def simhash_groups(docs: DataFrame, threshold: int = 2, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, fingerprint (signed long) and component_id.

    Documents are linked if their fingerprints differ in at most ``threshold`` bits;
    ``component_id`` is the smallest id that links lead to.  A text of fewer than n words
    is one shingle.  Texts without any word, and null ones, have fingerprint 0 and are
    linked like others.  Repeated rows and ids keep rows of their own; null ids are
    linked too, but name a component only if it has no other id.  Other columns are
    left behind.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "print": [fingerprint(t, n) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(texts.mapInPandas(sign, f"id {kind}, print long"), "fingerprints")
    prints = written(signed.groupBy("print").agg(F.min("id").alias("least")), "fingerprints")
    roots = components(close_pairs(prints, threshold)).withColumnRenamed("row", "print")
    grouped = written(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "fingerprints")
    named = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return signed.join(written(named.select("print", "component_id"), "fingerprints"), "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
