"""Join texts whose word n-grams overlap, by MinHash banding.

Each text is reduced to its set of n-grams and a signature.  Texts with equal sets
form a class, and one of them stands for it.  Signatures are cut into bands, enough
to find a pair at the threshold with the recall asked for; texts that share a band
meet, and their full sets decide.  Large bands are cut into blocks that meet in
pairs, so no task holds more than two blocks, and tasks return counts of links and
the edges of a spanning forest, not pairs.

Many near copies of one text would all meet each other.  They are compared with
their middle instead, the n-grams that most of them have: as 1 - similarity is a
distance, two texts whose distances from the middle add up to less than the
threshold allows are linked, without a look at the pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

#: Texts of a block, and columns of the matrices by which their sets are compared.
BLOCK, WIDTH = 512, 8192
#: Earlier bands that are looked at to drop a band whose texts have all met before.
LOOK_BACK = 6
#: Texts from which a group's middle is taken.
SAMPLED = 63


def bands_for(threshold: float, recall: float, most: int = 20) -> tuple[int, int]:
    """(bands, rows): the longest bands that find a pair at the threshold with this recall.

    More than ``most`` bands are taken only where bands of one row need them.
    """
    for rows in range(16, 0, -1):
        bands = ceil(log(1 - recall) / log1p(-threshold ** rows))
        if bands <= most:
            break
    return bands, rows


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (letters and digits) of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams; a shorter text is one gram, one without words none."""
    words, n = words.view(np.uint64), min(n, max(len(words), 1))
    grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        grams = mixed(grams + words[k:k + len(grams)] + np.uint64(k + 1))
    return np.unique(grams)


def signed_texts(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """For rows of id and text: row (a number of its own), id, hash of the text, equal sets' common key, size, bands and grams."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for words in batch["words"]:
                grams = gram_set(np.asarray([] if words is None else words, np.int64), n)
                low = np.full(len(factors), np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 1024):
                    low = np.minimum(low, (grams[at:at + 1024, None] * factors).min(axis=0))
                keys = np.zeros(bands, np.uint64)
                for k in range(rows):
                    keys = mixed(keys + low[k::rows] + np.arange(bands, dtype=np.uint64))
                key = np.frombuffer(hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), np.int64)
                out.append((key[0], key[1], len(grams), keys.view(np.int64), (grams >> np.uint64(32)).astype("<u4").tobytes()))
            found = pd.DataFrame(out, columns=["key1", "key2", "size", "bands", "grams"])
            found.insert(0, "row", np.arange(row, row + len(batch)))
            found.insert(1, "id", batch["id"])
            found.insert(2, "text_hash", batch["text_hash"])
            row += len(batch)
            yield found

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words")).mapInPandas(
        sign, f"row long, id {kind}, text_hash long, key1 long, key2 long, size int, bands array<long>, grams binary")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many grams each set on the left has in common with each on the right."""
    grams, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(g) for g in left + right])
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for at in range(0, len(grams), WIDTH):
        lo, hi = np.searchsorted(place, [at, at + WIDTH])
        held = np.zeros((len(left) + len(right), min(WIDTH, len(grams) - at)), np.float32)
        held[owner[lo:hi], place[lo:hi] - at] = 1
        shared += held[:len(left)] @ held[len(left):].T
    return shared


def linked(threshold: float):
    """The function that compares the texts of a cell: two blocks of a band, or one with itself."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        low, high = cell["low"].iloc[0], cell["high"].iloc[0]
        left = cell[cell["block"] == low].reset_index(drop=True)
        right = cell[cell["block"] == high].reset_index(drop=True)
        if left.empty or right.empty:
            return pd.DataFrame({"row": [], "root": [], "links": []})
        sets = [[np.frombuffer(g, "<u4") for g in side["grams"]] for side in (left, right)]
        sizes = [np.array([len(g) for g in side]) for side in sets]
        shared = overlaps(*sets)
        links = shared >= threshold * (sizes[0][:, None] + sizes[1][None] - shared) - 1e-3
        # Texts of one core are linked already.
        cores = [side["core"].to_numpy() for side in (left, right)]
        links &= (cores[0][:, None] != cores[1][None]) | (cores[0][:, None] < 0)
        # A pair counts in the first band that it shares.
        a, b = np.stack(left["bands"]), np.stack(right["bands"])
        band = int(np.flatnonzero(a[0] == cell["key"].iloc[0])[0])
        for earlier in range(band):
            links &= a[:, None, earlier] != b[None, :, earlier]
        if low == high:
            np.fill_diagonal(links, False)
        rows = np.concatenate([left["row"], right["row"]])
        copies = [side["copies"].to_numpy() for side in (left, right)]
        counts = [links @ copies[1], links.T @ copies[0]] if low != high else [links @ copies[1], np.zeros(len(right), int)]
        root, before = rows.copy(), None
        while before is None or (root != before).any():  # the least row that links lead to
            before, top = root.copy(), np.iinfo(np.int64).max
            root[:len(left)] = np.minimum(root[:len(left)], np.where(links, root[None, len(left):], top).min(axis=1))
            root[len(left):] = np.minimum(root[len(left):], np.where(links, root[:len(left), None], top).min(axis=0))
        found = pd.DataFrame({"row": rows, "root": root, "links": np.concatenate(counts)})
        return found[(found["links"] > 0) | (found["root"] != found["row"])]

    return compare


def cores_of(meeting: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """row and core of the texts in large bands that lie close to their group's middle; all of one core are linked."""
    large = meeting.where(F.col("n") > BLOCK)
    # Near copies share enough bands that nearly all of them come to the same least row.
    leaders = written(large.groupBy("key").agg(F.min("row").alias("core")), "cores")
    groups = written(large.join(leaders, "key").groupBy("row").agg(F.min("core").alias("core")), "cores")

    def middle(texts: pd.DataFrame) -> pd.DataFrame:
        grams, n = np.unique(np.concatenate([np.frombuffer(g, "<u4") for g in texts["grams"]]), return_counts=True)
        return pd.DataFrame({"core": texts["core"].iloc[:1], "middle": [grams[2 * n > len(texts)].tobytes()]})

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for grams, centre in zip(batch["grams"], batch["middle"]):
                a, b = np.frombuffer(grams, "<u4"), np.frombuffer(centre, "<u4")
                shared = len(np.intersect1d(a, b))
                kept.append(2 * shared >= (1 + threshold) * (len(a) + len(b) - shared))
            yield batch.loc[kept, ["row", "core"]]

    # Any set will do as a middle; a few texts give a good one.
    few = F.row_number().over(Window.partitionBy("core").orderBy(F.xxhash64("row"), "row"))
    sample = groups.withColumn("place", few).where(F.col("place") <= SAMPLED).select("row", "core")
    middles = written(sample.join(signed.select("row", "grams"), "row").groupBy("core").applyInPandas(middle, "core long, middle binary"), "cores")
    return written(groups.join(signed.select("row", "grams"), "row").join(middles, "core").select(
        "row", "core", "grams", "middle").mapInPandas(close, "row long, core long"), "cores")


def components(edges: DataFrame) -> DataFrame:
    """row and root (the least row of its connected component) for rows of edges (row, root).

    Each turn links every row's neighbours to the least of them, first its larger and
    then its smaller ones, until nothing changes.
    """
    edges, before = written(edges.where("row != root").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("row", "root"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "row"))
        least = both.groupBy("row").agg(F.least("row", F.min("root")).alias("least"))
        larger = both.join(least, "row").where("root > row").select(F.col("root").alias("row"), F.col("least").alias("root"))
        larger = larger.where("row != root").distinct()
        least = larger.groupBy("row").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "row").select(F.explode(F.array(
            F.struct("row", F.col("least").alias("root")), F.struct(F.col("root").alias("row"), F.col("least").alias("root")))).alias("edge"))
        edges = written(smaller.select("edge.*").where("row != root").distinct(), "edges")


def jaccard_join(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each document: id, text_hash, class_id, n_links, first.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams
    is at least ``threshold``.  ``class_id`` is the smallest id that links lead to,
    ``n_links`` counts the other documents linked to this one, and ``first`` marks one
    row of each class, which ``text_hash`` (xxhash64) tells from others of its id.  Words are compared without case and marks.  A text of fewer
    than n words is one gram; texts without any word, and null ones, are equal to each
    other.  Repeated rows and ids are documents of their own, linked like others.
    Other columns are left behind.
    """
    bands, rows = bands_for(threshold, recall)
    signed = written(signed_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), n, bands, rows), "signed")
    same = ["key1", "key2", "size"]
    classes = written(signed.groupBy(*same).agg(
        F.min("row").alias("row"), F.min("id").alias("least_id"), F.count("*").alias("copies")), "classes")
    members = classes.where("size > 0").select("row", "copies").join(signed.select("row", "bands"), "row")
    keyed = members.select("row", F.explode("bands").alias("key"))
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    meeting = written(keyed.join(shared, "key"), "bands")
    cores = cores_of(meeting, signed, threshold)

    # Drop bands whose texts all share an earlier one, then deal the rest out in cells.
    earlier = [f"b{k}" for k in range(min(LOOK_BACK, bands))]
    seen = meeting.join(members, "row").select("key", F.array_position("bands", F.col("key")).alias("at"), *[
        F.col("bands")[k].alias(b) for k, b in enumerate(earlier)])
    ranges = seen.groupBy("key").agg(F.min("at").alias("at"), *[
        (F.min(b) == F.max(b)).alias(b) for b in earlier])
    kept = ranges.where(" and ".join(f"(at <= {k + 1} or not {b})" for k, b in enumerate(earlier))).select("key")
    kept = written(kept, "bands")
    # In each band, the texts of its commonest core need not meet each other.
    placed = written(meeting.join(kept, "key").join(cores, "row", "left"), "bands")
    by_core = placed.groupBy("key", "core").agg(F.count("*").alias("size"))
    known = F.col("core").isNotNull()
    bands_of = written(by_core.groupBy("key").agg(
        F.max_by("core", F.when(known, F.col("size"))).alias("main"), F.sum("size").alias("n"),
        F.coalesce(F.max(F.when(known, F.col("size"))), F.lit(0)).alias("alike")), "bands")
    alike, other = F.ceil(F.col("alike") / BLOCK).cast("int"), F.ceil((F.col("n") - F.col("alike")) / BLOCK).cast("int")
    inside, number = F.coalesce(F.col("core") == F.col("main"), F.lit(False)), F.xxhash64("row")
    cells = placed.drop("n").join(bands_of, "key").withColumn(
        "block", F.when(inside, other + F.pmod(number, alike)).otherwise(F.pmod(number, other)).cast("int")).withColumn(
        "partner", F.explode(F.when(~inside, F.sequence(F.lit(0), other + alike - 1)).when(other > 0, F.sequence(F.lit(0), other - 1)))).select(
        "row", "key", "core", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    full = cells.join(signed.select("row", "bands", "grams"), "row").join(classes.select("row", "copies"), "row").withColumn(
        "core", F.coalesce("core", F.lit(-1)))
    found = written(full.groupBy("key", "low", "high").applyInPandas(linked(threshold), "row long, root long, links long"), "links")
    sized = written(cores.join(classes.select("row", "copies"), "row"), "cores")
    whole = written(sized.groupBy("core").agg(F.min("row").alias("root"), F.sum("copies").alias("all")), "cores")
    found = found.union(sized.join(whole, "core").select("row", "root", (F.col("all") - F.col("copies")).alias("links")))

    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = components(found.select("row", "root"))
    grouped = classes.join(links, "row", "left").join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    grouped = written(grouped, "classes")
    least = grouped.groupBy("root").agg(F.min("least_id").alias("class_id"))
    named = written(grouped.join(least, "root").withColumnRenamed("row", "kept"), "classes")
    return signed.select("row", "id", "text_hash", *same).join(named, same).select(
        F.col("id").alias(id_col), "text_hash", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("row") == F.col("root")).alias("first"))
