"""Rebuild conversations that continue others, and find the starts that they share.

The shared starts form a trie: a node is a sequence of turns with which at least one
conversation begins.  Conversations are put in the order of their turns, which brings
equal starts together, and dealt out in parts.  Each part is peeled: from its greatest
depth upwards, conversations that end at a depth join the nodes left over from the
depth below, whose last turn is stripped, and equal ones merge.  Every node comes out
once for each part that holds it, with figures that add up.

A turn is a hash of 16 bytes from the moment it is read.  One conversation's hashes
must fit into one task; the conversations of a node need not.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

#: Bytes of a turn's hash, turns of a part, and ids hashed at a time.
WIDTH, PART_TURNS, IDS = 16, 1 << 20, 1 << 12
ROOT = bytes(WIDTH)
PATH = "conv_id long, path binary, words binary"
#: Figures of a node within a part.  All but least add up over the parts.
FIGURES = ("least", "n_convs", "n_children", "n_leaves", "saved")
NODE = "node binary, parent binary, depth long, " + ", ".join(f"{c} long" for c in FIGURES)


def n_words(text: Column) -> Column:
    """Words between white space."""
    return F.size(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""))


def rebuilt_paths(turns: DataFrame, family: int, shared: int) -> DataFrame:
    """One row for each conversation: conv_id, path (a hash of each start) and words of each turn.

    A conversation c continues the first one of its family, the ids from c - c % ``family``
    on: it begins with that one's first h turns, where h is the crc32 of c modulo
    ``shared``, and goes on with its own turns after its first h.
    """

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, base, own, seen = None, (None, []), [], 0

        def ended() -> tuple:
            first = base[1][:kept] if base[0] == current - current % family else []
            path, state = [], ROOT
            for turn, _ in first + own:
                state = hashlib.blake2b(state + turn, digest_size=WIDTH).digest()
                path.append(state)
            return current, b"".join(path), np.array([w for _, w in first + own], "<i4").tobytes()

        for batch in batches:
            out = []
            for conv, turn, words in zip(batch["conv_id"], batch["turn"], batch["words"]):
                if conv != current:
                    if current is not None:
                        out.append(ended())
                    current, own, seen = conv, [], 0
                    kept = zlib.crc32(str(conv).encode()) % shared
                    if conv % family == 0:
                        base = conv, []
                if base[0] == conv and seen < shared:
                    base[1].append((turn, words))
                if seen >= kept:
                    own.append((turn, words))
                seen += 1
            yield pd.DataFrame(out, columns=["conv_id", "path", "words"])
        if current is not None:
            yield pd.DataFrame([ended()], columns=["conv_id", "path", "words"])

    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    group = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    # The role's length keeps role and text apart.
    said = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length("role"), F.concat("role", "text")), 256), 1, 2 * WIDTH))
    ordered = texts.repartition(group).sortWithinPartitions(group, "conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", said.alias("turn"), n_words(F.col("text")).alias("words")).mapInPandas(rebuild, PATH)


def common_turns(left: bytes, right: bytes) -> int:
    """With how many equal turns two paths begin."""
    n = min(len(left), len(right)) // WIDTH
    a, b = (np.frombuffer(p, "<u8", 2 * n).reshape(-1, 2) for p in (left, right))
    return int((a == b).all(axis=1).sum())  # a turn's hash covers all before it


def peeled(part: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one part: distinct conversations, and the last and first ones of the parts around it."""
    around = {side: path for side, path in zip(part["side"], part["path"]) if side}
    part = part[part["side"] == 0].sort_values("path")
    paths = part["path"].tolist()
    # The part before has counted the nodes that it shares with this one; the part after may go on with the last conversation.
    counted = common_turns(around[-1], paths[0]) if -1 in around else -1
    goes_on = 1 in around and around[1].startswith(paths[-1])

    turns = np.array([len(p) // WIDTH for p in paths])
    first = np.cumsum(turns) - turns
    keys = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
    words = np.frombuffer(b"".join(part["words"]), "<i4").astype(np.int64)
    copies, least = part["copies"].to_numpy(), part["least"].to_numpy()
    by_length = np.argsort(turns, kind="stable")
    ends = np.searchsorted(turns[by_length], np.arange(turns.max() + 2))

    def starts(rows: np.ndarray, depth: int) -> np.ndarray:
        return keys[first[rows] + depth - 1] if depth else np.zeros((len(rows), 2), np.uint64)

    level, found = np.zeros((7, 0), np.int64), []
    for depth in range(turns.max(), -1, -1):
        done = by_length[ends[depth]:ends[depth + 1]]
        leaf = np.ones(len(done), np.int64)
        # Figures: first conversation, members, least id, leaves, saved words, children, whether it ends here.
        new = np.stack([done, copies[done], least[done], leaf, 0 * leaf, 0 * leaf, leaf])
        level = np.concatenate([level, new], axis=1)
        level = level[:, np.argsort(level[0])]
        key = starts(level[0], depth)
        at = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
        alone = np.diff(np.append(at, len(key))) == 1
        # Where others go on, a conversation that ends is no leaf.
        level[3] *= (level[6] == 0) | np.repeat(alone, np.diff(np.append(at, len(key))))
        if goes_on:
            level[3] *= (level[6] == 0) | (level[0] != len(paths) - 1)
        rows, key = level[0, at], key[at]
        members, leaves, saved, children = (np.add.reduceat(level[k], at) for k in (1, 3, 4, 5))
        low = np.minimum.reduceat(level[2], at)
        own = np.where((rows == 0) & (depth <= counted), 0, 1)
        saved += (members - own) * (words[first[rows] + depth - 1] if depth else 0)
        found.append(pd.DataFrame({
            "node": [k.tobytes() for k in key], "parent": [k.tobytes() for k in starts(rows, depth - 1)] if depth else None,
            "depth": depth, "least": low, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved": saved}))
        level = np.stack([rows, members, low, leaves, saved, own, 0 * rows])
    return pd.concat(found)


def hashed_ends(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the node's ids in ascending order, joined by commas.

    Ids are first joined in short runs, by many tasks also for one node; the runs then
    pass one after the other through the hash.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), IDS):
                runs = batch[at:at + IDS].groupby("node", sort=False)["conv_id"]
                yield runs.agg(least="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for node, ids in zip(batch["node"], batch["ids"]):
                if node != current:
                    if state:
                        out.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "ends_sha256"])

    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        run, "node binary, least long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "least").select("node", "ids").mapInPandas(
        digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, family: int = 20, shared: int = 4) -> DataFrame:
    """The trie of conversations rebuilt by :func:`rebuilt_paths` from rows of conv_id, turn, role and text.

    Returns one row for each node: conv_id (its smallest member), depth, parent_conv_id,
    n_convs (members, which begin with the node's turns), n_children, n_leaves (childless
    nodes in its subtree, itself included), saved_tokens (words that need no second
    computation when members share the subtree's turns) and ends_sha256 (of the members
    that end there).  Turns are taken in order, null first, and ties by role and text;
    repeated turns count each time.  A null role or text is an empty one.  Rows without
    conv_id are left out; no rows give no nodes.  Other columns are left behind.
    """
    spark = turns.sparkSession
    rebuilt = written(rebuilt_paths(turns, family, shared), "conversations")
    distinct = rebuilt.groupBy("path").agg(F.first("words").alias("words"), F.count("*").alias("copies"), F.min("conv_id").alias("least"))
    length = rebuilt.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), length // WIDTH // PART_TURNS)
    ordered = written(distinct.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()), "ordered")

    # One row for each part.
    by_part = Window.orderBy("part")
    bounds = ordered.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after"))
    around = bounds.select("part", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("path")),
        F.struct(F.lit(1).alias("side"), F.col("after").alias("path")))).alias("other")).select("part", "other.*").where("path is not null")
    around = around.withColumns({"words": F.lit(b""), "copies": F.lit(0).cast("long"), "least": F.lit(0).cast("long")})
    sides = ordered.withColumn("side", F.lit(0)).unionByName(around)
    pieces = sides.groupBy("part").applyInPandas(peeled, NODE)

    nodes = written(pieces.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("least").alias("conv_id"),
        *[F.sum(c).alias(c) for c in FIGURES[1:]]), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    end = F.when(F.octet_length("path") == 0, F.lit(ROOT)).otherwise(F.expr(f"substring(path, -{WIDTH})"))
    hashed = hashed_ends(rebuilt.select(end.alias("node"), "conv_id"))
    return nodes.join(parents, "parent", "left").join(hashed, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
