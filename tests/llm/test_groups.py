"""Fingerprint groups and the conversation trie against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash

from strata.llm.conversations import conversation_trie
from strata.llm.simhash import fingerprint, simhash_groups


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    random.seed(7)
    words = "Alpha beta Gamma delta é漢 eps zeta eta theta iota kappa".split()
    texts = [None, "", " \t", "a", "A", "a b", "É a\x0bb", "a b c d"]
    for _ in range(12):  # long texts that differ in a word or two have near fingerprints
        base = [random.choice(words) + str(random.randrange(50)) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(6):
            base = list(base)
            base[random.randrange(400)] = "changed"
            texts.append("\n".join(base))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "a", "x"), (None, texts[20], "x")]
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    assert [fingerprint(t) % 2**64 for _, t, _ in rows] == prints
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    want = sorted(((r[0], p, least[g]) for r, p, g in zip(rows, prints, group)), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r[0], r[1] % 2**64, r[2]) for r in simhash_groups(docs).collect()), key=str)
    assert got == want
    assert 12 < len(set(group)) < len(rows) - 20
    assert simhash_groups(docs.limit(0)).count() == 0


def slow_trie(rows, family=20, shared=4):
    own = {}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (
            r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(conv, []).append((role or "", text or ""))
    whole = {}
    for conv in own:
        h = zlib.crc32(str(conv).encode()) % shared
        whole[conv] = tuple(own.get(conv - conv % family, [])[:h] + own[conv][h:])
    nodes = {turns[:d] for turns in whole.values() for d in range(len(turns) + 1)}
    members = {n: [c for c, turns in whole.items() if turns[:len(n)] == n] for n in nodes}
    leaves = {n for n in nodes if not any(m[:-1] == n and m for m in nodes)}
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in members[n] if whole[c] == n)))
        yield (min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]),
               sum(m[:-1] == n for m in nodes if m), sum(m in leaves for m in below), saved, hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_conversation_trie_equals_brute_force(spark, partitions):
    random.seed(5)
    # Few invented sentences, so that conversations share starts, end within others and repeat as a whole.
    said = ["hello there", "yes", "", None, "one\ttwo  three\x0bfour", "né x y"]
    rows = [(conv, turn, random.choice(["user", None]), random.choice(said[:2 + conv % 5]))
            for conv in range(3, 120) if conv % 7 for turn in range(random.choice([1, 1, 2, 3, 4, 6]))]
    rows += [(60, None, "user", "first"), (60, 1, "user", "tie"), (61, 1, "user", "tie"), (61, 1, "user", "tie"), (None, 1, "user", "x")]
    rows += [(conv, turn, "user", "again and again") for conv in (200, 201, 230) for turn in range(150 + conv % 3)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(map(tuple, conversation_trie(turns).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == sorted(slow_trie(rows), key=str)
    assert conversation_trie(turns.limit(0)).count() == 0
