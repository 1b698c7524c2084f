"""Lexical search against brute force, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import lexical


def slow_search(items, docs, k):
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    found = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(found), sum(c.total() for _, c in found)
    held = Counter(t for _, c in found for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for i, counts in found:
            m = 100 - 50 + (50 * counts.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((1000000000 * counts[t]) // (1000 * counts[t] + 20 * m)) for t in own if t in counts)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("block, groups, set_terms", [(4096, 256, 1 << 19), (16, 2, 40)])
def test_search_equals_brute_force(spark, monkeypatch, block, groups, set_terms):
    for name, value in {"GROUPS": groups, "SET_TERMS": set_terms, "SLICE": block}.items():
        monkeypatch.setattr(lexical, name, value)
    random.seed(2)
    words = [w + str(n) for w in ("Ab", "cÉ", "漢", "x_y") for n in range(25)]
    docs = [(i, random.choice(" -\n").join(random.choices(words, range(100, 0, -1), k=random.choice([3, 20, 200]))))
            for i in range(300)]
    docs += [(5, docs[7][1]), (400, docs[7][1]), (401, None), (402, "--"), (None, docs[7][1]), (403, "common " * 3000)]
    items = [(i, " ".join(random.sample(words, 8 + 10 * i))) for i in range(9)]
    items += [(0, "common"), (20, None), (21, "unknown"), (None, "Ab1"), (22, "É")]
    tables = [spark.createDataFrame([(*r, 0) for r in rows], f"{i} long, text string, rank int")
              for i, rows in (("item_id", items), ("doc_id", docs))]
    got = sorted(map(tuple, lexical.lexical_search(*tables, k=10).collect()))
    assert got == sorted(slow_search(items, docs, 10))
    assert lexical.lexical_search(tables[0].limit(0), tables[1]).count() == lexical.lexical_search(tables[0], tables[1].limit(0)).count() == 0
