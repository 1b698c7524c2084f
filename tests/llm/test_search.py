"""Top-k search and nearest neighbours against brute force, on small made-up vectors."""

import numpy as np
import pytest

from strata.llm.ann import fitted_centres, lifted, lists_to_probe, nearest_neighbours
from strata.llm.topk import exact_top_k

SPARSE = "id long, terms array<long>, weights array<long>"
DENSE = "id long, vector array<double>"


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(1)
    rows = []
    for i in range(60):
        terms = random.choice(12, random.integers(0, 8), replace=False)
        rows.append((i, terms.tolist(), random.integers(-3, 4, len(terms)).tolist()))
    rows += [(100, rows[3][1], rows[3][2]), (101, None, None), (None, [1], [1]), (102, [5, 5], [1, 2])]
    table = spark.createDataFrame([(*r, "other") for r in rows], SPARSE + ", score string")
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in exact_top_k(table.where("id % 10 = 0"), table, 5).collect()}
    whole = {}
    for i, terms, weights in rows:
        if i is not None and terms is not None:
            whole[i] = np.zeros(12, int)
            np.add.at(whole[i], terms, weights)
    want = {}
    for q in whole:
        if q % 10 == 0:
            found = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(found)}
    assert got == want


def test_top_k_of_nothing_and_of_few(spark):
    one = spark.createDataFrame([(1, [1], [2]), (2, [1], [3])], SPARSE)
    assert [tuple(r) for r in exact_top_k(one.where("id = 1"), one, 5).collect()] == [(1, 1, 2, 6)]
    assert exact_top_k(one.where("id = 9"), one.where("id = 9"), 5).count() == 0


@pytest.mark.parametrize("scale", [0, 1])
def test_neighbours_recall(spark, scale):
    random = np.random.default_rng(2)
    data = random.normal(size=(3000, 24)) * np.exp(scale * random.normal(size=(3000, 1)) / 4)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] + [1.0] * 23), (9004, [1.0])]
    table = spark.createDataFrame(rows + odd, DENSE)
    found: dict = {}
    for r in nearest_neighbours(table.where("id % 100 = 0"), table, k=10, lists=12).collect():
        assert r["score"] == pytest.approx(data[r["query_id"]] @ data[r["id"]])
        found.setdefault(r["query_id"], set()).add(r["id"])
    shares = []
    for q, ids in found.items():
        best = np.argsort(-(data @ data[q]), kind="stable")
        shares.append(len(ids & set(best[best != q][:10].tolist())) / 10)
    assert len(found) == 30 and np.mean(shares) >= 0.9


def test_neighbours_of_nothing_and_of_copies(spark):
    table = spark.createDataFrame([(i, [1.0, 0.5]) for i in range(5)], DENSE)
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    got = nearest_neighbours(table.where("id = 2"), table, k=3).collect()
    assert [r["id"] for r in got] == [0, 1, 3]


def test_few_lists_are_probed_where_vectors_form_groups():
    random = np.random.default_rng(5)
    middles = random.normal(size=(40, 16)) * 4
    for spread, most in ((0.1, 4), (8.0, 40)):
        data = middles[random.integers(0, 40, 4000)] + spread * random.normal(size=(4000, 16))
        data /= np.linalg.norm(data, axis=1)[:, None]
        centres = fitted_centres(lifted(data, 1.0), 40)
        few, all_but_few = (lists_to_probe(data, centres, 1.0, 10, recall) for recall in (0.5, 0.96))
        assert 1 <= few <= all_but_few <= most
