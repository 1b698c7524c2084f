"""The operators over a whole folder of odd rows, against plain recomputation."""

import base64
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from strata.llm import queries
from strata.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_top_embeddings(spark, odd):
    vectors = {}
    for r in table(odd, "embeddings"):
        v = r["embedding"]
        if r["vec_id"] is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[r["vec_id"]] = max(vectors.get(r["vec_id"], v), v)
    whole = {i: np.floor(np.array(v, float) * 1024).astype(int) for i, v in vectors.items()}
    want = set()
    for q in whole:
        if q % 100 == 0:
            found = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(found)}
    assert set(map(tuple, queries.top_embeddings(spark, odd).collect())) == want


def test_archived_pages(spark, odd):
    pages = table(odd, "pages")
    payloads = [(r["html"] or "").encode() for r in pages]
    last = {}
    for r, payload in zip(pages, payloads):
        last[payload] = max(last.get(payload, -1), r["page_id"])
    want = sorted((r["page_id"], len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(),
                   *(("response", None) if last[b] == r["page_id"] else ("revisit", last[b]))) for r, b in zip(pages, payloads))
    assert sorted(map(tuple, queries.archive_pages(spark, odd).collect())) == want


def test_tokens_in_order_of_documents(spark, odd):
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0, []
    for r in sorted(table(odd, "documents"), key=lambda r: r["doc_id"]):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.write_tokens(spark, odd).collect())) == want


def test_base_secrets(spark, odd):
    # The patterns of made-up credentials that every scan has to report.
    kinds = {"assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    texts = {r["doc_id"]: r["text"] or "" for r in table(odd, "documents")}
    for r in queries.find_secrets(spark, odd).collect():
        found = []
        for place, (kind, pattern) in enumerate(kinds.items()):
            for m in pattern.finditer(texts[r["doc_id"]]):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                    found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
        spans = ",".join(s for _, _, s in sorted(found))
        assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(p == place for _, p, _ in found) for place in range(3)]


def test_every_document_gets_its_row(spark, odd):
    ids = sorted(r["doc_id"] for r in table(odd, "documents"))
    for query in (queries.join_near_copies, queries.find_licenses, queries.predict_languages, queries.group_by_simhash):
        assert sorted(r["doc_id"] for r in query(spark, odd).select("doc_id").collect()) == ids
    nodes = queries.trie_of_conversations(spark, odd).collect()
    assert sum(r["n_children"] for r in nodes) == len(nodes) - 1
    ranks = queries.rank_documents(spark, odd).collect()
    assert max(r["rank"] for r in ranks) == 50 and len({(r["item_id"], r["rank"]) for r in ranks}) == len(ranks)
