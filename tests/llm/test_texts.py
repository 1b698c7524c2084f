"""Operators on texts, on small rows made up for the tests."""

import re
import time
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import jaccard, language, licenses, packing, pieces, secrets, stages, token_files, warc
from strata.llm.common import tokenizer_file
from strata.session import scratch_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string"
# Made-up texts with odd spaces, marks, scripts and lengths; the tokens in them are invented.
TEXTS = [None, "", " ", "a", "Hello,  world!\n\nIt's 5 o'clock.", "é語𠀀 ▁x \t end ", "word " * 5000, "x" * 3000,
         "Straße, <|endoftext|> ... ΑΣ", "a<|endoftext|>b \n<|startoftext|><|endoftext|>'s <|ENDOFTEXT|>",
         "same text here", "same text here"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, None, "x") for i, t in enumerate(TEXTS)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def bpe():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_packing_covers_every_token_once(docs, bpe):
    rows = packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=256).collect()
    ids = {i: bpe.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    places: dict = {}
    for i, whole in ids.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        at = 0
        for r in own:
            piece = whole[at:at + r["length"]]
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
            places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
            at += r["length"]
        assert at == len(whole)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_uses_each_length_as_often_as_it_occurs():
    histogram = np.random.default_rng(3).integers(0, 50, 64)
    used = np.zeros(64, int)
    for repeats, parts in packing.plan_windows(histogram):
        assert sum(p * n for p, n in parts.items()) <= 64
        for p, n in parts.items():
            used[p - 1] += repeats * n
    assert (used == histogram).all() and packing.plan_windows(np.zeros(64, int)) == []


def test_pieces_equal_the_library_and_round_trip(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(docs, path)
    for r in pieces.decode_ids(encoded, path).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text) and r["text"] == text.replace("▁", " ")


def changed_model(path, *fields):
    """The installed model with parts of its message set anew; in a message, what comes later counts."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file, open(path, "wb") as changed:
        changed.write(file.read())
        for number, value in fields:
            size, length = len(value), b""
            while size > 127:
                length, size = length + bytes([size & 127 | 128]), size >> 7
            changed.write(bytes([number << 3 | 2]) + length + bytes([size]) + value)
    return str(path)


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("tidy", [False, True])
def test_pieces_of_a_model_with_a_normaliser_equal_the_library(tmp_path, data_root, rules, tidy):
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rules, remove_extra_whitespaces=tidy, add_dummy_prefix=tidy)
    path = changed_model(tmp_path / "model", (3, normaliser.serialized_normalizer_spec()))
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Transducer(path)
    texts = pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()
    letters = [chr(c) for c in (*range(1, 0x3400), *range(0xF900, 0xFFFE))] + list(" \t▁ae\u0301\u0308") * 600
    random = np.random.default_rng(3)  # made-up texts full of characters that have rules
    odd = ["".join(random.choice(letters, n)) for n in range(40) for _ in range(20)] + [" ", " \u2581 ", "\x01"]
    for text in [*filter(None, texts[:100]), *filter(None, TEXTS), *odd]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text)


def test_pieces_follow_the_type_of_the_model(tmp_path):
    def typed(kind):
        return changed_model(tmp_path / str(kind), (2, bytes([3 << 3, kind])))

    with pytest.raises(ValueError):
        pieces.Transducer(typed(4))  # one piece for each character
    path = typed(pieces.UNIGRAM)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Transducer(path)
    for text in filter(None, TEXTS):
        # Paths may differ where they weigh the same.
        found, want = ([i for i in ids if not library.is_byte(i)] for ids in (np.frombuffer(own.encode(text), "<u4").tolist(), library.encode(text)))
        assert sum(map(library.get_score, found)) == pytest.approx(sum(map(library.get_score, want)))


def test_token_files_round_trip_in_any_order(spark, docs):
    path, vocabulary = scratch_dir(spark, "test-tokens"), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, path, vocabulary, end_id=2, text_per_file=9000)
    tokenizer = Tokenizer.from_file(vocabulary)
    index = token_files.token_index(spark, path)
    got = {r["id"]: r for r in token_files.read_token_files(index.orderBy(F.xxhash64("id")), path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids and got[i]["start"] == start
        start += len(ids)


def test_checksums_and_damage():
    check = 0xE3069283  # the published CRC-32C of these digits
    assert token_files.masked_crc32c([b"123456789"])[0] == ((check >> 15 | check << 17) + 0xA282EAD8) & 0xFFFFFFFF
    frame = token_files.framed([b"12345678" * 100])[0]
    with pytest.raises(ValueError):
        token_files.unframed([frame[:50] + b"?" + frame[51:]])


def test_archive_gives_back_records(spark):
    pages = [(1, "http://a.example", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b.example/\r\nX: y", None), (4, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    path = scratch_dir(spark, "test-archive")
    warc.write_archive(table, path, "2024-01-01T00:00:00Z")
    rows = {}
    for r in warc.read_archive(spark, path).withColumn("type", warc.field("WARC-Type")).collect():
        number = int(re.search(rb"Record-ID: <urn:page:(\d+)>", r["header"])[1])
        size = int(re.search(rb"\r\nContent-Length: (\d+)\r\n\r\n$", r["header"])[1])
        assert len(r["record"]) == len(r["header"]) + size + 4
        rows[number] = (r["type"], bytes(r["payload"]).decode())
    assert rows == {1: ("revisit", "<p>x</p>"), 2: ("response", "<p>x</p>"), 3: ("revisit", ""), 4: ("response", "")}
    assert spark.read.parquet(f"{path}/payloads").count() == 2


@pytest.mark.parametrize("block", [512, 4])
def test_jaccard_join_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)  # small blocks make large groups of the few texts
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "...", "one two", "One, two!"]
    for _ in range(12):
        base = random.choice(words, 80).tolist()
        for changes in (0, 0, 1, 1, 2, 6):
            copy = list(base)
            for at in random.choice(80, changes, replace=False):
                copy[at] = "new" + str(random.integers(1000))
            texts.append(" ".join(copy))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    sets = []
    for text in texts:
        found = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))})
    near = [{j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    rows = jaccard.jaccard_join(table).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {i: (root[i], len(near[i])) for i in range(len(texts))}
    assert sum(r["first"] for r in rows) == len(set(root))


def test_bands_reach_the_recall_at_every_threshold():
    for threshold in (0.05, 0.1, 0.3, 0.5, 0.8, 0.95):
        bands, rows = jaccard.bands_for(threshold, 0.9999)
        assert 1 - (1 - threshold ** rows) ** bands >= 0.9999 - 1e-9
    assert jaccard.bands_for(0.8, 0.9999) == (18, 4)


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1:])) for i in range(0, 60)]
    got = jaccard.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 59)}


def test_secrets_equal_plain_search(spark):
    # Invented credentials.
    texts = [None, "", "token = token: abcdefgh", 'PassWord = "hunter2hunter2" x', "key AKIA" + "A1" * 9, "é𠀀 " + "0af" * 9,
             "api_key:" + "0a" * 20, "secret=abc", "\x01token=\x02abcdefg\x03", "ghp_" + "a1B2" * 10]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    for r in secrets.with_secrets(table).collect():
        text, want = texts[r["doc_id"]] or "", []
        for order, rule in enumerate(secrets.RULES):
            want += [(m.start(), m.end(), rule.kind) for m in re.finditer(f"({rule.head})({rule.value})", text) if len(m[2]) >= rule.least]
        assert sorted((s["start"], s["end"], s["kind"]) for s in r["secrets"]) == sorted(want)


def test_licence_notices(spark):
    texts = [None, "", "Under the MIT License, or the MIT license.", "Licensed under the Apache License, Version 2.0",
             "CC-BY 4.0", "commit licensee", "SPDX-License-Identifier: MPL-2.0", "émit license"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.license_notices(table).collect()}
    assert [rows[i]["n_base"] for i in range(8)] == [0, 0, 2, 1, 1, 0, 0, 0]
    assert (rows[2]["n_words"], rows[2]["first_word"], rows[2]["last_word"]) == (8, 2, 6)
    assert rows[3]["labels"] == ["apache", "apache-2.0"] and rows[6]["labels"] == ["mpl-2.0"] and rows[7]["labels"] == []
    assert rows[0]["first_word"] is None and all(0 <= r["score"] <= 1 for r in rows.values())


def test_licence_identifiers_without_a_tag(spark, data_root):
    for text, label in [("Licensed under CC BY-SA 4.0.", "cc-by-sa-4.0"), ("Photo: A. Doe, CC BY-ND 4.0", "cc-by-nd-4.0"),
                        ("licensed under MPL 2.0", "mpl-2.0"), ("Released under the EPL 2.0", "epl-2.0"),
                        ("available under the terms of the LGPL 3.0", "lgpl-3.0"), ("Licensed under zlib", "zlib")]:
        assert label in licenses.scan(text)[5], text
    assert licenses.scan("It is also available under PostgreSQL.")[5] == []
    lines = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text like '%Licensed under CC BY-NC 4.0.%'")
    labels = [r["labels"] for r in licenses.license_notices(lines).collect()]
    assert labels and all("cc-by-nc-4.0" in found for found in labels)


def example(pattern, whole):
    """A text that a rule's expression matches: with all optional parts, or with none."""
    while (shorter := re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\??)", lambda m: m[1] if whole or not m[2] else "", pattern)) != pattern:
        pattern = shorter
    return re.sub(r"\[(\w)\w*\]", r"\1", re.sub(r"(.)\?", r"\1" if whole else "", pattern))


def test_licence_scan_grows_with_the_text_alone():
    def seconds(n):
        text = "isc license apache license version 2 0 " * n
        start = time.perf_counter()
        found = licenses.scan(text)
        assert found[:4] == (7 * n, n, 2, 7 * n - 5) and found[5] == ["apache", "apache-2.0", "isc"]
        return time.perf_counter() - start

    seconds(100)
    assert seconds(40_000) < 8 * max(seconds(10_000), 0.05)


def plain_labels(text):
    """Each rule tried on the whole text, the most specific first; a match goes if it overlaps an earlier one."""
    line, kept = licenses.words(text), []
    for rule in licenses.rules():
        for match in rule.pattern.finditer(line):
            if all(match.end() <= start or match.start() >= end for _, start, end in kept):
                kept.append((rule.label, match.start(), match.end()))
    base = {label for phrase, label in licenses.BASE.items() if f" {phrase} ".encode() in line}
    return sorted(base | {label for label, _, _ in kept})


def test_licence_scan_equals_a_plain_search(data_root):
    texts = pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["text"])["text"].to_pylist()
    assert all(licenses.scan(text)[5] == plain_labels(text) for text in texts)
    assert sum(bool(licenses.scan(text)[5]) for text in texts) > 20


def test_every_licence_rule_fires():
    for rule in licenses.rules():
        for whole in (True, False):
            pattern = rule.pattern.pattern.decode().removesuffix("(?= )").replace(r"|(?! \d )", "")
            text = example(pattern, whole)
            assert rule.pattern.search(licenses.words(text)), (text, rule)
            assert rule.label in licenses.scan(text)[5], (text, rule)
    for text, label in [("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "cc-by-nc-nd-4.0"),
                        ("Creative Commons Attribution-No Derivatives 4.0 International", "cc-by-nd-4.0")]:
        assert licenses.scan(text)[5:] == ([label], 0.8)


@pytest.mark.parametrize("text, label", [
    ("Eclipse Public License v2.0", "epl-2.0"), ("Mozilla Public License v2.0", "mpl-2.0"), ("Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("GNU Lesser General Public License v3", "lgpl-3.0"), ("GNU Affero General Public License v3", "agpl-3.0"),
    ("GNU General Public License v3", "gpl-3.0"), ("GNU General Public License, version 2", "gpl-2.0"),
    ("Apache License v2.0", "apache-2.0"), ("Artistic License v1.0", "artistic-1.0"), ("Apache Software License v1.1", "apache-1.1"),
    ("Licensed under the GPLv3.", "gpl-3.0"), ("released under LGPL v2.1", "lgpl-2.1"), ("CC BY-SA v4.0", "cc-by-sa-4.0"),
    ("Do What The Fuck You Want To Public License", "wtfpl"), ("Do what the f*ck you want to public license", "wtfpl")])
def test_licence_versions(text, label):
    assert label in licenses.scan(text)[5]


def test_other_licence_versions_are_not_taken_for_known_ones():
    assert licenses.scan("Licensed under CC BY 2.5, not CDDL 1.1")[5] == ["cc-by"]
    assert licenses.scan("Licensed under CDDL 1.1")[5] == []


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("kept", language.held_out(F.col("doc_id")))
    model = language.learn(docs.where("not kept"))
    rows = docs.where("kept").select("lang", language.predicted(F.col("text"), model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang_pred"] for r in rows]) >= 0.95
    odd = pd.Series([None, "12 !", ""])
    assert (model.judged(odd)["lang_pred"] == "und").all() and not model.judged(odd)["score"].any()
    assert language.learn(docs.limit(0)).judged(pd.Series(["text"]))["lang_pred"].tolist() == ["und"]


def test_batches_score_texts_as_one_by_one(spark, monkeypatch):
    # Made-up words; the model's figures are recomputed n-gram by n-gram.
    rows = [("a", "the cat sat"), ("a", "that hat"), ("b", "der Hut saß"), ("b", None), ("c", "12")]
    model = language.learn(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["The hat", "x", "der", None, "Ä-the 1 saß", "that cat " * 40]
    whole = model.judged(pd.Series(texts))
    monkeypatch.setattr(language, "BLOCK", 7)
    assert np.allclose(whole["score"], model.judged(pd.Series(texts))["score"])
    for text, lang, score in zip(texts, whole["lang_pred"], whole["score"]):
        if text is None:
            continue
        plain = "".join(c if c.isalpha() else " " for c in text.lower())
        odds = model.shares.copy()
        for n in language.LENGTHS:
            for at in range(len(plain) - n + 1):
                gram = ord(plain[at])
                for c in plain[at + 1:at + n]:
                    gram = gram * 0x01000193 % 2**32 ^ ord(c)
                odds += model.weights[:, gram * 0x9E3779B1 % 2**32 >> 32 - language.BITS]
        chances = np.exp(odds - odds.max())
        assert lang == model.languages[int(odds.argmax())] and np.isclose(score, chances.max() / chances.sum())


def test_texts_in_unlearned_languages_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    # Made-up rows: sentences in languages that no document is in, and random letters.
    strange = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. "
               "Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. "
               "Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               "xqzv kjwpf ghtrw bncxz plkjq mzvxr tgbnh yhnuj qazws edcrf vbgty hnmju ikolp"]
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(strange)], "doc_id long, text string")
    kept = stages.keep_languages(spark, docs.unionByName(rows, allowMissingColumns=True), "")
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == lettered.count()


@pytest.mark.parametrize("stage", [stages.keep_languages, stages.drop_near_copies, stages.redact_secrets, stages.pack_documents])
def test_stages_take_odd_and_empty_tables(spark, docs, stage):
    for table in (docs, docs.limit(0)):
        out = stage(spark, table, "")
        rows = out.collect()
        assert stage is stages.pack_documents or out.columns == docs.columns
        assert bool(rows) == (table is docs)
    if stage is stages.drop_near_copies:
        assert stage(spark, docs, "").where("text = 'same text here'").count() == 1


def test_near_copies_go_where_ids_are_null_or_repeated(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:i], "other", *words[i + 1:]]) for i in (20, 40, 60, 80)]
    rows = [(None, t) for t in texts] + [(7, t.replace("w", "v")) for t in texts] + [(None, "alone"), (7, "also alone")]
    kept = stages.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept) == [(0, "a"), (0, "w"), (7, "a"), (7, "v")]


def test_redaction_joins_overlapping_secrets(spark):
    row = spark.createDataFrame([("ab 1234 cd",)], "text string").select(
        "text", F.expr("array(named_struct('start', 3, 'end', 6), named_struct('start', 5, 'end', 7))").alias("s"))
    assert row.select(secrets.redacted(F.col("text"), F.col("s"))).first()[0] == "ab [SECRET] cd"

