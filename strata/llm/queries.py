"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import ann, conversations, jaccard, language, lexical, licenses, packing, pieces, secrets, simhash, token_files, topk, warc
from strata.llm.common import tokenizer_file
from strata.session import scratch_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def usable_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id and embedding of the vectors without null, infinite or undefined parts; one row for each vec_id."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read(spark, folder, "embeddings").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings with the highest integer inner product, for each hundredth embedding."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    parts = F.filter(F.transform(whole, lambda x, i: F.struct(i.cast("long").alias("term"), x.alias("weight"))),
                     lambda part: part["weight"] != 0)
    rows = usable_vectors(spark, folder).select(F.col("vec_id").alias("id"), parts.alias("parts")).select(
        "id", F.col("parts.term").alias("terms"), F.col("parts.weight").alias("weights"))
    found = topk.exact_top_k(rows.where("id % 100 = 0"), rows, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read back what its record says: one row for each page."""
    path = scratch_dir(spark, "archive")
    warc.write_archive(read(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")

    def page(name: str) -> Column:
        return F.regexp_extract(warc.field(name), f"^<{warc.RECORD}(.+)>$", 1).try_cast("long")

    return warc.read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        warc.field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: one row for each piece."""
    return packing.packed_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded into SentencePiece ids and decoded again."""
    return pieces.round_trips(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token records in order of id, read back from their files."""
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    records = token_files.read_token_files(token_files.token_index(spark, path), path)
    return records.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each base kind, and where all are."""
    found = secrets.with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.BASE]
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE))
    return found.select("doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found by inner product, for each twentieth embedding."""
    rows = usable_vectors(spark, folder).withColumnsRenamed({"vec_id": "id", "embedding": "vector"})
    found = ann.nearest_neighbours(rows.where("id % 20 = 0"), rows, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def join_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies (at least 0.8 of five-word shingles in common) and its links."""
    return jaccard.jaccard_join(read(spark, folder, "documents")).drop("text_hash", "first")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    found = licenses.license_notices(read(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.learn(docs.where("not held_out"))
    docs = docs.select("doc_id", "held_out", language.predicted(F.col("text"), model).alias("found"))
    return docs.select("doc_id", "held_out", "found.*")


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and the documents it is linked to by near fingerprints."""
    found = simhash.simhash_groups(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def trie_of_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, in which some continue others: one row for each node."""
    return conversations.conversation_trie(read(spark, folder, "conversations"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by the terms they share."""
    return lexical.lexical_search(read(spark, folder, "benchmark"), read(spark, folder, "documents"))
