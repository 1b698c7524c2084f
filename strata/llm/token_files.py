"""Token ids in length-delimited binary files with an offset index.

A record is framed as: length (8 bytes), masked CRC-32C of the length (4), data,
masked CRC-32C of the data (4), all little-endian.  The data is a document's id (8
bytes, signed) and its token ids, 2 bytes each if the vocabulary allows and else 4.
The index has a row for each record, so that readers can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokens import word_ids

POLYNOMIAL = 0x82F63B78
#: Bytes of the blocks whose checksums are taken side by side.
BLOCK = 256
#: Records framed or checked together.
SLICE = 1000
#: The document id written for a row without one.
NO_ID = -(1 << 63)


@cache
def step_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of each 16-bit word, and how each byte of a checksum changes over BLOCK bytes of zeros."""
    crc = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    shift = (np.arange(256, dtype=np.uint32)[None, :] << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(BLOCK // 2):
        shift = crc[shift & 0xFFFF] ^ (shift >> 16)
    return crc, shift


def masked_crc32c(records: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each record of at least 4 bytes.

    Zeros in front leave a checksum that starts at zero unchanged, so records are
    filled up to whole blocks there; starting from ones is the same as inverting
    the first 4 bytes.
    """
    words, shift = step_tables()
    blocks = np.array([-(-len(r) // BLOCK) for r in records], np.int64)
    ends = np.cumsum(blocks)
    data = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    for record, end in zip(records, ends * BLOCK):
        at = end - len(record)
        data[at:end] = np.frombuffer(record, np.uint8)
        data[at:at + 4] ^= 0xFF
    crc = np.zeros(int(blocks.sum()), np.uint32)
    for column in np.ascontiguousarray(data.view("<u2").reshape(-1, BLOCK // 2).T):
        crc = words[(crc ^ column) & 0xFFFF] ^ (crc >> 16)
    # Join the blocks of each record, all records side by side, the longest for as long as they last.
    order = np.argsort(-blocks, kind="stable")
    first, lengths = (ends - blocks)[order], blocks[order]
    whole = np.zeros(len(records), np.uint32)
    for k in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -k, "left"))
        c = whole[:n]
        whole[:n] = (shift[0, c & 255] ^ shift[1, (c >> 8) & 255] ^ shift[2, (c >> 16) & 255] ^ shift[3, c >> 24]
                     ^ crc[first[:n] + k])
    out = np.empty_like(whole)
    out[order] = ~whole
    return ((out >> 15) | (out << 17)) + np.uint32(0xA282EAD8)


def framed(records: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(r)) for r in records]
    return [b"".join((n, struct.pack("<I", a), r, struct.pack("<I", b)))
            for n, a, r, b in zip(lengths, masked_crc32c(lengths).tolist(), records, masked_crc32c(records).tolist())]


def unframed(frames: list[bytes]) -> list[bytes]:
    """The records of whole frames; a damaged one stops the read."""
    records = [frame[12:-4] for frame in frames]
    sums = masked_crc32c([frame[:8] for frame in frames]), masked_crc32c(records)
    for frame, record, a, b in zip(frames, records, *(s.tolist() for s in sums)):
        if frame[:12] != struct.pack("<QI", len(record), a) or frame[-4:] != struct.pack("<I", b):
            raise ValueError("damaged record")
    return records


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few enough at a time that their copies take little memory."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch[at:at + SLICE].reset_index(drop=True)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, wide: bool = False,
                      text_per_file: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each row's tokens and ``end_id`` as a record, in ascending order of id (null first).

    ``path`` is a new folder on storage that all executors share.  Its index names
    the files that count, so what a lost or repeated task leaves is never read.
    ``wide`` writes 4 bytes a token, as vocabularies beyond 65,536 ids need.  Repeated
    rows are all written, a null text counts as empty, other columns are left behind.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    end, kind = np.uint32(end_id).astype("<u4").tobytes(), "<u4" if wide else "<u2"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = opened(path)
        store.create_dir(f"{folder}/data", recursive=True)
        ids_of, name, at, start = word_ids(tokenizer).of, f"{uuid.uuid4().hex}.tokens", 0, 0
        with store.open_output_stream(f"{folder}/data/{name}") as file:
            for batch in slices(batches):
                tokens = [np.frombuffer(ids_of(text) + end, "<u4") for text in batch["text"]]
                if not wide and max((t.max() for t in tokens), default=0) >> 16:
                    raise ValueError("ids beyond 65,535 need wide=True")
                ids = [NO_ID if pd.isna(i) else int(i) for i in batch["id"]]
                frames = framed([struct.pack("<q", i) + t.astype(kind).tobytes() for i, t in zip(ids, tokens)])
                file.write(b"".join(frames))
                sizes, counts = np.array([len(f) for f in frames], int), np.array([len(t) for t in tokens], int)
                yield pd.DataFrame({
                    "place": TaskContext.get().partitionId(), "file": name, "id": batch["id"],
                    "offset": at + np.cumsum(sizes) - sizes, "bytes": sizes,
                    "start_in_file": start + np.cumsum(counts) - counts, "n_tokens": counts})
                at, start = at + int(sizes.sum()), start + int(counts.sum())

    rows.repartitionByRange(max(1, -(-size // text_per_file)), "id").sortWithinPartitions("id").mapInPandas(
        write, "place int, file string, id long, offset long, bytes long, start_in_file long, n_tokens long",
    ).write.parquet(f"{path}/index")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index: file, id, offset, bytes, n_tokens, and start (tokens of all records before it)."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("place").agg(F.sum("n_tokens").alias("in_file"))  # one row for each file
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("place", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before"))
    return index.join(files, "place").select(
        "file", "id", "offset", "bytes", "n_tokens", (F.col("before") + F.col("start_in_file")).alias("start"))


def read_token_files(index: DataFrame, path: str, wide: bool = False) -> DataFrame:
    """The records that rows of an index name, in their order: id, start, ids (unsigned 32-bit, as bytes).

    Neighbouring records are fetched together; shuffled rows are fetched one by one.
    """
    kind = "<u4" if wide else "<u2"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = opened(path)
        for batch in slices(batches):
            frames = []
            follows = (batch["file"] == batch["file"].shift()) & (batch["offset"] == (batch["offset"] + batch["bytes"]).shift())
            for _, run in batch.groupby((~follows).cumsum()):
                with store.open_input_file(f"{folder}/data/{run['file'].iloc[0]}") as file:
                    data = file.read_at(int(run["bytes"].sum()), int(run["offset"].iloc[0]))
                at = run["offset"].to_numpy() - run["offset"].iloc[0]
                frames += [data[a:a + n] for a, n in zip(at.tolist(), run["bytes"].tolist())]
            records = unframed(frames)
            ids = [struct.unpack("<q", r[:8])[0] for r in records]
            yield pd.DataFrame({
                "id": pd.Series([None if i == NO_ID else i for i in ids], dtype="Int64"), "start": batch["start"],
                "ids": [np.frombuffer(r, kind, offset=8).astype("<u4").tobytes() for r in records]})

    return index.select("file", "offset", "bytes", "start").mapInPandas(read, "id long, start long, ids binary")
