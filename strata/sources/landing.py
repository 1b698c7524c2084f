"""Incremental ingest of landing files into bronze with Structured Streaming.

The landing folder of a source receives CSV, JSON-lines or Parquet files.
A stream over the folder's file *paths* (the ``binaryFile`` source, content
never read) runs with ``trigger(availableNow=True)``: it takes every file
not yet committed in the source's checkpoint, in batches of at most
``max_files`` files, and stops.  Each batch reads its files with the
format's reader, aligns columns by name, keeps misfit data in
``_rescued_data`` and adds lineage:

* ``_PipelineRunId``      – the caller's run id;
* ``_IngestionTimestamp`` – the run's instant;
* ``_source_file``        – the landing file's name;
* ``_landed_at``          – its arrival: an ``arrival=yyyyMMddTHHmmssSSSSSSZ``
  folder (UTC) in the path if there is one, else the file's modification
  time.

A batch is written as its own partition of the bronze table, replaced
as a whole if the batch is replayed after a failure, so every landing row
reaches bronze exactly once across stops and restarts.  A file is known by
its path: the same content under a new name is a new file.

Only the paths, CSV header lines and schemas of one batch reach the driver.
"""

from __future__ import annotations

import csv
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import member_text, rescued, with_members
from strata.sources.store import Store

LINEAGE = ("_rescued_data", "_PipelineRunId", "_IngestionTimestamp", "_source_file", "_landed_at")
_ARRIVAL = re.compile(r"/arrival=([0-9]{8}T[0-9]{12}Z)/")
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS'Z'"
# A null marker no CSV field carries: only truly empty fields read as NULL.
NO_TEXT = "\u0000"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GLOBS = {"csv": "*.csv", "json": "*.json", "parquet": "*.parquet"}
#: A file counts however much older it is than others; otherwise late deliveries are passed over.
ANY_AGE = "36500d"
#: Files of a batch unless the caller says otherwise, and CSV headers opened at the same time.
MAX_FILES, HEADER_READERS = 1000, 16


@dataclass
class IngestResult:
    """What one call appended: ``columns`` maps each column to the file that first had it (None if known before)."""

    source: str
    rows: int = 0
    files: list = field(default_factory=list)
    columns: dict = field(default_factory=dict)
    #: (arrival, name) of the latest file that brought rows.
    latest: tuple | None = None


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (a CSV header), read on the driver."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return "" if line is None else line.lstrip("﻿")
    finally:
        stream.close()


def csv_header(spark: SparkSession, path: str) -> list[str]:
    return [h.strip() for h in next(csv.reader([first_line(spark, path)]), [])]


def file_name(path_col: Column) -> Column:
    """The last part of a path.  It is taken for every row, and a pattern would try each place in the path."""
    return F.substring_index(path_col, "/", -1)


def arrival(path_col: Column, mtime_col: Column) -> Column:
    from_path = F.regexp_extract(path_col, _ARRIVAL.pattern, 1)
    return F.when(from_path != "", F.to_timestamp(from_path, ARRIVAL_FORMAT)).otherwise(mtime_col)


def read_csv_group(spark: SparkSession, paths: list[str], header: list[str], multi_line: bool = False) -> DataFrame:
    """Files sharing one header, every field as text, extra fields rescued.

    With ``multi_line`` a quoted field may hold line breaks; such files are not split among tasks.

    An unquoted empty field reads as NULL and a quoted empty field (``""``)
    as empty text, so blanks and missing values stay apart.
    """
    schema = ", ".join(f"`{c}` string" for c in header) + ", `_corrupt` string"
    df = (
        spark.read.option("header", "true")
        .option("nullValue", NO_TEXT)
        .option("mode", "PERMISSIVE").option("multiLine", multi_line)
        .option("columnNameOfCorruptRecord", "_corrupt")
        .schema(schema)
        .csv(paths)
    )
    return df.select(
        *[F.col(f"`{c}`") for c in header],
        F.col("_corrupt").alias("_rescued_data"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )


def read_json_lines(spark: SparkSession, paths: list[str], known: dict, evolve: bool) -> tuple[DataFrame, dict]:
    """JSON lines as text columns of the known top-level keys.

    With ``evolve`` keys seen for the first time join the schema, in the order in
    which the files hold them; otherwise they go to ``_rescued_data`` as a JSON
    object.  A malformed line keeps all columns NULL and is rescued whole.
    """
    text = spark.read.text(paths)
    lines = text.select(
        F.col("value").alias("_line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    cols = dict(known)
    if evolve:
        # Numbered in the order of the lines and of the keys in them; what belongs to a file is worked out once for it.
        keys = text.select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_block_start").alias("block"), F.explode(F.json_object_keys("value")).alias("key"),
        ).withColumn("nth", F.monotonically_increasing_id())
        of_block = keys.groupBy("key", "path", "mtime", "block").agg(F.min("nth").alias("nth")).withColumns(
            {"at": arrival(F.col("path"), F.col("mtime")), "file": file_name(F.col("path"))})
        first = of_block.groupBy("key").agg(F.min(F.struct("at", "file", "block", "nth")).alias("first"))
        for r in first.orderBy("first").select("key", "first.file").collect():
            cols.setdefault(r["key"], r["file"])
    out = with_members(lines, "_line").select(
        *[member_text(c).alias(c) for c in cols],
        rescued(F.col("_line"), list(cols)).alias("_rescued_data"), "_path", "_mtime",
    )
    return out, cols


def read_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parquet files with every column cast to text (schemas merged by name)."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.select(
        *[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns],
        F.lit(None).cast("string").alias("_rescued_data"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )


def rescue_unknown(df: DataFrame, names: list[str], cols: dict) -> DataFrame:
    """Move those of the delivered columns that are not in ``cols`` into ``_rescued_data``."""
    unknown = [c for c in names if c not in cols]
    if not unknown:
        return df
    held = F.coalesce(*[F.col(f"`{c}`") for c in unknown]).isNotNull()
    extra = F.when(held, F.to_json(F.struct(*[F.col(f"`{c}`") for c in unknown])))
    return df.withColumn("_rescued_data", F.coalesce(F.col("_rescued_data"), extra)).drop(*unknown)


def read_landing_batch(
    spark: SparkSession, paths: list[str], file_format: str, known: dict, evolve: bool = True, multi_line: bool = False
) -> tuple[DataFrame, dict]:
    """Read one batch of landing files, given in order of arrival.

    Returns the rows and the known columns with any new ones, each mapped to the
    file that first had it (for Parquet, whose schemas are merged, the batch's
    first file).  CSV files are grouped by header and each group read with its own
    header, so columns align by name even when a later file adds or reorders them.
    Without ``evolve`` columns outside ``known`` are rescued instead of added.
    """
    cols = dict(known)
    if file_format == "csv":
        with ThreadPoolExecutor(HEADER_READERS) as pool:
            headers = list(pool.map(lambda path: tuple(csv_header(spark, path)), paths))
        groups: dict[tuple, list[str]] = {}
        for path, header in zip(paths, headers):
            groups.setdefault(header, []).append(path)
            for c in header if evolve else ():
                cols.setdefault(c, path.rsplit("/", 1)[-1])
        parts = [rescue_unknown(read_csv_group(spark, files, list(header), multi_line), list(header), cols)
                 for header, files in groups.items() if header]
        if not parts:  # files without even a header
            parts = [read_csv_group(spark, paths, list(cols) or ["value"]).limit(0)]
        df = parts[0]
        for part in parts[1:]:
            df = df.unionByName(part, allowMissingColumns=True)
    elif file_format == "json":
        df, cols = read_json_lines(spark, paths, cols, evolve)
    elif file_format == "parquet":
        df = read_parquet_files(spark, paths)
        names = [c for c in df.columns if c not in ("_rescued_data", "_path", "_mtime")]
        for c in names if evolve else ():
            cols.setdefault(c, paths[0].rsplit("/", 1)[-1])
        df = rescue_unknown(df, names, cols)
    else:
        raise ValueError(f"unsupported landing format {file_format!r}")
    absent = [c for c in cols if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else df, cols


def with_lineage(df: DataFrame, columns, run_id: str, at: Column) -> DataFrame:
    """Business columns in schema order, then the lineage columns."""
    return df.select(
        *[F.col(f"`{c}`") for c in columns],
        F.col("_rescued_data"),
        F.lit(run_id).alias("_PipelineRunId"),
        at.alias("_IngestionTimestamp"),
        file_name(F.col("_path")).alias("_source_file"),
        arrival(F.col("_path"), F.col("_mtime")).alias("_landed_at"),
    )


def each_batch(
    spark: SparkSession, landing_dir: str, file_format: str, checkpoint: str, load: Callable[[list, int], None],
    max_files: int = MAX_FILES, glob: str | None = None, stop_after_batches: int | None = None,
) -> None:
    """Give ``load`` every pending landing file once, in batches of at most ``max_files``, then stop.

    ``load`` gets the batch's (arrival, path) pairs in order of arrival, and its number.  After a
    failure the same batch comes again under the same number.  ``stop_after_batches`` stops early;
    the next call goes on from the checkpoint.
    """
    paths = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true").option("pathGlobFilter", glob or _GLOBS[file_format])
        .option("maxFilesPerTrigger", str(max_files)).option("maxFileAge", ANY_AGE).load(landing_dir)
        .select(arrival(F.col("path"), F.col("modificationTime")).alias("at"), "path")
    )

    def take(batch: DataFrame, batch_id: int) -> None:
        files = sorted((r["at"], r["path"]) for r in batch.collect())
        if files:
            load(files, batch_id)

    query = (
        paths.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
            time.sleep(0.2)
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest(
    spark: SparkSession,
    source: str,
    landing_dir: str,
    file_format: str,
    store: Store,
    table: str,
    checkpoint: str,
    run_id: str,
    at: Column,
    known_columns: list[str] | None = None,
    evolve: bool = True,
    max_files: int | None = None,
    on_batch: Callable[[int, IngestResult], None] | None = None,
    stop_after_batches: int | None = None,
    glob: str | None = None,
    multi_line: bool = False,
) -> IngestResult:
    """Append every pending landing file of one source to ``bronze.<table>``.

    Returns how many rows and which files this call appended.  ``on_batch`` runs
    after a batch is written and before it counts as taken, so what it stores is
    made up for when a stopped batch is taken again.  ``known_columns`` is the
    remembered schema; the returned ``columns`` include any column discovered on
    the way.  ``glob`` filters file names (default by format, such as ``*.csv``);
    for the other arguments see :func:`each_batch` and :func:`read_csv_group`.
    """
    result = IngestResult(source, columns=dict.fromkeys(known_columns or []))

    def load(files: list, batch_id: int) -> None:
        rows, result.columns = read_landing_batch(
            spark, [path for _, path in files], file_format, result.columns, evolve, multi_line)
        store.write_batch(with_lineage(rows, result.columns, run_id, at), "bronze", table, batch_id)
        n = store.batch_count("bronze", table, batch_id)
        names = [(landed, path.rsplit("/", 1)[-1]) for landed, path in files]
        result.rows += n
        result.files += [name for _, name in names]
        if n:
            result.latest = max([*names, *([result.latest] if result.latest else [])])
        if on_batch:
            on_batch(batch_id, result)

    each_batch(spark, landing_dir, file_format, checkpoint, load, max_files or MAX_FILES, glob, stop_after_batches)
    return result
