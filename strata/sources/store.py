"""A layered table store: ``<root>/<layer>/<table>`` as Parquet datasets.

Layers are ``bronze``, ``silver``, ``reject``, ``gold``, ``metadata`` and
``audit``; ``changes`` holds change feeds and ``progress`` what jobs remember.
Appends add files; a replacement swaps in new files for one or more tables, or
for partitions of them, all or nothing.  A table may be rewritten from its own
rows (an SCD2 merge, an upsert).  One job at a time may write to a store, on a
file system whose renames are atomic.

A replacement is first written apart.  A note under ``_swaps`` then names the
renames that put it in place: from that moment on it counts, and whoever opens
the store after a stop carries out what is left of them.  The files replaced
move to ``_replaced``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "reject", "gold", "metadata", "audit")
BATCH_COLUMN = "ingest_batch"
CLOSED_BY = "closed_by"
#: Partition columns that are no part of a table's rows.
DEALT_BY = (BATCH_COLUMN, "sales_day", CLOSED_BY)
#: Beside the files of a table whose columns grow; the name holds the number of columns.
SCHEMA_FILE = "_schema-"
#: Tasks may put files of a replacement straight into its folder, which counts only once it is whole.
DIRECT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
#: Partitions put in place at the same time.
RENAMERS = 16


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Data in place that this object wrote, and folders of its own that no table needs any more.
        self._own: set[str] = set()
        self._spare: set[str] = set()

    # -- paths and the file system -------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def _write_text(self, path: str, text: str) -> None:
        """Write a new small file; readers see the whole of it or none."""
        fs, draft = self._fs(f"{path}.{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        self._rename(draft.toString(), path)

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _rename(self, old: str, new: str) -> None:
        fs, target = self._fs(new)
        if not fs.exists(target.getParent()):
            fs.mkdirs(target.getParent())
        if not fs.rename(self._fs(old)[1], target):
            raise OSError(f"cannot rename {old} to {new}")

    def exists(self, layer: str, name: str) -> bool:
        fs, p = self._fs(self.path(layer, name))
        return bool(fs.exists(p)) or (self.recover() > 0 and bool(fs.exists(p)))

    def tables(self, layer: str) -> list[str]:
        return [n for n in self._names(f"{self.root}/{layer}") if not n.startswith(("_", "."))]

    # -- reads -----------------------------------------------------------------------
    def _raw(self, layer: str, name: str) -> DataFrame:
        """A table with its partition columns.  Tables that grow column by column keep their schema beside the files."""
        self.exists(layer, name)
        schema, path = self._remembered(layer, name), self.path(layer, name)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def _remembered(self, layer: str, name: str) -> StructType | None:
        path = self.path(layer, name)
        kept = [n for n in self._names(path) if n.startswith(SCHEMA_FILE) and n.endswith(".json")]
        return StructType.fromJson(json.loads(self._read_text(f"{path}/{kept[-1]}"))) if kept else None

    def read(self, layer: str, name: str, column: str | None = None, values: Iterable = (), with_parts: bool = False) -> DataFrame:
        """A table's rows; with ``column`` only those in its partitions ``values``.

        ``with_parts`` keeps the columns by which the table is dealt out.
        """
        df = self._raw(layer, name)
        if column:
            df = df.where(F.col(column).isin(list(values)))
        return df if with_parts else df.drop(*DEALT_BY)

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count() if self.exists(layer, name) else 0

    def batches(self, layer: str, name: str) -> set[int]:
        """Numbers of the batches that a table holds."""
        mark = BATCH_COLUMN + "="
        return {int(n[len(mark):]) for n in self._names(self.path(layer, name)) if n.startswith(mark)}

    # -- writes ----------------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace the table's rows and schema with ``df``, which may read the table itself."""
        self.replace({(layer, name): df})

    def replace(self, tables: Mapping[tuple[str, str], DataFrame], dealt: Mapping[tuple[str, str], tuple[str, Iterable]] = {}) -> None:
        """Replace several tables together: after a stop, all are new or all are old.

        ``dealt`` names for a table the column by which it is dealt out into partitions,
        and partitions that must go.  Of such a table only these and the partitions with
        new rows are replaced.
        """
        self.recover()
        moves, staged = [], f"_staged/{uuid.uuid4().hex}"
        self._spare.add(staged)  # until it is in place
        for (layer, name), df in tables.items():
            at, (column, gone) = f"{layer}/{name}", dealt.get((layer, name), (None, ()))
            if column:
                self._remember(df.schema, f"{staged}/{layer}", name)
                df.hint("rebalance", column).write.mode("append").options(**DIRECT).partitionBy(column).parquet(f"{self.root}/{staged}/{at}")
                if not self.exists(layer, name):
                    moves.append((f"{staged}/{at}", at))
                    continue
                new = [n for n in self._names(f"{self.root}/{staged}/{at}") if n.startswith(f"{column}=")]
                moves += [(f"{staged}/{at}/{part}", f"{at}/{part}") for part in new]
                moves += [(None, f"{at}/{part}") for part in {f"{column}={v}" for v in gone} - set(new)]
            else:
                df.write.options(**DIRECT).parquet(f"{self.root}/{staged}/{at}")
                moves.append((f"{staged}/{at}", at))
        # Until here the old data is whole; a failed write leaves it as it was.
        self._swap(moves)

    def _swap(self, moves: list[tuple[str | None, str]]) -> None:
        """Put each first path in place of the second (None: only take the second away)."""
        number = uuid.uuid4().hex
        steps = [{"new": new, "at": at, "aside": f"_replaced/{number}/{at}"} for new, at in moves]
        self._write_text(f"{self.root}/_swaps/{number}.json", json.dumps(steps))
        self._finish(number, steps)
        for step in steps:
            if self._own & {step["at"], "/".join(step["at"].split("/")[:2])}:
                self._spare.add(step["aside"])
            self._own.add(step["at"])

    def _finish(self, number: str, steps: list[dict]) -> None:
        """Carry out what is left of a swap; each step shows by its files how far it got."""

        def there(path: str | None) -> bool:
            if path is None:
                return False
            fs, p = self._fs(f"{self.root}/{path}")
            return bool(fs.exists(p))

        def carry_out(step: dict) -> None:
            new, at, aside = step["new"], step["at"], step["aside"]
            if (new is None or there(new)) and there(at):
                self._rename(f"{self.root}/{at}", f"{self.root}/{aside}")
            if there(new):
                self._rename(f"{self.root}/{new}", f"{self.root}/{at}")

        if len(steps) > RENAMERS:
            with ThreadPoolExecutor(RENAMERS) as pool:
                list(pool.map(carry_out, steps))
        else:
            for step in steps:
                carry_out(step)
        self._rename(f"{self.root}/_swaps/{number}.json", f"{self.root}/_swaps/done/{number}.json")
        for table in {"/".join(step["at"].split("/")[:2]) for step in steps}:
            self.spark.catalog.refreshByPath(f"{self.root}/{table}")

    def recover(self) -> int:
        """Finish swaps that a stop left half done; returns how many there were."""
        pending = [n[:-5] for n in self._names(f"{self.root}/_swaps") if n.endswith(".json")]
        for number in pending:
            self._finish(number, json.loads(self._read_text(f"{self.root}/_swaps/{number}.json")))
        return len(pending)

    def leftovers(self) -> list[str]:
        """Folders of replaced data and of writes that never took effect, whoever left them."""
        self.recover()
        return [f"{self.root}/{kind}/{n}" for kind in ("_replaced", "_staged") for n in self._names(f"{self.root}/{kind}")]

    def clean(self) -> None:
        """Delete the data that this object wrote and no table needs any more.

        Data of earlier jobs stays; :meth:`leftovers` names it for whoever looks after the store.
        """
        self.recover()
        for path in sorted(self._spare):
            fs, p = self._fs(f"{self.root}/{path}")
            fs.delete(p, True)
        self._spare.clear()

    def replaced_files(self, layer: str, name: str) -> int:
        """How many data files of a table's replaced versions are left."""
        fs, found = self._fs(self.root)[0], 0
        for number in self._names(f"{self.root}/_replaced"):
            p = self._fs(f"{self.root}/_replaced/{number}/{layer}/{name}")[1]
            files = fs.listFiles(p, True) if fs.exists(p) else None
            while files is not None and files.hasNext():
                found += files.next().getPath().getName().endswith(".parquet")
        return found

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        if not self.exists(layer, name):
            self._own.add(f"{layer}/{name}")
        df.write.mode("append").parquet(self.path(layer, name))

    def write_batch(self, df: DataFrame, layer: str, name: str, batch_id: int, partition_by: tuple = ()) -> None:
        """Write one stream batch; a replay of the same batch replaces exactly its files.

        ``partition_by`` adds leading partition columns (such as a date) so
        readers can prune to the partitions they need.
        """
        if partition_by:
            # One writer per partition value keeps files few and large.
            df = df.repartition(*partition_by)
        df = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        self._remember(df.schema, layer, name)
        self._own.add(f"{layer}/{name}/{BATCH_COLUMN}={batch_id}")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, BATCH_COLUMN)
            .parquet(self.path(layer, name))
        )

    def _remember(self, schema: StructType, layer: str, name: str) -> None:
        """Add the columns of new files to the schema kept beside a table's files."""
        known = self._remembered(layer, name) or StructType([])
        fields = known.fields + [f for f in schema.fields if f.name not in known.names]
        if len(fields) > len(known):
            self._write_text(f"{self.path(layer, name)}/{SCHEMA_FILE}{len(fields):05}.json", StructType(fields).json())

    def batch_count(self, layer: str, name: str, batch_id: int) -> int:
        """Rows of one batch; 0 if it had none and so wrote no files."""
        folder = f"{self.path(layer, name)}/{BATCH_COLUMN}={batch_id}"
        fs, path = self._fs(folder)
        return self.spark.read.parquet(folder).count() if fs.exists(path) else 0

    def open_to_sql(self, layers=(*LAYERS, "changes")) -> None:
        """Let SQL text name every stored table as ``layer.table`` in this session."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
            for name in self.tables(layer):
                self.spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")  # the catalogue's entry; files stay
                df = self._raw(layer, name)
                self.spark.catalog.createTable(f"`{layer}`.`{name}`", path=self.path(layer, name), source="parquet", schema=df.schema)

    def create(self, layer: str, name: str, schema: StructType | str) -> bool:
        """Create an empty table with ``schema`` unless it exists; True if created."""
        if self.exists(layer, name):
            return False
        self._own.add(f"{layer}/{name}")
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(layer, name))
        return True

    # -- catalog ---------------------------------------------------------------------
    def describe(self, layers=LAYERS) -> DataFrame:
        """One row per (layer, table, column) with its Spark type and position."""
        rows = []
        for layer in layers:
            for name in self.tables(layer):
                for i, f in enumerate(self.read(layer, name).schema.fields, start=1):
                    rows.append((layer, name, f.name, f.dataType.simpleString(), i))
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, column_name string, data_type string, position int"
        )
