"""Control and audit tables: sources, registry, rules, marks and run logs.

Setup is idempotent: tables are created only when absent, seed rows are
added only when not already present, and existing marks and log rows are
never touched.  Logs are append-only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.store import Store

CONTROL = "metadata"
SEEDED = ("source_config", "schema_registry", "quality_rules", "watermark_state")
AUDIT_SCHEMAS = {
    ("metadata", "pipeline_audit"): "PipelineName string, LayerName string, StartTime timestamp, "
    "EndTime timestamp, Status string, RecordsProcessed bigint",
    ("metadata", "error_log"): "PipelineName string, ErrorTime timestamp, ErrorMessage string",
    ("audit", "pipeline_log"): "pipeline_name string, source_name string, status string, "
    "records_processed bigint, execution_time timestamp, error_message string",
}
SCHEMA_HISTORY = "source_name string, column_name string, first_file string, position int"
#: Which bronze batches each silver table holds: one row for each source.
REFINED = ("progress", "refined_batches")
_KEYED = {"source_config": "source_name", "watermark_state": "source_name"}


def setup(store: Store, seeds: dict[str, DataFrame]) -> DataFrame:
    """Create the seven control and audit tables and seed the four control tables.

    Returns one row per table with its row count afterwards.
    """
    for name, seed in seeds.items():
        if name == "watermark_state":
            seed = seed.withColumns({
                "last_processed_timestamp": F.col("last_processed_timestamp").cast("timestamp"),
                "watermark_value": F.col("watermark_value").cast("timestamp"),
            })
        if not store.exists(CONTROL, name):
            store.overwrite(seed.distinct(), CONTROL, name)
            continue
        existing = store.read(CONTROL, name)
        key = _KEYED.get(name)
        new = (
            seed.join(existing.select(key), key, "left_anti") if key else seed.distinct().subtract(existing)
        )
        new = new.checkpoint(eager=True)
        if not new.isEmpty():
            store.append(new, CONTROL, name)
    for (layer, name), schema in AUDIT_SCHEMAS.items():
        store.create(layer, name, schema)
    store.create(CONTROL, "schema_history", SCHEMA_HISTORY)
    rows = [(name, store.count(CONTROL, name)) for name in SEEDED] + [
        (name, store.count(layer, name)) for (layer, name) in AUDIT_SCHEMAS
    ]
    return store.spark.createDataFrame(rows, "table_name string, rows bigint")


def active_sources(store: Store) -> list:
    """Active source rows (``is_active = 'Y'``), in name order."""
    cfg = store.read(CONTROL, "source_config").filter(F.col("is_active") == "Y")
    return sorted(cfg.collect(), key=lambda r: r["source_name"])


def log_source(store: Store, pipeline: str, source: str, status: str, rows: int, at: Column, error: str | None) -> None:
    spark = store.spark
    row = spark.createDataFrame(
        [(pipeline, source, status, int(rows), error)],
        "pipeline_name string, source_name string, status string, records_processed bigint, error_message string",
    )
    store.append(
        row.select("pipeline_name", "source_name", "status", "records_processed",
                   at.alias("execution_time"), "error_message"),
        "audit", "pipeline_log",
    )


def log_error(store: Store, pipeline: str, message: str, at: Column) -> None:
    row = store.spark.createDataFrame([(pipeline, message)], "PipelineName string, ErrorMessage string")
    store.append(row.select("PipelineName", at.alias("ErrorTime"), "ErrorMessage"), CONTROL, "error_log")


def audit_run(store: Store, pipeline: str, layer: str, start: str, end: str, status: str, rows: int) -> DataFrame:
    """Append one run row to ``pipeline_audit`` and return it."""
    row = store.spark.createDataFrame(
        [(pipeline, layer, start, end, status, int(rows))],
        "PipelineName string, LayerName string, s string, e string, Status string, RecordsProcessed bigint",
    ).select(
        "PipelineName", "LayerName", F.col("s").cast("timestamp").alias("StartTime"),
        F.col("e").cast("timestamp").alias("EndTime"), "Status", "RecordsProcessed",
    )
    store.append(row, CONTROL, "pipeline_audit")
    return row


def remembered_columns(store: Store, source: str) -> list[str]:
    if not store.exists(CONTROL, "schema_history"):
        return []
    rows = store.read(CONTROL, "schema_history").filter(F.col("source_name") == source).collect()
    return [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])]


def remember_columns(store: Store, source: str, columns: dict) -> None:
    """Add newly seen columns, each with the file that first had it, to the schema history (never drop any)."""
    known = remembered_columns(store, source)
    new = [c for c in columns if c not in known]
    if not new:
        return
    rows = [(source, c, columns[c], len(known) + i + 1) for i, c in enumerate(new)]
    store.append(store.spark.createDataFrame(rows, SCHEMA_HISTORY), CONTROL, "schema_history")


def update_marks(store: Store, updates: DataFrame) -> None:
    """Rewrite ``watermark_state`` with per-source progress and mark updates.

    ``updates`` has ``source_name`` and ``watermark_value``, or ``last_processed_file``
    with its ``last_processed_timestamp``, or all three; NULL keeps the old value and
    neither moves backwards.  A source without a row gets one.
    """
    marks = store.read(CONTROL, "watermark_state")
    u = updates.select(
        "source_name", *[F.col(c).alias(f"_new_{c}") for c in updates.columns if c != "source_name"]
    )
    j = marks.join(u, "source_name", "full")
    cols = {}
    if "_new_last_processed_timestamp" in j.columns:
        old, new = F.col("last_processed_timestamp"), F.col("_new_last_processed_timestamp")
        for c in ("last_processed_file", "last_processed_timestamp"):
            cols[c] = F.when(new.isNotNull() & (old.isNull() | (new >= old)), F.col(f"_new_{c}")).otherwise(F.col(c))
    if "_new_watermark_value" in j.columns:
        cols["watermark_value"] = F.greatest(F.col("watermark_value"), F.col("_new_watermark_value"))
    store.overwrite(j.withColumns(cols).select(*marks.columns), CONTROL, "watermark_state")


def refined_batches(store: Store, source: str) -> set[int] | None:
    """Bronze batches that the source's silver table holds; None if it was never written."""
    found = store.read_or_none(*REFINED)
    rows = found.where(F.col("source_name") == source).select("ingest_batches").collect() if found is not None else []
    return set(rows[0][0]) if rows else None


def with_refined_batches(store: Store, source: str, batches: set[int]) -> DataFrame:
    """The record of refined batches with ``batches`` as those of the source."""
    row = store.spark.createDataFrame([(source, sorted(batches))], "source_name string, ingest_batches array<int>")
    found = store.read_or_none(*REFINED)
    return row if found is None else found.where(F.col("source_name") != source).unionByName(row)
