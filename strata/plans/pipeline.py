"""Composed jobs: files to bronze, bronze to silver, silver to gold, full run.

One :class:`Run` (id and instant) stamps every row a run writes, so a run
is reproducible and its output comparable.  Stages talk to each other only
through the store's tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import incremental, scd2, sales
from strata.plans import customers as cust
from strata.plans.silver import refine_source, spec_from_registry, with_found_structure
from strata.session import checkpoint_root, pin_utc, ts, utc_now_text
from strata.sources import control, landing
from strata.sources.store import BATCH_COLUMN, Store
from strata.spec import SOURCES

BRONZE_PIPELINE = "Bronze_Framework"
MASTER_PIPELINE = "Master_Framework"
GOLD_TABLES = ("dim_products", "fact_orders", "daily_sales_summary", "category_performance", "city_revenue_summary")
FACT, FACT_CHANGES = ("gold", "fact_orders"), ("changes", "fact_orders")


@dataclass
class Run:
    run_id: str
    at_text: str = field(default_factory=utc_now_text)

    @property
    def at(self):
        return ts(self.at_text)


@dataclass
class Platform:
    """A store plus the landing root its source paths are relative to."""

    spark: SparkSession
    store: Store
    landing_root: str

    def checkpoint(self, source: str) -> str:
        return f"{self.store.root}/_checkpoints/bronze/{source}"

    def landing_dir(self, source_path: str) -> str:
        return f"{self.landing_root.rstrip('/')}/{source_path.strip('/')}"


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def load_bronze(p: Platform, run: Run, max_files: int | None = None) -> DataFrame:
    """Load every pending file of each active source; one log row per source.

    A failing source is logged FAILED (and in the error log) and the others
    still load.  A batch's new columns and its latest file are stored before the
    batch counts as taken, so a stopped run leaves no gap in them.  A source whose
    optional control column ``multi_line`` is Y may have line breaks in quoted fields.
    """
    pin_utc(p.spark)
    rows = []
    for src in control.active_sources(p.store):
        name = src["source_name"]

        def record(batch_id: int, result: landing.IngestResult) -> None:
            control.remember_columns(p.store, name, result.columns)
            if result.latest:
                record_progress(p, name, *result.latest)

        try:
            path = p.landing_dir(src["source_path"])
            if not _exists(p.spark, path):
                raise FileNotFoundError(f"landing folder of source {name} does not exist: {path}")
            res = landing.ingest(
                p.spark, name, path, src["file_format"], p.store, src["target_table"], p.checkpoint(name),
                run.run_id, run.at, known_columns=control.remembered_columns(p.store, name), max_files=max_files,
                on_batch=record, multi_line=src.asDict().get("multi_line") == "Y",
            )
            rows.append((name, "SUCCESS", res.rows, None))
        except Exception as e:  # one source's failure must not stop the others
            msg = f"{name}: {type(e).__name__}: {e}"
            rows.append((name, "FAILED", 0, msg))
            control.log_error(p.store, BRONZE_PIPELINE, msg, run.at)
    for name, status, n, err in rows:
        control.log_source(p.store, BRONZE_PIPELINE, name, status, n, run.at, err)
    return p.spark.createDataFrame(
        [(BRONZE_PIPELINE, n, s, c, e) for n, s, c, e in rows],
        "pipeline_name string, source_name string, status string, records_processed bigint, error_message string",
    )


def record_progress(p: Platform, source: str, landed_at: datetime, file: str) -> None:
    """Store the latest-landed file that a source has taken."""
    row = p.spark.createDataFrame([(source, file, landed_at)],
                                  "source_name string, last_processed_file string, last_processed_timestamp timestamp")
    control.update_marks(p.store, row)


def refine_silver(p: Platform, run: Run, rebuild: tuple[str, ...] = ()) -> DataFrame:
    """Refresh silver and reject of each active source from bronze.

    A source of load type ``full``, or named in ``rebuild``, is refined from all of
    bronze.  One of type ``incremental`` refines only the batches that its silver does
    not hold yet and merges them by key: the later update wins, and rows without a key
    are added.  Silver, reject and the record of batches are replaced together, so every
    batch counts once, whatever the run's time and wherever an earlier run stopped.
    Returns one counts row per source, over the rows refined now.
    """
    s = p.store
    rules = s.read(control.CONTROL, "quality_rules").collect()
    registry = s.read(control.CONTROL, "schema_registry")
    out = []
    for src in control.active_sources(s):
        name, table = src["source_name"], src["target_table"]
        if not s.exists("bronze", table):
            continue  # nothing has landed yet
        landed, held = s.batches("bronze", table), None
        if src["load_type"] == "incremental" and name not in rebuild and s.exists("silver", table):
            held = control.refined_batches(s, name)
        if held is not None and landed <= held:
            out.append((name, 0, 0, 0, 0, 0, 0))
            continue
        bronze = s.read("bronze", table) if held is None else s.read("bronze", table, BATCH_COLUMN, landed - held)
        landed_rows = bronze
        if name not in SOURCES and src["file_format"] == "json":
            bronze = with_found_structure(bronze)
        spec = SOURCES.get(name) or spec_from_registry(
            name, registry.where(F.col("source_name") == name).collect(), bronze.columns)
        refined = refine_source(bronze, spec, rules, run.at)
        classified = refined.gate.classified = refined.gate.classified.persist(StorageLevel.MEMORY_AND_DISK)
        counts = Observation()
        silver, reject = replace(refined, gate=refined.gate.observed(counts)).silver, refined.reject
        if held is not None:
            reject = s.read("reject", table).unionByName(reject, allowMissingColumns=True)
            stored = s.read("silver", table)
            silver = (incremental.upsert(stored, silver, spec.keys, spec.update_column)
                      if spec.keys and spec.update_column else stored.unionByName(silver, allowMissingColumns=True))
        record = control.with_refined_batches(s, name, landed)
        s.replace({("silver", table): silver, ("reject", table): reject, control.REFINED: record})
        out.append((name, landed_rows.count(), *[counts.get[k] for k in ("deduplicated", "missing", "rejected", "undecided", "valid")]))
        classified.unpersist()
    return p.spark.createDataFrame(
        out, "source_name string, total bigint, deduplicated bigint, missing bigint, rejected bigint, "
        "undecided bigint, valid bigint",
    )


def refresh_fact(p: Platform, run: Run, fact: DataFrame) -> None:
    """Bring ``gold.fact_orders`` up to ``fact`` by replacing only the sales days that differ.

    What changed goes to ``changes.fact_orders`` under the run's id, together with the
    new days; a copy of the fact follows by taking out the listed orders and adding the
    new rows.  The first load lists no changes: a copy starts from the fact itself.
    """
    s, day = p.store, F.col("OrderDate").alias("sales_day")
    if not s.exists(*FACT):
        s.replace({FACT: fact.select("*", day)}, {FACT: ("sales_day", ())})
        return
    checkpoint_root(p.spark)
    changes = sales.fact_changes(s.read(*FACT), fact).withColumn("run_id", F.lit(run.run_id)).checkpoint()
    days = [r[0] for r in changes.select(F.explode(F.array("old_date", "OrderDate")).alias("day")).where("day is not null").distinct().collect()]
    if not days:
        return
    kept = s.read(*FACT, "sales_day", days).join(changes, "OrderID", "left_anti")
    new = kept.unionByName(changes.where("change != 'removed'").select(*kept.columns))
    s.replace({FACT: new.select("*", day), FACT_CHANGES: changes}, {FACT: ("sales_day", days), FACT_CHANGES: ("run_id", ())})


def changes_of(p: Platform, run: Run) -> DataFrame:
    """The orders of the fact that a run added, removed or changed."""
    changes = p.store.read_or_none(*FACT_CHANGES)
    if changes is None:  # only first loads so far
        fact = p.store.read(*FACT).limit(0)
        return sales.fact_changes(fact, fact)
    return changes.where(F.col("run_id") == run.run_id).drop("run_id")


def gold_refresh(p: Platform, run: Run | None = None) -> DataFrame:
    """Bring the product dimension, order fact and the three summaries up to date with silver.

    The summaries read the stored fact, so the joins run once.
    """
    s = p.store
    strip = ["_ProcessedTimestamp", "_IsRejected"]
    products = s.read("silver", "products").drop(*strip)
    s.overwrite(sales.dim_products(products), "gold", "dim_products")
    refresh_fact(p, run or Run("gold-refresh"), sales.fact_orders(
        s.read("silver", "orders").drop(*strip), products, s.read("silver", "customers").drop(*strip)))
    stored = s.read(*FACT)
    s.replace({
        ("gold", "daily_sales_summary"): sales.daily_sales_summary(stored, unique_orders=True),
        ("gold", "category_performance"): sales.category_performance(stored),
        ("gold", "city_revenue_summary"): sales.city_revenue_summary(stored, unique_orders=True),
    })
    return s.spark.createDataFrame([(t, s.count("gold", t)) for t in GOLD_TABLES], "table_name string, rows bigint")


def customer_increment_stage(p: Platform, source: str = "customers") -> DataFrame:
    """Silver customers after the stored mark; the mark advances after the write."""
    s = p.store
    marks = s.read(control.CONTROL, "watermark_state").filter(F.col("source_name") == source)
    mark = marks.select(F.max("watermark_value")).first()[0]
    inc = incremental.since(s.read("silver", "customers"), "LastUpdated", mark)
    s.overwrite(inc.select(*cust.SILVER_COLUMNS), "silver", "customers_increment")
    stored = s.read("silver", "customers_increment")
    top = stored.agg(F.max("LastUpdated").alias("watermark_value")).select(F.lit(source).alias("source_name"), "watermark_value")
    control.update_marks(s, top)
    return stored


def dimension_initial_load(p: Platform, run: Run) -> None:
    """First load of ``gold.dim_customers``; does nothing if it has rows."""
    s = p.store
    dim = s.read_or_none("gold", "dim_customers")
    if dim is not None and not dim.isEmpty():
        return
    silver = s.read("silver", "customers").select(*cust.SILVER_COLUMNS)
    s.overwrite(scd2.initial_versions(silver, cust.KEY, cust.ATTRS, run.at), "gold", "dim_customers")


def dimension_apply(p: Platform, run: Run) -> None:
    """Apply silver customers as a change batch to ``gold.dim_customers``."""
    s = p.store
    dim = s.read("gold", "dim_customers")
    upd = s.read("silver", "customers").select(*cust.SILVER_COLUMNS)
    new = scd2.apply_changes(dim, upd, cust.KEY, cust.ATTRS, cust.TRACKED, run.at)
    s.overwrite(new, "gold", "dim_customers")


def run_pipeline(p: Platform, run: Run, seeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Files to gold in stage order, then one audit row for the run.

    A failing stage stops the run, a source that fails to load does not; either
    way the audit row records FAILED and the error goes to the error log.  Returns ``layer.table`` row counts.
    """
    pin_utc(p.spark)
    p.store.recover()
    start = utc_now_text()
    status, appended = "FAILED", 0  # also if the run is stopped
    try:
        if seeds is not None:
            control.setup(p.store, seeds)
        log = load_bronze(p, run).collect()
        appended = sum(r["records_processed"] for r in log)
        refine_silver(p, run)
        customer_increment_stage(p)
        dimension_initial_load(p, run)
        gold_refresh(p, run)
        dimension_apply(p, run)
        if all(r["status"] == "SUCCESS" for r in log):
            status = "SUCCESS"
    except Exception as e:
        control.log_error(p.store, MASTER_PIPELINE, f"{type(e).__name__}: {e}", run.at)
        raise
    finally:
        control.audit_run(p.store, MASTER_PIPELINE, "Full_Pipeline", start, utc_now_text(), status, appended)
    return layer_counts(p.store)


def run_and_compare(p: Platform, run: Run) -> DataFrame:
    """Run everything again and show each day's orders and revenue before and after."""
    checkpoint_root(p.spark)
    before = p.store.read("gold", "daily_sales_summary").checkpoint()
    run_pipeline(p, run)
    return sales.daily_changes(before, p.store.read("gold", "daily_sales_summary"))


def withdraw_file(p: Platform, run: Run, source: str, file: str) -> DataFrame:
    """Take a landing file's rows out of every stored table; returns the orders that this changes in the fact.

    The file counts as loaded, so later runs leave it out.  Versions that the customer
    dimension has recorded stay.
    """
    s = p.store
    tables = {r["source_name"]: r["target_table"] for r in control.active_sources(s)}
    bronze = s.read("bronze", tables[source], with_parts=True)
    name = F.col("_source_file").eqNullSafe(file)
    batches = [r[0] for r in bronze.where(name).select(BATCH_COLUMN).distinct().collect()]
    if batches:
        table = ("bronze", tables[source])
        s.replace({table: bronze.where(F.col(BATCH_COLUMN).isin(batches) & ~name)}, {table: (BATCH_COLUMN, batches)})
    # Also if an earlier call stopped after this point.
    refine_silver(p, run, rebuild=(source,))
    gold_refresh(p, run)
    return changes_of(p, run)


def clean_store(p: Platform) -> DataFrame:
    """Clear what replaced tables and finished steps left in the store; row counts and leftover files of each table."""
    p.store.clean()
    rows = [(r["table_name"], r["rows"], p.store.replaced_files(*r["table_name"].split("."))) for r in layer_counts(p.store).collect()]
    return p.spark.createDataFrame(rows, "table_name string, rows bigint, leftover_files bigint")


def layer_counts(store: Store) -> DataFrame:
    tables = [("bronze", t) for t in store.tables("bronze")] + [
        ("silver", t) for t in store.tables("silver") if t != "customers_increment"
    ] + [("reject", t) for t in store.tables("reject")] + [("gold", t) for t in store.tables("gold")]
    rows = [(f"{l}.{t}", store.count(l, t)) for l, t in tables]
    return store.spark.createDataFrame(rows, "table_name string, rows bigint")
