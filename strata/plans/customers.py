"""Customer dimension, increments and marks over the customer feed.

The versioned dimension is built with the SCD2 operators; the increment
and its high-water mark with the incremental operators.  Instants that the
jobs use as load times are parameters with the defaults of the nightly
schedule this model was built for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import incremental, scd2
from strata.operators.quality import classify
from strata.operators.transform import keep_first, lookup, override
from strata.plans.retail import Retail
from strata.plans.silver import rules_for, typed
from strata.session import ts
from strata.sources.feeds import landed_before, read_table
from strata.spec import CUSTOMERS

KEY = "CustomerID"
ATTRS = ("FirstName", "LastName", "Email", "Phone", "City", "State")
TRACKED = ("City", "State")
SILVER_COLUMNS = (KEY,) + ATTRS + ("LastUpdated",)
FIRST_LOAD_AT = "2025-01-01 00:00:00"
CHANGES_AT = "2026-01-10 00:00:00"
SAMPLE_CUSTOMER = 1000


def silver_rows(r: Retail, raw: DataFrame | None = None) -> DataFrame:
    return r.valid("customers", raw).select(*SILVER_COLUMNS)


def initial_dimension(r: Retail, first_load_at: str = FIRST_LOAD_AT) -> DataFrame:
    """First load from the customers that had landed before the load instant."""
    early = landed_before(r.raw("customers"), first_load_at)
    return scd2.initial_versions(silver_rows(r, early), KEY, ATTRS, ts(first_load_at))


def applied_dimension(r: Retail, changes_at: str = CHANGES_AT) -> DataFrame:
    """Dimension after the first load and one change batch of all customers."""
    return scd2.apply_changes(initial_dimension(r), silver_rows(r), KEY, ATTRS, TRACKED, ts(changes_at))


def per_file_valid(r: Retail) -> DataFrame:
    """Each customer file refined alone: its valid rows with the file's lineage."""
    spec = CUSTOMERS
    t = typed(r.raw("customers"), spec, keep=("_source_file", "_landed_at"))
    best = keep_first(t, [KEY, "_source_file"], spec.order)
    g = classify(best, spec.required, rules_for(spec, r.rule_rows))
    return g.filter(F.col("_status") == "valid").drop("_status", "RejectReason")


def replayed_dimension(r: Retail) -> DataFrame:
    """Dimension rebuilt by applying every customer file, in arrival order."""
    return scd2.replay(per_file_valid(r), KEY, ATTRS, TRACKED, "_landed_at", ("_landed_at", "_source_file"))


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_dimension(Retail(spark, data_dir))


def scd2_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return applied_dimension(Retail(spark, data_dir))


def detect_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Retail(spark, data_dir)
    changes = scd2.detect_changes(scd2.current(initial_dimension(r)), silver_rows(r), KEY, TRACKED)
    return changes.select(
        KEY, F.col("old_City").alias("old_city"), F.col("old_State").alias("old_state"),
        F.col("City").alias("new_city"), F.col("State").alias("new_state"), "change",
    )


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = applied_dimension(Retail(spark, data_dir))
    return lookup(dim, KEY, SAMPLE_CUSTOMER, [KEY, "City", "State", scd2.START, scd2.END, scd2.CURRENT])


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.current(applied_dimension(Retail(spark, data_dir)))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.history(applied_dimension(Retail(spark, data_dir)), KEY, SAMPLE_CUSTOMER)


def customer_city_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers with customer 1000 moved to Tamsk (a what-if edit)."""
    s = silver_rows(Retail(spark, data_dir))
    return override(s, "City", F.col(KEY) == SAMPLE_CUSTOMER, "Tamsk")


def customer_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Retail(spark, data_dir)
    marks = read_table(spark, data_dir, "watermark_state").filter(F.col("source_name") == "customers")
    mark = marks.select(F.max(F.col("watermark_value").cast("timestamp"))).first()[0]
    return incremental.since(silver_rows(r), "LastUpdated", mark)


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = read_table(spark, data_dir, "watermark_state").withColumn(
        "watermark_value", F.col("watermark_value").cast("timestamp")
    )
    inc = customer_increment(spark, data_dir)
    return incremental.advance(marks, "customers", inc, "LastUpdated").select("source_name", "watermark_value")


def customer_email_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that differ from their customer's previous valid one in the email address alone.

    The dimension opens no version for them.
    """
    others = [c for c in ATTRS if c != "Email"]
    by_customer = Window.partitionBy(KEY).orderBy("_landed_at", "_source_file")
    rows = per_file_valid(Retail(spark, data_dir)).where(F.col(KEY).isNotNull()).withColumn(
        "previous", F.lag(F.struct(*ATTRS)).over(by_customer))
    same = F.struct(*others).eqNullSafe(F.struct(*[F.col(f"previous.{c}") for c in others]))
    return rows.where(F.col("previous").isNotNull() & same & ~F.col("Email").eqNullSafe(F.col("previous.Email"))).select(
        KEY, "_source_file", F.col("_landed_at").alias("changed_at"), F.col("previous.Email").alias("old_email"),
        F.col("Email").alias("new_email"))


def customer_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = replayed_dimension(Retail(spark, data_dir))
    per_key = dim.groupBy(KEY).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("customers"))


def current_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = scd2.current(replayed_dimension(Retail(spark, data_dir)))
    return dim.groupBy("City", "State").agg(F.count(KEY).alias("customers"))


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order of the fact with the customer's city and state on its day.

    Both sides are stored first: the join then shuffles them anew, and Spark can
    split the orders of a busy customer among tasks.
    """
    r = Retail(spark, data_dir)
    fact = r.fact().select("OrderID", KEY, "OrderDate", "SalesAmount").checkpoint()
    versions = replayed_dimension(r).checkpoint()
    j = scd2.as_of_join(fact, versions, KEY, F.col("OrderDate").cast("timestamp"), ["City", "State"])
    return j.select(
        "OrderID", KEY, "OrderDate", "SalesAmount",
        F.col("_v_City").alias("version_city"), F.col("_v_State").alias("version_state"),
    )


def watermark_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Retail(spark, data_dir)
    spec = CUSTOMERS
    rows = typed(r.raw("customers"), spec, keep=("_source_file", "_landed_at"))
    rules = rules_for(spec, r.rule_rows)
    return incremental.replay_marks(
        rows, KEY, spec.order, spec.types, lambda df: classify(df, spec.required, rules), "LastUpdated"
    )
