"""Feed-level quality reports and rule checks over the raw feeds.

These read the delivered rows directly (before or beside the silver
jobs) and summarise what is wrong with them: duplicate and conflicting
order ids, date formats, ranges, phones, registry drift, per-file quality
and lateness, plus the per-source quality counts of the silver gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import rules as R
from strata.functions.casts import does_not_cast, strict_cast
from strata.operators import checks
from strata.operators.quality import STATUS, classify
from strata.plans.retail import Retail
from strata.plans.silver import rules_for, typed
from strata.session import scratch_dir
from strata.sources.feeds import read_table
from strata.sources.store import Store
from strata.spec import ORDERS, SOURCES

LATE_AFTER_DAYS = 30


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: read, deduplicated, missing, rejected, undecided and valid rows.

    The five gate counts come from one aggregation over the classified rows.
    """
    r = Retail(spark, data_dir)
    parts = []
    for source in ("orders", "products", "customers", "exchange_rates"):
        raw = r.raw(source)
        total = raw.agg(F.count(F.lit(1)).alias("total")).withColumn("source_name", F.lit(source))
        counts = r.refined(source, raw).gate.counts().withColumn("source_name", F.lit(source))
        parts.append(total.join(counts, "source_name").select(
            "source_name", "total", "deduplicated", "missing", "rejected", "undecided", "valid"
        ))
    return checks.combine(parts)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids (cast to bigint) that occur in two or more feed rows."""
    raw = Retail(spark, data_dir).raw("orders")
    ids = raw.select(strict_cast("OrderID", "bigint").alias("OrderID"))
    return checks.duplicate_keys(ids, ["OrderID"], "occurrences")


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered with two or more different contents."""
    raw = Retail(spark, data_dir).raw("orders").filter(F.col("OrderID").isNotNull())
    per_version = raw.groupBy(*ORDERS.columns).agg(F.count(F.lit(1)).alias("n"))
    g = per_version.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows")
    )
    return g.filter(F.col("versions") > 1)


def date_format_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw OrderDate texts with their row counts and rule status."""
    raw = Retail(spark, data_dir).raw("orders")
    g = raw.groupBy("OrderDate").agg(F.count(F.lit(1)).alias("rows"))
    fails = R.date_format("OrderDate").failure()
    status = F.when(fails.isNull(), "undecided").when(fails, "invalid").otherwise("valid")
    return g.select("OrderDate", "rows", status.alias("status"))


def range_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity between 1 and 10 for every decided (valid or rejected) order."""
    g = Retail(spark, data_dir).refined("orders").gate.classified
    decided = g.filter(F.col(STATUS).isin("valid", "rejected"))
    fails = R.between("Quantity", 1, 10).failure()
    return decided.select("OrderID", "Quantity", (~fails).alias("in_range"))


def phone_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured phone rule applied to silver customers.

    Rows with an invalid phone are stored in ``reject.customers_phone`` with the reason.
    """
    r = Retail(spark, data_dir)
    rules = [x for x in R.rules_from_rows(r.rule_rows, "customers") if x.name == "valid_phone"]
    rule = rules[0] if rules else R.valid_phone("Phone")
    fails = rule.failure()
    status = F.when(fails.isNull(), "undecided").when(fails, "invalid").otherwise("valid")
    store, checked = Store(spark, scratch_dir(spark, "phones")), r.valid("customers").withColumn("phone_status", status)
    store.overwrite(checked.where("phone_status = 'invalid'").drop("phone_status").withColumn(
        "RejectReason", F.lit(rule.reason())), "reject", "customers_phone")
    return checked.select("CustomerID", "Phone", "phone_status")


def registry_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vs delivered columns of the CSV feeds, with bad-value counts."""
    r = Retail(spark, data_dir)
    registry = read_table(spark, data_dir, "schema_registry").dropDuplicates(["source_name", "column_name"])
    parts = []
    for source in ("orders", "products", "customers"):
        raw = r.raw(source)
        data_cols = [c for c in raw.columns if c not in ("_source_file", "_landed_at")]
        reg = {x["column_name"]: x["expected_datatype"] for x in registry.filter(F.col("source_name") == source).collect()}
        bad = [
            F.count_if(does_not_cast(c, reg[c])).cast("bigint").alias(c) if c in reg else F.lit(0).cast("bigint").alias(c)
            for c in data_cols
        ]
        counts = raw.agg(*bad)
        names = data_cols + [c for c in reg if c not in data_cols]
        stack = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(reg.get(c)).cast("string").alias("expected_datatype"),
                F.lit("registered" if c in reg and c in data_cols else ("missing" if c in reg else "unregistered")).alias("status"),
                (F.col(f"`{c}`") if c in data_cols else F.lit(0).cast("bigint")).alias("bad_values"),
            )
            for c in names
        ]))
        parts.append(counts.select(F.lit(source).alias("source_name"), stack.alias("x")).select("source_name", "x.*"))
    return checks.combine(parts)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per orders file: missing, rejected, undecided and valid lines, before dedupe."""
    r = Retail(spark, data_dir)
    t = typed(r.raw("orders"), ORDERS, keep=("_source_file",))
    c = classify(t, ORDERS.required, rules_for(ORDERS, r.rule_rows))
    s = F.col(STATUS)
    g = c.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s == "missing").alias("missing"),
        F.count_if(s == "rejected").alias("rejected"),
        F.count_if(s == "undecided").alias("undecided"),
        F.count_if(s == "valid").alias("valid"),
    )
    decided = F.col("rows") - F.col("missing")
    return g.withColumn("reject_share", F.when(decided > 0, F.col("rejected") / decided).cast("double"))


def late_orders_report(spark: SparkSession, data_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per orders file: dated lines, lines arriving more than ``days`` late, worst lateness."""
    raw = Retail(spark, data_dir).raw("orders")
    d = raw.select("_source_file", strict_cast("OrderDate", "date").alias("d"), F.to_date("_landed_at").alias("arr"))
    dated = d.filter(F.col("d").isNotNull()).withColumn("late", F.datediff("arr", "d"))
    return dated.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.count_if(F.col("late") > days).alias("late_rows"),
        F.max("late").cast("int").alias("max_lateness_days"),
    )


def file_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of the fact that rest on each order file, and on no other one.

    A file supports an order if it delivered the very line that the order kept.
    """
    r = Retail(spark, data_dir)
    lines = typed(r.raw("orders"), ORDERS, keep=("_source_file",)).where("OrderID is not null").distinct()
    kept = r.valid("orders").join(r.fact().select("OrderID", "SalesAmount"), "OrderID")
    same = F.lit(True)
    for c in ORDERS.columns:
        same &= lines[c] == kept[c] if c == "OrderID" else lines[c].eqNullSafe(kept[c])
    files = F.count("*").over(Window.partitionBy("OrderID"))
    support = lines.join(kept, same).select("_source_file", kept["OrderID"], "SalesAmount").withColumn("sole", files == 1)
    found = support.groupBy("_source_file").agg(
        F.count("*").alias("orders"), F.sum("SalesAmount").alias("revenue"),
        F.count_if("sole").alias("sole_orders"), F.sum(F.when(F.col("sole"), F.col("SalesAmount"))).alias("sole_revenue"))
    every = r.raw("orders").select("_source_file").distinct().join(found, "_source_file", "left")
    zero = {c: F.coalesce(c, F.lit(0)).cast("decimal(33,2)" if "revenue" in c else "bigint") for c in found.columns[1:]}
    return every.withColumns(zero)


def rule_change_impact(
    spark: SparkSession, data_dir: str,
    new_rules: tuple = (("customers", R.valid_phone("Phone")), ("orders", R.between("UnitPrice", 100, 50000))),
) -> DataFrame:
    """Silver records that new rules would remove, and the sales that would leave the fact with them.

    One more row, of source ``all``, counts every order that would leave once.
    """
    r = Retail(spark, data_dir)
    fact, parts = r.fact().select("OrderID", "CustomerID", "SalesAmount"), []
    every = fact.withColumn("leaves", F.lit(False))
    for source, rule in new_rules:
        key, fails = SOURCES[source].keys[0], rule.failure()
        leaving = r.valid(source).withColumn("status", F.when(fails, "rejected").when(fails.isNull(), "undecided")).where("status is not null")
        sold = fact.groupBy(key).agg(F.count("*").alias("orders"), F.sum("SalesAmount").alias("revenue"))
        parts.append(leaving.join(sold, key, "left").select(
            F.lit(source).alias("source_name"), F.col(key).cast("bigint").alias("record_key"),
            F.lit(rule.column).alias("column_name"), "status", "orders", "revenue"))
        every = every.join(leaving.select(key, F.lit(True).alias("found")), key, "left").withColumn(
            "leaves", F.col("leaves") | F.col("found").isNotNull()).drop("found")
    parts.append(every.where("leaves").agg(F.count("*").alias("orders"), F.sum("SalesAmount").alias("revenue")).select(
        F.lit("all").alias("source_name"), F.lit(None).cast("bigint").alias("record_key"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("status"), "orders", "revenue"))
    return checks.combine(parts).withColumns({
        "orders": F.coalesce("orders", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(33,2)")})
