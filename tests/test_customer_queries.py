"""Dimension, point-in-time, control and registry queries against plain recomputation."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.casts import strict_cast
from strata.plans import customers, reports, retail
from strata.sources.feeds import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def applied(spark, folder):
    return customers.scd2_apply_changes(spark, folder).collect()


def test_one_customer(spark, folder, applied):
    own = sorted((r for r in applied if r["CustomerID"] == 1000), key=lambda r: r["EffectiveStartDate"])
    assert own
    shown = ("CustomerID", "City", "State", "EffectiveStartDate", "EffectiveEndDate", "IsCurrent")
    assert Counter(map(tuple, customers.customer_lookup(spark, folder).collect())) == Counter(
        tuple(r[c] for c in shown) for r in own)
    history = sorted(customers.customer_history(spark, folder).collect(), key=lambda r: r["version"])
    assert [tuple(r) for r in history] == [(*r, n) for n, r in enumerate(own, 1)]


def test_current_customers(spark, folder, applied):
    found = customers.current_customers(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter(tuple(r) for r in applied if r["IsCurrent"])


@pytest.mark.parametrize("query", [retail.fact_orders, customers.fact_orders_point_in_time])
def test_busy_customer_is_split_among_tasks(spark, data_root, query):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = query(spark, f"{data_root}/sf0.01")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_orders_by_store_are_close(spark, folder):
    exact = {r["StoreCode"]: r["n"] for r in retail.fact_orders(spark, folder).groupBy("StoreCode").agg(
        F.count_distinct("OrderID").alias("n")).collect()}
    found = {r["StoreCode"]: r["orders"] for r in retail.approx_store_distinct_orders(spark, folder).collect()}
    assert set(found) == set(exact) and all(abs(found[s] - n) <= 0.02 * n for s, n in exact.items())


def test_mark_follows_the_increment(spark, folder):
    top = customers.customer_increment(spark, folder).agg(F.max("LastUpdated")).first()[0]
    old = {r["source_name"]: r["watermark_value"] for r in read_table(spark, folder, "watermark_state").collect()}
    found = {r["source_name"]: r["watermark_value"] for r in customers.watermark_advance(spark, folder).collect()}
    assert top > old["customers"].replace(tzinfo=None) and found == {**old, "customers": top}


def test_registry_against_delivered_columns(spark, folder):
    found = {(r["source_name"], r["column_name"]): r for r in reports.registry_enforcement(spark, folder).collect()}
    kinds = {(r["source_name"], r["column_name"]): r["expected_datatype"]
             for r in read_table(spark, folder, "schema_registry").collect() if r["source_name"] != "exchange_rates"}
    assert set(found) == {*kinds, ("orders", "Channel")}
    assert found["orders", "Channel"]["status"] == "unregistered" and found["orders", "Channel"]["bad_values"] == 0
    for (source, column), kind in kinds.items():
        raw = read_table(spark, folder, f"raw_{source}")
        bad = raw.where(F.col(column).isNotNull() & strict_cast(column, kind).isNull()).count() if kind != "string" else 0
        row = found[source, column]
        assert (row["expected_datatype"], row["status"], row["bad_values"]) == (kind, "registered", bad)
