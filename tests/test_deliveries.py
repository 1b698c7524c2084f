"""Landing files delivered in turns: schema memory, progress, line breaks and incremental merges.

All files are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from strata.operators import checks
from strata.plans.pipeline import Platform, Run, customer_increment_stage, load_bronze, refine_silver
from strata.sources import control, landing
from strata.sources.store import Store

HEADER = "CustomerID,FirstName,LastName,Email,Phone,City,State,LastUpdated\n"


def deliver(root, source, day, name, text):
    folder = f"{root}/landing/{source}/arrival=202501{day:02d}T000000000000Z"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def seeds(spark):
    sources = [("customers", "landing/customers", "csv", "customers", "incremental", "Y", "Y"),
               ("exchange_rates", "landing/exchange_rates", "json", "exchange_rates", "full", "Y", None)]
    return {
        "source_config": spark.createDataFrame(
            sources, "source_name string, source_path string, file_format string, target_table string, load_type string, "
                     "is_active string, multi_line string"),
        "schema_registry": spark.createDataFrame([], "source_name string, column_name string, expected_datatype string"),
        "quality_rules": spark.createDataFrame(
            [("customers", "Email", "not_null", "Y", 1)],
            "table_name string, column_name string, rule_name string, rule_value string, rule_order int"),
        "watermark_state": spark.createDataFrame(
            [("customers", None, None, None), ("exchange_rates", None, None, None)],
            "source_name string, last_processed_file string, last_processed_timestamp timestamp, watermark_value timestamp"),
    }


@pytest.fixture(scope="module")
def delivered(spark):
    root = tempfile.mkdtemp(prefix="strata-deliveries-")
    p = Platform(spark, Store(spark, root + "/store"), root)
    control.setup(p.store, seeds(spark))
    # The first customer's name holds a line break; the second file changes the order of columns and adds one.
    deliver(root, "customers", 1, "c1.csv", HEADER + '1,"An\nna",A,a@example.com,,Pune,MH,2025-01-01 00:00:00\n'
            '2,Bo,B,b@example.com,,Pune,MH,2025-01-01 00:00:00\n3,Cy,C,,,Pune,MH,2025-01-01 00:00:00\n')
    deliver(root, "exchange_rates", 1, "r1.json", '{"rates":{"EUR":0.9160},"base":"USD","note":"ratio: 5, ok"}\n')
    states = []
    for run in ("run-1", "run-2", "run-3"):
        log = {r["source_name"]: r for r in load_bronze(p, Run(run)).collect()}
        counts = {r["source_name"]: r for r in refine_silver(p, Run(run)).collect()}
        increment = {r["CustomerID"] for r in customer_increment_stage(p).collect()}
        marks = {r["source_name"]: r for r in p.store.read("metadata", "watermark_state").collect()}
        silver = {r["CustomerID"]: r for r in p.store.read("silver", "customers").collect()}
        reject = sorted(r["CustomerID"] for r in p.store.read("reject", "customers").collect())
        states.append((log, counts, increment, marks, silver, reject))
        if run == "run-1":
            deliver(root, "customers", 2, "c2.csv", HEADER)
        if run == "run-2":
            deliver(root, "customers", 3, "c3.csv", "City,State,CustomerID,Segment,Email,LastUpdated\n"
                    "Delhi,DL,2,gold,b@example.com,2025-01-03 00:00:00\nDelhi,DL,1,gold,,2025-01-03 00:00:00\n"
                    "Delhi,DL,4,gold,d@example.com,2025-01-02 00:00:00\n")
            deliver(root, "exchange_rates", 3, "r2.json", '{"base":"USD","date":"2025-01-03","rates":{}}\n')
    return p, states


def test_first_delivery(delivered):
    log, counts, increment, marks, silver, reject = delivered[1][0]
    assert log["customers"]["records_processed"] == 3 and log["exchange_rates"]["records_processed"] == 1
    assert silver[1]["FirstName"] == "An\nna" and sorted(silver) == [1, 2] and reject == [3]
    assert increment == {1, 2} and marks["customers"]["watermark_value"] == dt.datetime(2025, 1, 1)
    assert marks["customers"]["last_processed_file"] == "c1.csv"


def test_file_of_a_header_alone_changes_nothing(delivered):
    log, counts, increment, marks, silver, reject = delivered[1][1]
    assert log["customers"]["status"] == "SUCCESS" and log["customers"]["records_processed"] == 0
    assert sorted(silver) == [1, 2] and reject == [3] and not increment
    assert marks["customers"]["last_processed_file"] == "c1.csv"


def test_increment_is_merged_by_key(delivered):
    log, counts, increment, marks, silver, reject = delivered[1][2]
    assert counts["customers"]["total"] == 3  # only what arrived since
    assert {k: r["City"] for k, r in silver.items()} == {1: "Pune", 2: "Delhi", 4: "Delhi"}
    assert reject == [1, 3] and increment == {2, 4}
    assert marks["customers"]["last_processed_file"] == "c3.csv"
    assert marks["customers"]["watermark_value"] == dt.datetime(2025, 1, 3)
    assert counts["exchange_rates"]["total"] == 2  # a full source is rebuilt


def test_columns_are_remembered_with_their_first_file(delivered):
    rows = delivered[0].store.read("metadata", "schema_history").orderBy("source_name", "position").collect()
    found = [(r["column_name"], r["first_file"]) for r in rows if r["source_name"] == "exchange_rates"]
    assert found == [("rates", "r1.json"), ("base", "r1.json"), ("note", "r1.json"), ("date", "r2.json")]
    found = [(r["column_name"], r["first_file"]) for r in rows if r["source_name"] == "customers"]
    assert found == [(c, "c1.csv") for c in HEADER.strip().split(",")] + [("Segment", "c3.csv")]


def test_texts_with_numbers_reach_bronze(delivered):
    row = delivered[0].store.read("bronze", "exchange_rates").where("_source_file = 'r1.json'").first()
    assert row["note"] == "ratio: 5, ok" and json.loads(row["rates"]) == {"EUR": 0.916}


def test_progress_is_made_up_for_after_a_stop(delivered, monkeypatch):
    """A run that dies between writing a batch and recording it leaves the batch to the next run."""
    p = delivered[0]
    before = p.store.count("bronze", "exchange_rates")
    deliver(p.landing_root, "exchange_rates", 4, "r3.json", '{"base":"EUR"}\n')
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped")
        m.setattr("strata.plans.pipeline.record_progress", stop)
        log = {r["source_name"]: r["status"] for r in load_bronze(p, Run("run-4")).collect()}
    assert log == {"customers": "SUCCESS", "exchange_rates": "FAILED"}
    load_bronze(p, Run("run-5"))
    marks = {r["source_name"]: r["last_processed_file"] for r in p.store.read("metadata", "watermark_state").collect()}
    assert marks["exchange_rates"] == "r3.json" and p.store.count("bronze", "exchange_rates") == before + 1


def test_no_batch_is_passed_over_whatever_the_run_time(spark):
    root = tempfile.mkdtemp(prefix="strata-times-")
    p = Platform(spark, Store(spark, root + "/store"), root)
    only = seeds(spark)
    only["source_config"] = only["source_config"].where("source_name = 'customers'")
    only["watermark_state"] = only["watermark_state"].limit(0)
    control.setup(p.store, only)
    # Later files come first, by months, in runs whose times repeat and go back.
    for day, at in ((28, "2025-03-02"), (15, "2025-03-02"), (14, "2025-03-01"), (1, "2025-02-01")):
        deliver(root, "customers", day, f"c{day}.csv", HEADER + f"{day},An,A,a@example.com,,Pune,MH,2025-01-{day:02} 00:00:00\n"
                f"99,An,A,a@example.com,,City {day},MH,2025-01-{day:02} 00:00:00\n")
        os.utime(f"{root}/landing/customers/arrival=202501{day:02}T000000000000Z/c{day}.csv", (day * 864000, day * 864000))
        run = Run(f"run-{day}", f"{at} 00:00:00")
        load_bronze(p, run)
        assert [r["valid"] for r in refine_silver(p, run).collect()] == [2]
    assert [r["valid"] for r in refine_silver(p, run).collect()] == [0]
    assert {r["CustomerID"]: r["City"] for r in p.store.read("silver", "customers").collect()} == {
        1: "Pune", 14: "Pune", 15: "Pune", 28: "Pune", 99: "City 28"}
    marks = [tuple(r)[:2] for r in p.store.read("metadata", "watermark_state").collect()]
    assert marks == [("customers", "c28.csv")]  # also for a source without a row before


def test_table_checks_fail_on_bad_tables(spark):
    bad = spark.createDataFrame([(1, -1), (1, None)], "id int, amount int")
    found = checks.combine([
        checks.check_non_empty(bad.limit(0), "empty"), checks.check_no_nulls(bad, ["id", "amount"], "nulls"),
        checks.check_unique(bad, ["id"], "unique"), checks.check_positive(bad, "amount", "positive")])
    assert found.count() == 4 and found.where(F.col("passed")).count() == 0


def test_file_names_come_quickly_from_long_paths(spark):
    """Every row asks for its file's name, so the time must not grow with the square of a folder name's length."""
    paths = spark.range(100).select(F.concat(F.lit("file:/"), F.repeat(F.lit("x"), 40000), F.lit("/f "), "id", F.lit(".csv")).alias("_path"))
    rows = paths.selectExpr("_path", "null AS _rescued_data", "timestamp '2025-01-01' AS _mtime")
    start = time.monotonic()
    names = [r[0] for r in landing.with_lineage(rows, [], "run", F.current_timestamp()).select("_source_file").collect()]
    assert sorted(names) == sorted(f"f {n}.csv" for n in range(100)) and time.monotonic() - start < 15
