"""Rate-line parsing, flattening, rescue, schema discovery and report invariants."""

import json

import pytest
from pyspark.sql import functions as F

from strata.plans import customers, reports, retail
from strata.sources.feeds import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _lines(spark, sf):
    return [r["line"] for r in read_table(spark, sf, "raw_fx_rates").collect()]


def _parsed(line):
    try:
        return json.loads(line)
    except ValueError:
        return None


def test_watermark_replay_marks_never_move_back(spark, sf):
    rows = sorted(customers.watermark_replay(spark, sf).collect(), key=lambda r: r["step"])
    marks = [r["mark_after"] for r in rows]
    assert all(a <= b for a, b in zip(marks, marks[1:]))
    assert rows[0]["increment_rows"] > 0


def test_approximations_within_bounds(spark, sf):
    fact = retail.fact_orders(spark, sf)
    exact = {r["OrderDate"]: r["c"] for r in fact.groupBy("OrderDate").agg(F.count_distinct("CustomerID").alias("c")).collect()}
    approx = {r["OrderDate"]: r["customers"] for r in retail.approx_daily_distinct_customers(spark, sf).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= max(1, 0.05 * exact[d]) for d in exact)
    q = retail.approx_category_quantiles(spark, sf).collect()
    amounts = {}
    for r in fact.select("Category", "SalesAmount").collect():
        amounts.setdefault(r["Category"], []).append(r["SalesAmount"])
    for r in q:
        vals = sorted(amounts[r["Category"]])
        n = len(vals)
        assert r["n"] == n
        for p, qv in ((r["p50"], 0.5), (r["p90"], 0.9)):
            import math
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            target = math.ceil(qv * n)
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_fx_gaps_and_conversion(spark, sf):
    gaps = retail.fx_rate_gaps(spark, sf).collect()
    assert all(r["reason"] in ("no row", "no rate") for r in gaps)
    conv = retail.revenue_in_currencies(spark, sf)
    assert conv.count() == retail.daily_sales_summary(spark, sf).count()


def test_phone_statuses(spark, sf):
    rows = reports.phone_validation(spark, sf).collect()
    assert {r["phone_status"] for r in rows} <= {"valid", "invalid", "undecided"}
    assert all((r["phone_status"] == "valid") == (r["Phone"] is not None and r["Phone"].isdigit() and len(r["Phone"]) == 10
               and r["Phone"].isascii()) for r in rows if r["phone_status"] != "undecided")
