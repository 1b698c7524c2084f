"""Hand-written orders, products and customers through silver and gold."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import reports, retail
from tests.fixtures import CUSTOMERS, ORDERS, PRODUCTS, write_folder

T = dt.datetime(2025, 6, 1)


def _o(oid, cust, prod, date, qty, price):
    return (oid, cust, prod, date, qty, price, "S1", "web", "orders_1.csv", T)


@pytest.fixture(scope="module")
def folder(spark):
    # Made-up rows covering duplicates, rounding, bad dates, NULLs under rules and rule order.
    orders = [
        _o("1", "10", "100", "2025-01-01", "2", "10.50"), _o("1", "10", "100", "2025-01-01", "2", "10.50"),
        _o("2", "11", "100", "2025-01-01", "3", "12.345"), _o("3", "10", "100", "2026-99-99", "1", "5.00"),
        _o("4", "10", "100", "2025-01-02", "-5", None), _o("5", "10", "100", "2025-01-02", None, "5.00"),
        _o("6", "10", "100", "2025-01-02", "0", "0"), _o("7", "10", "100", "2025-01-02", "1", "-1"),
        _o("8", "10", "101", "2025-01-02", "1", "5.00"), _o("9", "12", "100", "2025-01-02", "1", "5.00"),
        _o("x", "10", "100", "2025-01-02", "1", "5.00"), _o(" 13 ", "10", "100", " 2025-01-03 ", " 1 ", " 1.00 "),
    ]
    products = [
        ("100", "Book", "Books", "Novels", "B1", "4.00", "p.csv", T),
        ("101", "Lamp", "Home", "Lights", "B2", "-100", "p.csv", T),
        ("102", "Rug", "Home", "Floor", None, "9.00", "p.csv", T),
    ]
    customers = [
        ("10", "A", "A", "a@example.com", "9000000001", "Delhi", "Delhi", "2025-01-01 00:00:00", "c.csv", T),
        ("10", "A", "A", "a@example.com", "9000000001", "Pune", "Maharashtra", "2025-02-01 00:00:00", "c.csv", T),
        ("11", "B", "B", "b@example.com", "INVALID_PHONE", "Delhi", "Delhi", "2025-01-01 00:00:00", "c.csv", T),
        ("12", "C", "C", "c@example.com", "9000000003", "Delhi", "Delhi", "2025-01-01 00:00:00", "c.csv", T),
        ("12", "C", "C", None, "9000000003", "Delhi", "Delhi", "2025-03-01 00:00:00", "c.csv", T),
    ]
    return write_folder(spark, {
        "raw_orders": (ORDERS, orders), "raw_products": (PRODUCTS, products), "raw_customers": (CUSTOMERS, customers),
    })


def test_silver_and_reject_orders(spark, folder):
    silver = {r["OrderID"]: r for r in retail.silver_orders(spark, folder).collect()}
    assert sorted(silver) == [1, 2, 8, 9, 13]
    assert silver[2]["UnitPrice"] == Decimal("12.35")
    assert silver[13]["OrderDate"] == dt.date(2025, 1, 3)
    reject = {r["OrderID"]: r["RejectReason"] for r in retail.reject_orders(spark, folder).collect()}
    assert reject == {4: "Quantity <= 0", 6: "Quantity <= 0", 7: "UnitPrice <= 0"}


def test_quality_counts_partition_the_survivors(spark, folder):
    c = {r["source_name"]: r for r in reports.quality_counts(spark, folder).collect()}
    o = c["orders"]
    assert (o["total"], o["deduplicated"], o["missing"], o["rejected"], o["undecided"], o["valid"]) == (12, 11, 2, 3, 1, 5)
    for r in c.values():
        assert r["deduplicated"] == r["missing"] + r["rejected"] + r["undecided"] + r["valid"]


def test_customers_bad_newest_version_displaces_good_one(spark, folder):
    silver = {r["CustomerID"]: r for r in retail.silver_customers(spark, folder).collect()}
    assert sorted(silver) == [10, 11]
    assert silver[10]["City"] == "Pune"
    assert [r["CustomerID"] for r in retail.reject_customers(spark, folder).collect()] == [12]


def test_gold_summaries(spark, folder):
    fact = {r["OrderID"]: r for r in retail.fact_orders(spark, folder).collect()}
    assert sorted(fact) == [1, 2, 13]
    assert fact[1]["SalesAmount"] == Decimal("21.00")
    assert fact[2]["SalesAmount"] == Decimal("37.05")
    daily = {r["OrderDate"]: (r["TotalOrders"], r["TotalRevenue"]) for r in retail.daily_sales_summary(spark, folder).collect()}
    assert daily[dt.date(2025, 1, 1)] == (2, Decimal("58.05"))
    cities = {r["City"]: r["Revenue"] for r in retail.city_revenue_summary(spark, folder).collect()}
    assert cities == {"Pune": Decimal("22.00"), "Delhi": Decimal("37.05")}
    rec = retail.revenue_reconciliation(spark, folder).collect()
    assert all(r["matches"] for r in rec) and len(rec) == 4
