"""Each query with a DuckDB statement returns exactly that statement's rows."""

import pytest

from strata.plans import customers, reports, retail
from strata.plans.retail_sql import ORACLE
from tests.compare import diff, duck, duck_rows, spark_rows

QUERIES = {
    "silver_orders": retail.silver_orders,
    "reject_orders": retail.reject_orders,
    "silver_products": retail.silver_products,
    "reject_products": retail.reject_products,
    "silver_customers": retail.silver_customers,
    "reject_customers": retail.reject_customers,
    "silver_exchange_rates": retail.silver_exchange_rates,
    "dim_products": retail.dim_products,
    "fact_orders": retail.fact_orders,
    "daily_sales_summary": retail.daily_sales_summary,
    "category_performance": retail.category_performance,
    "city_revenue_summary": retail.city_revenue_summary,
    "monthly_category_revenue": retail.monthly_category_revenue,
    "store_daily_revenue": retail.store_daily_revenue,
    "top_products_by_category": retail.top_products_by_category,
    "customer_lifetime_value": retail.customer_lifetime_value,
    "brand_performance": retail.brand_performance,
    "fact_sample": retail.fact_sample,
    "revenue_reconciliation": retail.revenue_reconciliation,
    "quality_counts": reports.quality_counts,
    "reject_reason_summary": retail.reject_reason_summary,
    "duplicate_keys": reports.duplicate_keys,
    "order_id_conflicts": reports.order_id_conflicts,
    "date_format_rule": reports.date_format_rule,
    "late_orders_report": reports.late_orders_report,
    "file_quality_report": reports.file_quality_report,
    "range_rule": reports.range_rule,
    "phone_validation": reports.phone_validation,
    "customer_city_override": customers.customer_city_override,
    "customer_increment": customers.customer_increment,
    "scd2_initial_load": customers.scd2_initial_load,
    "detect_customer_changes": customers.detect_customer_changes,
    "scd2_apply_changes": customers.scd2_apply_changes,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_oracle(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, got = spark_rows(QUERIES[name](spark, data_dir))
    want = duck_rows(duck(data_dir), ORACLE[name], cols)
    only_spark, only_oracle = diff(got, want)
    assert not only_spark and not only_oracle, (name, len(got), len(want), only_spark, only_oracle)
