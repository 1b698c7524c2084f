"""The retail model over a folder of feed and control tables.

:class:`Retail` wires the four retail source specs to the generic refine,
gate and modelling operators.  Everything it returns is a lazy DataFrame
over the feed tables, so each query is one Catalyst plan from the Parquet
scans to the result.
"""

from __future__ import annotations

from functools import cached_property
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import sales
from strata.operators.quality import MISSING, STATUS, UNDECIDED
from strata.plans.silver import Refined, refine_source, rules_for
from strata.session import pin_utc, scratch_dir, ts, utc_now_text
from strata.sources.feeds import quality_rule_rows, read_feed
from strata.sources.store import Store
from strata.spec import SOURCES


class Retail:
    """Silver and gold views of the retail feeds in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, at: str | None = None):
        pin_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.at_text = at or utc_now_text()
        self.at = ts(self.at_text)

    @cached_property
    def rule_rows(self) -> list:
        return quality_rule_rows(self.spark, self.data_dir)

    def raw(self, source: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, source)

    def refined(self, source: str, raw: DataFrame | None = None) -> Refined:
        spec = SOURCES[source]
        return refine_source(self.raw(source) if raw is None else raw, spec, self.rule_rows, self.at)

    def valid(self, source: str, raw: DataFrame | None = None) -> DataFrame:
        """Valid silver rows without processing stamps."""
        spec = SOURCES[source]
        return self.refined(source, raw).silver.select(*spec.typed_columns())

    def fact(self) -> DataFrame:
        """The order fact.

        Dimensions dealt out anew have no partitioning by key, so the join shuffles both
        sides and Spark can split the walk-in customer's orders among tasks.
        """
        products, customers = (self.valid(s).hint("rebalance") for s in ("products", "customers"))
        return sales.fact_orders(self.valid("orders"), products, customers)


def silver_table(source: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return Retail(spark, data_dir).refined(source).silver

    query.__name__ = f"silver_{source}"
    query.__doc__ = f"Typed, deduplicated {source} rows that pass the quality rules."
    return query


def reject_table(source: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return Retail(spark, data_dir).refined(source).reject

    query.__name__ = f"reject_{source}"
    query.__doc__ = f"Quarantined {source} rows with the reason of the first failing rule."
    return query


silver_orders = silver_table("orders")
silver_products = silver_table("products")
silver_customers = silver_table("customers")
silver_exchange_rates = silver_table("exchange_rates")
reject_orders = reject_table("orders")
reject_products = reject_table("products")
reject_customers = reject_table("customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: the six product columns of each valid product."""
    return sales.dim_products(Retail(spark, data_dir).valid("products"))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: valid orders with product and current customer attributes."""
    return Retail(spark, data_dir).fact()


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales_summary(Retail(spark, data_dir).fact(), unique_orders=True)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_performance(Retail(spark, data_dir).fact())


def city_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.city_revenue_summary(Retail(spark, data_dir).fact(), unique_orders=True)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_category_revenue(Retail(spark, data_dir).fact())


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.store_daily_revenue(Retail(spark, data_dir).fact(), unique_orders=True)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_category(Retail(spark, data_dir).fact(), 5)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_lifetime_value(Retail(spark, data_dir).fact(), unique_orders=True)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_cohort_retention(Retail(spark, data_dir).fact())


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.brand_performance(Retail(spark, data_dir).fact())


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_daily_distinct_customers(Retail(spark, data_dir).fact())


def approx_store_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_store_distinct_orders(Retail(spark, data_dir).fact())


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_category_quantiles(Retail(spark, data_dir).fact())


def fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten fact rows with the smallest OrderID (a top-k preview)."""
    f = Retail(spark, data_dir).fact()
    return f.select("OrderID", "Quantity", "UnitPrice", "SalesAmount").orderBy("OrderID").limit(10)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Retail(spark, data_dir).fact()
    return sales.revenue_reconciliation(
        f,
        sales.daily_sales_summary(f, unique_orders=True),
        sales.category_performance(f),
        sales.city_revenue_summary(f, unique_orders=True),
    )


def revenue_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Retail(spark, data_dir)
    daily = sales.daily_sales_summary(r.fact(), unique_orders=True)
    return sales.revenue_in_currencies(daily, r.valid("exchange_rates"))


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2024-2025 for which a currency has no usable USD rate."""
    return sales.fx_rate_gaps(Retail(spark, data_dir).valid("exchange_rates"), "2024-01-01", "2025-12-31")


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Retail(spark, data_dir)
    parts = [
        r.refined(s).reject.groupBy("RejectReason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(s).alias("source_name"), "RejectReason", "rows"
        )
        for s in ("orders", "products", "customers")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, cost and margin of each product sold, at the catalogue's one cost price."""
    r = Retail(spark, data_dir)
    sold = r.fact().groupBy("ProductID").agg(
        F.sum("Quantity").cast("bigint").alias("Units"), sales.money(F.sum("SalesAmount")).alias("Revenue"))
    products = sales.dim_products(r.valid("products")).select("ProductID", "ProductName", "Category", "Brand", "CostPrice")
    cost = sales.money(F.col("Units").cast("decimal(20,0)") * F.col("CostPrice"))
    margin = (F.col("Revenue") - F.col("Cost")).cast("decimal(33,2)")
    return sold.join(products, "ProductID").withColumn("Cost", cost).withColumn("Margin", margin).select(
        "ProductID", "ProductName", "Category", "Brand", "Units", "Revenue", "Cost", "Margin",
        (F.col("Margin").cast("double") / F.col("Revenue").cast("double")).alias("MarginRate"))


def quarantine_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are in neither silver nor reject: incomplete ones, and those whose rules meet a NULL.

    They are stored with all their columns as ``reject.<source>_unresolved``.
    """
    r, parts, store = Retail(spark, data_dir), [], Store(spark, scratch_dir(spark, "unresolved"))
    for source in ("orders", "products", "customers"):
        spec = SOURCES[source]
        ruled = [rule.column for rule in rules_for(spec, r.rule_rows)]

        def reason(columns: Sequence[str]) -> Column:
            return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in columns])

        rows = r.refined(source).gate.classified.where(F.col(STATUS).isin(MISSING, UNDECIDED)).withColumn(
            "RejectReason", F.when(F.col(STATUS) == MISSING, reason(spec.required)).otherwise(reason(ruled)))
        store.overwrite(rows.withColumnRenamed(STATUS, "status"), "reject", f"{source}_unresolved")
        parts.append(store.read("reject", f"{source}_unresolved").select(
            F.lit(source).alias("source_name"), F.col(spec.keys[0]).cast("bigint").alias("record_key"), "status", "RejectReason"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
