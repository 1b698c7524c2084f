"""Gold sales modelling: the order fact, product dimension and summaries.

Every summary is one ``groupBy`` over the fact.  Spark aggregates
partially inside each map task before the shuffle, so a hot key (the
walk-in customer, a best-selling product) reaches the reducers as one
partial row per task.  Money stays in decimals end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.changes import changed_rows
from strata.spec import RATE_CURRENCIES

FACT_COLUMNS = (
    "OrderID", "CustomerID", "ProductID", "OrderDate", "StoreCode", "Quantity", "UnitPrice",
    "Category", "SubCategory", "Brand", "City", "State", "SalesAmount",
)
FACT_REQUIRED = ("OrderDate", "Category", "SubCategory", "Brand", "City", "State")
DIM_PRODUCT_COLUMNS = ("ProductID", "ProductName", "Category", "SubCategory", "Brand", "CostPrice")


def money(col: Column, precision: int = 33) -> Column:
    """Round half up to cents and fix the decimal type."""
    return F.round(col, 2).cast(f"decimal({precision},2)")


def sales_amount(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    return money(F.col(quantity) * F.col(price), 22)


def dim_products(products: DataFrame) -> DataFrame:
    """The six product columns of each valid product (one row per ProductID)."""
    return products.select(*DIM_PRODUCT_COLUMNS)


def fact_orders(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders enriched with product and current customer attributes.

    Inner joins drop orders whose product or customer is not valid.  The
    join strategy is left to adaptive execution: the product catalogue is
    usually broadcast once its runtime size is known, and a hot customer
    key is split by the skew-join rule when the customer side is shuffled.
    """
    p = products.select("ProductID", "Category", "SubCategory", "Brand")
    c = customers.select("CustomerID", "City", "State")
    joined = orders.join(p, "ProductID", "inner").join(c, "CustomerID", "inner")
    return joined.select(
        *[F.col(x) for x in FACT_COLUMNS[:-1]], sales_amount().alias("SalesAmount")
    ).dropna(subset=list(FACT_REQUIRED))


def _orders(unique_orders: bool) -> Column:
    # In the fact each OrderID occurs once, so a plain count is the distinct
    # count and avoids the extra shuffle of a distinct aggregate.
    return F.count("OrderID") if unique_orders else F.count_distinct("OrderID")


def daily_sales_summary(fact: DataFrame, unique_orders: bool = False) -> DataFrame:
    return fact.groupBy("OrderDate").agg(
        _orders(unique_orders).cast("bigint").alias("TotalOrders"),
        money(F.sum("SalesAmount")).alias("TotalRevenue"),
    )


def category_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("Category").agg(
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        money(F.sum("SalesAmount")).alias("TotalRevenue"),
    )


def city_revenue_summary(fact: DataFrame, unique_orders: bool = False) -> DataFrame:
    return fact.groupBy("City", "State").agg(
        _orders(unique_orders).cast("bigint").alias("TotalOrders"),
        money(F.sum("SalesAmount")).alias("Revenue"),
    )


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and units per (month, Category) with month subtotals and a total."""
    g = (
        fact.withColumn("month", F.trunc("OrderDate", "month"))
        .rollup("month", "Category")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
            F.sum("SalesAmount").cast("decimal(33,2)").alias("TotalRevenue"),
        )
    )
    level = F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "month").otherwise("total")
    return g.select(level.alias("level"), "month", "Category", "TotalQuantity", "TotalRevenue")


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders by which two versions of the fact differ: the old day and amount, and the whole new row."""
    return changed_rows(before, after, "OrderID").select(
        "OrderID", "change", F.col("before.OrderDate").alias("old_date"), F.col("before.SalesAmount").alias("old_amount"),
        *[F.col(f"after.{c}").alias(c) for c in FACT_COLUMNS[1:]])


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue of each day in two versions of the daily summary, and whether they differ."""
    sides = [df.select("OrderDate", F.col("TotalOrders").alias(f"orders_{side}"), F.col("TotalRevenue").alias(f"revenue_{side}"))
             for df, side in ((before, "before"), (after, "after"))]
    same = F.col("orders_before").eqNullSafe(F.col("orders_after")) & F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    return sides[0].join(sides[1], "OrderDate", "full").withColumn("changed", ~same)


def store_daily_revenue(fact: DataFrame, unique_orders: bool = False) -> DataFrame:
    return fact.groupBy("StoreCode", "OrderDate").agg(
        _orders(unique_orders).cast("bigint").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        F.sum("SalesAmount").cast("decimal(33,2)").alias("TotalRevenue"),
    )


def top_products_by_category(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products per category, ties to the smaller id."""
    per_product = fact.groupBy("Category", "ProductID").agg(
        F.sum("SalesAmount").cast("decimal(33,2)").alias("Revenue"),
        F.sum("Quantity").cast("bigint").alias("Quantity"),
    )
    w = Window.partitionBy("Category").orderBy(F.col("Revenue").desc(), F.col("ProductID").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("Category", "rank", "ProductID", "Revenue", "Quantity")


def customer_lifetime_value(fact: DataFrame, unique_orders: bool = False) -> DataFrame:
    g = fact.groupBy("CustomerID").agg(
        _orders(unique_orders).cast("bigint").alias("orders"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("SalesAmount").cast("decimal(33,2)").alias("revenue"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )
    return g.withColumn("avg_order_value", (F.col("revenue") / F.col("orders")).cast("double"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and for how much."""
    month = F.trunc("OrderDate", "month")
    active = fact.groupBy("CustomerID", month.alias("month")).agg(F.sum("SalesAmount").alias("amount")).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), money(F.sum("amount")).alias("Revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "Revenue",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def brand_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("Brand", "Category").agg(
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        F.sum("SalesAmount").cast("decimal(33,2)").alias("TotalRevenue"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
    )


def approx_daily_distinct_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per day (fixed-size sketches)."""
    return fact.groupBy("OrderDate").agg(
        F.greatest(F.approx_count_distinct("CustomerID", rsd), F.lit(1)).cast("bigint").alias("customers")
    )


def approx_store_distinct_orders(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    return fact.groupBy("StoreCode").agg(
        F.approx_count_distinct("OrderID", rsd).cast("bigint").alias("orders")
    )


def approx_category_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of line amounts per category (rank error 1/accuracy)."""
    q = F.percentile_approx("SalesAmount", [0.5, 0.9], accuracy)
    g = fact.groupBy("Category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "Category",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("decimal(22,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(22,2)").alias("p90"),
    )


def revenue_reconciliation(fact: DataFrame, daily: DataFrame, category: DataFrame, city: DataFrame) -> DataFrame:
    """Total revenue of the fact and each summary, and whether each matches the fact."""
    totals = (
        fact.agg(F.sum("SalesAmount").alias("r")).select(F.lit("fact_orders").alias("table_name"), "r")
        .unionByName(daily.agg(F.sum("TotalRevenue").alias("r")).select(F.lit("daily_sales_summary").alias("table_name"), "r"))
        .unionByName(category.agg(F.sum("TotalRevenue").alias("r")).select(F.lit("category_performance").alias("table_name"), "r"))
        .unionByName(city.agg(F.sum("Revenue").alias("r")).select(F.lit("city_revenue_summary").alias("table_name"), "r"))
    ).select("table_name", F.col("r").cast("decimal(38,2)").alias("revenue"))
    fact_total = F.max(F.when(F.col("table_name") == "fact_orders", F.col("revenue"))).over(Window.partitionBy())
    return totals.withColumn("matches", F.coalesce(F.col("revenue") == fact_total, F.lit(False)))


def rate(text: Column) -> Column:
    """The rate as a double when its text is a plain decimal number, else NULL."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def usable_rate(text: Column) -> Column:
    """The rate if it is positive, else NULL."""
    return F.when(rate(text) > 0, rate(text))


def revenue_in_currencies(daily: DataFrame, rates: DataFrame, base: str = "USD") -> DataFrame:
    """Daily revenue converted with that day's rates (left join on the date text)."""
    r = rates.filter(F.col("BaseCurrency") == base).select(
        F.col("RateDate"), *[rate(F.col(f"rates_{c}")).alias(f"_r_{c}") for c in RATE_CURRENCIES]
    )
    d = daily.select("OrderDate", "TotalRevenue").withColumn("RateDate", F.date_format("OrderDate", "yyyy-MM-dd"))
    joined = d.join(r, "RateDate", "left")
    return joined.select(
        "OrderDate", "TotalRevenue",
        *[(F.col("TotalRevenue").cast("double") * F.col(f"_r_{c}")).alias(f"revenue_{c}") for c in RATE_CURRENCIES],
    )


def fx_rate_gaps(rates: DataFrame, first_day: str, last_day: str, base: str = "USD") -> DataFrame:
    """(day, currency) pairs of the span without a usable rate, with the reason.

    ``no row`` when no rate row exists for the day, ``no rate`` when the row
    exists but the currency is absent or its text is not a positive number.
    """
    spark = rates.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("RateDate"))
    wanted = days.select("RateDate", F.explode(F.array(*[F.lit(c) for c in RATE_CURRENCIES])).alias("currency"))
    per_currency = F.explode(F.array(*[
        F.struct(F.lit(c).alias("currency"), usable_rate(F.col(f"rates_{c}")).alias("rate"))
        for c in RATE_CURRENCIES
    ]))
    have = (
        rates.filter(F.col("BaseCurrency") == base)
        .select("RateDate", per_currency.alias("_r"))
        .groupBy("RateDate", F.col("_r.currency").alias("currency"))
        .agg(F.max("_r.rate").alias("rate"), F.lit(True).alias("_row"))
    )
    j = wanted.join(have, ["RateDate", "currency"], "left").filter(F.col("rate").isNull())
    reason = F.when(F.col("_row"), F.lit("no rate")).otherwise(F.lit("no row"))
    return j.select("RateDate", "currency", reason.alias("reason"))
