"""SQL over the stored tables, which go by ``layer.table``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.sources.store import Store

#: Valid orders that never reach the sales fact, and what became of their product and customer.
ORDERS_WITHOUT_SALE = """
WITH known_products AS (
  SELECT ProductID, 'valid' AS state FROM silver.products
  UNION ALL SELECT ProductID, 'rejected' FROM reject.products WHERE ProductID IS NOT NULL
), known_customers AS (
  SELECT CustomerID, 'valid' AS state FROM silver.customers
  UNION ALL SELECT DISTINCT CustomerID, 'rejected' FROM reject.customers r
  WHERE NOT EXISTS (SELECT 1 FROM silver.customers s WHERE s.CustomerID = r.CustomerID)
)
SELECT o.OrderID, o.CustomerID, o.ProductID,
       CAST(round(o.Quantity * o.UnitPrice, 2) AS DECIMAL(22, 2)) AS amount,
       coalesce(p.state, 'absent') AS product_state,
       coalesce(c.state, 'absent') AS customer_state
FROM silver.orders o
LEFT JOIN known_products p ON p.ProductID = o.ProductID
LEFT JOIN known_customers c ON c.CustomerID = o.CustomerID
WHERE NOT EXISTS (SELECT 1 FROM gold.fact_orders f WHERE f.OrderID = o.OrderID)
"""


def ask(store: Store, statement: str) -> DataFrame:
    """The answer to a SQL statement over the store's tables."""
    store.open_to_sql()
    return store.spark.sql(statement)
