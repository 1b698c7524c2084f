"""DuckDB statements that state what the retail queries return.

Each constant is one self-contained statement over the feed and control
tables registered as views under their own names.  They restate the
contracts of the silver, gold and report queries independently of the
Spark code and serve as its test oracle.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _int(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({_trim(c)}, '[+-]?[0-9]+') THEN TRY_CAST({_trim(c)} AS {t}) END"


def _dec(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trim(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({_trim(c)} AS DECIMAL(10,2)) END")


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trim(c)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({_trim(c)} AS DATE) END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trim(c)}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?') "
            f"THEN TRY_CAST({_trim(c)} AS TIMESTAMP) END")


def _asc(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


ORDERS_CLASSIFIED = f"""
typed_orders AS (
  SELECT {_int('OrderID', 'BIGINT')} AS OrderID, {_int('CustomerID')} AS CustomerID,
         {_int('ProductID')} AS ProductID, {_date('OrderDate')} AS OrderDate,
         {_int('Quantity')} AS Quantity, {_dec('UnitPrice')} AS UnitPrice, StoreCode, Channel,
         _source_file, _landed_at
  FROM raw_orders
), orders_survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderID ORDER BY
      {_asc('CustomerID', 'ProductID', 'OrderDate', 'Quantity', 'UnitPrice', 'StoreCode', 'Channel')}) AS rn
    FROM typed_orders) WHERE rn = 1
), orders_classified AS (
  SELECT *,
    CASE WHEN OrderID IS NULL OR CustomerID IS NULL OR ProductID IS NULL OR OrderDate IS NULL THEN 'missing'
         WHEN COALESCE(Quantity <= 0, FALSE) OR COALESCE(UnitPrice <= 0, FALSE) THEN 'rejected'
         WHEN Quantity IS NULL OR UnitPrice IS NULL THEN 'undecided' ELSE 'valid' END AS status,
    CASE WHEN Quantity <= 0 THEN 'Quantity <= 0' WHEN UnitPrice <= 0 THEN 'UnitPrice <= 0' END AS RejectReason
  FROM orders_survivors
)"""

PRODUCTS_CLASSIFIED = f"""
typed_products AS (
  SELECT {_int('ProductID')} AS ProductID, ProductName, Category, SubCategory, Brand,
         {_dec('CostPrice')} AS CostPrice
  FROM raw_products
), products_survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ProductID ORDER BY
      {_asc('ProductName', 'Category', 'SubCategory', 'Brand', 'CostPrice')}) AS rn
    FROM typed_products) WHERE rn = 1
), products_classified AS (
  SELECT *,
    CASE WHEN Category IS NULL OR SubCategory IS NULL OR Brand IS NULL THEN 'missing'
         WHEN COALESCE(CostPrice <= 0, FALSE) THEN 'rejected'
         WHEN CostPrice IS NULL THEN 'undecided' ELSE 'valid' END AS status,
    CASE WHEN CostPrice <= 0 THEN 'CostPrice <= 0' END AS RejectReason
  FROM products_survivors
)"""

CUSTOMERS_TYPED = f"""
typed_customers AS (
  SELECT {_int('CustomerID')} AS CustomerID, FirstName, LastName, Email, Phone, City, State,
         {_ts('LastUpdated')} AS LastUpdated, _source_file, _landed_at
  FROM raw_customers
)"""


def _customers_classified(source: str = "typed_customers", name: str = "customers_classified") -> str:
    return f"""
{name}_survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY LastUpdated DESC NULLS LAST,
      {_asc('FirstName', 'LastName', 'Email', 'Phone', 'City', 'State')}) AS rn
    FROM {source}) WHERE rn = 1
), {name} AS (
  SELECT *,
    CASE WHEN City IS NULL OR State IS NULL THEN 'missing'
         WHEN Email IS NULL THEN 'rejected' ELSE 'valid' END AS status,
    CASE WHEN Email IS NULL THEN 'Email is NULL' END AS RejectReason
  FROM {name}_survivors
)"""


CUSTOMERS_CLASSIFIED = CUSTOMERS_TYPED + "," + _customers_classified()

_QUOTED = "regexp_replace(line, '(:\\s*)(-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\\s*[,}\\]])', '\\1\"\\2\"\\3', 'g')"
RATES_CLASSIFIED = f"""
rate_lines AS (
  SELECT CASE WHEN json_valid({_QUOTED}) THEN {_QUOTED} END AS q FROM raw_fx_rates
), typed_rates AS (
  SELECT json_extract_string(q, '$.base') AS BaseCurrency, json_extract_string(q, '$.date') AS RateDate,
         json_extract_string(q, '$.rates.AED') AS rates_AED, json_extract_string(q, '$.rates.EUR') AS rates_EUR,
         json_extract_string(q, '$.rates.GBP') AS rates_GBP, json_extract_string(q, '$.rates.INR') AS rates_INR,
         json_extract_string(q, '$.rates.JPY') AS rates_JPY
  FROM rate_lines
), rates_classified AS (
  SELECT * EXCLUDE (rn), 'valid' AS status FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY BaseCurrency, RateDate ORDER BY
      {_asc('rates_AED', 'rates_EUR', 'rates_GBP', 'rates_INR', 'rates_JPY')}) AS rn
    FROM typed_rates) WHERE rn = 1
)"""

ORDER_COLS = "OrderID, CustomerID, ProductID, OrderDate, Quantity, UnitPrice, StoreCode, Channel"
PRODUCT_COLS = "ProductID, ProductName, Category, SubCategory, Brand, CostPrice"
CUSTOMER_COLS = "CustomerID, FirstName, LastName, Email, Phone, City, State, LastUpdated"
RATE_COLS = "BaseCurrency, RateDate, rates_AED, rates_EUR, rates_GBP, rates_INR, rates_JPY"

FACT = f"""WITH {ORDERS_CLASSIFIED}, {PRODUCTS_CLASSIFIED}, {CUSTOMERS_CLASSIFIED},
fact AS (
  SELECT o.OrderID, o.CustomerID, o.ProductID, o.OrderDate, o.StoreCode, o.Quantity, o.UnitPrice,
         p.Category, p.SubCategory, p.Brand, c.City, c.State,
         CAST(ROUND(o.Quantity * o.UnitPrice, 2) AS DECIMAL(22,2)) AS SalesAmount
  FROM orders_classified o
  JOIN products_classified p ON p.ProductID = o.ProductID AND p.status = 'valid'
  JOIN customers_classified c ON c.CustomerID = o.CustomerID AND c.status = 'valid'
  WHERE o.status = 'valid' AND o.OrderDate IS NOT NULL AND p.Category IS NOT NULL
    AND p.SubCategory IS NOT NULL AND p.Brand IS NOT NULL AND c.City IS NOT NULL AND c.State IS NOT NULL
)"""

SILVER_ORDERS = f"WITH {ORDERS_CLASSIFIED} SELECT {ORDER_COLS}, FALSE AS _IsRejected FROM orders_classified WHERE status = 'valid'"
REJECT_ORDERS = f"WITH {ORDERS_CLASSIFIED} SELECT {ORDER_COLS}, TRUE AS _IsRejected, RejectReason FROM orders_classified WHERE status = 'rejected'"
SILVER_PRODUCTS = f"WITH {PRODUCTS_CLASSIFIED} SELECT {PRODUCT_COLS}, FALSE AS _IsRejected FROM products_classified WHERE status = 'valid'"
REJECT_PRODUCTS = f"WITH {PRODUCTS_CLASSIFIED} SELECT {PRODUCT_COLS}, TRUE AS _IsRejected, RejectReason FROM products_classified WHERE status = 'rejected'"
SILVER_CUSTOMERS = f"WITH {CUSTOMERS_CLASSIFIED} SELECT {CUSTOMER_COLS}, FALSE AS _IsRejected FROM customers_classified WHERE status = 'valid'"
REJECT_CUSTOMERS = f"WITH {CUSTOMERS_CLASSIFIED} SELECT {CUSTOMER_COLS}, TRUE AS _IsRejected, RejectReason FROM customers_classified WHERE status = 'rejected'"
SILVER_EXCHANGE_RATES = f"WITH {RATES_CLASSIFIED} SELECT {RATE_COLS}, FALSE AS _IsRejected FROM rates_classified"
DIM_PRODUCTS = f"WITH {PRODUCTS_CLASSIFIED} SELECT {PRODUCT_COLS} FROM products_classified WHERE status = 'valid'"
FACT_ORDERS = FACT + " SELECT * FROM fact"
DAILY_SALES_SUMMARY = FACT + """ SELECT OrderDate, COUNT(DISTINCT OrderID) AS TotalOrders,
  CAST(ROUND(SUM(SalesAmount), 2) AS DECIMAL(33,2)) AS TotalRevenue FROM fact GROUP BY OrderDate"""
CATEGORY_PERFORMANCE = FACT + """ SELECT Category, CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity,
  CAST(ROUND(SUM(SalesAmount), 2) AS DECIMAL(33,2)) AS TotalRevenue FROM fact GROUP BY Category"""
CITY_REVENUE_SUMMARY = FACT + """ SELECT City, State, COUNT(DISTINCT OrderID) AS TotalOrders,
  CAST(ROUND(SUM(SalesAmount), 2) AS DECIMAL(33,2)) AS Revenue FROM fact GROUP BY City, State"""
MONTHLY_CATEGORY_REVENUE = FACT + """ SELECT CASE GROUPING(date_trunc('month', OrderDate), Category)
    WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END AS level,
  CAST(date_trunc('month', OrderDate) AS DATE) AS month, Category,
  CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, CAST(SUM(SalesAmount) AS DECIMAL(33,2)) AS TotalRevenue
  FROM fact GROUP BY ROLLUP (date_trunc('month', OrderDate), Category)"""
STORE_DAILY_REVENUE = FACT + """ SELECT StoreCode, OrderDate, COUNT(DISTINCT OrderID) AS TotalOrders,
  CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, CAST(SUM(SalesAmount) AS DECIMAL(33,2)) AS TotalRevenue
  FROM fact GROUP BY StoreCode, OrderDate"""
TOP_PRODUCTS_BY_CATEGORY = FACT + """, per_product AS (
  SELECT Category, ProductID, CAST(SUM(SalesAmount) AS DECIMAL(33,2)) AS Revenue,
         CAST(SUM(Quantity) AS BIGINT) AS Quantity FROM fact GROUP BY Category, ProductID
) SELECT Category, rank, ProductID, Revenue, Quantity FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Category ORDER BY Revenue DESC, ProductID) AS INTEGER) AS rank
  FROM per_product) WHERE rank <= 5"""
CUSTOMER_LIFETIME_VALUE = FACT + """ SELECT CustomerID, COUNT(DISTINCT OrderID) AS orders,
  CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(SalesAmount) AS DECIMAL(33,2)) AS revenue,
  MIN(OrderDate) AS first_order, MAX(OrderDate) AS last_order,
  CAST(SUM(SalesAmount) AS DOUBLE) / COUNT(DISTINCT OrderID) AS avg_order_value
  FROM fact GROUP BY CustomerID"""
BRAND_PERFORMANCE = FACT + """ SELECT Brand, Category, CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity,
  CAST(SUM(SalesAmount) AS DECIMAL(33,2)) AS TotalRevenue, COUNT(DISTINCT CustomerID) AS customers
  FROM fact GROUP BY Brand, Category"""
FACT_SAMPLE = FACT + " SELECT OrderID, Quantity, UnitPrice, SalesAmount FROM fact ORDER BY OrderID LIMIT 10"
REVENUE_RECONCILIATION = FACT + """, totals AS (
  SELECT 'fact_orders' AS table_name, SUM(SalesAmount) AS revenue FROM fact
  UNION ALL SELECT 'daily_sales_summary', SUM(r) FROM (SELECT ROUND(SUM(SalesAmount), 2) AS r FROM fact GROUP BY OrderDate)
  UNION ALL SELECT 'category_performance', SUM(r) FROM (SELECT ROUND(SUM(SalesAmount), 2) AS r FROM fact GROUP BY Category)
  UNION ALL SELECT 'city_revenue_summary', SUM(r) FROM (SELECT ROUND(SUM(SalesAmount), 2) AS r FROM fact GROUP BY City, State)
) SELECT table_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  revenue = (SELECT SUM(SalesAmount) FROM fact) AS matches FROM totals"""
QUALITY_COUNTS = f"""WITH {ORDERS_CLASSIFIED}, {PRODUCTS_CLASSIFIED}, {CUSTOMERS_CLASSIFIED}, {RATES_CLASSIFIED},
all_rows AS (
  SELECT 'orders' AS source_name, status FROM orders_classified
  UNION ALL SELECT 'products', status FROM products_classified
  UNION ALL SELECT 'customers', status FROM customers_classified
  UNION ALL SELECT 'exchange_rates', status FROM rates_classified
), totals AS (
  SELECT 'orders' AS source_name, COUNT(*) AS total FROM raw_orders
  UNION ALL SELECT 'products', COUNT(*) FROM raw_products
  UNION ALL SELECT 'customers', COUNT(*) FROM raw_customers
  UNION ALL SELECT 'exchange_rates', COUNT(*) FROM raw_fx_rates
) SELECT t.source_name, t.total, COUNT(*) AS deduplicated,
  COUNT(*) FILTER (WHERE status = 'missing') AS missing, COUNT(*) FILTER (WHERE status = 'rejected') AS rejected,
  COUNT(*) FILTER (WHERE status = 'undecided') AS undecided, COUNT(*) FILTER (WHERE status = 'valid') AS valid
  FROM all_rows a JOIN totals t USING (source_name) GROUP BY t.source_name, t.total"""
REJECT_REASON_SUMMARY = f"""WITH {ORDERS_CLASSIFIED}, {PRODUCTS_CLASSIFIED}, {CUSTOMERS_CLASSIFIED}
SELECT source_name, RejectReason, COUNT(*) AS rows FROM (
  SELECT 'orders' AS source_name, RejectReason FROM orders_classified WHERE status = 'rejected'
  UNION ALL SELECT 'products', RejectReason FROM products_classified WHERE status = 'rejected'
  UNION ALL SELECT 'customers', RejectReason FROM customers_classified WHERE status = 'rejected'
) GROUP BY source_name, RejectReason"""
DUPLICATE_KEYS = f"""SELECT OrderID, COUNT(*) AS occurrences FROM (SELECT {_int('OrderID', 'BIGINT')} AS OrderID FROM raw_orders)
WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING COUNT(*) > 1"""
ORDER_ID_CONFLICTS = """SELECT OrderID, COUNT(DISTINCT (CustomerID, ProductID, OrderDate, Quantity, UnitPrice, StoreCode, Channel)) AS versions,
  COUNT(*) AS rows FROM raw_orders WHERE OrderID IS NOT NULL GROUP BY OrderID
  HAVING COUNT(DISTINCT (CustomerID, ProductID, OrderDate, Quantity, UnitPrice, StoreCode, Channel)) > 1"""
DATE_FORMAT_RULE = """SELECT OrderDate, COUNT(*) AS rows,
  CASE WHEN OrderDate IS NULL THEN 'undecided'
       WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(OrderDate AS DATE) IS NOT NULL THEN 'valid'
       ELSE 'invalid' END AS status
FROM raw_orders GROUP BY OrderDate"""
LATE_ORDERS_REPORT = f"""SELECT _source_file, COUNT(*) AS dated_rows, COUNT(*) FILTER (WHERE late > 30) AS late_rows,
  CAST(MAX(late) AS INTEGER) AS max_lateness_days FROM (
  SELECT _source_file, date_diff('day', {_date('OrderDate')}, CAST(_landed_at AS DATE)) AS late FROM raw_orders
  WHERE {_date('OrderDate')} IS NOT NULL) GROUP BY _source_file"""
FILE_QUALITY_REPORT = f"""WITH typed AS (
  SELECT {_int('OrderID', 'BIGINT')} AS OrderID, {_int('CustomerID')} AS CustomerID, {_int('ProductID')} AS ProductID,
         {_date('OrderDate')} AS OrderDate, {_int('Quantity')} AS Quantity, {_dec('UnitPrice')} AS UnitPrice, _source_file
  FROM raw_orders
), c AS (
  SELECT _source_file,
    CASE WHEN OrderID IS NULL OR CustomerID IS NULL OR ProductID IS NULL OR OrderDate IS NULL THEN 'missing'
         WHEN COALESCE(Quantity <= 0, FALSE) OR COALESCE(UnitPrice <= 0, FALSE) THEN 'rejected'
         WHEN Quantity IS NULL OR UnitPrice IS NULL THEN 'undecided' ELSE 'valid' END AS status
  FROM typed
) SELECT _source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status = 'missing') AS missing,
  COUNT(*) FILTER (WHERE status = 'rejected') AS rejected, COUNT(*) FILTER (WHERE status = 'undecided') AS undecided,
  COUNT(*) FILTER (WHERE status = 'valid') AS valid,
  CASE WHEN COUNT(*) - COUNT(*) FILTER (WHERE status = 'missing') > 0 THEN
    CAST(COUNT(*) FILTER (WHERE status = 'rejected') AS DOUBLE) / (COUNT(*) - COUNT(*) FILTER (WHERE status = 'missing')) END AS reject_share
FROM c GROUP BY _source_file"""
RANGE_RULE = f"""WITH {ORDERS_CLASSIFIED} SELECT OrderID, Quantity, Quantity BETWEEN 1 AND 10 AS in_range
FROM orders_classified WHERE status IN ('valid', 'rejected')"""
PHONE_VALIDATION = f"""WITH {CUSTOMERS_CLASSIFIED} SELECT CustomerID, Phone,
  CASE WHEN Phone IS NULL THEN 'undecided' WHEN regexp_full_match(Phone, '[0-9]{{10}}') THEN 'valid' ELSE 'invalid' END AS phone_status
FROM customers_classified WHERE status = 'valid'"""
CUSTOMER_CITY_OVERRIDE = f"""WITH {CUSTOMERS_CLASSIFIED} SELECT CustomerID, FirstName, LastName, Email, Phone,
  CASE WHEN CustomerID = 1000 THEN 'Tamsk' ELSE City END AS City, State, LastUpdated
FROM customers_classified WHERE status = 'valid'"""
CUSTOMER_INCREMENT = f"""WITH {CUSTOMERS_CLASSIFIED} SELECT {CUSTOMER_COLS} FROM customers_classified
WHERE status = 'valid' AND ((SELECT MAX(watermark_value) FROM watermark_state WHERE source_name = 'customers') IS NULL
  OR LastUpdated > (SELECT MAX(watermark_value) FROM watermark_state WHERE source_name = 'customers'))"""
INCREMENTAL_UPSERT = f"""WITH {CUSTOMERS_TYPED},
early AS (SELECT * FROM typed_customers WHERE _landed_at <= TIMESTAMP '2025-06-30 00:00:00'),
late AS (SELECT * FROM typed_customers WHERE _landed_at > TIMESTAMP '2025-06-30 00:00:00'),
{_customers_classified('early', 'target')}, {_customers_classified('late', 'delta')},
both_sides AS (
  SELECT {CUSTOMER_COLS}, 0 AS side FROM target WHERE status = 'valid'
  UNION ALL SELECT {CUSTOMER_COLS}, 1 AS side FROM delta WHERE status = 'valid'
) SELECT {CUSTOMER_COLS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY LastUpdated DESC NULLS LAST, side DESC) AS rn
  FROM both_sides) WHERE rn = 1"""
SCD2_INITIAL_LOAD = f"""WITH {CUSTOMERS_TYPED},
early AS (SELECT * FROM typed_customers WHERE _landed_at < TIMESTAMP '2025-01-01 00:00:00'),
{_customers_classified('early', 'first_load')}
SELECT CustomerID, FirstName, LastName, Email, Phone, City, State,
  TIMESTAMP '2025-01-01 00:00:00' AS EffectiveStartDate, CAST(NULL AS TIMESTAMP) AS EffectiveEndDate, TRUE AS IsCurrent
FROM first_load WHERE status = 'valid'"""
DETECT_CUSTOMER_CHANGES = f"""WITH {CUSTOMERS_TYPED},
early AS (SELECT * FROM typed_customers WHERE _landed_at < TIMESTAMP '2025-01-01 00:00:00'),
{_customers_classified('early', 'first_load')}, {_customers_classified('typed_customers', 'updates')}
SELECT u.CustomerID, f.City AS old_city, f.State AS old_state, u.City AS new_city, u.State AS new_state,
  CASE WHEN f.known IS NULL THEN 'new' ELSE 'moved' END AS change
FROM updates u LEFT JOIN (SELECT *, TRUE AS known FROM first_load WHERE status = 'valid') f
  ON f.CustomerID IS NOT DISTINCT FROM u.CustomerID
WHERE u.status = 'valid' AND (f.known IS NULL OR f.City IS DISTINCT FROM u.City OR f.State IS DISTINCT FROM u.State)"""
SCD2_APPLY_CHANGES = f"""WITH {CUSTOMERS_TYPED},
early AS (SELECT * FROM typed_customers WHERE _landed_at < TIMESTAMP '2025-01-01 00:00:00'),
{_customers_classified('early', 'first_load')}, {_customers_classified('typed_customers', 'updates')},
cur AS (SELECT * FROM first_load WHERE status = 'valid'),
upd AS (SELECT * FROM updates WHERE status = 'valid'),
moved AS (SELECT u.* FROM upd u JOIN cur c ON c.CustomerID IS NOT DISTINCT FROM u.CustomerID
          WHERE c.City IS DISTINCT FROM u.City OR c.State IS DISTINCT FROM u.State)
SELECT c.CustomerID, c.FirstName, c.LastName, c.Email, c.Phone, c.City, c.State,
  TIMESTAMP '2025-01-01 00:00:00' AS EffectiveStartDate,
  CASE WHEN m.known THEN TIMESTAMP '2026-01-10 00:00:00' END AS EffectiveEndDate,
  m.known IS NULL AS IsCurrent
FROM cur c LEFT JOIN (SELECT *, TRUE AS known FROM moved) m ON m.CustomerID IS NOT DISTINCT FROM c.CustomerID
UNION ALL
SELECT u.CustomerID, u.FirstName, u.LastName, u.Email, u.Phone, u.City, u.State,
  TIMESTAMP '2026-01-10 00:00:00', CAST(NULL AS TIMESTAMP), TRUE
FROM upd u WHERE EXISTS (SELECT 1 FROM moved m WHERE m.CustomerID IS NOT DISTINCT FROM u.CustomerID)
  OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.CustomerID IS NOT DISTINCT FROM u.CustomerID)"""

# Query name -> statement.
ORACLE = {
    "silver_orders": SILVER_ORDERS,
    "reject_orders": REJECT_ORDERS,
    "silver_products": SILVER_PRODUCTS,
    "reject_products": REJECT_PRODUCTS,
    "silver_customers": SILVER_CUSTOMERS,
    "reject_customers": REJECT_CUSTOMERS,
    "silver_exchange_rates": SILVER_EXCHANGE_RATES,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
    "daily_sales_summary": DAILY_SALES_SUMMARY,
    "category_performance": CATEGORY_PERFORMANCE,
    "city_revenue_summary": CITY_REVENUE_SUMMARY,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE,
    "store_daily_revenue": STORE_DAILY_REVENUE,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "brand_performance": BRAND_PERFORMANCE,
    "fact_sample": FACT_SAMPLE,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "quality_counts": QUALITY_COUNTS,
    "reject_reason_summary": REJECT_REASON_SUMMARY,
    "duplicate_keys": DUPLICATE_KEYS,
    "order_id_conflicts": ORDER_ID_CONFLICTS,
    "date_format_rule": DATE_FORMAT_RULE,
    "late_orders_report": LATE_ORDERS_REPORT,
    "file_quality_report": FILE_QUALITY_REPORT,
    "range_rule": RANGE_RULE,
    "phone_validation": PHONE_VALIDATION,
    "customer_city_override": CUSTOMER_CITY_OVERRIDE,
    "customer_increment": CUSTOMER_INCREMENT,
    "scd2_initial_load": SCD2_INITIAL_LOAD,
    "detect_customer_changes": DETECT_CUSTOMER_CHANGES,
    "scd2_apply_changes": SCD2_APPLY_CHANGES,
}
