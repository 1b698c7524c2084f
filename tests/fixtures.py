"""Small hand-written feed folders for unit tests (all rows made up for the tests)."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ORDERS = "OrderID string, CustomerID string, ProductID string, OrderDate string, Quantity string, " \
         "UnitPrice string, StoreCode string, Channel string, _source_file string, _landed_at timestamp"
PRODUCTS = "ProductID string, ProductName string, Category string, SubCategory string, Brand string, " \
           "CostPrice string, _source_file string, _landed_at timestamp"
CUSTOMERS = "CustomerID string, FirstName string, LastName string, Email string, Phone string, City string, " \
            "State string, LastUpdated string, _source_file string, _landed_at timestamp"
RATES = "line string, _source_file string, _landed_at timestamp"


def write_folder(spark: SparkSession, tables: dict[str, tuple[str, list]]) -> str:
    """Write each (schema, rows) as ``<name>.parquet`` in a fresh folder, plus default control tables."""
    root = tempfile.mkdtemp(prefix="strata-fixture-")
    defaults = {
        "quality_rules": ("table_name string, column_name string, rule_name string, rule_value string, rule_order int", [
            ("orders", "Quantity", "greater_than", "0", 1), ("orders", "UnitPrice", "greater_than", "0", 2),
            ("products", "CostPrice", "greater_than", "0", 3), ("customers", "Email", "not_null", "Y", 4),
            ("customers", "Phone", "valid_phone", "Y", 5),
        ]),
        "watermark_state": ("source_name string, last_processed_file string, last_processed_timestamp timestamp, "
                            "watermark_value timestamp", [("customers", None, None, None)]),
        "raw_fx_rates": (RATES, []),
    }
    for name, (schema, rows) in {**defaults, **tables}.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
