"""Source specifications: everything the generic jobs need to know about a feed.

A :class:`SourceSpec` replaces per-source code.  It names the business
columns, their target types, the deduplication key and survivor order,
the columns a row cannot lack, and (for JSON feeds) the top-level keys,
which of them hold nested JSON objects and how flattened fields are
renamed.  The four retail feeds are plain configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class OrderKey:
    """One column of a survivor ordering."""

    column: str
    descending: bool = False


@dataclass(frozen=True)
class SourceSpec:
    name: str
    columns: tuple[str, ...]
    types: dict = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    order: tuple[OrderKey, ...] = ()
    required: tuple[str, ...] = ()
    file_format: str = "csv"
    json_column: str | None = None
    nested: dict = field(default_factory=dict)
    renames: dict = field(default_factory=dict)
    top_level: tuple[str, ...] = ()
    skip_rules: tuple[str, ...] = ()
    update_column: str | None = None

    def landing_columns(self) -> tuple[str, ...]:
        """Top-level text columns as delivered (JSON keys for JSON feeds)."""
        return self.top_level or self.columns

    def typed_columns(self) -> tuple[str, ...]:
        """Column names after parsing, flattening and renaming."""
        return tuple(self.renames.get(c, c) for c in self.columns)


def _ascending(*cols: str) -> tuple[OrderKey, ...]:
    return tuple(OrderKey(c) for c in cols)


ORDERS = SourceSpec(
    name="orders",
    columns=("OrderID", "CustomerID", "ProductID", "OrderDate", "Quantity", "UnitPrice", "StoreCode", "Channel"),
    types={
        "OrderID": "bigint",
        "CustomerID": "int",
        "ProductID": "int",
        "OrderDate": "date",
        "Quantity": "int",
        "UnitPrice": "decimal(10,2)",
        "StoreCode": "string",
        "Channel": "string",
    },
    keys=("OrderID",),
    # Any survivor would be acceptable; a total order makes reruns pick the same one.
    order=_ascending("CustomerID", "ProductID", "OrderDate", "Quantity", "UnitPrice", "StoreCode", "Channel"),
    required=("OrderID", "CustomerID", "ProductID", "OrderDate"),
)

PRODUCTS = SourceSpec(
    name="products",
    columns=("ProductID", "ProductName", "Category", "SubCategory", "Brand", "CostPrice"),
    types={
        "ProductID": "int",
        "ProductName": "string",
        "Category": "string",
        "SubCategory": "string",
        "Brand": "string",
        "CostPrice": "decimal(10,2)",
    },
    keys=("ProductID",),
    order=_ascending("ProductName", "Category", "SubCategory", "Brand", "CostPrice"),
    required=("Category", "SubCategory", "Brand"),
)

CUSTOMERS = SourceSpec(
    name="customers",
    columns=("CustomerID", "FirstName", "LastName", "Email", "Phone", "City", "State", "LastUpdated"),
    types={
        "CustomerID": "int",
        "FirstName": "string",
        "LastName": "string",
        "Email": "string",
        "Phone": "string",
        "City": "string",
        "State": "string",
        "LastUpdated": "timestamp",
    },
    keys=("CustomerID",),
    order=(OrderKey("LastUpdated", descending=True),)
    + _ascending("FirstName", "LastName", "Email", "Phone", "City", "State"),
    required=("City", "State"),
    # The phone rule is configured but not applied in silver; phone checks
    # run as their own report instead.
    skip_rules=("valid_phone",),
    update_column="LastUpdated",
)

RATE_CURRENCIES = ("AED", "EUR", "GBP", "INR", "JPY")

EXCHANGE_RATES = SourceSpec(
    name="exchange_rates",
    columns=("base", "date") + tuple(f"rates_{c}" for c in RATE_CURRENCIES),
    top_level=("base", "date", "rates"),
    types={},
    keys=("BaseCurrency", "RateDate"),
    order=_ascending(*(f"rates_{c}" for c in RATE_CURRENCIES)),
    required=(),
    file_format="json",
    json_column="line",
    nested={"rates": "struct<" + ", ".join(f"{c}: string" for c in RATE_CURRENCIES) + ">"},
    renames={"base": "BaseCurrency", "date": "RateDate"},
)

SOURCES = {s.name: s for s in (ORDERS, PRODUCTS, CUSTOMERS, EXCHANGE_RATES)}

# Feed table that carries each source's landing rows.
FEED_TABLES = {
    "orders": "raw_orders",
    "products": "raw_products",
    "customers": "raw_customers",
    "exchange_rates": "raw_fx_rates",
}
