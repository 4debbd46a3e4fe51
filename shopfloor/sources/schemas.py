"""Declared schemas and keys of the retail tables, the request batches and the change logs.

Money is ``decimal(10,2)``, rates ``decimal(4,2)``, ids ``bigint``. Keys are the first column,
except for order lines (order_id, item_id) and stock rows (store_id, product_id).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(4, 2)
ID = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", ID), ("category_name", T.StringType())),
    "brands": _schema(("brand_id", ID), ("brand_name", T.StringType())),
    "stores": _schema(("store_id", ID), ("store_name", T.StringType()), ("city", T.StringType())),
    "products": _schema(
        ("product_id", ID),
        ("product_name", T.StringType()),
        ("brand_id", ID),
        ("category_id", ID),
        ("model_year", T.IntegerType()),
        ("list_price", MONEY),
    ),
    "customers": _schema(
        ("customer_id", ID),
        *[
            (c, T.StringType())
            for c in (
                "first_name",
                "last_name",
                "phone",
                "email",
                "street",
                "city",
                "state",
                "zip_code",
            )
        ],
    ),
    "staffs": _schema(
        ("staff_id", ID),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("phone", T.StringType()),
        ("active", T.IntegerType()),
        ("store_id", ID),
        ("manager_id", ID),
    ),
    "customer_orders": _schema(
        ("order_id", ID),
        ("customer_id", ID),
        ("order_status", T.IntegerType()),
        ("order_date", T.DateType()),
        ("required_date", T.DateType()),
        ("shipped_date", T.DateType()),
        ("store_id", ID),
        ("staff_id", ID),
    ),
    "order_items": _schema(
        ("order_id", ID),
        ("item_id", T.IntegerType()),
        ("product_id", ID),
        ("quantity", T.IntegerType()),
        ("list_price", MONEY),
        ("discount", RATE),
    ),
    "stocks": _schema(("store_id", ID), ("product_id", ID), ("quantity", T.IntegerType())),
    "restock_requests": _schema(
        ("request_id", ID), ("store_id", ID), ("product_id", ID), ("quantity", T.IntegerType())
    ),
    "order_requests": _schema(
        ("request_id", ID),
        ("customer_id", ID),
        ("product_id", ID),
        ("quantity", T.IntegerType()),
        ("store_id", ID),
    ),
    "discontinue_requests": _schema(
        ("request_id", ID), ("product_id", ID), ("replacement_product_id", ID)
    ),
    # Change logs written by the change jobs.
    "customer_log": _schema(("customer_id", ID), ("action", T.StringType())),
    "price_history": _schema(
        ("product_id", ID), ("old_price", MONEY), ("new_price", MONEY), ("changed_by", T.StringType())
    ),
    "order_audit": _schema(
        ("order_id", ID),
        ("customer_id", ID),
        ("store_id", ID),
        ("staff_id", ID),
        ("order_date", T.DateType()),
        ("audit_timestamp", T.TimestampNTZType()),
    ),
}

# The twelve tables a store chain delivers; the logs above are produced here.
RETAIL_TABLES = (
    "categories",
    "brands",
    "stores",
    "products",
    "customers",
    "staffs",
    "customer_orders",
    "order_items",
    "stocks",
    "restock_requests",
    "order_requests",
    "discontinue_requests",
)

KEYS: dict[str, tuple[str, ...]] = {
    name: (SCHEMAS[name].fieldNames()[0],) for name in RETAIL_TABLES
} | {"order_items": ("order_id", "item_id"), "stocks": ("store_id", "product_id")}

# Relations between the retail tables, child column -> parent key, in a fixed report order.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("staffs", "manager_id", "staffs", "staff_id"),
    ("stocks", "store_id", "stores", "store_id"),
    ("stocks", "product_id", "products", "product_id"),
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("customer_orders", "store_id", "stores", "store_id"),
    ("customer_orders", "staff_id", "staffs", "staff_id"),
    ("order_items", "order_id", "customer_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)
