"""Declared columns, types and promises of the warehouse tables the build reads.

Nothing is inferred from the data: every read applies these schemas, and the
import job fails when a stored table does not carry them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sales_fact": _schema(
        ("order_number", T.StringType()),
        ("line_number", T.IntegerType()),
        ("product_key", T.LongType()),
        ("date_key", T.IntegerType()),
        ("store_key", T.LongType()),
        ("territory_key", T.LongType()),
        ("order_quantity", T.LongType()),
        ("unit_price", MONEY),
        ("extended_amount", MONEY),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "web_orders": _schema(
        ("order_number", T.StringType()),
        ("line_number", T.IntegerType()),
        ("product_key", T.LongType()),
        ("customer_key", T.LongType()),
        ("territory_key", T.LongType()),
        ("order_date_key", T.IntegerType()),
        ("order_quantity", T.LongType()),
        ("unit_price", MONEY),
        ("currency_code", T.StringType()),
    ),
    "customer_accounts": _schema(
        ("customer_key", T.LongType()),
        ("customer_code", T.StringType()),
        ("geography_key", T.LongType()),
        ("gender", T.StringType()),
        ("first_name", T.StringType()),
        ("total_children", T.IntegerType()),
        ("opened_at", T.TimestampNTZType()),
    ),
    "products": _schema(
        ("product_key", T.LongType()),
        ("product_code", T.StringType()),
        ("product_name", T.StringType()),
        ("finished_goods_flag", T.BooleanType()),
        ("color", T.StringType()),
        ("safety_stock_level", T.IntegerType()),
        ("size_range", T.StringType()),
        ("product_line", T.StringType()),
        ("model_name", T.StringType()),
        ("subcategory_key", T.LongType()),
        ("list_price", MONEY),
    ),
    "product_subcategories": _schema(
        ("subcategory_key", T.LongType()),
        ("subcategory_code", T.IntegerType()),
        ("subcategory_name", T.StringType()),
        ("category_key", T.LongType()),
    ),
    "product_categories": _schema(
        ("category_key", T.LongType()),
        ("category_code", T.IntegerType()),
        ("category_name", T.StringType()),
    ),
    "geographies": _schema(
        ("geography_key", T.LongType()),
        ("city", T.StringType()),
        ("state_province_code", T.StringType()),
        ("state_province_name", T.StringType()),
        ("country_code", T.StringType()),
        ("country_name", T.StringType()),
    ),
    "sales_territories": _schema(
        ("territory_key", T.LongType()),
        ("territory_alt_key", T.IntegerType()),
        ("territory_region", T.StringType()),
        ("territory_country", T.StringType()),
        ("territory_group", T.StringType()),
    ),
    "report_selections": _schema(
        ("selection_id", T.LongType()),
        ("submitted_at", T.TimestampNTZType()),
        ("analyst", T.StringType()),
        (
            "product_filter",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("attribute", T.StringType(), True),
                        T.StructField("values", T.ArrayType(T.StringType(), True), True),
                    ]
                ),
                True,
            ),
        ),
        ("date_from", T.DateType()),
        ("date_to", T.DateType()),
        ("weekdays", T.ArrayType(T.IntegerType(), True)),
        ("store_keys", T.ArrayType(T.LongType(), True)),
        ("territory_keys", T.ArrayType(T.LongType(), True)),
    ),
}

# Columns each source promises never to leave null.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "sales_fact": (
        "date_key", "line_number", "loaded_at", "order_number",
        "order_quantity", "product_key", "store_key", "unit_price",
    ),
    "web_orders": (
        "customer_key", "line_number", "order_date_key", "order_number",
        "order_quantity", "product_key", "unit_price",
    ),
    "customer_accounts": ("customer_code", "customer_key", "geography_key", "opened_at"),
    "products": (
        "finished_goods_flag", "product_code", "product_key", "product_name",
        "safety_stock_level", "size_range",
    ),
    "product_subcategories": ("category_key", "subcategory_code", "subcategory_key", "subcategory_name"),
    "product_categories": ("category_code", "category_key", "category_name"),
    "geographies": ("city", "country_name", "geography_key", "state_province_code", "state_province_name"),
    "sales_territories": (
        "territory_alt_key", "territory_country", "territory_group", "territory_key", "territory_region",
    ),
    "report_selections": ("analyst", "selection_id", "submitted_at"),
}

# Tables whose first column is a unique key.
UNIQUE_FIRST_COLUMN: frozenset[str] = frozenset(
    {
        "customer_accounts", "products", "product_subcategories", "product_categories",
        "geographies", "sales_territories", "report_selections",
    }
)

# Tables that may deliver the same line twice; rows equal in these columns are copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "sales_fact": ("order_number", "line_number"),
    "web_orders": ("order_number", "line_number"),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
