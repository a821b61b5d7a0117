"""Product and store dimensions, blank members, and the model fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distinctstar.functions.keys import composite_key, date_key, member_checksum

# Code and name given to products whose subcategory or category lookup finds nothing.
UNKNOWN_CODE = 99
UNKNOWN_NAME = "Unknown"

PRODUCT_DIMENSION_COLUMNS = (
    "product_key",
    "product_code",
    "product_name",
    "finished_goods_flag",
    "color",
    "model_name",
    "product_line",
    "size_range",
    "safety_stock_level",
    "subcategory_code",
    "subcategory",
    "category_code",
    "category",
    "member_checksum",
)

STORE_DIMENSION_COLUMNS = (
    "store_key",
    "store_number",
    "country",
    "zone",
    "district",
    "same_store_flag",
    "replica",
)

MODEL_FACT_COLUMNS = (
    "product_key",
    "date_key",
    "store_key",
    "territory_key",
    "order_quantity",
    "extended_amount",
    "store_date",
)


def product_dimension(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Products flattened with subcategory and category names and codes.

    Both lookups are left joins against small, fixed-size tables, so they are
    broadcast.  A product without a matching subcategory gets code 99 and name
    'Unknown' for both levels; one whose subcategory has no category keeps its
    subcategory and gets 99 / 'Unknown' for the category.
    """
    sub = subcategories.select(
        "subcategory_key",
        F.col("subcategory_code").alias("_sub_code"),
        F.col("subcategory_name").alias("_sub_name"),
        F.col("category_key").alias("_category_key"),
    )
    cat = categories.select(
        F.col("category_key").alias("_category_key"),
        F.col("category_code").alias("_cat_code"),
        F.col("category_name").alias("_cat_name"),
    )
    joined = products.join(F.broadcast(sub), "subcategory_key", "left").join(
        F.broadcast(cat), "_category_key", "left"
    )
    return joined.select(
        "product_key",
        "product_code",
        "product_name",
        "finished_goods_flag",
        "color",
        "model_name",
        "product_line",
        "size_range",
        "safety_stock_level",
        F.coalesce("_sub_code", F.lit(UNKNOWN_CODE)).cast("int").alias("subcategory_code"),
        F.coalesce("_sub_name", F.lit(UNKNOWN_NAME)).alias("subcategory"),
        F.coalesce("_cat_code", F.lit(UNKNOWN_CODE)).cast("int").alias("category_code"),
        F.coalesce("_cat_name", F.lit(UNKNOWN_NAME)).alias("category"),
        member_checksum("product_key").alias("member_checksum"),
    )


def store_dimension(
    accounts: DataFrame, geographies: DataFrame, replicas: int = 3, account_count: int | None = None
) -> DataFrame:
    """Stores derived from customer accounts: ``replicas`` stores per account with a geography.

    ``store_key = customer_key + C × (n − 1)`` where C counts all accounts, so
    the replicas never collide.  Text parts are joined without separators and a
    null part makes the whole text null.  ``account_count`` is C when already
    known; otherwise it is counted.
    """
    if account_count is None:
        account_count = accounts.count()
    geo = geographies.select("geography_key", "country_name", "country_code")
    placed = accounts.join(F.broadcast(geo), "geography_key", "inner")
    replicated = placed.withColumn(
        "replica", F.explode(F.sequence(F.lit(1), F.lit(int(replicas))))
    ).withColumn("replica", F.col("replica").cast("int"))
    zone = F.concat(F.col("country_code"), F.col("gender"))
    return replicated.select(
        (F.col("customer_key") + F.lit(account_count) * (F.col("replica") - 1))
        .cast("long")
        .alias("store_key"),
        F.concat(F.col("customer_code"), F.col("replica").cast("string")).alias("store_number"),
        F.col("country_name").alias("country"),
        zone.alias("zone"),
        F.concat(zone, F.substring("first_name", 1, 1)).alias("district"),
        F.coalesce(F.col("total_children") < 4, F.lit(False)).alias("same_store_flag"),
        "replica",
    )


def missing_members(fact: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Distinct fact keys that the dimension lacks, as ``member_key``."""
    keys = fact.select(F.col(fact_key).alias("member_key")).where(F.col("member_key").isNotNull())
    known = dimension.select(F.col(dim_key).alias("member_key"))
    return keys.distinct().join(known, "member_key", "left_anti")


def extend_products(product_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Product dimension plus one blank member per unknown fact product key.

    Blank members carry their checksum and null attributes, so that routed and
    direct answers both see sales of unknown products under the null group.
    """
    blanks = missing_members(fact, product_dim, "product_key", "product_key").select(
        F.col("member_key").alias("product_key"),
        member_checksum("member_key").alias("member_checksum"),
    )
    return product_dim.unionByName(blanks, allowMissingColumns=True).select(
        *PRODUCT_DIMENSION_COLUMNS
    )


def extend_stores(store_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Store dimension plus one blank member per unknown fact store key."""
    blanks = missing_members(fact, store_dim, "store_key", "store_key").select(
        F.col("member_key").alias("store_key")
    )
    return store_dim.unionByName(blanks, allowMissingColumns=True).select(*STORE_DIMENSION_COLUMNS)


def blank_members(product_dim: DataFrame, store_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The members that the extended dimensions add: (dimension, member_key)."""
    products = missing_members(fact, product_dim, "product_key", "product_key")
    stores = missing_members(fact, store_dim, "store_key", "store_key")
    return products.select(F.lit("product").alias("dimension"), "member_key").unionByName(
        stores.select(F.lit("store").alias("dimension"), "member_key")
    )


def model_fact_columns(sales: DataFrame) -> DataFrame:
    """The model fact's columns for delivered sale lines, with the packed store-day key."""
    return sales.select(
        "product_key",
        "date_key",
        "store_key",
        "territory_key",
        "order_quantity",
        "extended_amount",
        composite_key("store_key", "date_key").alias("store_date"),
    )


def split_on_calendar(sales: DataFrame, cal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale lines whose day is a calendar day, and the others (to quarantine).

    The calendar holds one row per day of a bounded span, so it is broadcast.
    Repeated lines are all kept: they are genuine deliveries, and only distinct
    counts ignore them.
    """
    days = F.broadcast(cal.select("date_key", F.lit(True).alias("_on_calendar")))
    marked = sales.join(days, "date_key", "left")
    on = marked.where(F.col("_on_calendar").isNotNull()).select(*sales.columns)
    off = marked.where(F.col("_on_calendar").isNull()).select(*sales.columns)
    return on, off


def amplify_fact(
    orders: DataFrame,
    account_count: int,
    first_day: dt.date,
    last_day: dt.date,
    replicas: int = 3,
    uplift_from_key: int = 20180000,
    uplift_above_product: int = 376,
) -> DataFrame:
    """Dense demo fact: every order line × replica × day of the window.

    Quantity is multiplied by the replica number and, for days after
    ``uplift_from_key`` and products above ``uplift_above_product``, by an exact
    decimal 1.6, then truncated toward zero.  The order's own date is ignored.
    Rows are generated by exploding bounded sequences per order line, so the
    work spreads with the order lines and no join is needed.
    """
    days = (last_day - first_day).days + 1
    exploded = orders.select(
        "product_key",
        "customer_key",
        "territory_key",
        "order_quantity",
        "unit_price",
        F.explode(F.sequence(F.lit(1), F.lit(int(replicas)))).alias("replica"),
    ).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset"),
    )
    day = F.date_add(F.lit(first_day), F.col("_offset"))
    with_keys = exploded.select(
        "product_key",
        date_key(day).alias("date_key"),
        (F.col("customer_key") + F.lit(int(account_count)) * (F.col("replica") - 1))
        .cast("long")
        .alias("store_key"),
        "territory_key",
        "order_quantity",
        "unit_price",
        "replica",
    )
    uplift = F.when(
        (F.col("date_key") > F.lit(uplift_from_key))
        & (F.col("product_key") > F.lit(uplift_above_product)),
        F.lit(16),
    ).otherwise(F.lit(10))
    # quantity × replica × (16 or 10), divided by 10 in integers: ``div`` truncates toward zero
    quantity = F.expr("(order_quantity * replica * _uplift) div 10").cast("long")
    with_keys = with_keys.withColumn("_uplift", uplift)
    return with_keys.select(
        "product_key",
        "date_key",
        "store_key",
        composite_key("store_key", "date_key").alias("store_date"),
        "territory_key",
        quantity.alias("order_quantity"),
        (F.col("unit_price").cast("decimal(19,4)") * quantity.cast("decimal(19,0)"))
        .cast("decimal(38,4)")
        .alias("extended_amount"),
    )
