"""Distinct customers per stored date range and product set.

A customer who buys in two stores, ranges or categories counts once in each, so
these counts cannot be added over anything.  What is kept while counting is one
bit per date range for each customer and product set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.operators import dimensions as dim_ops
from distinctstar.operators import signatures as sig_ops
from distinctstar.operators.preaggregate import broadcast_if_small
from distinctstar.operators.routing import match_products
from distinctstar.plans import builds
from distinctstar.plans.bundle import LookupBuild, current_lookups, signature_members
from distinctstar.plans.versions import LookupVersions, parts_of
from distinctstar.sources.tables import read_source, source_path
from distinctstar.workspace import FileSystem, namespace

RANGES_PER_NUMBER = 60


def distinct_entities(rows: DataFrame, entity: str, day: str, bridge: DataFrame, ranges: DataFrame) -> DataFrame:
    """(date_range_key, signature_key, entities): distinct values of ``entity`` per stored range and product set.

    An entity's rows shrink to one number per product before the bridge join and
    to one per product set after it, so no set of entities is ever gathered.
    """
    spans = [tuple(r) for r in ranges.select("date_range_key", "min_date_key", "max_date_key").orderBy("date_range_key").collect()]
    parts = []
    for start in range(0, len(spans), RANGES_PER_NUMBER):
        block = spans[start : start + RANGES_PER_NUMBER]
        bits = F.lit(0).cast("long")
        for k, (_, first, last) in enumerate(block):
            bits = bits + F.when(F.col(day).between(first, last), 1 << k).otherwise(0)
        dated = rows.where(F.col(day).between(min(s[1] for s in block), max(s[2] for s in block)) & F.col(entity).isNotNull())
        per_product = dated.select(entity, "product_key", bits.alias("bits")).where("bits != 0").groupBy(entity, "product_key").agg(
            F.bit_or("bits").alias("bits"))
        per_set = per_product.join(broadcast_if_small(bridge), "product_key").groupBy(entity, "signature_key").agg(F.bit_or("bits").alias("bits"))
        counts = per_set.groupBy("signature_key").agg(F.array(*[
            F.struct(F.lit(key).cast("long").alias("date_range_key"),
                     F.count(F.when(F.col("bits").bitwiseAND(F.lit(1 << k)) != 0, 1)).alias("entities"))
            for k, (key, _, _) in enumerate(block)]).alias("counts"))
        parts.append(counts.select("signature_key", F.inline("counts")).where("entities > 0"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("date_range_key", "signature_key", "entities")


def customer_lookups(spark: SparkSession, source_dir: str) -> tuple[LookupVersions, str]:
    """Product sets over all products that online orders or sales know, and their customer counts."""
    base, build = current_lookups(spark, source_dir), LookupBuild(spark, source_dir)
    versions = LookupVersions(spark, f"{namespace(spark, source_dir)}/customers")
    version = f"{build.version}-{FileSystem(spark).fingerprint([source_path(source_dir, 'web_orders')])}"
    counts = f"{versions.root}/v={version}/customer_counts"
    if (versions.current() or {}).get("version") == version:
        return versions, counts
    orders = read_source(spark, source_dir, "web_orders")
    parts = parts_of(build)
    parts["products"] = [versions.write(version, "product_dimension", dim_ops.extend_products(base.products, orders))]
    members = signature_members(spark.read.parquet(parts["products"][0][0]))
    groups, _ = versions.write(version, "signature_groups", sig_ops.signature_keys(
        sig_ops.assign_signatures(members, sig_ops.group_summaries(members))))
    groups = spark.read.parquet(groups)
    parts["signatures"] = [versions.write(version, "signature_dimension", sig_ops.signature_dimension(groups))]
    parts["bridge"] = [versions.write(version, "signature_bridge", sig_ops.signature_bridge(members, groups))]
    bridge = spark.read.parquet(parts["bridge"][0][0])
    versions.write(version, "customer_counts", distinct_entities(orders, "customer_key", "order_date_key", bridge, base.ranges))
    versions.publish(version, parts)
    return versions, counts


def distinct_customers_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct online customers per report period and product category, from the stored counts."""
    versions, counts = customer_lookups(spark, source_dir)
    lookups = versions.lookups()
    cells = lookups.products.select(F.struct("category_code").alias("_pcell"), "product_key")
    sets = match_products(lookups, cells).select(F.col("_pcell.category_code").alias("category_code"), "signature_key")
    return spark.read.parquet(counts).join(F.broadcast(sets), "signature_key").select(
        "date_range_key", "category_code", F.col("entities").alias("customer_count"), F.lit(True).alias("hit"))


DISTINCT_CUSTOMERS_ROUTED_SQL = "WITH " + builds.PRODUCT_ROWS_SQL + """,
ranges AS (""" + builds.DATE_RANGE_DIMENSION_SQL + """)
SELECT r.date_range_key, p.category_code, COUNT(DISTINCT o.customer_key) AS customer_count, TRUE AS hit
FROM web_orders o JOIN ranges r ON o.order_date_key BETWEEN r.min_date_key AND r.max_date_key
LEFT JOIN prod p ON o.product_key = p.product_key
GROUP BY 1, 2
"""
