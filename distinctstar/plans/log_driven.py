"""Fitting the stored product sets to what analysts ask for, by the log of report cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.operators import signatures as sig_ops
from distinctstar.operators.preaggregate import preaggregate_days
from distinctstar.operators.routing import Lookups
from distinctstar.plans import selections
from distinctstar.plans.bundle import LookupBuild, current_lookups
from distinctstar.plans.stored_days import current_sale_days
from distinctstar.plans.versions import LookupVersions, new_signature_keys, parts_of, set_rows, signed_sets
from distinctstar.sources.tables import source_path
from distinctstar.workspace import FileSystem, namespace


def _version(spark: SparkSession, source_dir: str, build: LookupBuild, least: int) -> str:
    return f"{build.version}-{FileSystem(spark).fingerprint([source_path(source_dir, 'report_selections')])}-{least}"


def missing_filters(lookups: Lookups, sel: DataFrame) -> DataFrame:
    """(selection_id, product_filter, hits): the product filters that alone keep logged cells from a hit.

    Each distinct filter is listed once, with the id of its content and the
    number of such cells.
    """
    products = selections.product_matches(lookups, sel).where(~F.col("matched") & (F.col("member_count") > 0))
    dated = selections.date_matches(lookups, sel).where("date_range_key IS NOT NULL")
    return (
        sel.where("territory_keys IS NULL")
        .join(products.select("selection_id"), "selection_id", "left_semi")
        .join(dated.select("selection_id"), "selection_id", "left_semi")
        .groupBy(selections.filter_id().alias("selection_id"))
        .agg(F.first("product_filter").alias("product_filter"), F.count(F.lit(1)).alias("hits"))
    )


def extended_lookups(spark: SparkSession, source_dir: str, least: int) -> LookupVersions:
    """The published lookups with the missing sets of the log added; stored counts are shared, not counted again."""
    base, build = current_lookups(spark, source_dir), LookupBuild(spark, source_dir)
    versions = LookupVersions(spark, f"{namespace(spark, source_dir)}/extended")
    version = _version(spark, source_dir, build, least)
    if (versions.current() or {}).get("version") == version:
        return versions
    path, _ = versions.write(version, "filters", missing_filters(base, selections.selections(spark, source_dir)))
    filters = spark.read.parquet(path)
    path, _ = versions.write(version, "members", selections.selected_products(base.products, filters))
    members = spark.read.parquet(path).withColumnRenamed("selection_id", "filter")
    sets = signed_sets(members, "filter").join(filters.select(F.col("selection_id").alias("filter"), "hits"), "filter")
    sets = sets.groupBy(F.col("rep.filter").alias("filter"), *sig_ops.DIGEST).agg(F.sum("hits").alias("new_hits"))
    path, _ = versions.write(version, "added_sets", sets.where(F.col("new_hits") >= least))
    path, _ = versions.write(version, "keyed_sets", new_signature_keys(spark.read.parquet(path), base.signatures, "filter"))
    added = spark.read.parquet(path)
    signatures = versions.write(version, "signature_dimension", added.select("signature_key", *sig_ops.DIGEST))
    bridge = versions.write(version, "signature_bridge", members.join(added.select("filter", "signature_key"), "filter")
                            .select("product_key", "signature_key"))
    days = current_sale_days(spark, source_dir).read()
    counts = versions.write(version, "preaggregate", preaggregate_days(days, spark.read.parquet(bridge[0]), base.ranges),
                            sort_within=["date_range_key", "signature_key"])
    parts = parts_of(build)
    for table, part in (("signatures", signatures), ("bridge", bridge), ("preaggregate", counts)):
        parts[table].append(part)
    versions.publish(version, parts)
    return versions


def preagg_extend_from_log(spark: SparkSession, source_dir: str, least: int = 2) -> DataFrame:
    """The product sets added to the pre-aggregate because the log asks for them at least ``least`` times."""
    parts = extended_lookups(spark, source_dir, least).current()["parts"]
    bridge, preaggregate = (spark.read.parquet(parts[t][-1][0]) for t in ("bridge", "preaggregate"))
    added = spark.read.parquet(parts["signatures"][-1][0].replace("signature_dimension", "keyed_sets"))
    return added.select("signature_key", "member_count", "new_hits").join(set_rows(bridge, preaggregate), "signature_key").select(
        "product_keys", "member_count", "new_hits", "preagg_rows")


def preagg_prune_from_log(spark: SparkSession, source_dir: str, least: int = 1) -> DataFrame:
    """How often the log uses each stored product set, with a smaller version published that keeps only used ones."""
    base, build = current_lookups(spark, source_dir), LookupBuild(spark, source_dir)
    versions = LookupVersions(spark, f"{namespace(spark, source_dir)}/pruned")
    version = _version(spark, source_dir, build, least)
    used = selections.hits(base, selections.selections(spark, source_dir)).where("hit").groupBy("signature_key").agg(
        F.count(F.lit(1)).alias("hits"))
    stored = base.signatures.where(F.col("signature_key") != sig_ops.EMPTY_SIGNATURE_KEY)
    usage, _ = versions.write(version, "usage", set_rows(base.bridge, base.preaggregate)
                              .join(stored.select("signature_key"), "signature_key", "left_semi")
                              .join(used, "signature_key", "left").withColumn("hits", F.coalesce("hits", F.lit(0)))
                              .withColumn("kept", F.col("hits") >= least))
    report = spark.read.parquet(usage)
    if (versions.current() or {}).get("version") != version:
        kept = F.broadcast(report.where("kept").select("signature_key"))
        everything = kept.unionByName(spark.range(1).select(F.lit(sig_ops.EMPTY_SIGNATURE_KEY).cast("long").alias("signature_key")))
        parts = parts_of(build)
        parts["signatures"] = [versions.write(version, "signature_dimension", base.signatures.join(everything, "signature_key", "left_semi"))]
        parts["bridge"] = [versions.write(version, "signature_bridge", base.bridge.join(kept, "signature_key", "left_semi"))]
        parts["preaggregate"] = [versions.write(version, "preaggregate", base.preaggregate.join(kept, "signature_key", "left_semi"),
                                                sort_within=["date_range_key", "signature_key"])]
        versions.publish(version, parts)
    return report.select("product_keys", "hits", "preagg_rows", "kept")


PREAGG_EXTEND_FROM_LOG_SQL = selections.SELECTION_CTES_SQL + """,
wanted AS (
  SELECT pm.members, COUNT(*) AS new_hits FROM report_selections s
  JOIN product_match pm ON s.selection_id = pm.selection_id JOIN date_match dm ON s.selection_id = dm.selection_id
  WHERE dm.date_range_key IS NOT NULL AND s.territory_keys IS NULL AND pm.member_count > 0
    AND pm.members NOT IN (SELECT members FROM stored_sets)
  GROUP BY 1 HAVING COUNT(*) >= 2),
wanted_products AS (SELECT members, unnest(members) AS product_key FROM wanted),
counted AS (
  SELECT w.members, COUNT(DISTINCT (f.store_key, r.date_range_key)) AS preagg_rows FROM wanted_products w
  JOIN sales_fact f ON f.product_key = w.product_key
  JOIN ranges r ON f.date_key BETWEEN r.min_date_key AND r.max_date_key GROUP BY 1)
SELECT w.members AS product_keys, len(w.members) AS member_count, w.new_hits, COALESCE(c.preagg_rows, 0) AS preagg_rows
FROM wanted w LEFT JOIN counted c ON w.members = c.members
"""

PREAGG_PRUNE_FROM_LOG_SQL = selections.SELECTION_CTES_SQL + """,
used AS (
  SELECT pm.members, COUNT(*) AS hits FROM hits h JOIN product_match pm ON h.selection_id = pm.selection_id
  WHERE h.hit GROUP BY 1),
set_members AS (SELECT members, unnest(members) AS product_key FROM stored_sets),
counted AS (
  SELECT m.members, COUNT(DISTINCT (f.store_key, r.date_range_key)) AS preagg_rows FROM set_members m
  JOIN sales_fact f ON f.product_key = m.product_key
  JOIN ranges r ON f.date_key BETWEEN r.min_date_key AND r.max_date_key GROUP BY 1)
SELECT s.members AS product_keys, COALESCE(u.hits, 0) AS hits, COALESCE(c.preagg_rows, 0) AS preagg_rows,
       COALESCE(u.hits, 0) >= 1 AS kept
FROM stored_sets s LEFT JOIN used u ON s.members = u.members LEFT JOIN counted c ON s.members = c.members
"""
