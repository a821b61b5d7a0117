"""All levels of the model's hierarchies in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distinctstar.functions.keys import safe_divide
from distinctstar.operators.star import with_store_days
from distinctstar.plans import builds
from distinctstar.plans.reports import direct_star

#: Upper and lower level of each hierarchy.
HIERARCHIES = {
    "Calendar": ("calendar_year", "month_name"),
    "Categories": ("category", "subcategory"),
    "ModelColors": ("color", "model_name"),
}


def hierarchy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and store days at every level of each hierarchy, in display order.

    The fact is read once and dealt out by store and month before each line is
    listed under all levels, so store days are counted afresh at each level
    where the lines lie.  A position is the number of rows before the upper
    value plus the place within it, so no task sorts a whole hierarchy.
    """
    star = direct_star(spark, source_dir)
    attributes = [("date" if h == "Calendar" else "product", c) for h, levels in HIERARCHIES.items() for c in levels]
    rows = star.rows({}, [*attributes, ("date", "month_number")]).where("calendar_year IS NOT NULL")
    none = F.lit(None).cast("string")
    levels = [
        F.struct(
            F.lit(name).alias("hierarchy"), F.lit(level).alias("level"),
            (F.col(upper).cast("string") if level else none).alias("upper"), (F.col(lower) if level == 2 else none).alias("lower"),
            # the month's number goes with its name
            (F.col("month_number") if level == 2 and lower == "month_name" else F.lit(None).cast("int")).alias("rank"))
        for name, (upper, lower) in HIERARCHIES.items() for level in (0, 1, 2)
    ]
    lines = rows.repartition("store_key", F.floor(F.col("date_key") / 100)).select(
        "store_key", "date_key", "order_quantity", "extended_amount", F.inline(F.array(*levels)))
    listed = with_store_days(lines, ["hierarchy", "level", "upper", "lower", "rank"], [
        F.sum("order_quantity").alias("sales_quantity"), F.sum("extended_amount").alias("sales_amount"),
    ]).withColumnRenamed("store_days", "store_day_count")
    return with_positions(listed).withColumn("amount_per_store_day", safe_divide(F.col("sales_amount"), F.col("store_day_count"))).select(
        "hierarchy", "level", "upper", "lower", "position", "sales_quantity", "sales_amount", "store_day_count", "amount_per_store_day")


def with_positions(rows: DataFrame) -> DataFrame:
    """``rows`` numbered in display order: the total, then each upper value followed by its lower ones."""
    blocks = rows.groupBy("hierarchy", F.col("level") > 0, "upper").agg(F.count(F.lit(1)).alias("size"))
    blocks = blocks.toDF("hierarchy", "below", "upper", "size")
    earlier = Window.partitionBy("hierarchy").orderBy("below", "upper").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.struct("hierarchy", "below", "upper").alias("block"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    block = F.struct("hierarchy", (F.col("level") > 0).alias("below"), "upper")
    within = Window.partitionBy("block").orderBy("level", "rank", "lower")
    return rows.withColumn("block", block).join(starts, "block").withColumn(
        "position", (F.col("start") + F.row_number().over(within)).cast("int"))


HIERARCHY_REPORT_SQL = "WITH " + builds.PRODUCT_ROWS_SQL + """,
f AS (
  SELECT s.*, s.date_key // 10000 AS y, (s.date_key // 100) % 100 AS m,
         monthname(strptime(CAST(s.date_key AS VARCHAR), '%Y%m%d')) AS month_name, p.category, p.subcategory, p.color, p.model_name
  FROM sales_fact s LEFT JOIN prod p ON s.product_key = p.product_key
  WHERE try_strptime(CAST(s.date_key AS VARCHAR), '%Y%m%d') IS NOT NULL),
named AS (
  SELECT 'Calendar' AS hierarchy, CAST(y AS VARCHAR) AS upper, month_name AS lower, m AS rank, f.* FROM f
  UNION ALL SELECT 'Categories', category, subcategory, 0, f.* FROM f
  UNION ALL SELECT 'ModelColors', color, model_name, 0, f.* FROM f),
leveled AS (
  SELECT 0 AS level, hierarchy, NULL AS upper, NULL AS lower, 0 AS rank, order_quantity, extended_amount, store_key, date_key FROM named
  UNION ALL SELECT 1, hierarchy, upper, NULL, 0, order_quantity, extended_amount, store_key, date_key FROM named
  UNION ALL SELECT 2, hierarchy, upper, lower, rank, order_quantity, extended_amount, store_key, date_key FROM named),
cells AS (
  SELECT hierarchy, level, upper, lower, rank, SUM(order_quantity) AS sales_quantity, SUM(extended_amount) AS sales_amount,
         COUNT(DISTINCT (store_key, date_key)) AS store_day_count
  FROM leveled GROUP BY ALL)
SELECT hierarchy, level, upper, lower,
       ROW_NUMBER() OVER (PARTITION BY hierarchy ORDER BY level > 0, upper NULLS FIRST, level, rank, lower NULLS FIRST) AS position,
       sales_quantity, sales_amount, store_day_count, CAST(sales_amount AS DOUBLE) / store_day_count AS amount_per_store_day
FROM cells
"""
