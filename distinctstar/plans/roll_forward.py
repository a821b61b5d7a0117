"""Moving the published pre-aggregate on to another as-of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.operators.calendar import range_dimension, range_members
from distinctstar.operators.preaggregate import preaggregate_days
from distinctstar.plans import builds
from distinctstar.plans.bundle import LookupBuild, Sources, current_lookups
from distinctstar.plans.stored_days import current_sale_days
from distinctstar.plans.versions import LookupVersions, Parts, parts_of
from distinctstar.workspace import namespace


def publish_as_of(versions: LookupVersions, version: str, parts: Parts, calendar: DataFrame, days: DataFrame) -> None:
    """Publish ``parts`` with the date ranges of another calendar.

    Ranges are told by their days, so stored counts stay whatever a range is
    called now.  Only ranges without stored counts are counted, from sale days.
    """
    spark = versions.spark
    calendar_part = versions.write(version, "calendar", calendar)
    ranges_part = versions.write(version, "date_range_dimension", range_dimension(range_members(spark.read.parquet(calendar_part[0]))))
    ranges = spark.read.parquet(ranges_part[0])
    wanted = {r[0] for r in ranges.select("date_range_key").collect()}
    stored = {r[0] for path, _ in parts["ranges"] for r in spark.read.parquet(path).select("date_range_key").collect()}
    kept = ", ".join(map(str, sorted(wanted & stored))) or "NULL"
    bridge = spark.read.parquet(*[path for path, _ in parts["bridge"]])
    new = ranges.where(~F.col("date_range_key").isin(stored))
    counts = versions.write(version, "preaggregate", preaggregate_days(days, bridge, new), sort_within=["date_range_key", "signature_key"])
    shared = [(path, f"date_range_key IN ({kept})") for path, _ in parts["preaggregate"]]
    versions.publish(version, parts | {"calendar": [calendar_part], "ranges": [ranges_part], "preaggregate": [*shared, counts]})


def as_of_roll_forward(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2018, 11, 30),
                       to: dt.date = dt.date(2018, 12, 1)) -> DataFrame:
    """What becomes of each stored date range when the as-of day moves from ``start`` to ``to``."""
    current_lookups(spark, source_dir)
    build, src = LookupBuild(spark, source_dir), Sources(spark, source_dir)
    versions = LookupVersions(spark, f"{namespace(spark, source_dir)}/as_of")
    days = current_sale_days(spark, source_dir).read()
    parts = parts_of(build)
    found = []
    for day in (start, to):
        publish_as_of(versions, f"{build.version}-{start}-{day}", parts, src.calendar(day), days)
        parts = {table: [tuple(p) for p in listed] for table, listed in versions.current()["parts"].items()}
        found.append(versions.lookups())
    before, after = (lookups.ranges.select("date_range_key", "date_range_name") for lookups in found)
    rows = found[1].preaggregate.groupBy("date_range_key").agg(F.count(F.lit(1)).alias("preagg_rows"))
    both = before.withColumnRenamed("date_range_name", "old_name").join(after, "date_range_key", "full")
    action = F.when(F.col("date_range_name").isNull(), "dropped").when(F.col("old_name").isNull(), "built").otherwise("kept")
    return both.join(rows, "date_range_key", "left").select(
        "date_range_key", F.coalesce("date_range_name", "old_name").alias("date_range_name"), action.alias("action"),
        F.coalesce("preagg_rows", F.lit(0)).alias("preagg_rows"))


AS_OF_ROLL_FORWARD_SQL = "WITH " + builds.GROUPS_SQL + """,
named(first, last, old_name, new_name) AS (VALUES
  (DATE '2018-01-01', DATE '2018-11-30', 'YTD', NULL), (DATE '2018-01-01', DATE '2018-12-01', NULL, 'YTD'),
  (DATE '2017-01-01', DATE '2017-11-30', 'PriorYTD', NULL), (DATE '2017-01-01', DATE '2017-12-01', NULL, 'PriorYTD'),
  (DATE '2018-11-01', DATE '2018-11-30', 'MTD', 'CompletedThreeMonths-1'), (DATE '2018-12-01', DATE '2018-12-01', NULL, 'MTD'),
  (DATE '2017-11-01', DATE '2017-11-30', 'PriorMTD', 'PriorCompletedThreeMonths-1'), (DATE '2017-12-01', DATE '2017-12-01', NULL, 'PriorMTD'),
  (DATE '2018-08-01', DATE '2018-10-31', 'CompletedThreeMonths-Total', NULL), (DATE '2018-09-01', DATE '2018-11-30', NULL, 'CompletedThreeMonths-Total'),
  (DATE '2017-08-01', DATE '2017-10-31', 'PriorCompletedThreeMonths-Total', NULL),
  (DATE '2017-09-01', DATE '2017-11-30', NULL, 'PriorCompletedThreeMonths-Total'),
  (DATE '2018-10-01', DATE '2018-10-31', 'CompletedThreeMonths-1', 'CompletedThreeMonths-2'),
  (DATE '2018-09-01', DATE '2018-09-30', 'CompletedThreeMonths-2', 'CompletedThreeMonths-3'),
  (DATE '2018-08-01', DATE '2018-08-31', 'CompletedThreeMonths-3', NULL),
  (DATE '2017-10-01', DATE '2017-10-31', 'PriorCompletedThreeMonths-1', 'PriorCompletedThreeMonths-2'),
  (DATE '2017-09-01', DATE '2017-09-30', 'PriorCompletedThreeMonths-2', 'PriorCompletedThreeMonths-3'),
  (DATE '2017-08-01', DATE '2017-08-31', 'PriorCompletedThreeMonths-3', NULL)),
r AS (SELECT *, CAST(strftime(last, '%Y%m%d') AS BIGINT) * 1000 + (last - first) + 1 AS date_range_key,
             CAST(strftime(first, '%Y%m%d') AS INTEGER) AS d0, CAST(strftime(last, '%Y%m%d') AS INTEGER) AS d1 FROM named),
set_members AS (SELECT members, unnest(members) AS product_key FROM stored_sets),
counted AS (
  SELECT r.date_range_key, COUNT(DISTINCT (f.store_key, m.members)) AS n FROM r JOIN sales_fact f ON f.date_key BETWEEN r.d0 AND r.d1
  JOIN set_members m ON f.product_key = m.product_key WHERE r.new_name IS NOT NULL GROUP BY 1)
SELECT r.date_range_key, COALESCE(new_name, old_name) AS date_range_name,
       CASE WHEN new_name IS NULL THEN 'dropped' WHEN old_name IS NULL THEN 'built' ELSE 'kept' END AS action,
       COALESCE(c.n, 0) AS preagg_rows
FROM r LEFT JOIN counted c ON r.date_range_key = c.date_range_key
"""
