"""Store days of report periods that are sums or differences of stored date ranges.

A store day belongs to one day, so the counts of ranges can be added and taken
away like their days.  Distinct counts over products could not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.functions.keys import date_of_key
from distinctstar.operators.calendar import DEFAULT_AS_OF, month_start, one_year_earlier, range_sum
from distinctstar.operators.routing import Lookups, match_products
from distinctstar.plans import builds
from distinctstar.plans.bundle import current_lookups

Window = tuple[dt.date, dt.date]


def closed_periods(as_of: dt.date) -> dict[str, Window]:
    """First and last day of the periods that managers compare; periods of the last year's end are left out."""
    this_month, three_back = month_start(as_of, 0), month_start(as_of, 3)
    day, new_year = dt.timedelta(days=1), dt.date(as_of.year, 1, 1)
    periods = {
        "ClosedMonths": (new_year, this_month - day),
        "BeforeClosedThreeMonths": (new_year, three_back - day),
        "LastTwoClosedMonths": (month_start(as_of, 2), this_month - day),
        "ClosedThreeMonthsAndMTD": (three_back, as_of),
    }
    return {name: (first, last) for name, (first, last) in periods.items() if first <= last}


def store_days_in_windows(lookups: Lookups, windows: dict[int, Window], by: str) -> DataFrame:
    """(window, <by>, store_days) for each window and value of a product attribute.

    Windows made of stored ranges, for attribute values whose products are a
    stored set, are answered from the pre-aggregate; all others from the fact.
    """
    spark = lookups.products.sparkSession
    ranges = [tuple(r) for r in lookups.ranges.select(
        "date_range_key", date_of_key("min_date_key"), date_of_key("max_date_key")).collect()]
    sums = {window: range_sum(ranges, *days) for window, days in windows.items()}
    cells = lookups.products.select(F.struct(by).alias("_pcell"), "product_key")
    sets = match_products(lookups, cells).select(F.col(f"_pcell.{by}").alias(by), "signature_key")
    terms = spark.createDataFrame(
        [(window, key, sign) for window, found in sums.items() for key, sign in (found or {}).items()],
        "window int, date_range_key long, sign int")
    keys = sorted({key for found in sums.values() for key in found or {}})
    stored = (
        lookups.preaggregate.where(F.col("date_range_key").isin(keys))
        .join(F.broadcast(terms), "date_range_key").join(sets, "signature_key")
        .groupBy("window", by).agg(F.sum(F.col("sign") * F.col("store_day_count")).alias("store_days"))
    )
    missing = sets.where("signature_key IS NULL").select(F.struct(by).alias("value"), F.lit(True).alias("is_missing"))
    every = {window for window, found in sums.items() if found is None}
    direct = None
    if every or not missing.isEmpty():
        asked = spark.createDataFrame([(w, *(int(f"{d:%Y%m%d}") for d in days), w in every) for w, days in windows.items()],
                                      "window int, first int, last int, all_values boolean")
        named = lookups.products.select("product_key", by, F.struct(by).alias("value")).join(missing, "value", "left")
        first, last = min(d for d, _ in windows.values()), max(d for _, d in windows.values())
        direct = (
            lookups.fact.where(F.col("date_key").between(int(f"{first:%Y%m%d}"), int(f"{last:%Y%m%d}")))
            .join(F.broadcast(asked), F.col("date_key").between(F.col("first"), F.col("last")))
            .join(named, "product_key").where("all_values OR is_missing")
            .groupBy("window", by).agg(F.count_distinct("store_date").alias("store_days"))
        )
    return (stored if direct is None else stored.unionByName(direct)).where("store_days > 0")


def closed_period_report(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store days by category in the closed periods of this year and of the year before."""
    periods = closed_periods(as_of)
    windows = {2 * k: days for k, days in enumerate(periods.values())}
    windows |= {k + 1: tuple(map(one_year_earlier, days)) for k, days in windows.items()}
    found = store_days_in_windows(current_lookups(spark, source_dir, as_of), windows, "category_code")
    names = F.array(*map(F.lit, periods))
    return found.groupBy(F.get(names, F.floor(F.col("window") / 2).cast("int")).alias("period_name"), "category_code").agg(
        F.max(F.when(F.col("window") % 2 == 0, F.col("store_days"))).alias("store_days"),
        F.max(F.when(F.col("window") % 2 == 1, F.col("store_days"))).alias("prior_store_days"))


CLOSED_PERIOD_REPORT_SQL = "WITH " + builds.EXTENDED_PRODUCTS_SQL + """,
periods(period_name, first, last) AS (VALUES
  ('ClosedMonths', 101, 1130), ('BeforeClosedThreeMonths', 101, 831),
  ('LastTwoClosedMonths', 1001, 1130), ('ClosedThreeMonthsAndMTD', 901, 1217)),
f AS (SELECT s.date_key // 10000 AS y, s.date_key % 10000 AS d, s.store_key, e.category_code
      FROM sales_fact s JOIN ext e ON s.product_key = e.product_key WHERE s.date_key // 10000 IN (2017, 2018))
SELECT p.period_name, f.category_code,
       NULLIF(COUNT(DISTINCT (f.store_key, f.d)) FILTER (WHERE f.y = 2018), 0) AS store_days,
       NULLIF(COUNT(DISTINCT (f.store_key, f.d)) FILTER (WHERE f.y = 2017), 0) AS prior_store_days
FROM periods p JOIN f ON f.d BETWEEN p.first AND p.last GROUP BY 1, 2
"""
