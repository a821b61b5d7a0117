"""Reports whose store days are routed through the pre-aggregate.

Each report reads the published lookups of its source folder (building them
first when missing) and asks the router for store days: cells whose product
set and day set equal stored ones are summed from the pre-aggregate, the rest
are counted from the model fact.  Values always equal the direct reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.operators import star as st
from distinctstar.operators.calendar import range_days
from distinctstar.operators.routing import Lookups, StarRouter, routed_store_days
from distinctstar.plans import builds, reports
from distinctstar.plans.reports import flag_filter, prior_ytd, ytd
from distinctstar.plans.bundle import current_lookups, table_rows
from distinctstar.sources.tables import read_source

def mtd() -> dict:
    return flag_filter("mtd_flag")


class RoutedStar:
    """The star over the published lookups, with its router."""

    def __init__(self, spark: SparkSession, source_dir: str, products: DataFrame | None = None,
                 lookups: Lookups | None = None):
        self.lookups: Lookups = lookups or current_lookups(spark, source_dir)
        territories = read_source(spark, source_dir, "sales_territories")
        self.star = st.Star(
            fact=self.lookups.fact,
            products=products if products is not None else self.lookups.products,
            calendar=self.lookups.calendar,
            stores=self.lookups.stores,
            territories=territories,
            row_counts={
                "product": self.lookups.row_counts.get("product_dimension", st.BROADCAST_ROW_LIMIT + 1)
                * (3 if products is not None else 1),
                "store": self.lookups.row_counts.get("store_dimension", st.BROADCAST_ROW_LIMIT + 1),
                "territory": table_rows(spark, source_dir, "sales_territories"),
            },
        )
        self.router = StarRouter(self.lookups, territories, products)

    def summarize(self, by, measures, filters=None, hit_columns=None) -> DataFrame:
        return st.summarize(self.star, by, measures, filters, self.router, hit_columns)


def _routed_store_days_by(spark, source_dir, by, filters, products=None) -> DataFrame:
    routed = RoutedStar(spark, source_dir, products)
    measure = st.store_days(routed=True)
    out = routed.summarize(by, [measure], filters, {"hit": measure})
    return out.select(*[c for _, c in by], F.col("store_day_count").cast("long"), "hit")


def flagship_ytd_store_days_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD store days by subcategory code, from the pre-aggregate where the selection matches."""
    return _routed_store_days_by(spark, source_dir, [("product", "subcategory_code")], ytd())


def store_day_count_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days for every stored date range by category code, routed per cell."""
    lookups = current_lookups(spark, source_dir)
    out = routed_store_days(
        lookups,
        lookups.products.select("product_key", "category_code"),
        ["category_code"],
        range_days(lookups.ranges),
        ["date_range_key"],
    ).rows
    return out.select(
        "date_range_key", "category_code", F.col("store_days").alias("store_day_count"), "hit"
    )


def amount_per_store_day_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """MTD amount per store day by subcategory code; store days routed, amount from the fact."""
    routed = RoutedStar(spark, source_dir)
    measure = st.store_days(routed=True)
    per = st.derived("amount_per_store_day", st.safe_divide, st.sales_amount(), measure)
    out = routed.summarize([("product", "subcategory_code")], [per], mtd(), {"hit": measure})
    return out.select("subcategory_code", "amount_per_store_day", "hit")


def _routed_period_value(spark, source_dir, period, name) -> DataFrame:
    routed = RoutedStar(spark, source_dir)
    measure = st.store_days(routed=True)
    per = st.derived(name, st.safe_divide, st.sales_amount(), measure)
    out = routed.summarize([("product", "subcategory_code")], [per], period, {"hit": measure})
    return out.select("subcategory_code", name, "hit")


def amount_per_store_day_ytd_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD amount per store day by subcategory code, store days routed."""
    return _routed_period_value(spark, source_dir, ytd(), "amount_per_store_day_ytd")


def amount_per_store_day_prior_ytd_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior YTD amount per store day by subcategory code, store days routed."""
    return _routed_period_value(spark, source_dir, prior_ytd(), "amount_per_store_day_prior_ytd")


def amount_per_store_day_delta_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD minus prior YTD amount per store day by subcategory, both denominators routed."""
    routed = RoutedStar(spark, source_dir)
    measure = st.period_delta(
        "amount_per_store_day_delta", st.amount_per_store_day(routed=True), ytd(), prior_ytd()
    )
    out = routed.summarize([("product", "subcategory_code")], [measure])
    return out.select("subcategory_code", "amount_per_store_day_delta")


def amount_per_store_day_pct_change_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of amount per store day by subcategory, denominators routed."""
    routed = RoutedStar(spark, source_dir)
    measure = st.period_change("pct_change", st.amount_per_store_day(routed=True), ytd(), prior_ytd())
    out = routed.summarize([("product", "subcategory_code")], [measure])
    return out.select("subcategory_code", "pct_change")


def routed_hit_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD store days by store country and category for same-store stores; store filters still hit."""
    filters = dict(ytd())
    filters[("store", "same_store_flag")] = F.col("same_store_flag")
    return _routed_store_days_by(
        spark, source_dir, [("store", "country"), ("product", "category_code")], filters
    )


def routed_hit_multiselect(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD store days by subcategory for black or grey products, matching the stored variant."""
    filters = dict(ytd())
    filters[("product", "color")] = F.col("color").isin("Black", "Grey")
    return _routed_store_days_by(spark, source_dir, [("product", "subcategory_code")], filters)


def routed_miss_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days by category for the first half of 2018, a window no stored range covers."""
    filters = {("date", "full_date"): F.col("full_date").between(F.lit(dt.date(2018, 1, 1)), F.lit(dt.date(2018, 6, 30)))}
    return _routed_store_days_by(spark, source_dir, [("product", "category_code")], filters)


def routed_miss_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD store days by product line, a grouping that is not a stored rollup."""
    return _routed_store_days_by(spark, source_dir, [("product", "product_line")], ytd())


def routed_mixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days of 2018 by month: stored months hit, the others are counted from the fact."""
    filters = {("date", "calendar_year"): F.col("calendar_year") == 2018}
    return _routed_store_days_by(spark, source_dir, [("date", "month_number")], filters)


def routed_territory_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD store days by subcategory for territory 1, which the pre-aggregate cannot honour."""
    filters = dict(ytd())
    filters[("territory", "territory_key")] = F.col("territory_key") == 1
    return _routed_store_days_by(spark, source_dir, [("product", "subcategory_code")], filters)


def _levels(products: DataFrame, top: str, bottom: str, names: tuple[str, str, str]) -> DataFrame:
    """Product membership of each hierarchy level: (product_key, level, top, bottom)."""
    leaf, middle, root = names
    return (
        products.select("product_key", F.lit(leaf).alias("level"), top, bottom)
        .unionByName(products.select("product_key", F.lit(middle).alias("level"), top,
                                     F.lit(None).cast("string").alias(bottom)))
        .unionByName(products.select("product_key", F.lit(root).alias("level"),
                                     F.lit(None).cast("string").alias(top),
                                     F.lit(None).cast("string").alias(bottom)))
    )


def _routed_hierarchy(spark, source_dir, top, bottom, names) -> DataFrame:
    lookups = current_lookups(spark, source_dir)
    levels = _levels(lookups.products, top, bottom, names)
    by = [("product", "level"), ("product", top), ("product", bottom)]
    return _routed_store_days_by(spark, source_dir, by, ytd(), products=levels)


def hierarchy_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed YTD store days at the subcategory, category and all-products levels."""
    return _routed_hierarchy(spark, source_dir, "category", "subcategory", ("subcategory", "category", "all"))


def hierarchy_model_colors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed YTD store days at the model-and-colour, colour and all-products levels."""
    return _routed_hierarchy(spark, source_dir, "color", "model_name", ("model", "color", "all"))


def yoy_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year report by category code and store country, with routing flags."""
    routed = RoutedStar(spark, source_dir)
    days = st.store_days(routed=True)
    cur_days, prior_days = days.where(ytd(), "cur_store_days"), days.where(prior_ytd(), "prior_store_days")
    cur_amount = st.sales_amount().where(ytd(), "cur_amount")
    prior_amount = st.sales_amount().where(prior_ytd(), "prior_amount")
    cur_per = st.derived("cur_per_store_day", st.safe_divide, cur_amount, cur_days)
    prior_per = st.derived("prior_per_store_day", st.safe_divide, prior_amount, prior_days)
    delta = st.derived("delta", st.blank_subtract, cur_per, prior_per)
    change = st.derived("pct_change", st.relative_change, cur_per, prior_per)
    out = routed.summarize(
        [("product", "category_code"), ("store", "country")],
        [cur_days, prior_days, cur_amount, prior_amount, cur_per, prior_per, delta, change],
        {},
        {"cur_hit": cur_days, "prior_hit": prior_days},
    )
    return out.select(
        "category_code", "country",
        F.col("cur_store_days").cast("long"), F.col("prior_store_days").cast("long"),
        F.col("cur_amount").cast("decimal(29,4)"), F.col("prior_amount").cast("decimal(29,4)"),
        "cur_per_store_day", "prior_per_store_day", "delta", "pct_change", "cur_hit", "prior_hit",
    )


# Oracle SQL for the routed reports: the direct definitions, independent of routing.
_SUBCATEGORY_SQL = """
WITH pd AS (
  SELECT p.product_key, COALESCE(s.subcategory_code, 99) AS subcategory_code
  FROM products p LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key)
"""

FLAGSHIP_SQL = _SUBCATEGORY_SQL + """
SELECT pd.subcategory_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count, TRUE AS hit
FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
WHERE f.date_key BETWEEN 20180101 AND 20181217
GROUP BY 1
"""

AMOUNT_PER_STORE_DAY_YTD_ROUTED_SQL = _SUBCATEGORY_SQL + """
SELECT * FROM (
  SELECT pd.subcategory_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key))
           AS amount_per_store_day_ytd, TRUE AS hit
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20180101 AND 20181217 GROUP BY 1) WHERE amount_per_store_day_ytd IS NOT NULL
"""

AMOUNT_PER_STORE_DAY_PRIOR_YTD_ROUTED_SQL = _SUBCATEGORY_SQL + """
SELECT * FROM (
  SELECT pd.subcategory_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key))
           AS amount_per_store_day_prior_ytd, TRUE AS hit
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20170101 AND 20171217 GROUP BY 1) WHERE amount_per_store_day_prior_ytd IS NOT NULL
"""

AMOUNT_PER_STORE_DAY_ROUTED_SQL = _SUBCATEGORY_SQL + """
SELECT * FROM (
  SELECT pd.subcategory_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key))
           AS amount_per_store_day, TRUE AS hit
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20181201 AND 20181217 GROUP BY 1) WHERE amount_per_store_day IS NOT NULL
"""

ROUTED_TERRITORY_FALLBACK_SQL = _SUBCATEGORY_SQL + """
SELECT pd.subcategory_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count, FALSE AS hit
FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
WHERE f.date_key BETWEEN 20180101 AND 20181217 AND f.territory_key = 1
GROUP BY 1
"""

ROUTED_MISS_DATES_SQL = """
WITH pd AS (
  SELECT p.product_key,
         CASE WHEN s.subcategory_key IS NULL OR c.category_key IS NULL THEN 99 ELSE c.category_code END
           AS category_code
  FROM products p
  LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key
  LEFT JOIN product_categories c ON s.category_key = c.category_key)
SELECT pd.category_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count, FALSE AS hit
FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
WHERE f.date_key BETWEEN 20180101 AND 20180630
GROUP BY 1
"""

# Routed year-over-year values equal the direct ones, so their oracle SQL is the same.
AMOUNT_PER_STORE_DAY_DELTA_ROUTED_SQL = reports.AMOUNT_PER_STORE_DAY_DELTA_SQL

AMOUNT_PER_STORE_DAY_PCT_CHANGE_ROUTED_SQL = reports.SUBCATEGORY_PERIODS_SQL + """
SELECT * FROM (
  SELECT subcategory_code,
         (COALESCE(cur_v, 0) - prior_v) / NULLIF(prior_v, 0) AS pct_change
  FROM both_periods) WHERE pct_change IS NOT NULL
"""

_GROUPS = builds.GROUPS_SQL
_EXT_STORES = builds.EXTENDED_STORES_SQL

ROUTED_HIT_BY_STORE_SQL = "WITH " + _GROUPS + "," + _EXT_STORES + """
SELECT s.country, e.category_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count, TRUE AS hit
FROM sales_fact f
JOIN ext_stores s ON f.store_key = s.store_key
JOIN ext e ON f.product_key = e.product_key
WHERE s.same_store_flag AND f.date_key BETWEEN 20180101 AND 20181217
GROUP BY 1, 2
"""

ROUTED_HIT_MULTISELECT_SQL = "WITH " + _GROUPS + """
SELECT e.subcategory_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count, TRUE AS hit
FROM sales_fact f JOIN ext e ON f.product_key = e.product_key
WHERE e.color IN ('Black', 'Grey') AND f.date_key BETWEEN 20180101 AND 20181217
GROUP BY 1
"""

ROUTED_MIXED_SQL = """
SELECT CAST((date_key // 100) % 100 AS INTEGER) AS month_number,
       COUNT(DISTINCT (store_key, date_key)) AS store_day_count,
       CAST((date_key // 100) % 100 AS INTEGER) IN (9, 10, 11) AS hit
FROM sales_fact WHERE date_key BETWEEN 20180101 AND 20181231
GROUP BY 1
"""

ROUTED_MISS_PRODUCTS_SQL = "WITH " + _GROUPS + """,
cells AS (SELECT product_line, list_sort(list(product_key)) AS members FROM ext GROUP BY 1)
SELECT e.product_line, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count,
       ANY_VALUE(c.members IN (SELECT members FROM stored_sets)) AS hit
FROM sales_fact f
JOIN ext e ON f.product_key = e.product_key
JOIN cells c ON e.product_line IS NOT DISTINCT FROM c.product_line
WHERE f.date_key BETWEEN 20180101 AND 20181217
GROUP BY 1
"""

STORE_DAY_COUNT_ROUTED_SQL = "WITH " + _GROUPS + """,
ranges AS (""" + builds.DATE_RANGE_DIMENSION_SQL + """)
SELECT r.date_range_key, e.category_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count, TRUE AS hit
FROM sales_fact f
JOIN ranges r ON f.date_key BETWEEN r.min_date_key AND r.max_date_key
JOIN ext e ON f.product_key = e.product_key
GROUP BY 1, 2
"""


def _hierarchy_sql(top: str, bottom: str, names: tuple[str, str, str]) -> str:
    leaf, middle, root = names
    return "WITH " + _GROUPS + f""",
levels AS (
  SELECT product_key, '{leaf}' AS level, {top}, {bottom} FROM ext
  UNION ALL SELECT product_key, '{middle}', {top}, CAST(NULL AS VARCHAR) FROM ext
  UNION ALL SELECT product_key, '{root}', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM ext),
cells AS (SELECT level, {top}, {bottom}, list_sort(list(product_key)) AS members FROM levels GROUP BY 1, 2, 3)
SELECT l.level, l.{top}, l.{bottom}, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count,
       ANY_VALUE(c.members IN (SELECT members FROM stored_sets)) AS hit
FROM sales_fact f
JOIN levels l ON f.product_key = l.product_key
JOIN cells c ON l.level = c.level AND l.{top} IS NOT DISTINCT FROM c.{top} AND l.{bottom} IS NOT DISTINCT FROM c.{bottom}
WHERE f.date_key BETWEEN 20180101 AND 20181217
GROUP BY 1, 2, 3
"""


HIERARCHY_CATEGORIES_SQL = _hierarchy_sql("category", "subcategory", ("subcategory", "category", "all"))
HIERARCHY_MODEL_COLORS_SQL = _hierarchy_sql("color", "model_name", ("model", "color", "all"))

YOY_DASHBOARD_SQL = "WITH " + _GROUPS + "," + _EXT_STORES + """,
rows AS (
  SELECT e.category_code, s.country, f.store_key, f.date_key, f.extended_amount,
         f.date_key BETWEEN 20180101 AND 20181217 AS cur, f.date_key BETWEEN 20170101 AND 20171217 AS prior
  FROM sales_fact f
  JOIN ext e ON f.product_key = e.product_key
  JOIN ext_stores s ON f.store_key = s.store_key
  WHERE f.date_key BETWEEN 20170101 AND 20181217),
cells AS (
  SELECT category_code, country,
         NULLIF(COUNT(DISTINCT CASE WHEN cur THEN (store_key, date_key) END), 0) AS cur_store_days,
         NULLIF(COUNT(DISTINCT CASE WHEN prior THEN (store_key, date_key) END), 0) AS prior_store_days,
         SUM(CASE WHEN cur THEN extended_amount END) AS cur_amount,
         SUM(CASE WHEN prior THEN extended_amount END) AS prior_amount
  FROM rows WHERE cur OR prior GROUP BY 1, 2),
per AS (
  SELECT *, CAST(cur_amount AS DOUBLE) / cur_store_days AS cur_per_store_day,
         CAST(prior_amount AS DOUBLE) / prior_store_days AS prior_per_store_day FROM cells)
SELECT category_code, country, cur_store_days, prior_store_days, cur_amount, prior_amount,
       cur_per_store_day, prior_per_store_day,
       CASE WHEN cur_per_store_day IS NULL AND prior_per_store_day IS NULL THEN NULL
            ELSE COALESCE(cur_per_store_day, 0) - COALESCE(prior_per_store_day, 0) END AS delta,
       (COALESCE(cur_per_store_day, 0) - prior_per_store_day) / NULLIF(prior_per_store_day, 0) AS pct_change,
       TRUE AS cur_hit, TRUE AS prior_hit
FROM per
"""


def store_days_by_territory_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date store days by sales territory and category; territories are not stored, so all come from the fact."""
    by = [("territory", "territory_group"), ("territory", "territory_region"), ("product", "category_code")]
    return _routed_store_days_by(spark, source_dir, by, ytd())


STORE_DAYS_BY_TERRITORY_ROUTED_SQL = "WITH " + builds.PRODUCT_ROWS_SQL + """
SELECT t.territory_group, t.territory_region, p.category_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count,
       FALSE AS hit
FROM sales_fact f LEFT JOIN prod p ON f.product_key = p.product_key
LEFT JOIN sales_territories t ON f.territory_key = t.territory_key
WHERE f.date_key BETWEEN 20180101 AND 20181217 GROUP BY 1, 2, 3
"""
