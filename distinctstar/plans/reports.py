"""Reports counted directly from the fact: the measures of the sales star.

Each function takes a Spark session and the folder holding the warehouse
tables, and returns a lazy DataFrame.  Direct reports join the fact to the
plain dimensions with left joins, so sales of unknown products or stores fall
into the null group, exactly as they do through the blank members of the
extended dimensions.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distinctstar.functions.keys import safe_divide
from distinctstar.operators import star as st
from distinctstar.plans.bundle import Sources, table_rows
from distinctstar.sources.tables import source_path
from distinctstar.workspace import FileSystem

def flag_filter(flag: str) -> dict:
    """Filter context selecting the calendar days where ``flag`` is true."""
    return {("date", flag): F.col(flag)}


def ytd() -> dict:
    return flag_filter("ytd_flag")


def prior_ytd() -> dict:
    return flag_filter("prior_ytd_flag")


_STAR_CACHE: dict[tuple, st.Star] = {}

# Source tables a direct star reads; their files identify its version.
STAR_INPUTS = (
    "sales_fact", "products", "product_subcategories", "product_categories",
    "customer_accounts", "geographies", "sales_territories",
)


def direct_star(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> st.Star:
    """The star over the source tables; its plans are kept per session and input version."""
    version = FileSystem(spark).fingerprint([source_path(source_dir, t) for t in STAR_INPUTS])
    key = (spark.sparkContext.applicationId, source_dir, as_of, version)
    if key in _STAR_CACHE:
        return _STAR_CACHE[key]
    src = Sources(spark, source_dir)
    star = st.Star(
        fact=src.model_fact(),
        products=src.product_dimension(),
        calendar=src.calendar(as_of) if as_of else src.calendar(),
        stores=src.store_dimension(),
        territories=src.table("sales_territories"),
        row_counts={
            "product": table_rows(spark, source_dir, "products"),
            "store": 3 * table_rows(spark, source_dir, "customer_accounts"),
            "territory": table_rows(spark, source_dir, "sales_territories"),
        },
        token=f"{source_dir}|{as_of}|{version}",
    )
    _STAR_CACHE[key] = star
    return star


def _store_days_by(star: st.Star, by, filters) -> DataFrame:
    return st.summarize(star, by, [st.store_days()], filters)


# ---------------------------------------------------------------------------
# store days

def ytd_store_days_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date store days by subcategory code, a distinct count over the fact."""
    out = _store_days_by(direct_star(spark, source_dir), [("product", "subcategory_code")], ytd())
    return out.select("subcategory_code", F.col("store_day_count").cast("long"))


YTD_STORE_DAYS_BY_SUBCATEGORY_SQL = """
WITH pd AS (
  SELECT p.product_key, COALESCE(s.subcategory_code, 99) AS subcategory_code
  FROM products p LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key)
SELECT pd.subcategory_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count
FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
WHERE f.date_key BETWEEN 20180101 AND 20181217
GROUP BY 1
"""


def store_day_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days by calendar year and category code over every sale."""
    out = _store_days_by(
        direct_star(spark, source_dir), [("date", "calendar_year"), ("product", "category_code")], {}
    )
    return out.select("calendar_year", "category_code", "store_day_count")


PRODUCT_CODES_SQL = """
  SELECT p.product_key,
         COALESCE(s.subcategory_code, 99) AS subcategory_code,
         CASE WHEN s.subcategory_key IS NULL OR c.category_key IS NULL THEN 99 ELSE c.category_code END
           AS category_code,
         COALESCE(c.category_name, 'Unknown') AS category,
         p.finished_goods_flag, p.color, p.model_name, p.product_line
  FROM products p
  LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key
  LEFT JOIN product_categories c ON s.category_key = c.category_key
"""

STORE_DAY_COUNT_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL})
SELECT CAST(f.date_key // 10000 AS INTEGER) AS calendar_year, pd.category_code,
       COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count
FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
GROUP BY 1, 2
"""


def distinct_pairs_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD store days by subcategory as the row count of distinct (store, day) pairs.

    The pairs are deduplicated per subcategory first and then counted, without
    the packed key; the result equals the packed-key distinct count.
    """
    star = direct_star(spark, source_dir)
    rows = star.rows(ytd(), [("product", "subcategory_code")])
    pairs = rows.select("subcategory_code", "store_key", "date_key").distinct()
    return pairs.groupBy("subcategory_code").agg(F.count(F.lit(1)).alias("store_day_count"))


DISTINCT_PAIRS_COUNT_SQL = """
WITH pd AS (
  SELECT p.product_key, COALESCE(s.subcategory_code, 99) AS subcategory_code
  FROM products p LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key),
pairs AS (
  SELECT DISTINCT pd.subcategory_code, f.store_key, f.date_key
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20180101 AND 20181217)
SELECT subcategory_code, COUNT(*) AS store_day_count FROM pairs GROUP BY 1
"""


# ---------------------------------------------------------------------------
# sums

def sales_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold by calendar year and month, every delivered line counted."""
    out = st.summarize(
        direct_star(spark, source_dir),
        [("date", "calendar_year"), ("date", "month_number")],
        [st.sales_quantity()],
    )
    return out.select("calendar_year", "month_number", F.col("sales_quantity").cast("long"))


SALES_QUANTITY_SQL = """
SELECT CAST(date_key // 10000 AS INTEGER) AS calendar_year,
       CAST((date_key // 100) % 100 AS INTEGER) AS month_number,
       CAST(SUM(order_quantity) AS BIGINT) AS sales_quantity
FROM sales_fact GROUP BY 1, 2
"""


def sales_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount by territory group; unknown and null territories form the null group."""
    out = st.summarize(
        direct_star(spark, source_dir), [("territory", "territory_group")], [st.sales_amount()]
    )
    return out.select("territory_group", F.col("sales_amount").cast("decimal(29,4)"))


SALES_AMOUNT_SQL = """
SELECT t.territory_group, SUM(f.extended_amount) AS sales_amount
FROM sales_fact f LEFT JOIN sales_territories t ON f.territory_key = t.territory_key
GROUP BY 1 HAVING SUM(f.extended_amount) IS NOT NULL
"""


# ---------------------------------------------------------------------------
# ratios and year-over-year

def amount_per_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount per store day by category code and calendar year."""
    out = st.summarize(
        direct_star(spark, source_dir),
        [("product", "category_code"), ("date", "calendar_year")],
        [st.amount_per_store_day()],
    )
    return out.select("calendar_year", "category_code", "amount_per_store_day")


AMOUNT_PER_STORE_DAY_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL})
SELECT * FROM (
  SELECT CAST(f.date_key // 10000 AS INTEGER) AS calendar_year, pd.category_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key))
           AS amount_per_store_day
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  GROUP BY 1, 2) WHERE amount_per_store_day IS NOT NULL
"""


def _per_store_day_in(spark, source_dir, period, name, by=("product", "subcategory_code")):
    measure = st.amount_per_store_day().where(period, name)
    out = st.summarize(direct_star(spark, source_dir), [by], [measure])
    return out.select(by[1], name)


def amount_per_store_day_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date amount per store day by subcategory code."""
    return _per_store_day_in(spark, source_dir, ytd(), "amount_per_store_day_ytd")


def amount_per_store_day_prior_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior year-to-date amount per store day by subcategory code."""
    return _per_store_day_in(spark, source_dir, prior_ytd(), "amount_per_store_day_prior_ytd")


SUBCATEGORY_PERIODS_SQL = """
WITH pd AS (
  SELECT p.product_key, COALESCE(s.subcategory_code, 99) AS subcategory_code
  FROM products p LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key),
cur AS (
  SELECT pd.subcategory_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key)) AS v
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20180101 AND 20181217 GROUP BY 1),
prior AS (
  SELECT pd.subcategory_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key)) AS v
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20170101 AND 20171217 GROUP BY 1),
both_periods AS (
  SELECT COALESCE(cur.subcategory_code, prior.subcategory_code) AS subcategory_code,
         cur.v AS cur_v, prior.v AS prior_v
  FROM cur FULL OUTER JOIN prior ON cur.subcategory_code IS NOT DISTINCT FROM prior.subcategory_code)
"""

AMOUNT_PER_STORE_DAY_YTD_SQL = SUBCATEGORY_PERIODS_SQL + """
SELECT subcategory_code, cur_v AS amount_per_store_day_ytd FROM both_periods WHERE cur_v IS NOT NULL
"""

AMOUNT_PER_STORE_DAY_PRIOR_YTD_SQL = SUBCATEGORY_PERIODS_SQL + """
SELECT subcategory_code, prior_v AS amount_per_store_day_prior_ytd FROM both_periods
WHERE prior_v IS NOT NULL
"""

AMOUNT_PER_STORE_DAY_DELTA_SQL = SUBCATEGORY_PERIODS_SQL + """
SELECT * FROM (
  SELECT subcategory_code,
         CASE WHEN cur_v IS NULL AND prior_v IS NULL THEN NULL
              ELSE COALESCE(cur_v, 0) - COALESCE(prior_v, 0) END AS amount_per_store_day_delta
  FROM both_periods) WHERE amount_per_store_day_delta IS NOT NULL
"""

YOY_CHANGE_BY_SUBCATEGORY_SQL = SUBCATEGORY_PERIODS_SQL + """
SELECT * FROM (
  SELECT subcategory_code,
         (COALESCE(cur_v, 0) - prior_v) / NULLIF(prior_v, 0) AS sales_change
  FROM both_periods) WHERE sales_change IS NOT NULL
"""


def amount_per_store_day_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """YTD minus prior YTD amount per store day by subcategory code."""
    measure = st.period_delta(
        "amount_per_store_day_delta", st.amount_per_store_day(), ytd(), prior_ytd()
    )
    out = st.summarize(direct_star(spark, source_dir), [("product", "subcategory_code")], [measure])
    return out.select("subcategory_code", "amount_per_store_day_delta")


def amount_per_store_day_pct_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fractional change of amount per store day against the prior YTD, by category code."""
    measure = st.period_change("pct_change", st.amount_per_store_day(), ytd(), prior_ytd())
    out = st.summarize(direct_star(spark, source_dir), [("product", "category_code")], [measure])
    return out.select("category_code", "pct_change")


AMOUNT_PER_STORE_DAY_PCT_CHANGE_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL}),
cur AS (
  SELECT pd.category_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key)) AS v
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20180101 AND 20181217 GROUP BY 1),
prior AS (
  SELECT pd.category_code,
         CAST(SUM(f.extended_amount) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key)) AS v
  FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
  WHERE f.date_key BETWEEN 20170101 AND 20171217 GROUP BY 1)
SELECT * FROM (
  SELECT COALESCE(cur.category_code, prior.category_code) AS category_code,
         (COALESCE(cur.v, 0) - prior.v) / NULLIF(prior.v, 0) AS pct_change
  FROM cur FULL OUTER JOIN prior ON cur.category_code IS NOT DISTINCT FROM prior.category_code)
WHERE pct_change IS NOT NULL
"""


def yoy_change_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of amount per store day by subcategory, counted from the fact."""
    measure = st.period_change("sales_change", st.amount_per_store_day(), ytd(), prior_ytd())
    out = st.summarize(direct_star(spark, source_dir), [("product", "subcategory_code")], [measure])
    return out.select("subcategory_code", "sales_change")


def custom_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user-named measure composed of two others: units per store day, by store country."""
    units_per_store_day = st.derived(
        "units_per_store_day", safe_divide, st.sales_quantity(), st.store_days()
    )
    out = st.summarize(direct_star(spark, source_dir), [("store", "country")], [units_per_store_day])
    return out.select("country", "units_per_store_day")


STORES_SQL = """
  SELECT a.customer_key + n.replica_count * (r.n - 1) AS store_key, g.country_name AS country,
         COALESCE(a.total_children < 4, false) AS same_store_flag
  FROM customer_accounts a
  JOIN geographies g ON a.geography_key = g.geography_key
  CROSS JOIN (SELECT COUNT(*) AS replica_count FROM customer_accounts) n
  CROSS JOIN (SELECT * FROM range(1, 4) t(n)) r
"""

CUSTOM_MEASURE_SQL = f"""
WITH sd AS ({STORES_SQL})
SELECT * FROM (
  SELECT sd.country,
         CAST(SUM(f.order_quantity) AS DOUBLE) / COUNT(DISTINCT (f.store_key, f.date_key))
           AS units_per_store_day
  FROM sales_fact f LEFT JOIN sd ON f.store_key = sd.store_key
  GROUP BY 1) WHERE units_per_store_day IS NOT NULL
"""


# ---------------------------------------------------------------------------
# general summaries and filters

def summarize_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, amount and store days of finished goods by category and year, 2017–2018."""
    filters = {
        ("product", "finished_goods_flag"): F.col("finished_goods_flag"),
        ("date", "calendar_year"): F.col("calendar_year").isin(2017, 2018),
    }
    out = st.summarize(
        direct_star(spark, source_dir),
        [("product", "category"), ("date", "calendar_year")],
        [st.sales_quantity(), st.sales_amount(), st.store_days()],
        filters,
    )
    return out.select(
        "category",
        "calendar_year",
        F.col("sales_quantity").cast("long"),
        F.col("sales_amount").cast("decimal(29,4)"),
        F.col("store_day_count").cast("long"),
    )


SUMMARIZE_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL})
SELECT pd.category, CAST(f.date_key // 10000 AS INTEGER) AS calendar_year,
       CAST(SUM(f.order_quantity) AS BIGINT) AS sales_quantity,
       SUM(f.extended_amount) AS sales_amount,
       COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count
FROM sales_fact f JOIN pd ON f.product_key = pd.product_key
WHERE pd.finished_goods_flag AND f.date_key BETWEEN 20170101 AND 20181231
GROUP BY 1, 2
"""


def star_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of category 1, December days and territory 1's territory group."""
    star = direct_star(spark, source_dir)
    group_of_one = star.territories.where(F.col("territory_key") == 1).select(
        F.col("territory_group").alias("_group")
    )
    territories = star.territories.join(
        F.broadcast(group_of_one), F.col("territory_group") == F.col("_group"), "left_semi"
    )
    star = dataclasses.replace(star, territories=territories)
    filters = {
        ("product", "category_code"): F.col("category_code") == 1,
        ("date", "month_number"): F.col("month_number") == 12,
        ("territory", "territory_key"): F.col("territory_key").isNotNull(),
    }
    rows = star.rows(filters)
    return rows.select(
        "product_key", "date_key", "store_key", "territory_key", "order_quantity", "extended_amount"
    )


STAR_FILTER_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL})
SELECT f.product_key, f.date_key, f.store_key, f.territory_key, f.order_quantity, f.extended_amount
FROM sales_fact f
JOIN pd ON f.product_key = pd.product_key
JOIN sales_territories t ON f.territory_key = t.territory_key
WHERE pd.category_code = 1 AND (f.date_key // 100) % 100 = 12
  AND t.territory_group = (SELECT territory_group FROM sales_territories WHERE territory_key = 1)
"""


def query_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-by-month store days and amount of 2018 for finished goods of category 1."""
    filters = {
        ("product", "category_code"): F.col("category_code") == 1,
        ("product", "finished_goods_flag"): F.col("finished_goods_flag"),
        ("date", "calendar_year"): F.col("calendar_year") == 2018,
    }
    out = st.summarize(
        direct_star(spark, source_dir),
        [("date", "month_number")],
        [st.store_days(), st.sales_amount()],
        filters,
    )
    return out.select(
        "month_number", F.col("store_day_count").cast("long"), F.col("sales_amount").cast("decimal(29,4)")
    )


QUERY_FILTER_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL})
SELECT CAST((f.date_key // 100) % 100 AS INTEGER) AS month_number,
       COUNT(DISTINCT (f.store_key, f.date_key)) AS store_day_count,
       SUM(f.extended_amount) AS sales_amount
FROM sales_fact f JOIN pd ON f.product_key = pd.product_key
WHERE pd.category_code = 1 AND pd.finished_goods_flag AND f.date_key BETWEEN 20180101 AND 20181231
GROUP BY 1
"""


def measure_filter_override(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days under the query's year, a replaced year, and an intersecting flag."""
    year_2017 = {("date", "calendar_year"): F.col("calendar_year") == 2017}
    measures = [
        st.store_days().named("store_days"),
        st.store_days().where({("date", "calendar_year"): F.col("calendar_year") == 2018}, "store_days_2018"),
        st.store_days().where(ytd(), "store_days_ytd_flag"),
    ]
    out = st.summarize(direct_star(spark, source_dir), [("product", "category_code")], measures, year_2017)
    return out.select(
        "category_code",
        F.col("store_days").cast("long"),
        F.col("store_days_2018").cast("long"),
        F.col("store_days_ytd_flag").cast("long"),
    )


MEASURE_FILTER_OVERRIDE_SQL = f"""
WITH pd AS ({PRODUCT_CODES_SQL}),
y17 AS (SELECT pd.category_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS v
        FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
        WHERE f.date_key BETWEEN 20170101 AND 20171231 GROUP BY 1),
y18 AS (SELECT pd.category_code, COUNT(DISTINCT (f.store_key, f.date_key)) AS v
        FROM sales_fact f LEFT JOIN pd ON f.product_key = pd.product_key
        WHERE f.date_key BETWEEN 20180101 AND 20181231 GROUP BY 1)
SELECT COALESCE(y17.category_code, y18.category_code) AS category_code,
       y17.v AS store_days, y18.v AS store_days_2018, CAST(NULL AS BIGINT) AS store_days_ytd_flag
FROM y17 FULL OUTER JOIN y18 ON y17.category_code IS NOT DISTINCT FROM y18.category_code
"""


def fact_range_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines passing an inclusive day range, a store list and two comparisons."""
    sales = Sources(spark, source_dir).sales()
    return sales.where(
        F.col("date_key").between(20180901, 20181130)
        & F.col("store_key").isin(11007, 11010, 11011)
        & (F.col("order_quantity") >= 2)
        & (F.col("territory_key") < 6)
    )


FACT_RANGE_FILTER_SQL = """
SELECT * FROM sales_fact
WHERE date_key BETWEEN 20180901 AND 20181130 AND store_key IN (11007, 11010, 11011)
  AND order_quantity >= 2 AND territory_key < 6
"""


def hierarchy_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store days and amount at the month, year and all levels, each counted afresh.

    The fact is first reduced to distinct (year, month, store day) rows with
    their amounts.  A store day lies in exactly one month and year, so at every
    level the number of these rows is that level's distinct store days, and
    the rollup over them is small: the distinct count runs once, with partial
    aggregation, instead of once per level.
    """
    star = direct_star(spark, source_dir)
    rows = star.rows({}, [("date", "calendar_year"), ("date", "month_number")])
    store_days = rows.groupBy("calendar_year", "month_number", "store_date").agg(
        F.sum("extended_amount").alias("_amount")
    )
    rolled = store_days.rollup("calendar_year", "month_number").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("store_day_count"),
        F.sum("_amount").cast("decimal(29,4)").alias("sales_amount"),
    )
    level = F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "year").otherwise("all")
    return rolled.where(F.col("calendar_year").isNotNull() | (F.col("_level") == 3)).select(
        level.alias("level"), "calendar_year", "month_number", "store_day_count", "sales_amount"
    )


HIERARCHY_CALENDAR_SQL = """
WITH f AS (SELECT *, CAST(date_key // 10000 AS INTEGER) AS calendar_year,
                  CAST((date_key // 100) % 100 AS INTEGER) AS month_number FROM sales_fact)
SELECT 'month' AS level, calendar_year, month_number,
       COUNT(DISTINCT (store_key, date_key)) AS store_day_count, SUM(extended_amount) AS sales_amount
FROM f GROUP BY 2, 3
UNION ALL
SELECT 'year', calendar_year, NULL, COUNT(DISTINCT (store_key, date_key)), SUM(extended_amount)
FROM f GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, COUNT(DISTINCT (store_key, date_key)), SUM(extended_amount) FROM f
"""


def fact_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` delivered sale lines, in no stated order."""
    return Sources(spark, source_dir).sales().limit(n)


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subcategory's change of year-to-date sales, split by its causes: more store days, and more sales on each.

    A subcategory without sales in one of the years changed by its store days alone.
    """
    now, before = ytd(), prior_ytd()
    measures = [
        st.sales_amount().where(now, "amount"), st.sales_amount().where(before, "prior_amount"),
        st.store_days().where(now, "days"), st.store_days().where(before, "prior_days"),
    ]
    cells = st.summarize(direct_star(spark, source_dir), [("product", "subcategory_code")], measures)
    amount, prior = (F.coalesce(c, F.lit(0)).cast("decimal(29,4)") for c in ("amount", "prior_amount"))
    change = (amount - prior).cast("decimal(29,4)")
    rate, prior_rate = amount.cast("double") / F.col("days"), prior.cast("double") / F.col("prior_days")
    both = F.col("days").isNotNull() & F.col("prior_days").isNotNull()
    return cells.select(
        "subcategory_code", change.alias("sales_change"),
        F.when(both, (F.col("days") - F.col("prior_days")) * prior_rate).otherwise(change.cast("double")).alias("store_day_effect"),
        F.when(both, (rate - prior_rate) * F.col("days")).otherwise(0.0).alias("rate_effect"))


SALES_CHANGE_DRIVERS_SQL = """
WITH prod AS (
  SELECT p.product_key, COALESCE(s.subcategory_code, 99) AS subcategory_code
  FROM products p LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key),
c AS (
  SELECT subcategory_code, date_key // 10000 AS y, CAST(COALESCE(SUM(extended_amount), 0) AS DECIMAL(29,4)) AS amount,
         COUNT(DISTINCT (store_key, date_key)) AS days
  FROM sales_fact f LEFT JOIN prod p ON f.product_key = p.product_key
  WHERE date_key BETWEEN 20180101 AND 20181217 OR date_key BETWEEN 20170101 AND 20171217 GROUP BY 1, 2),
n AS (SELECT * FROM c WHERE y = 2018), b AS (SELECT * FROM c WHERE y = 2017),
j AS (
  SELECT COALESCE(n.subcategory_code, b.subcategory_code) AS subcategory_code, COALESCE(n.amount, 0) - COALESCE(b.amount, 0) AS sales_change,
         n.days - b.days AS more_days, n.days, CAST(n.amount AS DOUBLE) / n.days AS rate, CAST(b.amount AS DOUBLE) / b.days AS prior_rate
  FROM n FULL JOIN b ON n.subcategory_code IS NOT DISTINCT FROM b.subcategory_code)
SELECT subcategory_code, sales_change, COALESCE(more_days * prior_rate, CAST(sales_change AS DOUBLE)) AS store_day_effect,
       COALESCE((rate - prior_rate) * days, 0.0) AS rate_effect
FROM j
"""


def store_days_by_load_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each sale month's store days became known in each month of loading."""
    src = Sources(spark, source_dir)
    days = F.broadcast(src.calendar().select("date_key", F.trunc("full_date", "month").alias("sale_month")))
    known = src.sales().groupBy("store_key", "date_key").agg(F.min("loaded_at").alias("known_at")).join(days, "date_key")
    added = known.groupBy("sale_month", F.to_date(F.date_trunc("month", "known_at")).alias("load_month")).agg(
        F.count(F.lit(1)).alias("new_store_days"))
    so_far = Window.partitionBy("sale_month").orderBy("load_month")
    everything = F.sum("new_store_days").over(Window.partitionBy("sale_month"))
    return added.withColumn("known_store_days", F.sum("new_store_days").over(so_far)).withColumn(
        "known_share", F.col("known_store_days") / everything)


STORE_DAYS_BY_LOAD_MONTH_SQL = """
WITH known AS (
  SELECT store_key, date_key, MIN(loaded_at) AS known_at FROM sales_fact
  WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1, 2),
added AS (
  SELECT date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d'))::DATE AS sale_month,
         date_trunc('month', known_at)::DATE AS load_month, COUNT(*) AS new_store_days FROM known GROUP BY 1, 2)
SELECT *, CAST(SUM(new_store_days) OVER (PARTITION BY sale_month ORDER BY load_month) AS BIGINT) AS known_store_days,
       SUM(new_store_days) OVER (PARTITION BY sale_month ORDER BY load_month)
         / SUM(new_store_days) OVER (PARTITION BY sale_month) AS known_share
FROM added
"""
