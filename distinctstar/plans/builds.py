"""Jobs that build the model: calendar, dimensions, fact, signatures, ranges and
the pre-aggregate, each readable on its own.

Jobs that publish a table write it below the workspace of their source folder
and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.functions.keys import composite_key, member_checksum as checksum_of
from distinctstar.operators import calendar as cal_ops
from distinctstar.operators import dimensions as dim_ops
from distinctstar.operators import signatures as sig_ops
from distinctstar.operators.preaggregate import preaggregate
from distinctstar.plans.bundle import (
    LookupBuild,
    Sources,
    current_lookups,
    published_row_counts,
    sale_years,
    table_rows,
)
from distinctstar.sources.sinks import VersionedTable
from distinctstar.workspace import FileSystem, namespace


def _tables(spark: SparkSession, source_dir: str) -> str:
    return f"{namespace(spark, source_dir)}/tables"


def _publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame, version: str, **options) -> DataFrame:
    table = VersionedTable(spark, f"{_tables(spark, source_dir)}/{name}")
    table.write(df, version, **options)
    table.publish(version)
    return table.read()


def _fingerprint(spark: SparkSession, source_dir: str, *names: str) -> str:
    from distinctstar.sources.tables import source_path

    return FileSystem(spark).fingerprint([source_path(source_dir, n) for n in names])


# ---------------------------------------------------------------------------
# calendar and ranges

def number_series(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    """Integers 1..n; by default n is the number of days of the sale years."""
    if n is None:
        first, last = sale_years(spark, source_dir)
        n = (last - first).days + 1
    return cal_ops.number_series(spark, n)


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day calendar over the sale years, as of 2018-12-17, written as a table."""
    cal = Sources(spark, source_dir).calendar()
    version = f"{cal_ops.DEFAULT_AS_OF}-{_fingerprint(spark, source_dir, 'sales_fact')}"
    return _publish(spark, source_dir, "calendar_dimension", cal, version)


def period_flags(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2018, 1, 17)) -> DataFrame:
    """The six report-period flags of every calendar day for any as-of day."""
    cal = Sources(spark, source_dir).calendar(as_of)
    return cal.select("date_key", *cal_ops.FLAG_COLUMNS)


def sort_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display positions of weekday and month names from their companion numbers."""
    return cal_ops.sort_positions(Sources(spark, source_dir).calendar()).select(
        "kind", "label", F.col("position").cast("int")
    )


def ranked_month_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each three-month report period split into months numbered from the latest."""
    return cal_ops.month_ranges(Sources(spark, source_dir).calendar())


def range_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """(day, range name) rows of the twelve named report ranges."""
    return cal_ops.range_members(Sources(spark, source_dir).calendar())


def date_range_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The named report ranges keyed by last day and day count, written as a table."""
    ranges = cal_ops.range_dimension(cal_ops.range_members(Sources(spark, source_dir).calendar()))
    version = f"{cal_ops.DEFAULT_AS_OF}-{_fingerprint(spark, source_dir, 'sales_fact')}"
    return _publish(spark, source_dir, "date_range_dimension", ranges, version)


def range_lookup(spark: SparkSession, source_dir: str, name: str = "PriorMTD") -> DataFrame:
    """First day, last day and key of one named range; nulls for an unknown name."""
    ranges = cal_ops.range_dimension(cal_ops.range_members(Sources(spark, source_dir).calendar()))
    return cal_ops.lookup_range(ranges, name)


# ---------------------------------------------------------------------------
# dimensions and fact

def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products flattened with subcategory and category and their checksum, written as a table."""
    dim = Sources(spark, source_dir).product_dimension()
    version = _fingerprint(spark, source_dir, "products", "product_subcategories", "product_categories")
    return _publish(spark, source_dir, "product_dimension", dim, version)


def store_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three stores per placed customer account, written as a table."""
    dim = Sources(spark, source_dir).store_dimension()
    version = _fingerprint(spark, source_dir, "customer_accounts", "geographies")
    return _publish(spark, source_dir, "store_dimension", dim, version)


def blank_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys the product and store dimensions lack, added to the extended dimensions."""
    build = LookupBuild(spark, source_dir)
    build.build()
    src = Sources(spark, source_dir)
    fact = build.read("fact")
    return dim_ops.blank_members(src.product_dimension(), src.store_dimension(), fact)


def member_checksum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksum term of every member of the extended product dimension."""
    src = Sources(spark, source_dir)
    extended = dim_ops.extend_products(src.product_dimension(), src.sales())
    return extended.select("product_key", checksum_of("product_key").alias("member_checksum"))


def composite_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store, day and packed store-day key of every delivered line."""
    return Sources(spark, source_dir).sales().select(
        "store_key", "date_key", composite_key("store_key", "date_key").alias("store_date")
    )


def fact_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines on calendar days become the model fact; the rest go to quarantine.

    Both tables are versioned; the fact is replaced in one step when the new
    version's pointer is published.
    """
    src = Sources(spark, source_dir)
    cal = src.calendar()
    on, off = dim_ops.split_on_calendar(src.sales(), cal)
    version = _fingerprint(spark, source_dir, "sales_fact")
    quarantine = VersionedTable(spark, f"{_tables(spark, source_dir)}/quarantine")
    quarantine.write(off, version)
    quarantine.publish(version)
    return _publish(spark, source_dir, "model_fact", dim_ops.model_fact_columns(on), version)


# Rows of the dense demo fact that one task writes.
DENSE_ROWS_PER_TASK = 3_000_000
# The days of a line follow each other, so keys stored as differences take a few bits a row.
DENSE_ENCODING = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#store_date": "false", "compression": "zstd"}


def fact_amplify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web order lines multiplied into a dense demo fact over the whole calendar, written as a table.

    The order lines are few and their rows many, so the lines are dealt out over
    as many tasks as their rows need.
    """
    src = Sources(spark, source_dir)
    first, last = sale_years(spark, source_dir)
    accounts = table_rows(spark, source_dir, "customer_accounts")
    rows = table_rows(spark, source_dir, "web_orders") * 3 * ((last - first).days + 1)
    orders = src.table("web_orders").repartition(rows // DENSE_ROWS_PER_TASK + 1)
    dense = dim_ops.amplify_fact(orders, accounts, first, last)
    version = _fingerprint(spark, source_dir, "web_orders", "customer_accounts", "sales_fact")
    return _publish(spark, source_dir, "amplified_fact", dense, version, options=DENSE_ENCODING)


# ---------------------------------------------------------------------------
# signatures

def _extended_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_lookups(spark, source_dir).products


def rollup_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product once per common rollup, with its group value."""
    return sig_ops.rollup_members(_extended_products(spark, source_dir))


def filter_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rollup member under the common filters it qualifies for."""
    return sig_ops.filter_variants(sig_ops.rollup_members(_extended_products(spark, source_dir)))


def set_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every group member with the five numbers of its group's member set."""
    products = _extended_products(spark, source_dir)
    members = sig_ops.group_members(sig_ops.filter_variants(sig_ops.rollup_members(products)), products)
    return sig_ops.set_signatures(members, sig_ops.group_summaries(members))


def _groups(spark: SparkSession, source_dir: str) -> DataFrame:
    build = LookupBuild(spark, source_dir)
    build.build()
    return build.read("signature_groups")


def signature_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct member set once under a signature key, plus the empty-selection row."""
    return current_lookups(spark, source_dir).signatures.select("signature_key", *sig_ops.FIVE)


def signature_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product related to every stored set containing it."""
    return current_lookups(spark, source_dir).bridge.select("product_key", "signature_key")


def signature_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many groups share each stored set, and which kinds of group they are."""
    return sig_ops.signature_compression(_groups(spark, source_dir))


def signature_collision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-number tuples shared by different member sets."""
    return sig_ops.signature_collisions(_groups(spark, source_dir))


def signature_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every group with its five numbers and its signature key, from one published build."""
    return _groups(spark, source_dir).select(*sig_ops.GROUP, *sig_ops.FIVE, "signature_key")


# ---------------------------------------------------------------------------
# pre-aggregate

def preagg_all_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct days per store, stored range and stored set, in one pass over the fact."""
    return current_lookups(spark, source_dir).preaggregate.select(
        "store_key", "date_range_key", "signature_key", "store_day_count"
    )


def preagg_one_range(spark: SparkSession, source_dir: str, name: str = "CompletedThreeMonths-2") -> DataFrame:
    """The pre-aggregate of one named range, computed for that range alone."""
    lookups = current_lookups(spark, source_dir)
    key = cal_ops.lookup_range(lookups.ranges, name).first()["date_range_key"]
    if key is None:
        return preaggregate(lookups.fact, lookups.bridge, lookups.ranges, range_keys=[])
    return preaggregate(lookups.fact, lookups.bridge, lookups.ranges, range_keys=[key])


def daily_lookup_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = cal_ops.DEFAULT_AS_OF) -> DataFrame:
    """Nightly rebuild of the lookups, published as one version; row counts per table."""
    build = LookupBuild(spark, source_dir, as_of)
    build.build()
    return published_row_counts(build)


SORT_BY_COLUMN_SQL = """
WITH days AS (
  SELECT d::DATE AS full_date
  FROM range(DATE '2013-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d))
SELECT 'day' AS kind, dayname(full_date) AS label, CAST(MIN(dayofweek(full_date) + 1) AS INTEGER) AS position
FROM days GROUP BY 2
UNION ALL
SELECT 'month', monthname(full_date), CAST(MIN(month(full_date)) AS INTEGER) FROM days GROUP BY 2
"""


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB over the source tables) for the build steps.  Set
# identity is a sorted list of member keys here, independent of the summaries
# and hash sums the jobs use.

# Products flattened with their lookups (a CTE named prod).
PRODUCT_ROWS_SQL = """
prod AS (
  SELECT p.product_key, p.product_code, p.product_name, p.finished_goods_flag, p.color, p.model_name,
         p.product_line, p.size_range, p.safety_stock_level,
         CAST(COALESCE(s.subcategory_code, 99) AS INTEGER) AS subcategory_code,
         COALESCE(s.subcategory_name, 'Unknown') AS subcategory,
         CAST(COALESCE(c.category_code, 99) AS INTEGER) AS category_code,
         COALESCE(c.category_name, 'Unknown') AS category,
         CAST(((p.product_key % 77) * (p.product_key % 77) * 100) % 77 AS BIGINT) AS member_checksum
  FROM products p
  LEFT JOIN product_subcategories s ON p.subcategory_key = s.subcategory_key
  LEFT JOIN product_categories c ON s.category_key = c.category_key)
"""

# The extended product dimension: prod plus one blank member per unknown fact key (a CTE named ext).
EXTENDED_PRODUCTS_SQL = PRODUCT_ROWS_SQL + """,
ext AS (
  SELECT * FROM prod
  UNION ALL
  SELECT DISTINCT f.product_key, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         CAST(((f.product_key % 77) * (f.product_key % 77) * 100) % 77 AS BIGINT)
  FROM sales_fact f WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_key = f.product_key))
"""

# Member rows of the 8 rollups under the 4 variants, and each group's sorted member list.
GROUPS_SQL = EXTENDED_PRODUCTS_SQL + """,
rollups AS (
  SELECT product_key, 'All' AS group_type, CAST([] AS VARCHAR[]) AS group_value, color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'Color', [color], color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'ModelName', [model_name], color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'ProductSubcategoryCode', [CAST(subcategory_code AS VARCHAR)], color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'ProductSubcategory', [subcategory], color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'ProductCategoryCode', [CAST(category_code AS VARCHAR)], color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'ProductCategory', [category], color, finished_goods_flag FROM ext
  UNION ALL SELECT product_key, 'ModelName-Color', [model_name, color], color, finished_goods_flag FROM ext),
variants AS (
  SELECT product_key, group_type, 'none' AS variant, group_value FROM rollups
  UNION ALL SELECT product_key, group_type, 'Greys', group_value FROM rollups WHERE color IN ('Black', 'Grey')
  UNION ALL SELECT product_key, group_type, 'FinishedGoods', group_value FROM rollups WHERE finished_goods_flag
  UNION ALL SELECT product_key, group_type, 'Greys-FinishedGoods', group_value FROM rollups
            WHERE color IN ('Black', 'Grey') AND finished_goods_flag),
groups AS (
  SELECT v.group_type, v.variant, v.group_value, list_sort(list(v.product_key)) AS members,
         COUNT(*) AS member_count, MIN(v.product_key) AS min_member_key, MAX(v.product_key) AS max_member_key,
         CAST(SUM(v.product_key) AS BIGINT) AS member_key_sum, CAST(SUM(e.member_checksum) AS BIGINT) AS checksum_sum
  FROM variants v JOIN ext e ON v.product_key = e.product_key
  GROUP BY v.group_type, v.variant, v.group_value),
stored_sets AS (SELECT DISTINCT members FROM groups)
"""

PRODUCT_DIMENSION_SQL = "WITH " + PRODUCT_ROWS_SQL + """
SELECT * FROM prod
"""

MEMBER_CHECKSUM_SQL = "WITH " + EXTENDED_PRODUCTS_SQL + """
SELECT product_key, member_checksum FROM ext
"""

ROLLUP_MEMBERS_SQL = "WITH " + GROUPS_SQL + """
SELECT product_key, group_type, group_value, color, finished_goods_flag FROM rollups
"""

FILTER_VARIANTS_SQL = "WITH " + GROUPS_SQL + """
SELECT product_key, group_type, variant, group_value FROM variants
"""

SET_SIGNATURES_SQL = "WITH " + GROUPS_SQL + """
SELECT v.product_key, v.group_type, v.variant, v.group_value, g.member_count, g.min_member_key,
       g.max_member_key, g.member_key_sum, g.checksum_sum
FROM variants v JOIN groups g
  ON v.group_type = g.group_type AND v.variant = g.variant AND v.group_value IS NOT DISTINCT FROM g.group_value
"""

SIGNATURE_COMPRESSION_SQL = "WITH " + GROUPS_SQL + """
SELECT ANY_VALUE(member_count) AS member_count, ANY_VALUE(min_member_key) AS min_member_key,
       ANY_VALUE(max_member_key) AS max_member_key, ANY_VALUE(member_key_sum) AS member_key_sum,
       ANY_VALUE(checksum_sum) AS checksum_sum, COUNT(*) AS group_count,
       list_sort(list(DISTINCT group_type || '/' || variant)) AS group_kinds
FROM groups GROUP BY members
"""

SIGNATURE_COLLISION_AUDIT_SQL = "WITH " + GROUPS_SQL + """,
sets AS (SELECT DISTINCT members, member_count, min_member_key, max_member_key, member_key_sum, checksum_sum FROM groups)
SELECT member_count, min_member_key, max_member_key, member_key_sum, checksum_sum, COUNT(*) AS distinct_sets
FROM sets GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(*) > 1
"""

STORE_DIMENSION_SQL = """
WITH n AS (SELECT COUNT(*) AS c FROM customer_accounts)
SELECT a.customer_key + n.c * (r.replica - 1) AS store_key,
       a.customer_code || CAST(r.replica AS VARCHAR) AS store_number,
       g.country_name AS country,
       g.country_code || a.gender AS zone,
       g.country_code || a.gender || substr(a.first_name, 1, 1) AS district,
       COALESCE(a.total_children < 4, false) AS same_store_flag,
       CAST(r.replica AS INTEGER) AS replica
FROM customer_accounts a
JOIN geographies g ON a.geography_key = g.geography_key
CROSS JOIN n
CROSS JOIN (SELECT * FROM range(1, 4) t(replica)) r
"""

# The calendar over the sale years with the six flags as of 2018-12-17.
CALENDAR_SQL = """
WITH span AS (SELECT MIN(date_key) // 10000 AS y0, MAX(date_key) // 10000 AS y1 FROM sales_fact),
days AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM span, range(make_date(CAST(y0 AS INTEGER), 1, 1), make_date(CAST(y1 AS INTEGER) + 1, 1, 1), INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_number_of_week,
       dayname(full_date) AS day_name, monthname(full_date) AS month_name,
       CAST(month(full_date) AS INTEGER) AS month_number, CAST(year(full_date) AS INTEGER) AS calendar_year,
       full_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-17' AS ytd_flag,
       full_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-17' AS prior_ytd_flag,
       full_date BETWEEN DATE '2018-12-01' AND DATE '2018-12-17' AS mtd_flag,
       full_date BETWEEN DATE '2017-12-01' AND DATE '2017-12-17' AS prior_mtd_flag,
       full_date BETWEEN DATE '2018-09-01' AND DATE '2018-11-30' AS completed_three_months_flag,
       full_date BETWEEN DATE '2017-09-01' AND DATE '2017-11-30' AS prior_completed_three_months_flag
FROM days
"""

# The six flags of every calendar day as of 2018-01-17.
PERIOD_FLAGS_SQL = """
WITH span AS (SELECT MIN(date_key) // 10000 AS y0, MAX(date_key) // 10000 AS y1 FROM sales_fact),
days AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM span, range(make_date(CAST(y0 AS INTEGER), 1, 1), make_date(CAST(y1 AS INTEGER) + 1, 1, 1), INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key,
       full_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-17' AS ytd_flag,
       full_date BETWEEN DATE '2017-01-01' AND DATE '2017-01-17' AS prior_ytd_flag,
       full_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-17' AS mtd_flag,
       full_date BETWEEN DATE '2017-01-01' AND DATE '2017-01-17' AS prior_mtd_flag,
       full_date BETWEEN DATE '2017-10-01' AND DATE '2017-12-31' AS completed_three_months_flag,
       full_date BETWEEN DATE '2016-10-01' AND DATE '2016-12-31' AS prior_completed_three_months_flag
FROM days
"""

NUMBER_SERIES_SQL = """
WITH span AS (SELECT MIN(date_key) // 10000 AS y0, MAX(date_key) // 10000 AS y1 FROM sales_fact)
SELECT CAST(n AS BIGINT) AS n
FROM span, range(1, CAST(date_diff('day', make_date(CAST(y0 AS INTEGER), 1, 1),
                                   make_date(CAST(y1 AS INTEGER) + 1, 1, 1)) AS BIGINT) + 1) t(n)
"""

# Day members of the twelve named ranges as of 2018-12-17, before identical ranges collapse.
RANGE_MEMBERS_SQL = "WITH cal AS (" + CALENDAR_SQL + """)
SELECT date_key, 'YTD' AS date_range_name FROM cal WHERE ytd_flag
UNION ALL SELECT date_key, 'PriorYTD' FROM cal WHERE prior_ytd_flag
UNION ALL SELECT date_key, 'MTD' FROM cal WHERE mtd_flag
UNION ALL SELECT date_key, 'PriorMTD' FROM cal WHERE prior_mtd_flag
UNION ALL SELECT date_key, 'CompletedThreeMonths-Total' FROM cal WHERE completed_three_months_flag
UNION ALL SELECT date_key, 'PriorCompletedThreeMonths-Total' FROM cal WHERE prior_completed_three_months_flag
UNION ALL SELECT date_key, 'CompletedThreeMonths-' || CAST(12 - month_number AS VARCHAR) FROM cal
          WHERE completed_three_months_flag
UNION ALL SELECT date_key, 'PriorCompletedThreeMonths-' || CAST(12 - month_number AS VARCHAR) FROM cal
          WHERE prior_completed_three_months_flag
"""

RANKED_MONTH_RANGES_SQL = "WITH cal AS (" + CALENDAR_SQL + """)
SELECT date_key, CAST(12 - month_number AS INTEGER) AS month_rank,
       CASE WHEN completed_three_months_flag THEN 'CompletedThreeMonths-' ELSE 'PriorCompletedThreeMonths-' END
         || CAST(12 - month_number AS VARCHAR) AS date_range_name
FROM cal WHERE completed_three_months_flag OR prior_completed_three_months_flag
"""

DATE_RANGES_SQL = "WITH members AS (" + RANGE_MEMBERS_SQL + """),
per_name AS (
  SELECT date_range_name, MIN(date_key) AS min_date_key, MAX(date_key) AS max_date_key, COUNT(*) AS day_count
  FROM members GROUP BY 1),
ranges AS (
  SELECT CAST(max_date_key AS BIGINT) * 1000 + day_count AS date_range_key,
         CAST(min_date_key AS INTEGER) AS min_date_key, CAST(max_date_key AS INTEGER) AS max_date_key,
         CAST(day_count AS INTEGER) AS day_count, MAX(date_range_name) AS date_range_name
  FROM per_name GROUP BY min_date_key, max_date_key, day_count)
"""

DATE_RANGE_DIMENSION_SQL = DATE_RANGES_SQL + "SELECT * FROM ranges"

RANGE_LOOKUP_SQL = DATE_RANGES_SQL + """
SELECT MAX(min_date_key) AS min_date_key, MAX(max_date_key) AS max_date_key, MAX(date_range_key) AS date_range_key
FROM ranges WHERE date_range_name = 'PriorMTD'
"""

COMPOSITE_KEY_SQL = """
SELECT store_key, date_key, store_key * 100000000 + date_key AS store_date FROM sales_fact
"""

MODEL_FACT_SQL = """
SELECT product_key, date_key, store_key, territory_key, order_quantity, extended_amount,
       store_key * 100000000 + date_key AS store_date
FROM sales_fact
WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
"""

BLANK_MEMBER_SQL = "WITH stores AS (" + STORE_DIMENSION_SQL + """)
SELECT DISTINCT 'product' AS dimension, f.product_key AS member_key FROM sales_fact f
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_key = f.product_key)
UNION ALL
SELECT DISTINCT 'store', f.store_key FROM sales_fact f
WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_key = f.store_key)
"""

# Stored pre-aggregate by member-set content: (store_key, date_range_key, members, store_day_count).
PREAGGREGATE_BY_SET_SQL = GROUPS_SQL + """,
cal AS (""" + CALENDAR_SQL + """),
ranges AS (""" + DATE_RANGE_DIMENSION_SQL + """),
range_days AS (
  SELECT r.date_range_key, c.date_key FROM ranges r JOIN cal c ON c.date_key BETWEEN r.min_date_key AND r.max_date_key),
set_members AS (SELECT members, unnest(members) AS product_key FROM stored_sets),
preagg AS (
  SELECT f.store_key, rd.date_range_key, sm.members, COUNT(DISTINCT f.date_key) AS store_day_count
  FROM sales_fact f
  JOIN range_days rd ON f.date_key = rd.date_key
  JOIN set_members sm ON f.product_key = sm.product_key
  GROUP BY 1, 2, 3)
"""

EXTENDED_STORES_SQL = """
stores AS (""" + STORE_DIMENSION_SQL + """),
ext_stores AS (
  SELECT store_key, country, same_store_flag FROM stores
  UNION ALL
  SELECT DISTINCT f.store_key, NULL, NULL FROM sales_fact f
  WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_key = f.store_key))
"""

DAILY_LOOKUP_REFRESH_SQL = "WITH " + PREAGGREGATE_BY_SET_SQL + "," + EXTENDED_STORES_SQL + """
SELECT 'product_dimension' AS table_name, DATE '2018-12-17' AS version, COUNT(*) AS row_count FROM ext
UNION ALL SELECT 'store_dimension', DATE '2018-12-17', COUNT(*) FROM ext_stores
UNION ALL SELECT 'signature_dimension', DATE '2018-12-17', COUNT(*) + 1 FROM stored_sets
UNION ALL SELECT 'signature_bridge', DATE '2018-12-17', COUNT(*) FROM set_members
UNION ALL SELECT 'date_range_dimension', DATE '2018-12-17', COUNT(*) FROM ranges
UNION ALL SELECT 'preaggregate', DATE '2018-12-17', COUNT(*) FROM preagg
"""
