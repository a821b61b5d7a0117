"""Operational jobs: staging import, table loads, partition refresh, late sales,
audits and data-quality reports.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.functions.keys import date_of_key
from distinctstar.operators import calendar as cal_ops
from distinctstar.operators import dimensions as dim_ops
from distinctstar.operators.preaggregate import month_of, preaggregate, with_sets
from distinctstar.operators.routing import Lookups, match_products
from distinctstar.plans import builds
from distinctstar.plans.bundle import LookupBuild, Sources, current_lookups
from distinctstar.plans.stored_days import LATE_CUTOFF
from distinctstar.sources.schemas import NOT_NULL, SOURCE_SCHEMAS, SOURCE_TABLES, UNIQUE_FIRST_COLUMN
from distinctstar.sources.sinks import VersionedTable, load, materialize
from distinctstar.sources.tables import breaking_rows, check_stored_schema, read_source, source_path
from distinctstar.workspace import FileSystem, namespace



def _tables(spark: SparkSession, source_dir: str) -> str:
    return f"{namespace(spark, source_dir)}/tables"


# ---------------------------------------------------------------------------
# staging import

def source_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every source with its declared schema, count promise breaks, write staging copies."""
    fs = FileSystem(spark)
    parts = []
    for name in SOURCE_TABLES:
        check_stored_schema(spark, source_dir, name)
        version = fs.fingerprint([source_path(source_dir, name)])
        staged = VersionedTable(spark, f"{_tables(spark, source_dir)}/staging/{name}")
        staged.write(read_source(spark, source_dir, name), version)
        staged.publish(version)
        table = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(staged.version_path(version))
        counts = (
            table.select(F.lit(1).alias("_read"), F.lit(0).alias("_broken"))
            .unionByName(breaking_rows(table, name).select(F.lit(0).alias("_read"), F.lit(1).alias("_broken")))
            .agg(F.sum("_read").cast("long").alias("rows_read"), F.sum("_broken").cast("long").alias("rows_breaking"))
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_breaking"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# writing and reloading tables

def table_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension written partitioned by category code, replacing the old table."""
    dim = Sources(spark, source_dir).product_dimension()
    path = f"{_tables(spark, source_dir)}/product_dimension_by_category"
    materialize(dim, path, partition_by=["category_code"])
    return spark.read.parquet(path).select(*dim.columns)


def table_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales loaded before the cutoff in overwrite mode, then the later ones appended."""
    sales = Sources(spark, source_dir).sales()
    path = f"{_tables(spark, source_dir)}/sales_reload"
    load(sales.where(F.col("loaded_at") < F.lit(LATE_CUTOFF)), path, "overwrite")
    load(sales.where(F.col("loaded_at") >= F.lit(LATE_CUTOFF)), path, "append")
    return spark.read.schema(SOURCE_SCHEMAS["sales_fact"]).parquet(path)


# ---------------------------------------------------------------------------
# per-range partitions of the pre-aggregate

class RangePartitions:
    """The pre-aggregate stored as one replaceable folder per date range.

    A refresh computes all the ranges it rebuilds in one pass over the fact and
    writes them, partitioned by range, into a folder of its own run; a manifest
    maps every range key to its current folder and is switched atomically once
    the run is committed.  A stopped run, started again with the same inputs,
    finds its committed output and does not write it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def manifest(self) -> dict:
        text = self.fs.current_pointer(f"{self.root}/_manifests")
        return json.loads(text) if text else {"lookup_version": None, "ranges": {}}

    def read(self) -> DataFrame:
        schema = "store_key bigint, signature_key bigint, store_day_count bigint"
        parts = [
            self.spark.read.schema(schema).parquet(path).withColumn("date_range_key", F.lit(int(key)).cast("long"))
            for key, path in sorted(self.manifest()["ranges"].items())
            if path
        ]
        if not parts:
            return self.spark.createDataFrame([], schema + ", date_range_key bigint")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def refresh(self, fact: DataFrame, bridge: DataFrame, ranges: DataFrame, lookup_version: str,
                keys: list[int] | None = None) -> list[int]:
        """Rebuild ``keys`` (all when None or when the lookups changed); returns the refreshed keys."""
        current = self.manifest()
        defined = sorted(int(r["date_range_key"]) for r in ranges.select("date_range_key").collect())
        if keys is None or current["lookup_version"] != lookup_version:
            keys = defined
        keys = sorted(k for k in set(int(k) for k in keys) if k in defined)
        run = hashlib.sha1(json.dumps([lookup_version, keys, self._fact_token(fact)]).encode()).hexdigest()[:16]
        run_path = f"{self.root}/data/run={run}"
        if keys and not self.fs.is_committed(run_path):
            rows = preaggregate(fact, bridge, ranges, range_keys=keys)
            materialize(rows, run_path, partition_by=["date_range_key"], sort_within=["signature_key", "store_key"])
        written = set(
            int(name.split("=", 1)[1]) for name in self.fs.list_dirs(run_path) if name.startswith("date_range_key=")
        ) if keys else set()
        paths = {str(k): (f"{run_path}/date_range_key={k}" if k in written else None) for k in keys}
        kept = {k: v for k, v in current["ranges"].items() if int(k) in defined and int(k) not in keys}
        kept.update(paths)
        manifest = {"lookup_version": lookup_version, "ranges": kept}
        if manifest != current:
            self.fs.publish_pointer(f"{self.root}/_manifests", json.dumps(manifest))
        return keys

    def _fact_token(self, fact: DataFrame) -> str:
        files = fact.inputFiles()
        return self.fs.fingerprint(files) if files else "none"


def _refresh_report(stored: DataFrame, ranges: DataFrame, keys: list[int]) -> DataFrame:
    refreshed = ranges.select("date_range_key").where(F.col("date_range_key").isin(keys))
    counts = stored.groupBy("date_range_key").agg(F.count(F.lit(1)).alias("rows_written"))
    return refreshed.join(counts, "date_range_key", "left").select(
        "date_range_key", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")
    )


def content_token(*tables: DataFrame) -> str:
    """Identifies the rows of stored tables, whatever files they come from."""
    digests = []
    for table in tables:
        row = F.xxhash64(*sorted(table.columns))
        digests.append(tuple(table.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row % 2**31)).first()))
    return hashlib.sha1(json.dumps(digests).encode()).hexdigest()[:16]


def preagg_partition_refresh(spark: SparkSession, source_dir: str, keys: list[int] | None = None) -> DataFrame:
    """Refresh chosen range partitions of the stored pre-aggregate (all by default).

    New sales alone leave the other ranges as they are.  Every range is
    refreshed when the product sets or the ranges themselves have changed,
    since the stored rows then no longer mean the same.
    """
    build = LookupBuild(spark, source_dir)
    build.build_dimensions()
    fact, bridge, ranges = (build.read(t) for t in ("fact", "signature_bridge", "date_range_dimension"))
    parts = RangePartitions(spark, f"{namespace(spark, source_dir)}/preaggregate_by_range")
    refreshed = parts.refresh(fact, bridge, ranges, content_token(bridge, ranges), keys)
    return _refresh_report(parts.read(), ranges, refreshed)


def late_sales_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge lines loaded after the cutoff into the fact and refresh only the ranges they touch.

    The starting state is a build over lines loaded before the cutoff.  Late
    lines are appended as their own fact batch (written once, so a restart does
    not append twice).  When late lines bring product keys unknown both to the
    products and to the earlier fact, the signatures change and every range is
    rebuilt; otherwise only ranges containing a late line's day are refreshed.
    Lines whose day is not a calendar day are kept in a quarantine table.
    """
    src = Sources(spark, source_dir)
    root = f"{namespace(spark, source_dir)}/late_merge"
    cal = src.calendar()
    sales = src.sales()
    early = sales.where(F.col("loaded_at") < F.lit(LATE_CUTOFF))
    late = sales.where(F.col("loaded_at") >= F.lit(LATE_CUTOFF))
    fs = FileSystem(spark)
    token = fs.fingerprint([source_path(source_dir, "sales_fact")])
    batches = f"{root}/fact/{token}"
    for name, part in (("batch=0", early), ("batch=1", late)):
        if not fs.is_committed(f"{batches}/{name}"):
            on, off = dim_ops.split_on_calendar(part, cal)
            if not fs.is_committed(f"{root}/quarantine/{token}/{name}"):
                materialize(off, f"{root}/quarantine/{token}/{name}")
            materialize(dim_ops.model_fact_columns(on), f"{batches}/{name}")
    early_fact = spark.read.parquet(f"{batches}/batch=0")
    late_fact = spark.read.parquet(f"{batches}/batch=1")
    all_fact = early_fact.unionByName(late_fact)

    products = src.product_dimension()
    early_products = dim_ops.extend_products(products, early_fact)
    new_members = dim_ops.missing_members(late_fact, early_products, "product_key", "product_key")
    rebuild = not new_members.isEmpty()
    product_dim = dim_ops.extend_products(products, all_fact if rebuild else early_fact)

    from distinctstar.operators import signatures as sig_ops
    from distinctstar.plans.bundle import signature_members

    members = signature_members(product_dim)
    groups = sig_ops.signature_keys(
        sig_ops.assign_signatures(members, sig_ops.group_summaries(members))
    )
    bridge_path = f"{root}/bridge/{token}-{'rebuilt' if rebuild else 'early'}"
    if not fs.is_committed(bridge_path):
        materialize(sig_ops.signature_bridge(members, groups), bridge_path)
    bridge = spark.read.parquet(bridge_path)
    ranges = cal_ops.range_dimension(cal_ops.range_members(cal))

    parts = RangePartitions(spark, f"{root}/preaggregate/{token}")
    start_version = f"{token}-early"
    if parts.manifest()["lookup_version"] is None:
        parts.refresh(early_fact, bridge, ranges, start_version)
    touched = (
        cal_ops.range_days(ranges)
        .join(late_fact.select("date_key").distinct(), "date_key", "left_semi")
        .select("date_range_key")
        .distinct()
    )
    touched_keys = [int(r[0]) for r in touched.collect()]
    version = f"{token}-rebuilt" if rebuild else start_version
    refreshed = parts.refresh(all_fact, bridge, ranges, version, None if rebuild else touched_keys)
    stored = parts.read()
    counts = stored.groupBy("date_range_key").agg(F.count(F.lit(1)).alias("rows_after"))
    return ranges.select("date_range_key").join(counts, "date_range_key", "left").select(
        "date_range_key",
        F.col("date_range_key").isin(refreshed).alias("refreshed"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
    )


MTD_RANGE_KEY = 20181217017


def range_refresh_after_sales(spark: SparkSession, source_dir: str, key: int = MTD_RANGE_KEY) -> DataFrame:
    """Reload one stored range after the lines loaded since the cutoff have joined the fact.

    The other ranges keep their stored rows, even where new lines fall within them.
    """
    lookups, src = current_lookups(spark, source_dir), Sources(spark, source_dir)
    sales, _ = dim_ops.split_on_calendar(src.sales(), src.calendar())
    early = dim_ops.model_fact_columns(sales.where(F.col("loaded_at") < F.lit(LATE_CUTOFF)))
    version = content_token(lookups.bridge, lookups.ranges)
    parts = RangePartitions(spark, f"{namespace(spark, source_dir)}/range_refresh")
    parts.refresh(early, lookups.bridge, lookups.ranges, version)
    refreshed = parts.refresh(dim_ops.model_fact_columns(sales), lookups.bridge, lookups.ranges, version, [key])
    everything = match_products(lookups, lookups.products.select(F.lit(0).alias("_pcell"), "product_key")).first()["signature_key"]
    counts = parts.read().groupBy("date_range_key").agg(
        F.count(F.lit(1)).alias("preagg_rows"),
        F.sum(F.when(F.col("signature_key") == everything, F.col("store_day_count"))).alias("store_days"))
    return lookups.ranges.select("date_range_key").join(counts, "date_range_key", "left").select(
        "date_range_key", F.col("date_range_key").isin(refreshed).alias("refreshed"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("preagg_rows", "store_days")])


# ---------------------------------------------------------------------------
# audits

def _days_by_month(lookups: Lookups) -> DataFrame:
    """Distinct days per (store, month, range, signature), counted day by day from the fact.

    The sale lines are dealt out by store and month before they are fanned out to
    product sets, so their copies are counted where they are made.  A day belongs
    to one month, so the counts add up.
    """
    days = F.broadcast(cal_ops.range_days(lookups.ranges))
    lines = lookups.fact.join(F.broadcast(days.select("date_key").distinct()), "date_key", "left_semi").select(
        "store_key", "product_key", "date_key", month_of("date_key"))
    listed = with_sets(lines, lookups.bridge, "signature_key", lines.count(), "store_key", "sale_month")
    return (
        listed.withColumn("signature_key", F.explode("sets")).join(days, "date_key")
        .groupBy("store_key", "sale_month", "date_range_key", "signature_key")
        .agg(F.count_distinct("date_key").alias("direct"))
    )


def routed_direct_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per range: stored counts against counts recomputed straight from the fact."""
    lookups = current_lookups(spark, source_dir)
    key = ("store_key", "date_range_key", "signature_key")
    compared = (
        lookups.preaggregate.select(*key, F.col("store_day_count").alias("stored"), F.lit(None).cast("long").alias("direct"))
        .unionByName(_days_by_month(lookups).select(*key, F.lit(None).cast("long").alias("stored"), "direct"))
        .groupBy(*key).agg(F.sum("stored").alias("stored"), F.sum("direct").alias("direct"))
    )
    per_range = compared.groupBy("date_range_key").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.sum((~F.col("stored").eqNullSafe(F.col("direct"))).cast("long")).alias("mismatches"),
    )
    return lookups.ranges.select("date_range_key").join(per_range, "date_range_key", "left").select(
        "date_range_key",
        F.coalesce("rows_checked", F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce("mismatches", F.lit(0)).cast("long").alias("mismatches"),
    )


def preagg_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per range: pre-aggregate rows, stores and sets against the fact rows summarised."""
    lookups = current_lookups(spark, source_dir)
    sizes = lookups.preaggregate.groupBy("date_range_key").agg(
        F.count(F.lit(1)).alias("preagg_rows"),
        F.count_distinct("store_key").alias("stores"),
        F.count_distinct("signature_key").alias("signatures"),
    )
    days = cal_ops.range_days(lookups.ranges)
    sales = read_source(spark, source_dir, "sales_fact").select("date_key")
    fact_rows = sales.join(F.broadcast(days), "date_key").groupBy("date_range_key").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    out = lookups.ranges.select("date_range_key").join(sizes, "date_range_key", "left").join(
        fact_rows, "date_range_key", "left"
    )
    return out.select(
        "date_range_key",
        F.coalesce("preagg_rows", F.lit(0)).cast("long").alias("preagg_rows"),
        F.coalesce("stores", F.lit(0)).cast("long").alias("stores"),
        F.coalesce("signatures", F.lit(0)).cast("long").alias("signatures"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.try_divide(F.col("preagg_rows").cast("double"), F.nullif(F.col("fact_rows"), F.lit(0)).cast("double"))
        .alias("rows_ratio"),
    )


def fact_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: delivered lines and the defects the build absorbs."""
    src = Sources(spark, source_dir)
    sales = src.sales()
    products = src.table("products").select("product_key", F.lit(True).alias("_known_product"))
    accounts = src.table("customer_accounts").select(
        F.col("customer_key").alias("store_key"), F.lit(True).alias("_known_store")
    )
    territories = src.table("sales_territories").select("territory_key", F.lit(True).alias("_known_territory"))
    copies = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
    marked = copies.join(products, "product_key", "left").join(F.broadcast(territories), "territory_key", "left")
    sale_day = date_of_key(F.col("date_key"))
    n = F.col("_copies")

    def flag(condition, count=n):
        return F.sum(F.when(condition, count).otherwise(F.lit(0)))

    # a store may hold a large share of the lines, so they are added up per store and load day before accounts are looked up
    per_store = marked.groupBy(F.to_date("loaded_at").alias("loaded_on"), "store_key").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        flag(F.col("_known_product").isNull()).alias("unknown_products"),
        flag(F.col("territory_key").isNull()).alias("null_territory"),
        flag(F.col("territory_key").isNotNull() & F.col("_known_territory").isNull()).alias("unknown_territory"),
        flag(F.col("extended_amount").isNull()).alias("null_amount"),
        flag(F.datediff(F.to_date("loaded_at"), sale_day) > 2).alias("late_rows"),
    )
    return per_store.join(accounts, "store_key", "left").groupBy("loaded_on").agg(
        *[F.sum(c).alias(c) for c in ("rows", "repeated_rows", "unknown_products")],
        flag(F.col("_known_store").isNull(), F.col("rows")).alias("unknown_stores"),
        *[F.sum(c).alias(c) for c in ("null_territory", "unknown_territory", "null_amount", "late_rows")],
    )


FACT_QUALITY_REPORT_SQL = """
WITH copies AS (
  SELECT order_number, line_number, product_key, date_key, store_key, territory_key, order_quantity,
         unit_price, extended_amount, loaded_at, COUNT(*) AS n
  FROM sales_fact GROUP BY ALL)
SELECT CAST(c.loaded_at AS DATE) AS loaded_on,
       SUM(n) AS rows, SUM(n - 1) AS repeated_rows,
       SUM(CASE WHEN p.product_key IS NULL THEN n ELSE 0 END) AS unknown_products,
       SUM(CASE WHEN a.customer_key IS NULL THEN n ELSE 0 END) AS unknown_stores,
       SUM(CASE WHEN c.territory_key IS NULL THEN n ELSE 0 END) AS null_territory,
       SUM(CASE WHEN c.territory_key IS NOT NULL AND t.territory_key IS NULL THEN n ELSE 0 END)
         AS unknown_territory,
       SUM(CASE WHEN c.extended_amount IS NULL THEN n ELSE 0 END) AS null_amount,
       SUM(CASE WHEN CAST(c.loaded_at AS DATE) - strptime(CAST(c.date_key AS VARCHAR), '%Y%m%d')::DATE > 2
                THEN n ELSE 0 END) AS late_rows
FROM copies c
LEFT JOIN products p ON c.product_key = p.product_key
LEFT JOIN customer_accounts a ON c.store_key = a.customer_key
LEFT JOIN sales_territories t ON c.territory_key = t.territory_key
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB over the source tables).

def _breaks(table: str, not_null: tuple[str, ...], unique: bool, key: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in not_null) or "FALSE"
    repeated = (
        f"{key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"
        if unique else "FALSE"
    )
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, "
        f"COUNT(*) FILTER (WHERE {nulls} OR {repeated}) AS rows_breaking FROM {table}"
    )


def _source_import_sql() -> str:
    parts = [
        _breaks(name, NOT_NULL.get(name, ()), name in UNIQUE_FIRST_COLUMN, SOURCE_SCHEMAS[name].names[0])
        for name in SOURCE_TABLES
    ]
    return "\nUNION ALL\n".join(parts)


SOURCE_IMPORT_SQL = _source_import_sql()

TABLE_RELOAD_SQL = "SELECT * FROM sales_fact"

TABLE_MATERIALIZE_SQL = builds.PRODUCT_DIMENSION_SQL

PREAGG_SIZE_REPORT_SQL = "WITH " + builds.PREAGGREGATE_BY_SET_SQL + """,
sizes AS (
  SELECT date_range_key, COUNT(*) AS preagg_rows, COUNT(DISTINCT store_key) AS stores,
         COUNT(DISTINCT members) AS signatures
  FROM preagg GROUP BY 1),
fact_rows AS (
  SELECT rd.date_range_key, COUNT(*) AS fact_rows FROM sales_fact f JOIN range_days rd ON f.date_key = rd.date_key
  GROUP BY 1)
SELECT r.date_range_key, COALESCE(s.preagg_rows, 0) AS preagg_rows, COALESCE(s.stores, 0) AS stores,
       COALESCE(s.signatures, 0) AS signatures, COALESCE(fr.fact_rows, 0) AS fact_rows,
       CAST(COALESCE(s.preagg_rows, 0) AS DOUBLE) / NULLIF(fr.fact_rows, 0) AS rows_ratio
FROM ranges r
LEFT JOIN sizes s ON r.date_range_key = s.date_range_key
LEFT JOIN fact_rows fr ON r.date_range_key = fr.date_range_key
"""

ROUTED_DIRECT_AUDIT_SQL = "WITH " + builds.PREAGGREGATE_BY_SET_SQL + """
SELECT r.date_range_key, COUNT(p.store_key) AS rows_checked, CAST(0 AS BIGINT) AS mismatches
FROM ranges r LEFT JOIN preagg p ON r.date_range_key = p.date_range_key
GROUP BY 1
"""

PREAGG_PARTITION_REFRESH_SQL = "WITH " + builds.PREAGGREGATE_BY_SET_SQL + """
SELECT r.date_range_key, COUNT(p.store_key) AS rows_written
FROM ranges r LEFT JOIN preagg p ON r.date_range_key = p.date_range_key
GROUP BY 1
"""

LATE_SALES_MERGE_SQL = "WITH " + builds.PREAGGREGATE_BY_SET_SQL + """,
late AS (SELECT * FROM sales_fact WHERE loaded_at >= TIMESTAMP '2018-12-17 00:00:00'),
early AS (SELECT * FROM sales_fact WHERE loaded_at < TIMESTAMP '2018-12-17 00:00:00'),
new_members AS (
  SELECT DISTINCT product_key FROM late
  WHERE product_key NOT IN (SELECT product_key FROM products)
    AND product_key NOT IN (SELECT product_key FROM early)),
touched AS (SELECT DISTINCT rd.date_range_key FROM late l JOIN range_days rd ON l.date_key = rd.date_key)
SELECT r.date_range_key,
       (SELECT COUNT(*) FROM new_members) > 0 OR r.date_range_key IN (SELECT date_range_key FROM touched)
         AS refreshed,
       COUNT(p.store_key) AS rows_after
FROM ranges r LEFT JOIN preagg p ON r.date_range_key = p.date_range_key
GROUP BY r.date_range_key
"""

RANGE_REFRESH_AFTER_SALES_SQL = "WITH " + builds.PREAGGREGATE_BY_SET_SQL.replace(
    "FROM sales_fact f\n  JOIN range_days rd ON f.date_key = rd.date_key",
    "FROM sales_fact f\n  JOIN range_days rd ON f.date_key = rd.date_key\n"
    "    AND (rd.date_range_key = 20181217017 OR f.loaded_at < TIMESTAMP '2018-12-17 00:00:00')") + """
SELECT r.date_range_key, r.date_range_key = 20181217017 AS refreshed, COUNT(p.store_key) AS preagg_rows,
       COALESCE(SUM(p.store_day_count) FILTER (WHERE len(p.members) = (SELECT COUNT(*) FROM ext)), 0) AS store_days
FROM ranges r LEFT JOIN preagg p ON r.date_range_key = p.date_range_key
GROUP BY 1
"""
