"""Measures, routing and logged selections over a small star that the tests make up."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from distinctstar.functions.keys import member_checksum
from distinctstar.operators import star as st
from distinctstar.operators.routing import StarRouter
from distinctstar.plans import hierarchies, maintenance
from distinctstar.sources.schemas import SOURCE_SCHEMAS

DAYS = [dt.date(2018, 1, 30) + dt.timedelta(n) for n in range(6)]
PRODUCTS = {1: "red", 2: "blue", 3: "red"}
#: (store_key, day number, product_key, territory_key)
SALES = [
    (10, 0, 1, 1), (10, 0, 2, 1), (10, 1, 1, 2), (11, 1, 3, 2), (11, 2, 2, None), (12, 2, 1, 1), (12, 3, 3, 1),
    (10, 4, 2, 2), (10, 5, 1, 1), (10, 5, 1, 1), (11, 5, 2, 2),
]


def _key(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def star(spark):
    fact = spark.createDataFrame(
        [(s, _key(DAYS[d]), p, t, 2, 5.0, s * 10**8 + _key(DAYS[d])) for s, d, p, t in SALES],
        "store_key long, date_key long, product_key long, territory_key long, order_quantity int, "
        "extended_amount double, store_date long",
    ).withColumn("extended_amount", F.col("extended_amount").cast("decimal(19,4)"))
    products = spark.createDataFrame(
        [(k, c, "m", "s", "c", "l", 1, 1, True) for k, c in PRODUCTS.items()],
        "product_key long, color string, model_name string, subcategory string, category string, "
        "product_line string, subcategory_code int, category_code int, finished_goods_flag boolean",
    )
    calendar = spark.createDataFrame([(_key(d), d.month) for d in DAYS], "date_key long, month_number int")
    territories = spark.createDataFrame([(1, "north"), (2, "south")], "territory_key long, territory_group string")
    return st.Star(fact, products, calendar, territories=territories)


def test_store_days_by_territory_are_counted_from_the_fact(star):
    router = StarRouter(SimpleNamespace(products=star.products))
    measure = st.store_days(routed=True)
    got = st.summarize(star, [("territory", "territory_group")], [measure], None, router, {"hit": measure}, ordered=True)
    expected = {}
    for store, day, _, territory in SALES:
        expected.setdefault({1: "north", 2: "south"}.get(territory), set()).add((store, day))
    assert [tuple(r) for r in got.select("territory_group", "store_day_count", "hit").collect()] == [
        (group, len(expected[group]), False) for group in (None, "north", "south")
    ]


def test_drill_counts_afresh_at_each_level(star):
    got = st.drill(star, [("date", "month_number"), ("product", "color")], [st.store_days(), st.sales_quantity()])
    expected = {}
    for store, day, product, _ in SALES:
        month, color = DAYS[day].month, PRODUCTS[product]
        for cell in (("all", None, None), ("month_number", month, None), ("color", month, color)):
            expected.setdefault(cell, []).append((store, day))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == {
        cell: (len(set(found)), 2 * len(found)) for cell, found in expected.items()
    }


def test_a_store_selling_daily_is_shuffled_once_a_month(spark):
    sales = spark.range(0, 3000, 1, 1).select(
        F.lit(1).cast("long").alias("product_key"), (20180101 + F.col("id") % 30).cast("int").alias("date_key"),
        F.floor(F.col("id") / 30).alias("store_key"), F.lit(1).cast("long").alias("order_quantity"),
        F.lit(2).cast("decimal(19,4)").alias("extended_amount")
    ).withColumn("store_date", F.col("store_key") * 100000000 + F.col("date_key"))
    days = spark.range(30).select((20180101 + F.col("id")).cast("int").alias("date_key"))
    star = st.Star(fact=sales, products=spark.createDataFrame([(1, "red")], "product_key long, color string"), calendar=days)
    counted = st.summarize(star, [("product", "color")], [st.store_days()])
    assert [tuple(r) for r in counted.collect()] == [("red", 3000)]
    assert 0 < max(plan_metrics(counted, "shuffleRecordsWritten")) <= 100


def test_the_audit_shuffles_months_not_days_per_product_set(spark, monkeypatch):
    sold = spark.range(60).select(
        F.lit(1).cast("long").alias("product_key"), (20180101 + F.col("id") % 30).cast("int").alias("date_key"), F.floor(F.col("id") / 30).alias("store_key"))
    stored = [(store, 7, s, 29 if (store, s) == (1, 3) else 30) for store in (0, 1) for s in range(20)]
    lookups = SimpleNamespace(
        fact=sold, bridge=spark.range(20).select(F.lit(1).cast("long").alias("product_key"), F.col("id").alias("signature_key")),
        ranges=spark.createDataFrame([(7, 20180101, 20180131)], "date_range_key long, min_date_key int, max_date_key int"),
        preaggregate=spark.createDataFrame(stored, "store_key long, date_range_key long, signature_key long, store_day_count long"))
    monkeypatch.setattr(maintenance, "current_lookups", lambda *_: lookups)
    audit = maintenance.routed_direct_audit(spark, "")
    assert [tuple(r) for r in audit.collect()] == [(7, 40, 1)]
    assert 0 < sum(plan_metrics(audit, "shuffleRecordsWritten")) < 300


def test_levels_of_a_hierarchy_are_counted_where_the_sales_lie(spark, monkeypatch):
    sold = spark.range(300).select(
        (F.col("id") % 10).alias("product_key"), (20180101 + F.floor(F.col("id") / 10)).cast("int").alias("date_key"), F.lit(1).cast("long").alias("store_key"),
        F.lit(1).cast("long").alias("order_quantity"), F.lit(2).cast("decimal(19,4)").alias("extended_amount")
    ).withColumn("store_date", F.col("store_key") * 100000000 + F.col("date_key"))
    products = spark.range(10).select(F.col("id").alias("product_key"), *[F.concat(F.lit(c), "id").alias(c) for c in ("category", "subcategory", "color", "model_name")])
    days = spark.range(30).select(
        (20180101 + F.col("id")).cast("int").alias("date_key"), F.lit(2018).alias("calendar_year"), F.lit("January").alias("month_name"), F.lit(1).alias("month_number"))
    monkeypatch.setattr(hierarchies, "direct_star", lambda *_: st.Star(fact=sold, products=products, calendar=days))
    report = hierarchies.hierarchy_report(spark, "")
    assert {(r["level"], r["store_day_count"]) for r in report.collect()} == {(0, 30), (1, 30), (2, 30)}
    assert 0 < max(plan_metrics(report, "shuffleRecordsWritten")) <= 300


def test_lines_of_a_large_store_do_not_meet_its_account(spark, monkeypatch):
    line = {"order_number": F.col("id").cast("string"), "store_key": F.col("id") % 1 + 1, "product_key": F.col("id") % 1 + 1, "date_key": F.lit(20180101),
            "loaded_at": F.lit("2018-01-02").cast("timestamp"), "territory_key": F.lit(1)}
    tables = {"sales_fact": spark.range(300).select(*[line.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["sales_fact"]])}
    for name, key in (("products", "product_key"), ("customer_accounts", "customer_key"), ("sales_territories", "territory_key")):
        tables[name] = spark.range(1, 2).select(F.col("id").alias(key))
    monkeypatch.setattr(maintenance, "Sources", lambda *_: SimpleNamespace(sales=lambda: tables["sales_fact"], table=tables.get))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = maintenance.fact_quality_report(spark, "")
        assert [tuple(r)[1:] for r in report.collect()] == [(300, 0, 0, 0, 0, 0, 0, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(n >= 300 for n in plan_metrics(report, "shuffleRecordsWritten")) == 2


def plan_metrics(df, name):
    """The values of a metric over the operators of a collected frame's final plan."""
    found = []

    def visit(plan):
        kind = plan.getClass().getSimpleName()
        if plan.metrics().contains(name):
            found.append(plan.metrics().apply(name).value())
        if kind == "AdaptiveSparkPlanExec":
            visit(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            visit(plan.plan())
        for i in range(plan.children().size()):
            visit(plan.children().apply(i))

    visit(df._jdf.queryExecution().executedPlan())
    return found
