"""Stored sale days, versions made from others, derived periods and customer counts against SQL over the sources."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from distinctstar.operators.calendar import range_sum
from distinctstar.operators.dimensions import amplify_fact
from distinctstar.plans import (
    derived_periods,
    reports,
    routed,
)
from distinctstar.plans.bundle import current_lookups
from distinctstar.sources.imports import FileImport


def test_periods_are_sums_and_differences_of_ranges():
    day = lambda month, d: dt.date(2018, month, d)
    ranges = [(1, day(1, 1), day(12, 17)), (2, day(12, 1), day(12, 17)), (3, day(9, 1), day(11, 30)), (4, day(10, 1), day(10, 31))]
    members = {key: {first + dt.timedelta(n) for n in range((last - first).days + 1)} for key, first, last in ranges}
    edges = sorted({first for _, first, _ in ranges} | {last + dt.timedelta(1) for *_, last in ranges})
    for first, after in itertools.combinations(edges, 2):
        found = range_sum(ranges, first, after - dt.timedelta(1))
        if found is not None:
            for n in range(365):
                date = dt.date(2018, 1, 1) + dt.timedelta(n)
                assert sum(sign for key, sign in found.items() if date in members[key]) == (first <= date < after)
    assert range_sum(ranges, day(1, 1), day(8, 31)) == {1: 1, 2: -1, 3: -1}
    assert range_sum(ranges, day(1, 1), day(11, 15)) is None


def test_periods_without_stored_ranges_come_from_the_fact(spark, odd):
    lookups = current_lookups(spark, odd)
    first, last = dt.date(2018, 2, 3), dt.date(2018, 3, 9)
    found = derived_periods.store_days_in_windows(lookups, {0: (first, last)}, "category_code")
    direct = lookups.fact.where("date_key BETWEEN 20180203 AND 20180309").join(lookups.products, "product_key").groupBy(
        "category_code").agg(F.count_distinct("store_date"))
    assert {tuple(r)[1:] for r in found.collect()} == set(map(tuple, direct.collect()))


def test_import_follows_new_rewritten_and_missing_files(spark, tmp_path):
    source, schema = tmp_path / "new files", spark.createDataFrame([], "n int").schema
    staging = FileImport(spark, str(tmp_path / "staging"), schema)

    def deliver(name, *numbers):
        spark.createDataFrame([(n,) for n in numbers], schema).coalesce(1).write.mode("overwrite").parquet(str(source / name))

    def run():
        return {tuple(r) for r in staging.run(str(source)).collect()}, sorted(r["n"] for r in staging.read().collect())

    deliver("a", 1, 1)
    deliver("b c+1", 2)
    assert run() == ({("a", "new", 2), ("b c+1", "new", 1)}, [1, 1, 2])
    deliver("d")
    deliver("a", 3)
    assert run() == ({("a", "replaced", 1), ("b c+1", "unchanged", 0), ("d", "new", 0)}, [2, 3])
    (source / "a").rename(tmp_path / "withdrawn")
    assert run() == ({("b c+1", "unchanged", 0), ("d", "unchanged", 0)}, [2])


def test_amplified_quantities_and_amounts(spark):
    orders = spark.createDataFrame(
        [(376, 1, 5, 3, "2.5000"), (377, 2, None, 3, "2.5000"), (400, 2, 5, -3, "0.0101")],
        "product_key long, customer_key long, territory_key long, order_quantity long, unit_price string",
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(19,4)"))
    days = {dt.date(2017, 12, 31): False, dt.date(2018, 1, 1): True}
    found = amplify_fact(orders, 10, *days)
    expected = set()
    for product, customer, territory, quantity, price in map(tuple, orders.collect()):
        for day, late in days.items():
            for replica in (1, 2, 3):
                amplified = int(quantity * replica * (1.6 if late and product > 376 else 1))
                expected.add((product, int(f"{day:%Y%m%d}"), customer + 10 * (replica - 1), territory, amplified, price * amplified))
    columns = ["product_key", "date_key", "store_key", "territory_key", "order_quantity", "extended_amount"]
    assert found.count() == len(expected) and {tuple(r) for r in found.select(columns).collect()} == expected


def test_preview_shows_rows_of_the_fact(spark, odd):
    shown, sales = reports.fact_preview(spark, odd), spark.read.parquet(f"{odd}/sales_fact.parquet")
    assert shown.count() == min(100, sales.count()) and shown.exceptAll(sales).count() == 0
