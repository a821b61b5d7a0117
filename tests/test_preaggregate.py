"""The pre-aggregate against a brute-force count, and refreshes that leave other ranges alone; rows are made up."""

from __future__ import annotations

import random

import pytest

from distinctstar.operators import preaggregate as pre_ops
from distinctstar.operators.preaggregate import preaggregate
from distinctstar.plans.maintenance import RangePartitions

RANGES = [(1, 20180101, 20180315), (2, 20180228, 20180228), (3, 20171230, 20180102), (4, 20190101, 20190131)]
BRIDGE = [(p, s) for p in range(6) for s in range(4) if (p + s) % 3 or s == 0]


def sales(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    days = [20171229, 20171230, 20171231, 20180101, 20180102, 20180131, 20180228, 20180301, 20180315, 20180316]
    return [(rng.choice([1, 1, 1, 2, None]), rng.choice(days), rng.choice([*range(8), None])) for _ in range(n)]


def expected(rows: list[tuple]) -> dict[tuple, int]:
    days: dict[tuple, set] = {}
    for store, day, product in rows:
        for p, s in BRIDGE:
            for key, first, last in RANGES:
                if store is not None and p == product and first <= day <= last:
                    days.setdefault((store, key, s), set()).add(day)
    return {k: len(v) for k, v in days.items()}


@pytest.fixture(scope="module")
def lookups(spark):
    return (spark.createDataFrame(BRIDGE, "product_key long, signature_key long"),
            spark.createDataFrame(RANGES, "date_range_key long, min_date_key int, max_date_key int"))


def counted(df) -> dict[tuple, int]:
    return {(r["store_key"], r["date_range_key"], r["signature_key"]): r["store_day_count"] for r in df.collect()}


def test_counts_equal_brute_force(spark, lookups):
    rows = sales(1, 150)
    fact = spark.createDataFrame(rows, "store_key long, date_key int, product_key long")
    assert counted(preaggregate(fact, *lookups)) == expected(rows)
    assert preaggregate(fact, *lookups, range_keys=[]).isEmpty()


def test_new_sales_refresh_only_the_chosen_range(spark, lookups, tmp_path):
    parts = RangePartitions(spark, str(tmp_path / "parts"))
    old, new = sales(2, 20), sales(3, 100)
    path = str(tmp_path / "fact")
    spark.createDataFrame(old, "store_key long, date_key int, product_key long").write.parquet(path)
    assert parts.refresh(spark.read.parquet(path), *lookups, "sets") == [1, 2, 3, 4]
    spark.createDataFrame(new, "store_key long, date_key int, product_key long").write.mode("append").parquet(path)
    assert parts.refresh(spark.read.parquet(path), *lookups, "sets", [3]) == [3]
    before, after = expected(old), expected(old + new)
    assert counted(parts.read()) == {k: v for k, v in before.items() if k[1] != 3} | {k: v for k, v in after.items() if k[1] == 3}
    assert parts.refresh(spark.read.parquet(path), *lookups, "other sets", [3]) == [1, 2, 3, 4]


def test_stored_months_are_added_up_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(pre_ops, "MONTH_COUNTS_PER_TASK", 100)
    rows = [(month, store, 1, sets, month % 100) for month in (201801, 201802, 201803) for store in range(50) for sets in range(4)]
    added = pre_ops.added_stored_months(spark.createDataFrame(
        rows, "sale_month int, store_key long, date_range_key long, signature_key long, store_day_count long"))
    assert counted(added) == {(store, 1, sets): 6 for store in range(50) for sets in range(4)}
    assert added.rdd.getNumPartitions() == 7
