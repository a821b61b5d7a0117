"""Signature identity on a hand-built product dimension, including equal five-number summaries."""

from __future__ import annotations

from distinctstar.operators import signatures as sig
from distinctstar.functions.keys import member_checksum


def _members(spark, groups):
    rows = [(g, "none", [g], k) for g, keys in groups.items() for k in keys]
    df = spark.createDataFrame(rows, "group_type string, variant string, group_value array<string>, product_key bigint")
    return df.withColumn("member_checksum", member_checksum("product_key"))


def test_equal_summaries_of_different_sets_stay_apart(spark):
    # {1, 2, 20, 21} and {1, 9, 13, 21} share count, min, max, key sum and checksum sum
    members = _members(spark, {"A": [1, 2, 20, 21], "B": [1, 9, 13, 21], "C": [21, 20, 2, 1]})
    summaries = sig.group_summaries(members)
    five = {tuple(r[c] for c in sig.FIVE) for r in summaries.collect()}
    assert five == {(4, 1, 21, 44, 131)}
    groups = sig.signature_keys(sig.assign_signatures(members, summaries))
    keys = {r["group_type"]: r["signature_key"] for r in groups.collect()}
    assert keys["A"] == keys["C"] != keys["B"]
    collisions = sig.signature_collisions(groups).collect()
    assert len(collisions) == 1 and collisions[0]["distinct_sets"] == 2


def test_bridge_reproduces_each_set(spark):
    members = _members(spark, {"A": [1, 2, 20, 21], "B": [1, 9, 13, 21], "D": [9]})
    groups = sig.signature_keys(sig.assign_signatures(members, sig.group_summaries(members)))
    bridge = sig.signature_bridge(members, groups).collect()
    by_key = {}
    for r in bridge:
        by_key.setdefault(r["signature_key"], set()).add(r["product_key"])
    assert sorted(map(sorted, by_key.values())) == [[1, 2, 20, 21], [1, 9, 13, 21], [9]]
    dim = sig.signature_dimension(groups).collect()
    assert len(dim) == 4 and sum(1 for r in dim if r["member_count"] is None) == 1


def test_checksum_does_not_overflow(spark):
    df = spark.createDataFrame([(4635,), (2**40 + 3,), (-5,)], "k bigint")
    got = [r[0] for r in df.select(member_checksum("k")).collect()]
    assert got == [(4635 * 4635 * 100) % 77, ((2**40 + 3) ** 2 * 100) % 77, (25 * 100) % 77]


def test_rollups_keep_null_and_dash_values_apart(spark):
    products = spark.createDataFrame(
        [(1, "Grey-Blue", "X", True, 1, "s", 1, "c"), (2, "Blue", "X-Grey", True, 1, "s", 1, "c"),
         (3, None, None, None, None, None, None, None)],
        "product_key bigint, color string, model_name string, finished_goods_flag boolean, "
        "subcategory_code int, subcategory string, category_code int, category string",
    )
    rows = sig.rollup_members(products).where("group_type = 'ModelName-Color'").collect()
    values = {r["product_key"]: tuple(r["group_value"]) for r in rows}
    assert values == {1: ("X", "Grey-Blue"), 2: ("X-Grey", "Blue"), 3: (None, None)}
    variants = sig.filter_variants(sig.rollup_members(products)).where("group_type = 'All'").collect()
    assert {(r["product_key"], r["variant"]) for r in variants} == {(1, "none"), (1, "FinishedGoods"),
                                                                   (2, "none"), (2, "FinishedGoods"), (3, "none")}
