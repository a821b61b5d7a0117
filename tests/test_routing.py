"""Routed store days equal the direct count, and hits read no fact rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from distinctstar.operators import star as st
from distinctstar.plans import reports, routed
from distinctstar.plans.bundle import current_lookups
from distinctstar.plans.reports import ytd



def _direct(spark, source_dir, by, filters):
    star = reports.direct_star(spark, source_dir)
    return st.summarize(star, by, [st.store_days()], filters)


def _as_dict(df, keys, value="store_day_count"):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_flagship_hits_every_cell_without_reading_the_fact(spark, sf001):
    df = routed.flagship_ytd_store_days_routed(spark, sf001)
    rows = df.collect()
    assert rows and all(r["hit"] for r in rows)
    assert not any("fact" in path.rsplit("/", 2)[-2] for path in df.inputFiles())
    direct = _as_dict(_direct(spark, sf001, [("product", "subcategory_code")], ytd()), ["subcategory_code"])
    assert {(r["subcategory_code"],): r["store_day_count"] for r in rows} == direct


def test_store_filters_and_groups_still_hit(spark, sf001):
    df = routed.routed_hit_by_store(spark, sf001)
    rows = df.collect()
    assert rows and all(r["hit"] for r in rows)
    filters = dict(ytd())
    filters[("store", "same_store_flag")] = F.col("same_store_flag")
    direct = st.summarize(
        reports.direct_star(spark, sf001),
        [("store", "country"), ("product", "category_code")],
        [st.store_days()],
        {**filters, ("store", "store_key"): F.col("store_key").isNotNull()},
    )
    assert _as_dict(df, ["country", "category_code"]) == _as_dict(direct, ["country", "category_code"])


def test_mixed_result_hits_only_stored_months(spark, sf001):
    rows = routed.routed_mixed(spark, sf001).collect()
    assert {r["month_number"] for r in rows if r["hit"]} == {9, 10, 11}
    direct = _direct(spark, sf001, [("date", "month_number")], {("date", "calendar_year"): F.col("calendar_year") == 2018})
    assert {(r["month_number"],): r["store_day_count"] for r in rows} == _as_dict(direct, ["month_number"])


def test_multiselect_and_product_line(spark, sf001):
    multi = routed.routed_hit_multiselect(spark, sf001).collect()
    assert multi and all(r["hit"] for r in multi)
    filters = {**ytd(), ("product", "color"): F.col("color").isin("Black", "Grey")}
    direct = _direct(spark, sf001, [("product", "subcategory_code")], filters)
    assert {(r["subcategory_code"],): r["store_day_count"] for r in multi} == _as_dict(direct, ["subcategory_code"])
    lines = routed.routed_miss_products(spark, sf001)
    direct_lines = _direct(spark, sf001, [("product", "product_line")], ytd())
    assert _as_dict(lines, ["product_line"]) == _as_dict(direct_lines, ["product_line"])


def test_every_stored_range_by_category_hits_and_equals_direct(spark, sf001):
    out = routed.store_day_count_routed(spark, sf001).collect()
    assert out and all(r["hit"] for r in out)
    lookups = current_lookups(spark, sf001)
    for rng in lookups.ranges.collect():
        days = {("date", "date_key"): F.col("date_key").between(rng["min_date_key"], rng["max_date_key"])}
        direct = _as_dict(_direct(spark, sf001, [("product", "category_code")], days), ["category_code"])
        got = {(r["category_code"],): r["store_day_count"] for r in out if r["date_range_key"] == rng["date_range_key"]}
        assert got == direct


def test_hierarchy_levels_count_afresh(spark, sf001):
    rows = routed.hierarchy_model_colors(spark, sf001).collect()
    assert all(r["hit"] for r in rows)
    total = [r for r in rows if r["level"] == "all"]
    direct_total = _direct(spark, sf001, [], ytd()).collect()[0]["store_day_count"]
    assert len(total) == 1 and total[0]["store_day_count"] == direct_total
    colors = {r["color"]: r["store_day_count"] for r in rows if r["level"] == "color"}
    direct = _as_dict(_direct(spark, sf001, [("product", "color")], ytd()), ["color"])
    assert {(k,): v for k, v in colors.items()} == direct


def test_dashboard_equals_direct_measures(spark, sf001):
    dash = {(r["category_code"], r["country"]): r for r in routed.yoy_dashboard(spark, sf001).collect()}
    direct = _direct(spark, sf001, [("product", "category_code"), ("store", "country")], ytd())
    for r in direct.collect():
        assert dash[(r["category_code"], r["country"])]["cur_store_days"] == r["store_day_count"]
