"""A hand-computed star: six products and ten sale lines with known answers.

The rows are made up for the test.  Products 1, 2, 20, 21 (model A) and
1, 9, 13, 21 have equal count, min, max, key sum and checksum sum, so they
only differ by content.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from distinctstar.operators import star as st
from distinctstar.plans import reports, routed
from distinctstar.sources.schemas import SOURCE_SCHEMAS

PRODUCTS = [
    # product_key, color, model_name, finished_goods_flag, subcategory_key
    (1, "Black", "A", True, 110),
    (2, "Black", "A", True, 110),
    (9, "Grey", "B", True, 120),
    (13, "Red", None, False, 120),
    (20, "Red", "A", True, 130),
    (21, "Grey", "A", True, 140),
]
SUBCATEGORIES = [(110, 10, "Ten", 1), (120, 20, "Twenty", 1), (130, 30, "Thirty", 2), (140, 40, "Forty", 2)]
CATEGORIES = [(1, 1, "One"), (2, 2, "Two")]
SALES = [
    # store_key, date_key, product_key, territory_key, quantity, amount
    (1, 20181201, 1, 1, 1, 10),
    (1, 20181201, 2, 2, 2, 20),
    (1, 20181201, 9, 1, 1, 30),
    (2, 20181217, 1, 1, 1, 30),
    (2, 20181218, 1, 1, 1, 99),
    (2, 20181005, 13, 2, 1, 50),
    (1, 20180101, 2, 1, 1, 30),
    (2, 20180202, 2, 1, 1, 30),
    (1, 20171201, 1, 1, 1, 20),
    (1, 20170301, 20, 1, 1, 40),
]


def _write(spark, folder, name, rows):
    schema = SOURCE_SCHEMAS[name]
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _tables(spark, folder, sales):
    loaded = dt.datetime(2019, 1, 1)
    _write(spark, folder, "products", [
        (k, f"P{k}", f"Product {k}", fg, c, 1, "NA", None, m, sk, None) for k, c, m, fg, sk in PRODUCTS
    ])
    _write(spark, folder, "product_subcategories", SUBCATEGORIES)
    _write(spark, folder, "product_categories", CATEGORIES)
    _write(spark, folder, "sales_territories", [(1, 1, "R1", "C1", "G1"), (2, 2, "R2", "C2", "G2")])
    _write(spark, folder, "geographies", [(1, "City", "ST", "State", "CC", "Country")])
    _write(spark, folder, "customer_accounts", [
        (k, f"CA{k:010d}", 1, "F", "Ann", 1, loaded) for k in (1, 2)
    ])
    _write(spark, folder, "sales_fact", [
        (f"SO{i:010d}", 1, p, d, s, t, q, None, decimal.Decimal(a), loaded)
        for i, (s, d, p, t, q, a) in enumerate(sales)
    ])


@pytest.fixture(scope="module")
def star_dir(spark):
    folder = tempfile.mkdtemp(prefix="fixture-star-")
    _tables(spark, folder, SALES)
    return folder


def _routed_days(spark, folder, filters, by=()):
    routed_star = routed.RoutedStar(spark, folder)
    measure = st.store_days(routed=True)
    out = routed_star.summarize(list(by), [measure], {**reports.ytd(), **filters}, {"hit": measure})
    return [(r["store_day_count"], r["hit"]) for r in out.collect()]


def test_measures_by_subcategory(spark, star_dir):
    days = {r["subcategory_code"]: r["store_day_count"]
            for r in reports.ytd_store_days_by_subcategory(spark, star_dir).collect()}
    assert days == {10: 4, 20: 2}
    cur = {r[0]: r[1] for r in reports.amount_per_store_day_ytd(spark, star_dir).collect()}
    prior = {r[0]: r[1] for r in reports.amount_per_store_day_prior_ytd(spark, star_dir).collect()}
    delta = {r[0]: r[1] for r in reports.amount_per_store_day_delta(spark, star_dir).collect()}
    change = {r[0]: r[1] for r in reports.yoy_change_by_subcategory(spark, star_dir).collect()}
    assert cur == {10: 30.0, 20: 40.0}
    assert prior == {10: 20.0, 30: 40.0}
    assert delta == {10: 10.0, 20: 40.0, 30: -40.0}
    assert change == {10: 0.5, 30: -1.0}
    routed_change = {r[0]: r[1] for r in routed.amount_per_store_day_pct_change_routed(spark, star_dir).collect()}
    assert routed_change == change


def test_grand_total_is_counted_not_summed(spark, star_dir):
    assert _routed_days(spark, star_dir, {}) == [(5, True)]


def test_store_filter_hits_and_territory_filter_misses(spark, star_dir):
    assert _routed_days(spark, star_dir, {("store", "store_key"): F.col("store_key") == 1}) == [(2, True)]
    assert _routed_days(spark, star_dir, {("territory", "territory_key"): F.col("territory_key") == 2}) == [(2, False)]


def test_sets_with_equal_summaries_are_told_apart(spark, star_dir):
    model_a = {("product", "model_name"): F.col("model_name") == "A"}
    assert _routed_days(spark, star_dir, model_a) == [(4, True)]
    listed = {("product", "product_key"): F.col("product_key").isin(1, 9, 13, 21)}
    assert _routed_days(spark, star_dir, listed) == [(3, False)]


def test_a_month_inside_the_year_matches_a_stored_month(spark, star_dir):
    october = {("date", "month_number"): F.col("month_number") == 10}
    assert _routed_days(spark, star_dir, october) == [(1, True)]
    february = {("date", "month_number"): F.col("month_number") == 2}
    assert _routed_days(spark, star_dir, february) == [(1, False)]


def test_unknown_product_becomes_a_blank_member(spark):
    folder = tempfile.mkdtemp(prefix="fixture-star-")
    _tables(spark, folder, SALES + [(3, 20180601, 999, 1, 1, 10)])
    assert _routed_days(spark, folder, {}) == [(6, True)]
    by_code = {r["subcategory_code"]: (r["store_day_count"], r["hit"])
               for r in routed.flagship_ytd_store_days_routed(spark, folder).collect()}
    assert by_code == {10: (4, True), 20: (2, True), None: (1, True)}
