"""Seeded random selections: the routed answer always equals the direct count."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from distinctstar.operators import star as st
from distinctstar.plans import reports, routed

GROUPINGS = [(), (("product", "subcategory_code"),), (("product", "color"),), (("date", "month_number"),),
             (("product", "category_code"), ("store", "country"))]


def _case(seed: int):
    rng = random.Random(seed)
    filters = {}
    kind = rng.choice(["ytd", "month", "window", "year"])
    if kind == "ytd":
        filters[("date", "ytd_flag")] = F.col("ytd_flag")
    elif kind == "month":
        filters[("date", "calendar_year")] = F.col("calendar_year") == rng.choice([2017, 2018])
        filters[("date", "month_number")] = F.col("month_number") == rng.randint(1, 12)
    elif kind == "window":
        start = dt.date(2018, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        end = start + dt.timedelta(days=rng.randint(0, 60))
        filters[("date", "full_date")] = F.col("full_date").between(F.lit(start), F.lit(end))
    else:
        filters[("date", "calendar_year")] = F.col("calendar_year") == rng.choice([2016, 2017, 2018])
    choice = rng.choice(["none", "greys", "finished", "category"])
    if choice == "greys":
        filters[("product", "color")] = F.col("color").isin("Black", "Grey")
    elif choice == "finished":
        filters[("product", "finished_goods_flag")] = F.col("finished_goods_flag")
    elif choice == "category":
        filters[("product", "category_code")] = F.col("category_code") == rng.randint(1, 5)
    if rng.random() < 0.3:
        filters[("store", "same_store_flag")] = F.col("same_store_flag")
    if rng.random() < 0.2:
        filters[("territory", "territory_key")] = F.col("territory_key") == rng.randint(1, 11)
    return list(rng.choice(GROUPINGS)), filters


@pytest.mark.parametrize("seed", range(8))
def test_routed_equals_direct(spark, sf001, seed):
    by, filters = _case(seed)
    routed_star = routed.RoutedStar(spark, sf001)
    measure = st.store_days(routed=True)
    got = routed_star.summarize(by, [measure], filters, {"hit": measure}).collect()
    direct = st.summarize(reports.direct_star(spark, sf001), by, [st.store_days()], filters).collect()
    cells = [c for _, c in by]

    def key(row):
        return tuple(row[c] for c in cells)

    assert {key(r): r["store_day_count"] for r in got} == {key(r): r["store_day_count"] for r in direct}
    if ("territory", "territory_key") in filters:
        assert not any(r["hit"] for r in got)
