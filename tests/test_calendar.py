"""Calendar flags, named ranges and their keys."""

from __future__ import annotations

import datetime as dt

import pytest

from distinctstar.operators import calendar as cal


def test_period_windows_early_in_the_year():
    w = cal.PeriodWindows(dt.date(2018, 1, 17)).windows()
    assert w["ytd_flag"] == w["mtd_flag"] == (dt.date(2018, 1, 1), dt.date(2018, 1, 17))
    assert w["completed_three_months_flag"] == (dt.date(2017, 10, 1), dt.date(2017, 12, 31))
    assert w["prior_ytd_flag"] == (dt.date(2017, 1, 1), dt.date(2017, 1, 17))
    assert w["prior_completed_three_months_flag"] == (dt.date(2016, 10, 1), dt.date(2016, 12, 31))


def test_leap_day_bound_becomes_february_28():
    w = cal.PeriodWindows(dt.date(2016, 2, 29)).windows()
    assert w["prior_ytd_flag"] == (dt.date(2015, 1, 1), dt.date(2015, 2, 28))


def test_range_keys_as_of_december(spark):
    c = cal.calendar(spark, dt.date(2013, 1, 1), dt.date(2018, 12, 31))
    assert c.count() == 2191
    ranges = {r["date_range_name"]: r["date_range_key"] for r in cal.range_dimension(cal.range_members(c)).collect()}
    assert sorted(ranges.values()) == sorted([
        20181217351, 20171217351, 20181217017, 20171217017, 20181130091, 20181130030,
        20181031031, 20180930030, 20171130091, 20171130030, 20171031031, 20170930030,
    ])
    assert ranges["PriorMTD"] == 20171217017
    row = cal.lookup_range(cal.range_dimension(cal.range_members(c)), "nope").collect()
    assert len(row) == 1 and row[0]["date_range_key"] is None


def test_identical_ranges_collapse_to_the_greatest_name(spark):
    c = cal.calendar(spark, dt.date(2013, 1, 1), dt.date(2018, 12, 31), as_of=dt.date(2018, 1, 17))
    names = {r["date_range_name"] for r in cal.range_dimension(cal.range_members(c)).collect()}
    assert "YTD" in names and "MTD" not in names


def test_range_with_a_gap_is_rejected(spark):
    members = spark.createDataFrame([(20180101, "R"), (20180103, "R")], "date_key int, date_range_name string")
    with pytest.raises(cal.RangeDefinitionError):
        cal.range_dimension(members)


def test_weekday_numbers_and_names(spark):
    row = cal.calendar(spark, dt.date(2018, 12, 17), dt.date(2018, 12, 17)).collect()[0]
    assert (row["day_number_of_week"], row["day_name"], row["month_name"]) == (2, "Monday", "December")


def test_a_collapsed_name_looks_up_as_nulls(spark):
    c = cal.calendar(spark, dt.date(2013, 1, 1), dt.date(2018, 12, 31), as_of=dt.date(2018, 1, 17))
    ranges = cal.range_dimension(cal.range_members(c))
    row = cal.lookup_range(ranges, "MTD").collect()
    assert len(row) == 1 and row[0]["date_range_key"] is None and row[0]["min_date_key"] is None
    ytd = cal.lookup_range(ranges, "YTD").collect()[0]
    assert (ytd["min_date_key"], ytd["max_date_key"], ytd["date_range_key"]) == (20180101, 20180117, 20180117017)
