"""Calendar, report-period flags and the named date ranges that are pre-aggregated."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distinctstar.functions.keys import date_key, date_of_key

# The six report-period flags, in the order the calendar carries them.
FLAG_COLUMNS = (
    "ytd_flag",
    "prior_ytd_flag",
    "mtd_flag",
    "prior_mtd_flag",
    "completed_three_months_flag",
    "prior_completed_three_months_flag",
)

# Named date ranges built from each flag, and the prefixes of the per-month ranges.
FLAG_RANGE_NAMES = {
    "ytd_flag": "YTD",
    "prior_ytd_flag": "PriorYTD",
    "mtd_flag": "MTD",
    "prior_mtd_flag": "PriorMTD",
    "completed_three_months_flag": "CompletedThreeMonths-Total",
    "prior_completed_three_months_flag": "PriorCompletedThreeMonths-Total",
}
MONTH_RANGE_PREFIXES = {
    "completed_three_months_flag": "CompletedThreeMonths-",
    "prior_completed_three_months_flag": "PriorCompletedThreeMonths-",
}

DEFAULT_AS_OF = dt.date(2018, 12, 17)


def one_year_earlier(day: dt.date) -> dt.date:
    try:
        return day.replace(year=day.year - 1)
    except ValueError:  # February 29 has no twin a year earlier
        return day.replace(year=day.year - 1, day=28)


def month_start(day: dt.date, months_back: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) - months_back
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class PeriodWindows:
    """Inclusive first and last days of the six report periods for an as-of day."""

    as_of: dt.date

    def windows(self) -> dict[str, tuple[dt.date, dt.date]]:
        a = self.as_of
        ytd = (dt.date(a.year, 1, 1), a)
        mtd = (dt.date(a.year, a.month, 1), a)
        three = (month_start(a, 3), month_start(a, 0) - dt.timedelta(days=1))

        def prior(window: tuple[dt.date, dt.date]) -> tuple[dt.date, dt.date]:
            return one_year_earlier(window[0]), one_year_earlier(window[1])

        return {
            "ytd_flag": ytd,
            "prior_ytd_flag": prior(ytd),
            "mtd_flag": mtd,
            "prior_mtd_flag": prior(mtd),
            "completed_three_months_flag": three,
            "prior_completed_three_months_flag": prior(three),
        }


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """The integers 1..n, each once; no rows when n < 1."""
    return spark.range(1, max(int(n), 0) + 1).select(F.col("id").alias("n"))


def sale_year_bounds(fact: DataFrame, day_key: str = "date_key") -> tuple[dt.date, dt.date]:
    """January 1 of the earliest and December 31 of the latest year with a sale.

    Keys that are not days are passed over.  A two-value aggregate over one
    column; the result is two scalars.
    """
    row = fact.where(date_of_key(F.col(day_key)).isNotNull()).agg(F.min(day_key).alias("lo"), F.max(day_key).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the fact has no dated rows to span a calendar")
    return dt.date(int(row["lo"]) // 10000, 1, 1), dt.date(int(row["hi"]) // 10000, 12, 31)


def period_flag_columns(as_of: dt.date, day: str | Column = "full_date") -> dict[str, Column]:
    d = F.col(day) if isinstance(day, str) else day
    return {
        flag: d.between(F.lit(lo), F.lit(hi))
        for flag, (lo, hi) in PeriodWindows(as_of).windows().items()
    }


def calendar(
    spark: SparkSession,
    first_day: dt.date,
    last_day: dt.date,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` with names, numbers and flags.

    Weekdays count Sunday as 1; names are full English names.
    """
    days = (last_day - first_day).days + 1
    base = spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("full_date")
    )
    return base.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofweek("full_date").alias("day_number_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.month("full_date").alias("month_number"),
        F.year("full_date").alias("calendar_year"),
        *[expr.alias(flag) for flag, expr in period_flag_columns(as_of).items()],
    )


def calendar_for_fact(
    spark: SparkSession,
    fact: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """The calendar spanning the sale years of ``fact`` unless bounds are given."""
    if first_day is None or last_day is None:
        lo, hi = sale_year_bounds(fact)
        first_day = first_day or lo
        last_day = last_day or hi
    return calendar(spark, first_day, last_day, as_of)


def sort_positions(cal: DataFrame) -> DataFrame:
    """Display position of weekday and month names, taken from their companion numbers."""
    days = cal.groupBy(F.col("day_name").alias("label")).agg(
        F.min("day_number_of_week").alias("position")
    )
    months = cal.groupBy(F.col("month_name").alias("label")).agg(
        F.min("month_number").alias("position")
    )
    return days.select(F.lit("day").alias("kind"), "label", "position").unionByName(
        months.select(F.lit("month").alias("kind"), "label", "position")
    )


def month_ranges(cal: DataFrame) -> DataFrame:
    """Each three-month period split into months ranked from the latest (1) backwards."""
    parts = []
    for flag, prefix in MONTH_RANGE_PREFIXES.items():
        parts.append(
            cal.where(F.col(flag)).select(
                "date_key", "calendar_year", "month_number", F.lit(prefix).alias("prefix")
            )
        )
    days = parts[0].unionByName(parts[1])
    rank_window = Window.partitionBy("prefix").orderBy(
        F.col("calendar_year").desc(), F.col("month_number").desc()
    )
    ranked = days.withColumn("month_rank", F.dense_rank().over(rank_window).cast("int"))
    return ranked.select(
        "date_key",
        "month_rank",
        F.concat(F.col("prefix"), F.col("month_rank").cast("string")).alias("date_range_name"),
    )


def range_members(cal: DataFrame) -> DataFrame:
    """(day, range name) rows of the twelve named ranges before identical ranges collapse."""
    flagged = cal.select(
        "date_key",
        F.explode(
            F.array_compact(
                F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in FLAG_RANGE_NAMES.items()])
            )
        ).alias("date_range_name"),
    )
    return flagged.unionByName(month_ranges(cal).select("date_key", "date_range_name"))


class RangeDefinitionError(ValueError):
    """A named range has gaps, or two different ranges share one key."""


def range_dimension(members: DataFrame) -> DataFrame:
    """One row per distinct day set: first day, last day, day count and key.

    The key is ``last day × 1000 + day count``.  Identical day sets collapse to
    the row of the greatest name.  A set with a gap, or a key shared by two
    different sets, fails the build, because a stored range must be identified
    by its first day, last day and day count alone.
    """
    per_name = members.groupBy("date_range_name").agg(
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
        F.count_distinct("date_key").alias("day_count"),
    )
    span = F.datediff(date_of_key("max_date_key"), date_of_key("min_date_key")) + F.lit(1)
    gaps = per_name.where(F.col("day_count") != span).select("date_range_name").collect()
    if gaps:
        raise RangeDefinitionError(f"ranges with gaps: {sorted(r[0] for r in gaps)}")
    collapsed = per_name.groupBy("min_date_key", "max_date_key", "day_count").agg(
        F.max("date_range_name").alias("date_range_name")
    )
    keyed = collapsed.select(
        (F.col("max_date_key").cast("long") * 1000 + F.col("day_count")).alias("date_range_key"),
        F.col("min_date_key").cast("int").alias("min_date_key"),
        F.col("max_date_key").cast("int").alias("max_date_key"),
        F.col("day_count").cast("int").alias("day_count"),
        "date_range_name",
    )
    repeated = keyed.groupBy("date_range_key").count().where(F.col("count") > 1).collect()
    if repeated:
        raise RangeDefinitionError(f"repeated range keys: {sorted(r[0] for r in repeated)}")
    return keyed


def range_days(ranges: DataFrame) -> DataFrame:
    """(date_key, date_range_key) for every day inside each stored range.

    Stored ranges have no gaps, so their days are the sequence from the first
    to the last day.
    """
    return ranges.select(
        "date_range_key",
        F.explode(F.sequence(date_of_key("min_date_key"), date_of_key("max_date_key"))).alias("day"),
    ).select(date_key("day").alias("date_key"), "date_range_key")


def lookup_range(ranges: DataFrame, name: str) -> DataFrame:
    """First day, last day and key of the range named exactly ``name``; nulls when unknown."""
    return ranges.where(F.col("date_range_name") == F.lit(name)).agg(
        F.max("min_date_key").alias("min_date_key"),
        F.max("max_date_key").alias("max_date_key"),
        F.max("date_range_key").alias("date_range_key"),
    )


def range_sum(ranges: Iterable[tuple[int, dt.date, dt.date]], first: dt.date, last: dt.date) -> dict[int, int] | None:
    """Stored ranges whose days, added or taken away, are exactly those from ``first`` to ``last``.

    Each range (key, first day, last day) leads from its first day to the day
    after its last, or back when it is taken away.  The shortest way from
    ``first`` to the day after ``last`` is the answer: 1 or -1 for each key on
    it, or None if there is no way.
    """
    day = dt.timedelta(days=1)
    steps: dict[dt.date, list[tuple[dt.date, int, int]]] = {}
    for key, start, end in sorted(ranges):
        steps.setdefault(start, []).append((end + day, key, 1))
        steps.setdefault(end + day, []).append((start, key, -1))
    ways = {first: {}}
    waiting = deque([first])
    while waiting:
        at = waiting.popleft()
        for then, key, sign in steps.get(at, []):
            if then not in ways:
                ways[then] = {**ways[at], key: sign}
                waiting.append(then)
    return ways.get(last + day)
