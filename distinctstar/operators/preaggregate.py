"""The store-day pre-aggregate: distinct days per (store, date range, product set)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distinctstar.functions.keys import date_of_key
from distinctstar.operators.calendar import range_days
from distinctstar.operators.star import BROADCAST_ROW_LIMIT

PREAGGREGATE_COLUMNS = ("store_key", "date_range_key", "signature_key", "store_day_count")

# Products whose lists of sets are broadcast; the lists of more products are joined by a shuffle.
BROADCAST_PRODUCT_LIMIT = 500_000
# Sale-day rows that one task fans out to product sets.  A store with more of them is spread over tasks.
SALE_DAYS_PER_TASK = 100_000
# Counts of single months that one task adds up.
MONTH_COUNTS_PER_TASK = 1_000_000


def day_bounds(ranges: DataFrame) -> tuple[int, int] | None:
    """First and last day over all ranges; a two-value aggregate of a small table."""
    row = ranges.agg(F.min("min_date_key").alias("lo"), F.max("max_date_key").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """A broadcast hint for a stored table of bounded size; Spark joins a larger one by a shuffle."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROW_LIMIT else stored


def month_of(day_key: str) -> Column:
    return F.floor(F.col(day_key) / 100).cast("int").alias("sale_month")


def sale_days(fact: DataFrame, *more: str) -> DataFrame:
    """(sale_month, store_key, product_key, days): the days of a month with a sale, as the bits of one number.

    Day d of the month is bit d.  Repeated lines and further lines of the same
    store, product and day change nothing.  ``more`` names columns to keep apart.
    """
    return fact.groupBy(month_of("date_key"), "store_key", "product_key", *more).agg(
        F.expr("bit_or(shiftleft(1L, date_key % 100))").alias("days"))


def merged_days(days: DataFrame, *by: str) -> DataFrame:
    """Sale days combined over everything but ``by``."""
    return days.groupBy(*by).agg(F.bit_or("days").alias("days"))


def range_masks(ranges: DataFrame) -> DataFrame:
    """(date_range_key, sale_month, mask): the days of each month that lie in each range."""
    return range_days(ranges).groupBy("date_range_key", month_of("date_key")).agg(
        F.expr("bit_or(shiftleft(1L, date_key % 100))").alias("mask"))


def day_bits(first: Column, last: Column) -> Column:
    """The days of a month from ``first`` to ``last`` as bits."""
    def bit(day: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), day)

    return bit(last + 1) - bit(first)


def window_masks(windows: DataFrame, calendar: DataFrame, *keep: str) -> DataFrame:
    """(keep..., sale_month, mask): the selected days of each month as bits.

    ``windows`` has the first and last selected day (dates ``_a`` and ``_b``)
    and the allowed weekdays, null for all.  No window is expanded into days.
    """
    bit = F.expr("shiftleft(1L, date_key % 100)")
    months = calendar.groupBy(month_of("date_key")).agg(F.array(*[
        F.coalesce(F.bit_or(F.when(F.dayofweek(date_of_key("date_key")) == w, bit)), F.lit(0)) for w in range(1, 8)]).alias("_by_weekday"))
    start = F.col("_start")
    cut = windows.where("_a <= _b").select("*", F.explode(
        F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("interval 1 month"))).alias("_start"))
    first = F.when(F.col("_a") > start, F.dayofmonth("_a")).otherwise(1)
    last = F.when(F.col("_b") < F.last_day(start), F.dayofmonth("_b")).otherwise(31)
    allowed = F.aggregate(
        F.filter("_by_weekday", lambda _, w: F.col("weekdays").isNull() | F.array_contains("weekdays", w + 1)),
        F.lit(0).cast("long"), lambda found, mask: found.bitwiseOR(mask))
    return cut.withColumn("sale_month", F.year(start) * 100 + F.month(start)).join(F.broadcast(months), "sale_month").select(
        *keep, "sale_month", day_bits(first, last).bitwiseAND(allowed).alias("mask"))


def with_sets(days: DataFrame, members: DataFrame, set_key: str, rows: int, *by: str, how: str = "inner") -> DataFrame:
    """Sale days with the list ``sets`` of the ``set_key`` of every set holding their product, dealt out ``by`` key.

    Whatever is then grouped by these keys and the set needs no further shuffle,
    so only the sale days are shuffled and not their copies per set.  ``rows``
    is the number of sale days.
    """
    sets = members.groupBy("product_key").agg(F.collect_list(set_key).alias("sets"))
    tasks = rows // SALE_DAYS_PER_TASK + 1
    if members.select("product_key").distinct().count() <= BROADCAST_PRODUCT_LIMIT:
        return days.repartition(tasks, *by).join(F.broadcast(sets), "product_key", how)
    return days.join(sets, "product_key", how).repartition(tasks, *by)


def _month_counts(days: DataFrame, bridge: DataFrame, ranges: DataFrame, rows: int, *by: str) -> DataFrame:
    masks = range_masks(ranges)
    listed = with_sets(days, bridge.select("product_key", "signature_key").distinct(), "signature_key", rows, *by)
    store_sets = merged_days(
        listed.withColumn("signature_key", F.explode("sets")), "store_key", "signature_key", "sale_month")
    counted = store_sets.join(F.broadcast(masks), "sale_month").withColumn(
        "store_day_count", F.bit_count(F.col("days").bitwiseAND(F.col("mask"))).cast("long"))
    return counted.where("store_day_count > 0").select("sale_month", *PREAGGREGATE_COLUMNS)


def _in_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    return days.where("store_key IS NOT NULL").join(
        F.broadcast(range_masks(ranges).select("sale_month").distinct()), "sale_month", "left_semi")


def month_counts(days: DataFrame, bridge: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct days per (month, store, range, signature) from sale days; they add up over months and stores.

    The bridge fans each row out to the sets containing its product, the bits of
    a set's products are combined, and the bits inside each range are counted.
    The rows are dealt out by store *and* month before that, so one store holding
    a large share of the rows still spreads over many tasks.
    """
    kept = _in_ranges(days, ranges)
    return _month_counts(kept, bridge, ranges, kept.count(), "store_key", "sale_month")


def added_months(counts: DataFrame) -> DataFrame:
    """The pre-aggregate from the counts of its months."""
    return counts.groupBy("store_key", "date_range_key", "signature_key").agg(F.sum("store_day_count").alias("store_day_count"))


def added_stored_months(counts: DataFrame) -> DataFrame:
    """The pre-aggregate from stored counts of months, added up store by store.

    Files of months repeat no key, so the rows are dealt out by store before they
    are added: no task then holds more keys than its share, however many there are.
    """
    return added_months(counts.repartition(counts.count() // MONTH_COUNTS_PER_TASK + 1, "store_key"))


def preaggregate_days(days: DataFrame, bridge: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct days per (store, range, signature) from sale days.

    The months of a store are counted and added up in one task, without a
    shuffle of the counts.  Only stores too large for a task are spread by month
    and their counts added up afterwards.
    """
    kept = _in_ranges(days, ranges)
    size = kept.groupBy("store_key").count().agg(
        F.sum("count").alias("rows"),
        F.collect_list(F.when(F.col("count") > SALE_DAYS_PER_TASK, F.col("store_key"))).alias("large")).first()
    rows, large = size["rows"] or 0, F.col("store_key").isin(size["large"])
    if not size["large"]:
        return added_months(_month_counts(kept, bridge, ranges, rows, "store_key"))
    return added_months(_month_counts(kept.where(~large), bridge, ranges, rows, "store_key")).unionByName(
        added_months(_month_counts(kept.where(large), bridge, ranges, rows, "store_key", "sale_month")))


def preaggregate(
    fact: DataFrame,
    bridge: DataFrame,
    ranges: DataFrame,
    range_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Distinct days per (store, range, signature) in one pass over the fact.

    The first and last day over all ranges are a literal filter that reaches the
    scan.  A store's sales of a product shrink to one row a month before anything
    is shuffled.  Store stays in the grain, which makes the counts additive over
    stores.
    """
    if range_keys is not None:
        ranges = ranges.where(F.col("date_range_key").isin([int(k) for k in range_keys]))
    bounds = day_bounds(ranges)
    if bounds is None:
        return fact.sparkSession.createDataFrame(
            [], "store_key bigint, date_range_key bigint, signature_key bigint, store_day_count bigint"
        )
    rows = fact.where(F.col("date_key").between(*bounds) & F.col("store_key").isNotNull() & F.col("product_key").isNotNull())
    return preaggregate_days(sale_days(rows), bridge, ranges)
