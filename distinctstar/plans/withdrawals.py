"""Taking withdrawn orders out of the fact, the stored sale days and the pre-aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distinctstar.operators.calendar import range_days
from distinctstar.operators.dimensions import model_fact_columns
from distinctstar.operators.preaggregate import merged_days, month_of, preaggregate_days, range_masks
from distinctstar.operators.routing import Lookups
from distinctstar.plans.stored_days import SaleDays
from distinctstar.plans.versions import LookupVersions, Parts


def publish_without_orders(versions: LookupVersions, version: str, parts: Parts, stored: Lookups,
                           sales: DataFrame, orders: DataFrame, days: SaleDays) -> DataFrame:
    """Publish ``parts`` (read as ``stored``) without the lines of ``orders`` (order_number).

    ``sales`` are all delivered lines on the calendar, and ``days`` their sale
    days, which change too.  Months without a withdrawn line keep their fact
    rows and sale days, and date ranges without one keep their counts.
    Signatures and ranges stay.  Returns the withdrawn lines.
    """
    spark = versions.spark
    orders = spark.read.parquet(versions.write(version, "orders", orders.select("order_number").distinct())[0])
    withdrawn = spark.read.parquet(versions.write(version, "withdrawn_lines", sales.join(orders, "order_number", "left_semi"))[0])
    touched_days = withdrawn.select("date_key").distinct()
    months = sorted(r[0] for r in touched_days.select(month_of("date_key")).distinct().collect())
    touched = sorted(r[0] for r in range_days(stored.ranges).join(touched_days, "date_key", "left_semi").select("date_range_key").distinct().collect())
    if not months:
        versions.publish(version, parts)
        return withdrawn

    remaining = sales.where(month_of("date_key").isin(months)).join(orders, "order_number", "left_anti")
    days.withdraw(withdrawn, remaining, months, version)
    fact = versions.write(version, "fact", model_fact_columns(remaining))
    ranges = stored.ranges.where(F.col("date_range_key").isin(touched))
    counts = versions.write(version, "preaggregate", preaggregate_days(days.read(), stored.bridge, ranges),
                            sort_within=["date_range_key", "signature_key"])

    def others(table: str, column: str, values: list[int]) -> list[tuple[str, str | None]]:
        condition = f"{column} NOT IN ({', '.join(map(str, values))})" if values else None
        return [(path, " AND ".join(filter(None, [before, condition])) or None) for path, before in parts[table]]

    versions.publish(version, parts | {
        "fact": [*others("fact", "floor(date_key / 100)", months), fact],
        "preaggregate": [*others("preaggregate", "date_range_key", touched), counts],
    })
    return withdrawn


def range_changes(ranges: DataFrame, withdrawn: DataFrame, before: DataFrame, after: DataFrame, preaggregate: DataFrame) -> DataFrame:
    """Per stored range: withdrawn lines, store days before and after (from sale days), and pre-aggregate rows now."""
    masks = F.broadcast(range_masks(ranges))

    def store_days(days: DataFrame, name: str) -> DataFrame:
        return merged_days(days, "sale_month", "store_key").join(masks, "sale_month").groupBy("date_range_key").agg(
            F.sum(F.bit_count(F.col("days").bitwiseAND(F.col("mask")))).alias(name))

    by_day = withdrawn.groupBy("date_key").agg(F.count(F.lit(1)).alias("n"))
    found = [
        by_day.join(range_days(ranges), "date_key").groupBy("date_range_key").agg(F.sum("n").alias("removed_lines")),
        store_days(before, "store_days_before"), store_days(after, "store_days_after"),
        preaggregate.groupBy("date_range_key").agg(F.count(F.lit(1)).alias("preagg_rows")),
    ]
    report = ranges.select("date_range_key")
    for part in found:
        report = report.join(part, "date_range_key", "left")
    return report.na.fill(0)
