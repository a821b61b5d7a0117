"""Tables kept as folders of files, and day keys that are no days."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from distinctstar.plans import builds, maintenance
from distinctstar.sources.schemas import SOURCE_TABLES
from distinctstar.streaming import ingest
from distinctstar.workspace import FileSystem


def _copy_other_tables(source, target):
    for name in SOURCE_TABLES:
        if name != "sales_fact":
            shutil.copyfile(os.path.join(source, f"{name}.parquet"), target / f"{name}.parquet")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_and_fingerprint_follow_new_files(spark, sf0001, tmp_path):
    _copy_other_tables(sf0001, tmp_path)
    sales = spark.read.parquet(os.path.join(sf0001, "sales_fact.parquet"))
    path = str(tmp_path / "sales_fact.parquet")
    early, late = sales.where("line_number = 1"), sales.where("line_number > 1")
    early.repartition(3).write.parquet(path)
    before = FileSystem(spark).fingerprint([path])
    assert ingest.sales_ingest_stream(spark, str(tmp_path)).count() == early.count()
    late.withColumn("date_key", F.when(F.col("line_number") == 2, 0).otherwise(F.col("date_key"))).write.mode("append").parquet(path)
    assert FileSystem(spark).fingerprint([path]) != before
    kept = early.count() + late.where("line_number != 2").count()
    assert ingest.sales_ingest_stream(spark, str(tmp_path)).count() == kept
    assert maintenance.fact_quality_report(spark, str(tmp_path)).count() > 0


def test_streams_equal_batch_on_a_partitioned_table(spark, sf0001, tmp_path):
    _copy_other_tables(sf0001, tmp_path)
    sales = spark.read.parquet(os.path.join(sf0001, "sales_fact.parquet"))
    days = [r[0] for r in sales.groupBy("date_key").count().orderBy(F.desc("count"), F.desc("date_key")).limit(6).collect()]
    path = str(tmp_path / "sales_fact.parquet")
    for some in (days[:4], days[4:]):
        sales.where(F.col("date_key").isin(some)).repartition(1).write.mode("append").partitionBy("date_key").parquet(path)
        fact = ingest.sales_ingest_stream(spark, str(tmp_path))
        assert fact.count() > 0 and _rows(fact) == _rows(builds.fact_materialize(spark, str(tmp_path)))


def test_streamed_store_days_follow_the_catalog(spark, sf0001, tmp_path):
    _copy_other_tables(sf0001, tmp_path)
    products = spark.read.parquet(os.path.join(sf0001, "products.parquet"))
    sales = spark.read.parquet(os.path.join(sf0001, "sales_fact.parquet")).where("date_key > 20180000")
    sales.write.parquet(str(tmp_path / "sales_fact.parquet"))
    sold = [r[0] for r in sales.join(products, "product_key").groupBy("product_key").count()
            .orderBy(F.desc("count"), "product_key").limit(2).collect()]
    moved = F.when(F.col("product_key") == sold[1], F.lit(1)).otherwise(F.col("subcategory_key"))
    seen = []
    for catalog in (products.where(F.col("product_key") != sold[0]), products.withColumn("subcategory_key", moved)):
        catalog.write.mode("overwrite").parquet(str(tmp_path / "products.parquet"))
        seen.append(_rows(ingest.store_days_stream(spark, str(tmp_path))))
        assert seen[-1] == _rows(builds.preagg_all_ranges(spark, str(tmp_path)))
    assert seen[0] and seen[0] != seen[1]


def test_streams_start_over_when_read_files_are_rewritten(spark, sf0001, tmp_path):
    _copy_other_tables(sf0001, tmp_path)
    sales = spark.read.parquet(os.path.join(sf0001, "sales_fact.parquet")).where("date_key > 20180000")
    path = str(tmp_path / "sales_fact.parquet")
    sales.repartition(4).write.parquet(path)
    jobs = [(ingest.sales_ingest_stream, builds.fact_materialize), (ingest.store_days_stream, builds.preagg_all_ranges)]
    for stream, batch in jobs:
        assert _rows(stream(spark, str(tmp_path))) == _rows(batch(spark, str(tmp_path)))
    sales.where("order_quantity > 1").coalesce(1).write.mode("overwrite").parquet(path)
    for stream, batch in jobs:
        assert _rows(stream(spark, str(tmp_path))) == _rows(batch(spark, str(tmp_path)))
