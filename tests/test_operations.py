"""Loads, versioned publication, partition refresh, audits, sketches and streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from distinctstar.plans import builds, maintenance
from distinctstar.plans.bundle import Sources, current_lookups
from distinctstar.streaming import ingest


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reload_keeps_every_delivered_row(spark, sf001):
    assert _multiset(maintenance.table_reload(spark, sf001)) == _multiset(Sources(spark, sf001).sales())


def test_materialize_round_trips_partition_values(spark, sf001):
    written = maintenance.table_materialize(spark, sf001)
    assert _multiset(written) == _multiset(Sources(spark, sf001).product_dimension())


def test_source_import_counts_every_row(spark, odd):
    rows = {r["table_name"]: r for r in maintenance.source_import(spark, odd).collect()}
    assert rows["sales_fact"]["rows_read"] == Sources(spark, odd).sales().count()
    assert rows["sales_fact"]["rows_breaking"] == 0


def test_preaggregate_audit_finds_no_mismatch(spark, sf001):
    audit = maintenance.routed_direct_audit(spark, sf001).collect()
    assert len(audit) == 12 and all(r["mismatches"] == 0 for r in audit)


def test_partition_refresh_and_late_merge_equal_a_full_build(spark, sf001):
    full = current_lookups(spark, sf001).preaggregate.groupBy("date_range_key").count()
    expected = {r["date_range_key"]: r["count"] for r in full.collect()}
    refreshed = {r["date_range_key"]: r["rows_written"] for r in maintenance.preagg_partition_refresh(spark, sf001).collect()}
    assert refreshed == expected
    merged = maintenance.late_sales_merge(spark, sf001).collect()
    assert {r["date_range_key"]: r["rows_after"] for r in merged} == expected


def test_fact_materialize_keeps_repeats(spark, sf001):
    fact = builds.fact_materialize(spark, sf001)
    assert fact.count() == Sources(spark, sf001).sales().count()


def test_streams_equal_batch_results(spark, sf001):
    streamed = ingest.sales_ingest_stream(spark, sf001)
    assert streamed.count() == builds.fact_materialize(spark, sf001).count()
    state = ingest.store_days_stream(spark, sf001)
    batch = current_lookups(spark, sf001).preaggregate
    keys = ["store_key", "date_range_key", "signature_key", "store_day_count"]
    assert state.select(*keys).exceptAll(batch.select(*keys)).count() == 0
    assert batch.select(*keys).exceptAll(state.select(*keys)).count() == 0


def test_amplified_fact_uplift_is_exact(spark, sf0001):
    dense = builds.fact_amplify(spark, sf0001)
    orders = Sources(spark, sf0001).table("web_orders").count()
    assert dense.count() == orders * 3 * 2191
    sample = dense.where((F.col("date_key") > 20180000) & (F.col("product_key") > 376)).limit(1000).collect()
    assert all(r["extended_amount"] is not None for r in sample)


def test_stream_restart_writes_nothing_twice(spark, sf001):
    first = ingest.sales_ingest_stream(spark, sf001).count()
    again = ingest.sales_ingest_stream(spark, sf001).count()
    assert first == again == Sources(spark, sf001).sales().count()


def test_import_rejects_a_table_with_other_types(spark):
    import tempfile

    import pytest

    from distinctstar.sources.tables import SchemaMismatch, check_stored_schema

    folder = tempfile.mkdtemp(prefix="schema-check-")
    # made up for the test: a products table whose key is text instead of a 64-bit integer
    spark.createDataFrame([("1", "P1")], "product_key string, product_code string").write.parquet(
        f"{folder}/products.parquet"
    )
    with pytest.raises(SchemaMismatch):
        check_stored_schema(spark, folder, "products")


def test_one_range_equals_its_slice_of_all_ranges(spark, sf001):
    from distinctstar.plans import builds

    one = builds.preagg_one_range(spark, sf001)
    key = one.select("date_range_key").distinct().collect()
    assert len(key) == 1
    every = current_lookups(spark, sf001).preaggregate.where(F.col("date_range_key") == key[0][0])
    cols = ["store_key", "date_range_key", "signature_key", "store_day_count"]
    assert _multiset(one.select(*cols)) == _multiset(every.select(*cols))
    assert builds.preagg_one_range(spark, sf001, name="NoSuchRange").count() == 0


def test_jdbc_source_reads_declared_columns(spark, sf001):
    import tempfile

    from distinctstar.sources.tables import read_jdbc_source

    # an embedded database that only this process opens
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/warehouse;create=true"
    products = Sources(spark, sf001).table("products")
    products.write.jdbc(url, "PRODUCTS", mode="overwrite")
    bounds = (0, 100000)
    read = read_jdbc_source(spark, url, "PRODUCTS", "products", "PRODUCT_KEY", bounds, 4)
    assert read.schema == products.schema
    assert _multiset(read) == _multiset(products)
