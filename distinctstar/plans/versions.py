"""Published versions of the lookups that are made from an earlier version.

A version names the folders that hold each of its tables, so a new one shares
everything it does not change with the version it comes from.  It becomes
current in one step, and the earlier version stays readable.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.functions.keys import member_checksum
from distinctstar.operators import signatures as sig_ops
from distinctstar.operators.routing import Lookups
from distinctstar.plans.bundle import LookupBuild
from distinctstar.sources.sinks import materialize
from distinctstar.workspace import FileSystem

#: Stored table of each field of the lookups.
TABLES = {
    "products": "product_dimension", "stores": "store_dimension", "calendar": "calendar", "fact": "fact",
    "signatures": "signature_dimension", "bridge": "signature_bridge", "ranges": "date_range_dimension",
    "preaggregate": "preaggregate",
}
COUNTED = ("products", "stores", "signatures", "bridge")

#: Folders of each table, each with a condition on its rows or null.
Parts = dict[str, list[tuple[str, str | None]]]


class LookupVersions:
    """Versions of the lookups below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = spark, root.rstrip("/"), FileSystem(spark)

    def write(self, version: str, table: str, rows: DataFrame, **options) -> tuple[str, None]:
        """Write a table of a version once; a run after a stop finds it."""
        path = f"{self.root}/v={version}/{table}"
        if not self.fs.is_committed(path):
            materialize(rows, path, **options)
        return path, None

    def current(self) -> dict | None:
        text = self.fs.current_pointer(f"{self.root}/_pointers")
        return json.loads(text) if text else None

    def publish(self, version: str, parts: Parts) -> None:
        entry = {"version": version, "parts": {t: [list(p) for p in found] for t, found in parts.items()}}
        if self.current() != entry:
            self.fs.publish_pointer(f"{self.root}/_pointers", json.dumps(entry))

    def lookups(self) -> Lookups:
        """The tables of the current version."""
        def read(parts: list) -> DataFrame:
            found = [self.spark.read.parquet(path) for path, _ in parts]
            return reduce(DataFrame.unionByName, [t.where(c) if c else t for t, (_, c) in zip(found, parts)])

        tables = {name: read(parts) for name, parts in self.current()["parts"].items()}
        return Lookups(**tables, row_counts={TABLES[t]: tables[t].count() for t in COUNTED})


def parts_of(build: LookupBuild) -> Parts:
    return {field: [(build.path(table), None)] for field, table in TABLES.items()}


def new_signature_keys(sets: DataFrame, stored: DataFrame, rep: str = "rep") -> DataFrame:
    """``sets`` with a signature_key that neither the stored sets nor another new set has."""
    taken = stored.select("signature_key")
    for seed in range(64):
        keyed = sets.withColumn("signature_key", F.xxhash64(F.lit(seed), F.col(rep)))
        clash = keyed.select("signature_key").unionByName(taken).groupBy("signature_key").count().where("count > 1")
        if clash.isEmpty():
            return keyed
    raise RuntimeError("no free signature keys found")


def signed_sets(members: DataFrame, group: str) -> DataFrame:
    """Each group of ``members`` (group, product_key) with its digest and ``rep``, the group that stands for its set."""
    rows = members.select(group, "product_key", member_checksum("product_key").alias("member_checksum"))
    return sig_ops.assign_signatures(rows, rows.groupBy(group).agg(*sig_ops.digest_aggregates()), group=[group])


def set_rows(bridge: DataFrame, preaggregate: DataFrame) -> DataFrame:
    """(signature_key, product_keys, preagg_rows) of every set in the bridge."""
    keys = bridge.groupBy("signature_key").agg(F.sort_array(F.collect_list("product_key")).alias("product_keys"))
    rows = preaggregate.groupBy("signature_key").agg(F.count(F.lit(1)).alias("preagg_rows"))
    return keys.join(rows, "signature_key", "left").withColumn("preagg_rows", F.coalesce("preagg_rows", F.lit(0)))
