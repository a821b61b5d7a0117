"""Refreshing the stored product sets after a change in the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distinctstar.operators import signatures as sig_ops
from distinctstar.operators.preaggregate import preaggregate_days
from distinctstar.operators.routing import Lookups
from distinctstar.plans.bundle import signature_members
from distinctstar.plans.versions import LookupVersions, Parts, new_signature_keys, set_rows


def known_sets(sets: DataFrame, members: DataFrame, stored: Lookups) -> DataFrame:
    """(rep, signature_key) of the sets that are stored already, under whatever key.

    Summaries find the candidates; a set is known only if the bridge has every
    member of it under the candidate's key.
    """
    candidates = sets.join(stored.signatures.select("signature_key", *sig_ops.DIGEST), list(sig_ops.DIGEST))
    found = (
        members.select(F.struct(*sig_ops.GROUP).alias("rep"), "product_key")
        .join(candidates.select("rep", "signature_key", "member_count"), "rep")
        .join(stored.bridge, ["signature_key", "product_key"], "left_semi")
    )
    return found.groupBy("rep", "signature_key", "member_count").agg(F.count(F.lit(1)).alias("_found")).where(
        "_found = member_count").select("rep", "signature_key")


def publish_catalog(versions: LookupVersions, version: str, parts: Parts, stored: Lookups, products: DataFrame, days: DataFrame) -> None:
    """Publish ``parts`` (read as ``stored``) with the product sets of a changed product dimension.

    A set that is stored already keeps its key and counts, whatever groups it
    stands for now.  Only new sets are counted, from sale days.  Sets that no
    group has any more leave the signatures, the bridge and the pre-aggregate.
    """
    spark = versions.spark
    read = lambda part: spark.read.parquet(part[0])
    products_part = versions.write(version, "product_dimension", products)
    members = signature_members(read(products_part))
    groups = read(versions.write(version, "signature_groups", sig_ops.assign_signatures(members, sig_ops.group_summaries(members))))
    sets = groups.select("rep", *sig_ops.DIGEST).distinct()
    known = read(versions.write(version, "known_sets", known_sets(sets, members, stored)))
    new = read(versions.write(version, "new_sets", new_signature_keys(sets.join(known, "rep", "left_anti"), stored.signatures)))

    is_kept = known.select("signature_key")
    empty = stored.signatures.where(F.col("signature_key") == sig_ops.EMPTY_SIGNATURE_KEY)
    signatures = (
        stored.signatures.join(is_kept, "signature_key", "left_semi").unionByName(empty)
        .unionByName(new.select("signature_key", *sig_ops.DIGEST))
    )
    new_rows = members.select(F.struct(*sig_ops.GROUP).alias("rep"), "product_key").join(
        new.select("rep", "signature_key"), "rep").select("product_key", "signature_key")
    new_bridge = versions.write(version, "new_signature_bridge", new_rows)
    kept_bridge = versions.write(version, "kept_signature_bridge", stored.bridge.join(is_kept, "signature_key", "left_semi"))
    counts = versions.write(version, "preaggregate", preaggregate_days(days, read(new_bridge), stored.ranges),
                            sort_within=["date_range_key", "signature_key"])

    gone = stored.signatures.select("signature_key").join(is_kept, "signature_key", "left_anti").where(
        F.col("signature_key") != sig_ops.EMPTY_SIGNATURE_KEY)
    # At most 32 sets a product, so the keys of all sets fit a condition.
    keys = ", ".join(str(r[0]) for r in gone.orderBy("signature_key").collect())
    left = f"signature_key NOT IN ({keys})" if keys else None
    shared = [(path, " AND ".join(filter(None, [condition, left])) or None) for path, condition in parts["preaggregate"]]
    versions.publish(version, parts | {
        "products": [products_part], "signatures": [versions.write(version, "signature_dimension", signatures)],
        "bridge": [kept_bridge, new_bridge], "preaggregate": [*shared, counts],
    })


def set_changes(before: Lookups, after: Lookups) -> DataFrame:
    """(product_keys, action, preagg_rows): what became of each stored set between two versions, and its rows now."""
    old, new = (set_rows(x.bridge, x.preaggregate) for x in (before, after))
    both = old.select("signature_key", F.col("product_keys").alias("_old")).join(new, "signature_key", "full")
    action = F.when(F.col("product_keys").isNull(), "dropped").when(F.col("_old").isNull(), "built").otherwise("kept")
    return both.select(F.coalesce("product_keys", "_old").alias("product_keys"), action.alias("action"),
                       F.coalesce("preagg_rows", F.lit(0)).alias("preagg_rows"))
