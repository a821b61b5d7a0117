"""Product groups that are commonly selected, their member-set signatures and bridge.

A *group* is one (group_type, variant, group_value): the products of one
rollup value under one common filter.  Groups with equal member sets are
stored once, as one *signature*.  Sets are told apart by content, never by
how the group was written.

Each set is summarised by five numbers (count, min, max and sum of the keys,
sum of the member checksums) plus two order-independent 64-bit hash sums.
Equal sets always have equal summaries; different sets with equal summaries
are split by an exact membership check, so two different sets never share a
signature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ("group_type", "variant", "group_value")
FIVE = ("member_count", "min_member_key", "max_member_key", "member_key_sum", "checksum_sum")
DIGEST = FIVE + ("hash_sum_a", "hash_sum_b")

# Key of the signature row that stands for the empty selection.
EMPTY_SIGNATURE_KEY = 0

# The eight product rollups: group type and the attributes that make its group value.
ROLLUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("All", ()),
    ("Color", ("color",)),
    ("ModelName", ("model_name",)),
    ("ProductSubcategoryCode", ("subcategory_code",)),
    ("ProductSubcategory", ("subcategory",)),
    ("ProductCategoryCode", ("category_code",)),
    ("ProductCategory", ("category",)),
    ("ModelName-Color", ("model_name", "color")),
)

# The colours of the 'Greys' filter, compared exactly as stored.
GREY_COLORS = ("Black", "Grey")


def rollup_members(product_dim: DataFrame) -> DataFrame:
    """One row per product per rollup, with its group value as an array of nullable text."""
    entries = []
    for group_type, attributes in ROLLUPS:
        value = F.array(*[F.col(a).cast("string") for a in attributes]) if attributes else F.array()
        entries.append(
            F.struct(
                F.lit(group_type).alias("group_type"),
                value.cast("array<string>").alias("group_value"),
            )
        )
    return product_dim.select(
        "product_key", "color", "finished_goods_flag", F.inline(F.array(*entries))
    ).select("product_key", "group_type", "group_value", "color", "finished_goods_flag")


def filter_variants(members: DataFrame) -> DataFrame:
    """Every rollup member under the variants it qualifies for."""
    greys = F.col("color").isin(*GREY_COLORS)
    finished = F.col("finished_goods_flag")
    variants = F.array_compact(
        F.array(
            F.lit("none"),
            F.when(greys, F.lit("Greys")),
            F.when(finished, F.lit("FinishedGoods")),
            F.when(greys & finished, F.lit("Greys-FinishedGoods")),
        )
    )
    return members.select(
        "product_key", "group_type", F.explode(variants).alias("variant"), "group_value"
    )


def digest_aggregates(key: str = "product_key", checksum: str = "member_checksum") -> list[Column]:
    """Aggregates that summarise a member set; equal sets give equal values."""
    k = F.col(key)
    return [
        F.count(k).alias("member_count"),
        F.min(k).alias("min_member_key"),
        F.max(k).alias("max_member_key"),
        F.sum(k.cast("decimal(38,0)")).cast("long").alias("member_key_sum"),
        F.sum(F.col(checksum)).cast("long").alias("checksum_sum"),
        F.sum(F.xxhash64(k).cast("decimal(38,0)")).alias("hash_sum_a"),
        F.sum(F.xxhash64(k, F.lit("b")).cast("decimal(38,0)")).alias("hash_sum_b"),
    ]


def group_members(variants: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Group member rows with each member's checksum."""
    return variants.join(product_dim.select("product_key", "member_checksum"), "product_key")


def group_summaries(members: DataFrame) -> DataFrame:
    """Per group: the five numbers and the two hash sums of its member set."""
    return members.groupBy(*GROUP).agg(*digest_aggregates())


def set_signatures(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Every member row with the five numbers of its group's set.

    The summaries are aggregated per group and joined back on the group, which
    keeps the all-products group from landing in one window partition.
    """
    return members.join(summaries.select(*GROUP, *FIVE), list(GROUP)).select(
        "product_key", *GROUP, *FIVE
    )


def _verified(members: DataFrame, assigned: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Groups whose member set equals their representative's set.

    A group and its representative have the same member count, so the sets are
    equal exactly when every member of the group is a member of the
    representative.
    """
    group = list(group)
    rep_members = members.select(F.struct(*group).alias("rep"), "product_key")
    own = members.join(assigned.select(*group, "rep"), group)
    found = own.join(rep_members, ["rep", "product_key"], "left_semi").groupBy(*group).count()
    return assigned.join(found, group, "left").where(
        F.coalesce(F.col("count"), F.lit(0)) == F.col("member_count")
    ).drop("count")


def assign_signatures(
    members: DataFrame,
    summaries: DataFrame,
    group: Sequence[str] = GROUP,
    max_rounds: int = 64,
) -> DataFrame:
    """Map every group to one representative group per distinct member set.

    Groups with equal summaries get the least of them as representative; any
    group whose set then differs from its representative's is assigned again
    among the remaining groups, until every group is verified.
    """
    group = list(group)
    settled = None
    pending = summaries
    for _ in range(max_rounds):
        reps = pending.groupBy(*DIGEST).agg(F.min(F.struct(*group)).alias("rep"))
        assigned = pending.join(reps, list(DIGEST))
        verified = _verified(members, assigned, group).persist()
        settled = verified if settled is None else settled.unionByName(verified)
        pending = assigned.join(verified.select(*group), group, "left_anti").drop("rep")
        if pending.isEmpty():
            return settled
    raise RuntimeError("member sets could not be separated")


def signature_keys(assigned: DataFrame) -> DataFrame:
    """Group → signature key.

    The key is a 64-bit hash of the representative group.  Keys are checked for
    uniqueness per set and for the reserved empty key; on a clash the sets are
    numbered densely instead.
    """
    keyed = assigned.withColumn("signature_key", F.xxhash64("rep"))
    clashes = (
        keyed.groupBy("signature_key")
        .agg(F.count_distinct("rep").alias("sets"))
        .where((F.col("sets") > 1) | (F.col("signature_key") == EMPTY_SIGNATURE_KEY))
    )
    if clashes.isEmpty():
        return keyed
    numbered = keyed.select("rep").distinct().select(
        "rep", F.dense_rank().over(_rep_order()).cast("long").alias("signature_key")
    )
    return keyed.drop("signature_key").join(numbered, "rep")


def _rep_order():
    from pyspark.sql import Window

    return Window.orderBy("rep")


def signature_dimension(groups: DataFrame) -> DataFrame:
    """One row per distinct member set plus one all-null row for the empty selection."""
    sets = groups.select("signature_key", *DIGEST).distinct()
    empty = sets.sparkSession.range(1).select(
        F.lit(EMPTY_SIGNATURE_KEY).cast("long").alias("signature_key"),
        *[F.lit(None).cast("long").alias(c) for c in FIVE],
        *[F.lit(None).cast("decimal(38,0)").alias(c) for c in DIGEST[len(FIVE):]],
    )
    return sets.unionByName(empty)


def signature_bridge(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(product_key, signature_key) for every stored set containing the product, each once."""
    return (
        members.select("product_key", *GROUP)
        .join(groups.select(*GROUP, "signature_key"), list(GROUP))
        .select("product_key", "signature_key")
        .distinct()
    )


def signature_compression(groups: DataFrame) -> DataFrame:
    """Per stored set: how many groups share it and which group kinds they are."""
    kind = F.concat(F.col("group_type"), F.lit("/"), F.col("variant"))
    return groups.groupBy("signature_key", *FIVE).agg(
        F.count(F.lit(1)).alias("group_count"),
        F.array_sort(F.collect_set(kind)).alias("group_kinds"),
    ).drop("signature_key")


def signature_collisions(groups: DataFrame) -> DataFrame:
    """Five-number tuples shared by at least two different member sets."""
    return (
        groups.select("signature_key", *FIVE)
        .distinct()
        .groupBy(*FIVE)
        .agg(F.count(F.lit(1)).alias("distinct_sets"))
        .where(F.col("distinct_sets") > 1)
    )
