"""Answering store days per report cell: from the pre-aggregate on an exact match,
otherwise from the fact.

A cell is the intersection of a product cell, a date cell and optionally a
store cell.  Each is given as a membership table: the cell's columns plus the
member key, so a product or day may belong to several cells (hierarchy levels,
overlapping ranges).

* The product cell hits when its member set equals a stored signature's set:
  candidates come from equal summaries and are confirmed exactly through the
  bridge, whose members of a signature are exactly its set.
* The date cell hits when its first day, last day and day count equal a stored
  range's; stored ranges have no gaps, so the day sets are then equal.
* Store cells never prevent a hit, because store is part of the stored grain.
* Anything else that restricts the fact (a territory, a fact column) forces
  every cell to miss.

Hit cells sum the pre-aggregate over their stores and read no fact rows; the
other cells are counted from the fact.  Both are unions of ordinary joins, so
the per-cell decision never runs on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distinctstar.operators.signatures import DIGEST, EMPTY_SIGNATURE_KEY, digest_aggregates
from distinctstar.operators.star import BROADCAST_ROW_LIMIT, with_store_days


def _pack(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Pack cell columns into one struct, so cells join with nulls as values."""
    packed = F.struct(*[F.col(c) for c in columns]) if columns else F.struct(F.lit(0).alias("_all"))
    return df.withColumn(name, packed)


@dataclass
class Lookups:
    """The stored tables one build published together."""

    products: DataFrame
    stores: DataFrame
    calendar: DataFrame
    signatures: DataFrame
    bridge: DataFrame
    ranges: DataFrame
    preaggregate: DataFrame
    fact: DataFrame
    row_counts: dict[str, int] = field(default_factory=dict)

    def bounded(self, table: str) -> bool:
        return self.row_counts.get(table, BROADCAST_ROW_LIMIT + 1) <= BROADCAST_ROW_LIMIT


def match_products(lookups: Lookups, cells: DataFrame, empty_matches: bool = False) -> DataFrame:
    """(_pcell, member_count, signature_key) per product cell; the key is null on a miss.

    ``cells`` holds ``_pcell`` and ``product_key``.  With ``empty_matches`` a cell
    listed with no members (null ``product_key``) matches the empty signature.
    """
    def sized(df: DataFrame, table: str) -> DataFrame:
        return F.broadcast(df) if lookups.bounded(table) else df

    members = cells.where(F.col("product_key").isNotNull()).join(
        sized(lookups.products.select("product_key", "member_checksum"), "product_dimension"), "product_key"
    )
    digests = members.groupBy("_pcell").agg(*digest_aggregates())
    stored = lookups.signatures.where(F.col("signature_key") != EMPTY_SIGNATURE_KEY).select(
        "signature_key", *DIGEST
    )
    candidates = digests.join(sized(stored, "signature_dimension"), list(DIGEST)).select(
        "_pcell", "member_count", "signature_key"
    )
    exact = (
        members.select("_pcell", "product_key")
        .join(candidates, "_pcell")
        .join(sized(lookups.bridge, "signature_bridge"), ["product_key", "signature_key"], "left_semi")
        .groupBy("_pcell", "signature_key", "member_count")
        .agg(F.count(F.lit(1)).alias("_found"))
        .where(F.col("_found") == F.col("member_count"))
        .groupBy("_pcell")
        .agg(F.min("signature_key").alias("signature_key"))
    )
    out = digests.select("_pcell", F.col("member_count").cast("long")).join(exact, "_pcell", "left")
    if empty_matches:
        empty = (
            cells.select("_pcell")
            .distinct()
            .join(digests.select("_pcell"), "_pcell", "left_anti")
            .select(
                "_pcell",
                F.lit(0).cast("long").alias("member_count"),
                F.lit(EMPTY_SIGNATURE_KEY).cast("long").alias("signature_key"),
            )
        )
        out = out.unionByName(empty)
    return out


def match_dates(lookups: Lookups, cells: DataFrame) -> DataFrame:
    """(_dcell, first_date_key, last_date_key, day_count, date_range_key) per date cell."""
    described = cells.groupBy("_dcell").agg(
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        F.count_distinct("date_key").alias("day_count"),
    )
    ranges = lookups.ranges.select(
        F.col("min_date_key").alias("first_date_key"),
        F.col("max_date_key").alias("last_date_key"),
        F.col("day_count").cast("long").alias("day_count"),
        "date_range_key",
    )
    return described.join(
        F.broadcast(ranges), ["first_date_key", "last_date_key", "day_count"], "left"
    )


@dataclass
class RoutedCounts:
    """Routed store days per cell, and whether each product and date cell matched."""

    rows: DataFrame
    product_flags: DataFrame
    date_flags: DataFrame
    date_cell_hits: list | None = None


def routed_store_days(
    lookups: Lookups,
    product_cells: DataFrame,
    product_columns: Sequence[str],
    date_cells: DataFrame,
    date_columns: Sequence[str],
    store_cells: DataFrame | None = None,
    store_columns: Sequence[str] = (),
    fact_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Store days and hit flag per (product cell, date cell, store cell).

    ``fact_filter`` restricts fact rows in a way the pre-aggregate cannot honour,
    so when given every cell is counted from the fact.  The result also carries
    the match of every product cell and date cell, rows or not.
    """
    pcells = _pack(product_cells, product_columns, "_pcell").select("_pcell", "product_key")
    dcells = _pack(date_cells, date_columns, "_dcell").select("_dcell", "date_key")
    scells = None
    if store_cells is not None:
        scells = _pack(store_cells, store_columns, "_scell").select("_scell", "store_key")
    force_miss = fact_filter is not None

    pmatch = match_products(lookups, pcells).select(
        "_pcell", F.col("signature_key"), (F.col("signature_key").isNotNull() & F.lit(not force_miss)).alias("p_hit")
    )
    dmatch = match_dates(lookups, dcells).select(
        "_dcell", "date_range_key", (F.col("date_range_key").isNotNull() & F.lit(not force_miss)).alias("d_hit")
    )
    pmatch = pmatch.persist()
    dmatch = dmatch.persist()
    cell_keys = ["_pcell", "_dcell"] + (["_scell"] if scells is not None else [])
    parts = []

    # One small job over the two cell tables decides which branches the plan
    # needs.  It also brings back each date cell's match: date cells come from
    # the calendar, so there are at most as many as days times contexts.
    date_cell_type = dcells.schema["_dcell"].dataType.simpleString()
    flags = {
        r["side"]: r
        for r in pmatch.agg(
            F.lit("p").alias("side"),
            F.max(F.col("p_hit").cast("int")).alias("any_hit"),
            F.max((~F.col("p_hit")).cast("int")).alias("any_miss"),
            F.lit(None).cast("array<bigint>").alias("hit_ranges"),
            F.lit(None).cast(f"array<struct<_dcell:{date_cell_type},d_hit:boolean>>").alias("cells"),
        )
        .unionByName(
            dmatch.agg(
                F.lit("d").alias("side"),
                F.max(F.col("d_hit").cast("int")).alias("any_hit"),
                F.max((~F.col("d_hit")).cast("int")).alias("any_miss"),
                F.collect_set(F.when(F.col("d_hit"), F.col("date_range_key"))).alias("hit_ranges"),
                F.collect_list(F.struct("_dcell", "d_hit")).alias("cells"),
            )
        )
        .collect()
    }
    p_flags, d_flags = flags["p"], flags["d"]
    any_p_hit = bool(p_flags["any_hit"])
    any_p_miss = bool(p_flags["any_miss"])
    any_d_miss = bool(d_flags["any_miss"])
    hit_ranges = sorted(int(k) for k in (d_flags["hit_ranges"] or []))
    if any_p_hit and hit_ranges:
        pre = lookups.preaggregate.where(F.col("date_range_key").isin(hit_ranges))
        p_hits = pmatch.where("p_hit").select("_pcell", "signature_key")
        if scells is not None:
            pre = pre.join(scells, "store_key")
        hits = (
            pre.join(
                F.broadcast(p_hits) if lookups.bounded("product_dimension") else p_hits, "signature_key"
            )
            .join(F.broadcast(dmatch.where("d_hit").select("_dcell", "date_range_key")), "date_range_key")
            .groupBy(*cell_keys)
            .agg(F.sum("store_day_count").cast("long").alias("store_days"))
            .withColumn("hit", F.lit(True))
        )
        parts.append(hits)

    if any_p_miss or any_d_miss:
        pm = pcells.join(pmatch.select("_pcell", "p_hit"), "_pcell")
        dm = dcells.join(dmatch.select("_dcell", "d_hit"), "_dcell")
        # a cell misses when either side misses; when one side always hits, only
        # the other side's missing members can contribute rows
        if not any_p_miss:
            dm = dm.where(~F.col("d_hit"))
        if not any_d_miss:
            pm = pm.where(~F.col("p_hit"))
        bounds = dm.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).first()
        if bounds["lo"] is None:
            fact = lookups.fact.where(F.lit(False))
        else:
            fact = lookups.fact.where(F.col("date_key").between(int(bounds["lo"]), int(bounds["hi"])))
        if fact_filter is not None:
            fact = fact_filter(fact)
        if lookups.bounded("product_dimension"):
            pm = F.broadcast(pm)
        rows = fact.join(F.broadcast(dm), "date_key").join(pm, "product_key")
        if scells is not None:
            rows = rows.join(F.broadcast(scells) if lookups.bounded("store_dimension") else scells, "store_key")
        misses = with_store_days(rows.where(~(F.col("p_hit") & F.col("d_hit"))), cell_keys).withColumn("hit", F.lit(False))
        parts.append(misses)

    if not parts:
        empty = pcells.select("_pcell").where(F.lit(False)).withColumn(
            "_dcell", F.lit(None).cast(dcells.schema["_dcell"].dataType)
        )
        if scells is not None:
            empty = empty.withColumn("_scell", F.lit(None).cast(scells.schema["_scell"].dataType))
        parts.append(
            empty.withColumn("store_days", F.lit(None).cast("long")).withColumn(
                "hit", F.lit(None).cast("boolean")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    unpack = [F.col(f"_pcell.{c}").alias(c) for c in product_columns]
    unpack += [F.col(f"_dcell.{c}").alias(c) for c in date_columns]
    unpack += [F.col(f"_scell.{c}").alias(c) for c in store_columns]
    return RoutedCounts(
        rows=out.select(*unpack, "store_days", "hit"),
        product_flags=pmatch.select(*[F.col(f"_pcell.{c}").alias(c) for c in product_columns], "p_hit"),
        date_flags=dmatch.select(*[F.col(f"_dcell.{c}").alias(c) for c in date_columns], "d_hit"),
        date_cell_hits=[(cell["_dcell"].asDict(), cell["d_hit"]) for cell in (d_flags["cells"] or [])],
    )


class StarRouter:
    """Routes the store-day measures of ``summarize`` through the stored lookups."""

    def __init__(
        self,
        lookups: Lookups,
        territories: DataFrame | None = None,
        products: DataFrame | None = None,
    ):
        self.lookups = lookups
        self.territories = territories
        self.products = products if products is not None else lookups.products
        self.flags: dict[int, tuple[DataFrame, DataFrame, list[str], list[str], bool]] = {}

    def __call__(self, rest_filters, days: DataFrame, by, contexts: Sequence[int] = ()) -> DataFrame:
        product_by = [c for d, c in by if d == "product"]
        store_by = [c for d, c in by if d == "store"]
        date_by = [c for d, c in by if d == "date"] + ["_ctx"]
        products = self.products
        stores = None
        other = []
        for (dim, _), predicate in rest_filters.items():
            if dim == "product":
                products = products.where(predicate)
            elif dim == "store":
                stores = (self.lookups.stores if stores is None else stores).where(predicate)
            else:
                other.append((dim, predicate))
        if store_by and stores is None:
            stores = self.lookups.stores
        fact_filter = self._fact_filter(other) if other else None
        result = routed_store_days(
            self.lookups,
            products.select("product_key", *product_by),
            product_by,
            days.select("date_key", *date_by),
            date_by,
            None if stores is None else stores.select("store_key", *store_by),
            store_by,
            fact_filter,
        )
        date_only_ctx = [c for c in date_by if c != "_ctx"] == []
        for ctx in contexts:
            if date_only_ctx:
                hits = [hit for cell, hit in result.date_cell_hits if cell["_ctx"] == ctx]
                date_flags = bool(hits and hits[0])
            else:
                date_flags = result.date_flags.where(F.col("_ctx") == ctx).drop("_ctx")
            self.flags[int(ctx)] = (
                result.product_flags,
                date_flags,
                product_by,
                [c for c in date_by if c != "_ctx"],
                self.lookups.bounded("product_dimension"),
            )
        return result.rows

    def _fact_filter(self, other):
        def apply(fact: DataFrame) -> DataFrame:
            for dim, predicate in other:
                if dim == "fact":
                    fact = fact.where(predicate)
                elif dim == "territory":
                    if self.territories is None:
                        raise ValueError("a territory filter needs the territory dimension")
                    keys = self.territories.where(predicate).select("territory_key")
                    fact = fact.join(F.broadcast(keys), "territory_key", "left_semi")
                else:
                    raise ValueError(f"unknown dimension {dim}")
            return fact

        return apply
