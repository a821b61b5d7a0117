"""The star schema, its filter contexts and the measures evaluated over it.

A *filter context* maps ``(dimension, column)`` to a predicate over that
dimension's columns.  Filters on different columns intersect; a measure's own
filter on a column replaces the query's filter on the same column.  Filters
flow from a dimension to the fact only, along the dimension's key.

Measures are evaluated per cell of the group-by columns.  Base measures that
share all non-calendar filters are answered by one aggregation over the fact:
their calendar filters become a small (day, context) membership table joined
to the fact, so that year-to-date and prior year-to-date share one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distinctstar.functions.keys import blank_subtract, relative_change, safe_divide

FilterKey = tuple[str, str]
Filters = Mapping[FilterKey, Column]

# A dimension is broadcast to the fact when its row count is known and at most this.
BROADCAST_ROW_LIMIT = 2_000_000

# Fact column that joins each dimension, and the dimension's own key column.
DIMENSION_KEYS = {
    "product": ("product_key", "product_key"),
    "date": ("date_key", "date_key"),
    "store": ("store_key", "store_key"),
    "territory": ("territory_key", "territory_key"),
}

# Dimensions by which stored store days can be grouped.
ROUTED_DIMENSIONS = ("product", "date", "store")


def can_route(by: Sequence[FilterKey]) -> bool:
    return all(dim in ROUTED_DIMENSIONS for dim, _ in by)


@dataclass
class Star:
    """Fact and dimensions of the sales star.

    ``fact`` carries the model fact columns, including the packed ``store_date``.
    ``calendar`` is bounded by its span of days and is always broadcast.  The
    other dimensions are broadcast when ``row_counts`` shows them within
    ``BROADCAST_ROW_LIMIT``; otherwise Catalyst and AQE choose the join.
    """

    fact: DataFrame
    products: DataFrame
    calendar: DataFrame
    stores: DataFrame | None = None
    territories: DataFrame | None = None
    row_counts: dict[str, int] = field(default_factory=dict)
    token: str | None = None

    def bounded(self, name: str) -> bool:
        return name == "date" or self.row_counts.get(name, BROADCAST_ROW_LIMIT + 1) <= BROADCAST_ROW_LIMIT

    def dimension(self, name: str) -> DataFrame:
        table = {
            "product": self.products,
            "date": self.calendar,
            "store": self.stores,
            "territory": self.territories,
        }[name]
        if table is None:
            raise ValueError(f"the star has no {name} dimension")
        return F.broadcast(table) if self.bounded(name) else table

    def rows(
        self,
        filters: Filters | None = None,
        attributes: Sequence[FilterKey] = (),
        fact: DataFrame | None = None,
    ) -> DataFrame:
        """Fact rows passing ``filters``, with the requested dimension attributes.

        A dimension used only to filter is a left semi join; one that supplies
        attributes is an inner join when filtered and a left join otherwise, so
        rows with unknown keys keep null attributes.  Calendar filters also become
        a literal ``date_key`` range on the fact, which reaches the Parquet scan.
        """
        filters = dict(filters or {})
        out = self.fact if fact is None else fact
        for (dim, column), predicate in filters.items():
            if dim == "fact":
                out = out.where(predicate)
        dims = {d for d, _ in filters if d != "fact"} | {d for d, _ in attributes}
        for dim in sorted(dims):
            fact_key, dim_key = DIMENSION_KEYS[dim]
            table = self.dimension(dim)
            dim_filters = [p for (d, _), p in filters.items() if d == dim]
            for predicate in dim_filters:
                table = table.where(predicate)
            wanted = [c for d, c in attributes if d == dim]
            if dim == "date" and dim_filters:
                key = None
                if self.token is not None:
                    key = (self.token, _signature({k: v for k, v in filters.items() if k[0] == "date"}))
                out = _restrict_days(out, table, fact_key, key)
            if wanted:
                side = table.select(F.col(dim_key).alias(fact_key), *wanted)
                out = out.join(side, fact_key, "inner" if dim_filters else "left")
            elif dim_filters:
                out = out.join(table.select(F.col(dim_key).alias(fact_key)), fact_key, "left_semi")
        return out


_BOUNDS_CACHE: dict[tuple, tuple[int | None, int | None]] = {}


def _restrict_days(fact: DataFrame, days: DataFrame, fact_key: str, cache_key: tuple | None = None) -> DataFrame:
    """Add the first and last selected day as a literal range filter on the fact.

    The bounds are two scalars of a calendar-sized table; ``cache_key`` names
    the calendar and filters they came from, so a session computes them once.
    """
    if cache_key is not None and cache_key in _BOUNDS_CACHE:
        lo, hi = _BOUNDS_CACHE[cache_key]
    else:
        bounds = days.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).first()
        lo, hi = (None, None) if bounds is None else (bounds["lo"], bounds["hi"])
        if cache_key is not None:
            _BOUNDS_CACHE[cache_key] = (lo, hi)
    if lo is None:
        return fact.where(F.lit(False))
    return fact.where(F.col(fact_key).between(int(lo), int(hi)))


def merge_filters(outer: Filters, inner: Filters) -> dict[FilterKey, Column]:
    """``inner`` replaces ``outer`` on the same column and intersects on others."""
    merged = dict(outer)
    merged.update(inner)
    return merged


@dataclass(frozen=True)
class Measure:
    """A named measure: a base aggregate, or an expression over other measures.

    ``kind`` is one of ``store_days`` (distinct store and day pairs),
    ``quantity`` (sum of units), ``amount`` (sum of extended amount) or
    ``derived``.  ``filters`` override the query's filter context for this
    measure and everything it is built from.
    """

    name: str
    kind: str
    inputs: tuple["Measure", ...] = ()
    expression: Callable[..., Column] | None = None
    filters: tuple[tuple[FilterKey, Column], ...] = field(default=(), compare=False)
    routed: bool = False

    def where(self, filters: Filters, name: str | None = None) -> "Measure":
        return Measure(
            name or self.name,
            self.kind,
            self.inputs,
            self.expression,
            tuple(merge_filters(dict(self.filters), filters).items()),
            self.routed,
        )

    def named(self, name: str) -> "Measure":
        return Measure(name, self.kind, self.inputs, self.expression, self.filters, self.routed)


def store_days(routed: bool = False) -> Measure:
    return Measure("store_day_count", "store_days", routed=routed)


def sales_quantity() -> Measure:
    return Measure("sales_quantity", "quantity")


def sales_amount() -> Measure:
    return Measure("sales_amount", "amount")


def derived(name: str, expression: Callable[..., Column], *inputs: Measure) -> Measure:
    """A measure computed from other measures of the same cell."""
    return Measure(name, "derived", tuple(inputs), expression)


def amount_per_store_day(routed: bool = False) -> Measure:
    return derived("amount_per_store_day", safe_divide, sales_amount(), store_days(routed))


def period_delta(name: str, measure: Measure, current: Filters, prior: Filters) -> Measure:
    """Current minus prior value, a blank side counting as zero."""
    return derived(name, blank_subtract, measure.where(current), measure.where(prior))


def period_change(name: str, measure: Measure, current: Filters, prior: Filters) -> Measure:
    """(current − prior) ÷ prior, blank when prior is blank or zero."""
    return derived(name, relative_change, measure.where(current), measure.where(prior))


@dataclass
class _Context:
    filters: dict[FilterKey, Column]

    def calendar_part(self) -> dict[FilterKey, Column]:
        return {k: v for k, v in self.filters.items() if k[0] == "date"}

    def rest_part(self) -> dict[FilterKey, Column]:
        return {k: v for k, v in self.filters.items() if k[0] != "date"}


def _signature(filters: Mapping[FilterKey, Column]) -> tuple:
    return tuple(sorted((k, str(v)) for k, v in filters.items()))


class _Plan:
    """Assigns every base measure in a context to an aggregate column."""

    def __init__(self, query_filters: Filters):
        self.query_filters = dict(query_filters)
        self.contexts: dict[tuple, _Context] = {}
        self.uses: dict[tuple, set[str]] = {}
        self.routed: dict[tuple, bool] = {}

    def context_id(self, filters: Mapping[FilterKey, Column]) -> tuple:
        sig = _signature(filters)
        self.contexts.setdefault(sig, _Context(dict(filters)))
        return sig

    def column(self, measure: Measure, outer: Filters) -> Column:
        filters = merge_filters(outer, dict(measure.filters))
        if measure.kind == "derived":
            return measure.expression(*[self.column(m, filters) for m in measure.inputs])
        ctx = self.context_id(filters)
        self.uses.setdefault(ctx, set()).add(measure.kind)
        if measure.kind == "store_days" and measure.routed:
            self.routed[ctx] = True
        return F.col(self.column_name(ctx, measure.kind))

    def index(self, ctx: tuple) -> int:
        return list(self.contexts).index(ctx)

    def column_name(self, ctx: tuple, kind: str) -> str:
        return f"_{kind}_{self.index(ctx)}"


def context_days(star: Star, contexts: Iterable[tuple[int, Mapping[FilterKey, Column]]]) -> DataFrame:
    """(date_key, ctx) for every calendar day each context selects; bounded by the calendar."""
    parts = []
    for ctx, filters in contexts:
        days = star.calendar
        for predicate in filters.values():
            days = days.where(predicate)
        parts.append(days.select("date_key", F.lit(ctx).alias("_ctx")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_store_days(rows: DataFrame, by: Sequence[str], sums: Sequence[Column] = ()) -> DataFrame:
    """``sums`` and the distinct store days of fact rows on calendar days, per cell.

    The days of a store are first combined per month as the bits of one number,
    so a store that sells daily shuffles one row a month instead of one a day.
    """
    bits = F.when(F.col("store_key").isNotNull(), F.expr("shiftleft(1L, date_key % 100)"))
    months = rows.groupBy(*by, "store_key", F.floor(F.col("date_key") / 100).alias("_month")).agg(
        *sums, F.bit_or(bits).alias("_days"))
    added = [
        F.sum(c.name).cast(c.dataType).alias(c.name)
        for c in months.schema.fields if c.name not in (*by, "store_key", "_month", "_days")
    ]
    return months.groupBy(*by).agg(*added, F.coalesce(F.sum(F.bit_count("_days")), F.lit(0)).cast("long").alias("store_days"))


def long_form(
    star: Star,
    by: Sequence[FilterKey],
    plan: _Plan,
    router: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Aggregates of every context, one row per (cell, context).

    The fact is read only for sums and for store days that are not routed; a
    query whose only measures are routed store days reads no fact rows here.
    Grouping by a dimension that the pre-aggregate does not keep, such as the
    territory, makes every cell a miss, so its store days come from the fact.
    """
    cells = [c for _, c in by]
    calendar_by = [c for d, c in by if d == "date"]
    other_by = [k for k in by if k[0] != "date"]
    groups: dict[tuple, list[tuple]] = {}
    for ctx_sig, ctx in plan.contexts.items():
        if ctx_sig in plan.uses:
            groups.setdefault(_signature(ctx.rest_part()), []).append(ctx_sig)
    parts = []
    for members in groups.values():
        rest = plan.contexts[members[0]].rest_part()
        days = context_days(
            star, [(plan.index(sig), plan.contexts[sig].calendar_part()) for sig in members]
        )
        if calendar_by:
            days = days.join(F.broadcast(star.calendar.select("date_key", *calendar_by)), "date_key")
        routable = router is not None and can_route(by)
        routed_ctx = [plan.index(s) for s in members if routable and plan.routed.get(s)]
        direct_ctx = [
            plan.index(s)
            for s in members
            if "store_days" in plan.uses[s] and plan.index(s) not in routed_ctx
        ]
        need_sums = any(k in ("quantity", "amount") for s in members for k in plan.uses[s])
        if direct_ctx or need_sums:
            key = None
            if star.token is not None:
                key = (star.token, tuple(_signature(plan.contexts[sig].calendar_part()) for sig in members))
            rows = _restrict_days(star.rows(rest, other_by), days, "date_key", key)
            rows = rows.join(F.broadcast(days), "date_key")
            sums = [F.sum("order_quantity").alias("quantity"), F.sum("extended_amount").alias("amount")]
            if not direct_ctx:
                parts.append(rows.groupBy(*cells, "_ctx").agg(*sums))
            elif len(direct_ctx) == len(members):
                parts.append(with_store_days(rows, [*cells, "_ctx"], sums))
            else:
                counted = with_store_days(rows, [*cells, "_ctx"], sums)
                only_direct = F.when(F.col("_ctx").isin(direct_ctx), F.nullif("store_days", F.lit(0)))
                parts.append(counted.withColumn("store_days", only_direct))
        if routed_ctx:
            routed_days = days.where(F.col("_ctx").isin(routed_ctx))
            parts.append(router(rest, routed_days, by, routed_ctx))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    for column, dtype in (("store_days", "bigint"), ("quantity", "bigint"),
                          ("amount", "decimal(29,4)"), ("hit", "boolean")):
        if column not in out.columns:
            out = out.withColumn(column, F.lit(None).cast(dtype))
    return out


def _attach_flag(df: DataFrame, flags: DataFrame, columns: Sequence[str], flag: str, alias: str,
                 bounded: bool) -> DataFrame:
    """Add ``flags[flag]`` as ``alias``, matching cells null-safely on ``columns``.

    ``bounded`` says the flag table has a checked size and may be broadcast.
    ``flags`` may also be a plain boolean known on the driver.
    """
    if isinstance(flags, bool):
        return df.withColumn(alias, F.lit(flags))
    if not columns:
        row = flags.select(F.max(F.col(flag).cast("int")).alias("v")).first()
        return df.withColumn(alias, F.lit(bool(row["v"])) if row["v"] is not None else F.lit(None).cast("boolean"))
    renamed = flags.select(*[F.col(c).alias(f"_f_{c}") for c in columns], F.col(flag).alias(alias))
    condition = None
    for c in columns:
        part = df[c].eqNullSafe(renamed[f"_f_{c}"])
        condition = part if condition is None else condition & part
    side = F.broadcast(renamed) if bounded else renamed
    return df.join(side, condition, "left").drop(*[f"_f_{c}" for c in columns])


def _attach_hit(df: DataFrame, name: str, flags) -> DataFrame:
    """The hit flag of a routed context: both the product and the date cell matched."""
    if flags is None:
        return df.withColumn(name, F.lit(False))
    product_flags, date_flags, product_columns, date_columns, products_bounded = flags
    df = _attach_flag(df, product_flags, product_columns, "p_hit", f"_p_{name}", products_bounded)
    df = _attach_flag(df, date_flags, date_columns, "d_hit", f"_d_{name}", True)
    return df.withColumn(
        name, F.coalesce(F.col(f"_p_{name}") & F.col(f"_d_{name}"), F.lit(False))
    ).drop(f"_p_{name}", f"_d_{name}")


def summarize(
    star: Star,
    by: Sequence[FilterKey],
    measures: Sequence[Measure],
    filters: Filters | None = None,
    router: Callable[..., DataFrame] | None = None,
    hit_columns: Mapping[str, Measure] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Group the star by ``by`` and evaluate ``measures`` per cell.

    Cells where every measure is blank are dropped.  ``router`` answers routed
    store-day measures; ``hit_columns`` names output flags telling whether the
    routed store days of a measure's context came from the pre-aggregate.
    ``ordered`` sorts the result by its group columns, nulls first.
    """
    plan = _Plan(filters or {})
    outputs = [(m.name, plan.column(m, plan.query_filters)) for m in measures]
    hit_outputs = []
    for name, measure in (hit_columns or {}).items():
        ctx = plan.context_id(merge_filters(plan.query_filters, dict(measure.filters)))
        hit_outputs.append((name, plan.index(ctx)))
    facts = long_form(star, by, plan, router)
    cells = [c for _, c in by]
    pivots = []
    for ctx in plan.uses:
        i = plan.index(ctx)
        for kind in plan.uses[ctx]:
            source = {"store_days": "store_days", "quantity": "quantity", "amount": "amount"}[kind]
            pivots.append(F.max(F.when(F.col("_ctx") == i, F.col(source))).alias(plan.column_name(ctx, kind)))
    wide = facts.groupBy(*cells).agg(*pivots) if cells else facts.agg(*pivots)
    result = wide.select(*cells, *[expr.alias(name) for name, expr in outputs])
    flags = getattr(router, "flags", {}) if can_route(by) else {}
    for name, i in hit_outputs:
        result = _attach_hit(result, name, flags.get(i))
    any_value = F.lit(False)
    for name, _ in outputs:
        any_value = any_value | F.col(name).isNotNull()
    result = result.where(any_value)
    return result.orderBy(*cells) if ordered and cells else result


def drill(
    star: Star,
    hierarchy: Sequence[FilterKey],
    measures: Sequence[Measure],
    filters: Filters | None = None,
    router: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """``measures`` at every level of ``hierarchy``, the coarsest column first.

    ``level`` names the finest column of a row's cell, or is 'all' for the grand
    total; finer columns are null there.  Each level is evaluated on its own, so
    distinct counts and ratios are right at every level.
    """
    levels = []
    for depth in range(len(hierarchy) + 1):
        name = hierarchy[depth - 1][1] if depth else "all"
        levels.append(summarize(star, hierarchy[:depth], measures, filters, router).withColumn("level", F.lit(name)))
    out = levels[-1]
    for level in levels[:-1]:
        out = out.unionByName(level, allowMissingColumns=True)
    return out.select("level", *[c for _, c in hierarchy], *[m.name for m in measures])
