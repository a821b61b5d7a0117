"""The nightly build: model fact, extended dimensions, signatures, bridge, date
ranges and pre-aggregate, published together as one version.

Every step writes one table into the version's folder and counts as done only
when Spark committed it (``_SUCCESS``).  The version name is derived from the
as-of day and a fingerprint of the input files, so a run stopped at any step
and started again resumes at the first unfinished step.  Readers follow the
current pointer, which moves only after every table is committed, so they never
mix the signature keys of one version with another's pre-aggregate.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.operators import calendar as cal_ops
from distinctstar.operators import dimensions as dim_ops
from distinctstar.operators import signatures as sig_ops
from distinctstar.operators.preaggregate import preaggregate
from distinctstar.operators.routing import Lookups
from distinctstar.sources.sinks import materialize
from distinctstar.sources.tables import read_source, source_path
from distinctstar.workspace import FileSystem, namespace

BUNDLE_INPUTS = (
    "sales_fact",
    "products",
    "product_subcategories",
    "product_categories",
    "customer_accounts",
    "geographies",
)

# Tables published by one build; the build also keeps its calendar, model fact,
# quarantine and group-to-signature map next to them.
PUBLISHED_TABLES = (
    "product_dimension",
    "store_dimension",
    "signature_dimension",
    "signature_bridge",
    "date_range_dimension",
    "preaggregate",
)


@dataclass
class Sources:
    """The warehouse tables of one folder, read with their declared schemas."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def product_dimension(self) -> DataFrame:
        return dim_ops.product_dimension(
            self.table("products"),
            self.table("product_subcategories"),
            self.table("product_categories"),
        )

    def store_dimension(self) -> DataFrame:
        return dim_ops.store_dimension(
            self.table("customer_accounts"),
            self.table("geographies"),
            account_count=table_rows(self.spark, self.source_dir, "customer_accounts"),
        )

    def calendar(self, as_of: dt.date = cal_ops.DEFAULT_AS_OF) -> DataFrame:
        first, last = sale_years(self.spark, self.source_dir)
        return cal_ops.calendar(self.spark, first, last, as_of)

    def sales(self) -> DataFrame:
        return self.table("sales_fact")

    def model_fact(self) -> DataFrame:
        """Delivered sale lines as model fact rows, computed on the fly from the source."""
        return dim_ops.model_fact_columns(self.sales())


_YEAR_CACHE: dict[tuple[str, str], tuple[dt.date, dt.date]] = {}


def sale_years(spark: SparkSession, source_dir: str) -> tuple[dt.date, dt.date]:
    """Calendar span of the sale years, computed once per version of the fact file."""
    fs = FileSystem(spark)
    key = (source_dir, fs.fingerprint([source_path(source_dir, "sales_fact")]))
    if key not in _YEAR_CACHE:
        _YEAR_CACHE[key] = cal_ops.sale_year_bounds(read_source(spark, source_dir, "sales_fact"))
    return _YEAR_CACHE[key]


_ROW_CACHE: dict[tuple[str, str, str], int] = {}


def table_rows(spark: SparkSession, source_dir: str, name: str) -> int:
    """Row count of a source table, computed once per version of its file."""
    fs = FileSystem(spark)
    key = (source_dir, name, fs.fingerprint([source_path(source_dir, name)]))
    if key not in _ROW_CACHE:
        _ROW_CACHE[key] = read_source(spark, source_dir, name).count()
    return _ROW_CACHE[key]


class LookupBuild:
    """One versioned build of the stored lookups for a source folder and as-of day."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = cal_ops.DEFAULT_AS_OF,
                 root: str | None = None, sales: DataFrame | None = None, label: str = "lookups",
                 extra_inputs: tuple[str, ...] = (), fact: DataFrame | None = None):
        """``sales`` replaces the delivered sale lines; ``fact`` is a stored model fact
        on calendar days (for example a generated dense fact), which the build reads
        where it lies instead of writing a copy; ``label`` names the folder of the
        build and ``extra_inputs`` the further source tables whose files identify
        its version."""
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.sources = Sources(spark, source_dir)
        self.fs = FileSystem(spark)
        self._sales = sales if fact is None else fact
        self._fact = fact
        self.root = (root or f"{namespace(spark, source_dir)}/{label}").rstrip("/")
        inputs = BUNDLE_INPUTS + tuple(extra_inputs)
        fingerprint = self.fs.fingerprint([source_path(source_dir, t) for t in inputs])
        self.version = f"{as_of.isoformat()}-{fingerprint}"

    def sales(self) -> DataFrame:
        return self._sales if self._sales is not None else self.sources.sales()

    # -- locations -----------------------------------------------------------------
    @property
    def version_dir(self) -> str:
        return f"{self.root}/v={self.version}"

    def path(self, table: str) -> str:
        return f"{self.version_dir}/{table}"

    def done(self, table: str) -> bool:
        return (table == "fact" and self._fact is not None) or self.fs.is_committed(self.path(table))

    def read(self, table: str) -> DataFrame:
        if table == "fact" and self._fact is not None:
            return self._fact
        return self.spark.read.parquet(self.path(table))

    # -- steps ---------------------------------------------------------------------
    def _step(self, table: str, make, **write_options) -> None:
        if not self.done(table):
            materialize(make(), self.path(table), **write_options)

    def build_dimensions(self) -> None:
        """Run every unfinished step before the pre-aggregate: the fact, its dimensions, signatures and ranges."""
        src = self.sources
        self._step("calendar", lambda: src.calendar(self.as_of), distribute_by=None)
        self._step("fact", lambda: dim_ops.split_on_calendar(self.sales(), self.read("calendar"))[0]
                   .transform(dim_ops.model_fact_columns))
        self._step("quarantine", lambda: dim_ops.split_on_calendar(self.sales(), self.read("calendar"))[1])
        fact = self.read("fact")
        self._step("product_dimension", lambda: dim_ops.extend_products(src.product_dimension(), fact))
        self._step("store_dimension", lambda: dim_ops.extend_stores(src.store_dimension(), fact))
        products = self.read("product_dimension")
        self._step("signature_groups", lambda: self._signature_groups(products))
        groups = self.read("signature_groups")
        self._step("signature_dimension", lambda: sig_ops.signature_dimension(groups))
        self._step(
            "signature_bridge",
            lambda: sig_ops.signature_bridge(self._members(products), groups),
            sort_within=["product_key"],
        )
        self._step("date_range_dimension", lambda: cal_ops.range_dimension(
            cal_ops.range_members(self.read("calendar"))))

    def build(self) -> None:
        """Run every unfinished step, then publish the version."""
        self.build_dimensions()
        self._step(
            "preaggregate",
            lambda: preaggregate(self.read("fact"), self.read("signature_bridge"), self.read("date_range_dimension")),
            partition_by=["date_range_key"],
            sort_within=["signature_key", "store_key"],
        )
        self._write_manifest()
        if self.fs.current_pointer(f"{self.root}/_pointers") != self.version:
            self.fs.publish_pointer(f"{self.root}/_pointers", self.version)

    def _members(self, products: DataFrame) -> DataFrame:
        return sig_ops.group_members(
            sig_ops.filter_variants(sig_ops.rollup_members(products)), products
        )

    def _signature_groups(self, products: DataFrame) -> DataFrame:
        members = self._members(products)
        summaries = sig_ops.group_summaries(members)
        assigned = sig_ops.assign_signatures(members, summaries)
        return sig_ops.signature_keys(assigned).select(
            *sig_ops.GROUP, *sig_ops.DIGEST, "rep", "signature_key"
        )

    def _write_manifest(self) -> None:
        manifest_path = f"{self.version_dir}/_manifest.json"
        if self.fs.exists(manifest_path):
            return
        counts = {t: self.read(t).count() for t in PUBLISHED_TABLES}
        self.fs.write_text_new(
            manifest_path,
            json.dumps({"version": self.as_of.isoformat(), "build": self.version, "row_counts": counts}),
        )

    def manifest(self) -> dict:
        text = self.fs.read_text(f"{self.version_dir}/_manifest.json")
        return json.loads(text) if text else {}

    # -- reading ---------------------------------------------------------------------
    def is_current(self) -> bool:
        return self.fs.current_pointer(f"{self.root}/_pointers") == self.version

    def lookups(self) -> Lookups:
        return Lookups(
            products=self.read("product_dimension"),
            stores=self.read("store_dimension"),
            calendar=self.read("calendar"),
            signatures=self.read("signature_dimension"),
            bridge=self.read("signature_bridge"),
            ranges=self.read("date_range_dimension"),
            preaggregate=self.read("preaggregate"),
            fact=self.read("fact"),
            row_counts=dict(self.manifest().get("row_counts", {})),
        )


_LOOKUP_CACHE: dict[tuple[str, str], Lookups] = {}


def current_lookups(spark: SparkSession, source_dir: str,
                    as_of: dt.date = cal_ops.DEFAULT_AS_OF, build: LookupBuild | None = None) -> Lookups:
    """The published lookups for ``source_dir``, building them first when missing or stale.

    The frames of a published version are kept per session, since a version's
    tables never change once published.
    """
    build = build or LookupBuild(spark, source_dir, as_of)
    if not build.is_current():
        build.build()
    key = (spark.sparkContext.applicationId, build.version_dir)
    if key not in _LOOKUP_CACHE:
        _LOOKUP_CACHE[key] = build.lookups()
    return _LOOKUP_CACHE[key]


def published_row_counts(build: LookupBuild) -> DataFrame:
    """(table_name, version, row_count) of the six published tables, counted by Spark."""
    parts = [
        build.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.lit(build.as_of).alias("version"), "row_count"
        )
        for t in PUBLISHED_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def signature_members(products: DataFrame) -> DataFrame:
    """Member rows of every group, with checksums, over a product dimension."""
    return sig_ops.group_members(sig_ops.filter_variants(sig_ops.rollup_members(products)), products)
