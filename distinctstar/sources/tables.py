"""Reading the warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distinctstar.sources.schemas import NOT_NULL, SOURCE_SCHEMAS, UNIQUE_FIRST_COLUMN


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema; no inference from the data."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema.fields]


def check_stored_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Fail when the stored column names or types differ from the declaration.

    Only the Parquet footer is consulted, which is the stored declaration of the
    file, not an inference from its values.
    """
    stored = spark.read.parquet(source_path(source_dir, name)).schema
    declared = SOURCE_SCHEMAS[name]
    if _comparable(stored) != _comparable(declared):
        raise SchemaMismatch(
            f"{name}: stored {_comparable(stored)} differs from declared {_comparable(declared)}"
        )


def breaking_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows that break a promise: a null in a never-null column, or a repeated unique key.

    Every row that shares a key value with another row counts, since each of them
    repeats a value the promise allows once.
    """
    null_break = F.lit(False)
    for column in NOT_NULL.get(name, ()):
        null_break = null_break | F.col(column).isNull()
    if name in UNIQUE_FIRST_COLUMN:
        key = df.columns[0]
        repeated = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .count()
            .where(F.col("count") > 1)
            .select(key, F.lit(True).alias("_repeated"))
        )
        flagged = df.join(repeated, key, "left")
        return flagged.where(null_break | F.coalesce(F.col("_repeated"), F.lit(False))).drop("_repeated")
    return df.where(null_break)


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a warehouse table over JDBC and give it the declared columns and types.

    With ``partition_column`` and ``bounds`` the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    Column names are matched without regard to case, as databases often fold
    them; a declared column the table lacks fails the read.
    """
    options = dict(properties or {})
    if partition_column is not None and bounds is not None:
        raw = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=num_partitions, properties=options,
        )
    else:
        raw = spark.read.jdbc(url, table, properties=options)
    stored = {c.lower(): c for c in raw.columns}
    declared = SOURCE_SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name.lower() not in stored]
    if missing:
        raise SchemaMismatch(f"{name}: {table} lacks declared columns {missing}")
    return raw.select(
        *[F.col(stored[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields]
    )
