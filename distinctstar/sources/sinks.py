"""Writing tables: replace, append, partitioned refresh and versioned publication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from distinctstar.workspace import FileSystem


def materialize(
    df: DataFrame,
    path: str,
    distribute_by: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
    sort_within: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> str:
    """Write ``df`` as the table at ``path``, replacing any earlier content.

    ``distribute_by`` hash-spreads rows by key before the write, so that each
    file holds whole keys; ``partition_by`` makes one folder per value.
    ``options`` are options of the Parquet writer.
    """
    out = df
    if distribute_by:
        out = out.repartition(*distribute_by)
    if sort_within:
        # the folder's value comes first, or the writer sorts the rows a second time by it
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load(df: DataFrame, path: str, mode: str) -> str:
    """Append rows to the table at ``path`` (``append``) or empty and refill it (``overwrite``)."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown load mode {mode!r}")
    df.write.mode(mode).parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class VersionedTable:
    """A table published as immutable versions with an atomic switch.

    Each version is written to its own folder; a version becomes current only
    after its write committed and a new pointer names it.  Readers resolve the
    pointer once and then read one complete version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark)

    def version_path(self, version: str) -> str:
        return f"{self.path}/v={version}"

    def current_version(self) -> str | None:
        return self.fs.current_pointer(f"{self.path}/_pointers")

    def write(self, df: DataFrame, version: str, **options) -> str:
        target = self.version_path(version)
        if not self.fs.is_committed(target):
            materialize(df, target, **options)
        return target

    def publish(self, version: str) -> None:
        """Make a committed version current; publishing the current version again is a no-op."""
        if not self.fs.is_committed(self.version_path(version)):
            raise RuntimeError(f"version {version} of {self.path} is not committed")
        if self.current_version() != version:
            self.fs.publish_pointer(f"{self.path}/_pointers", version)

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version of {self.path}")
        return self.spark.read.parquet(self.version_path(version))
