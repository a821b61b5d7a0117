"""Importing only the source files that are new or rewritten."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distinctstar.sources.sinks import materialize
from distinctstar.workspace import FileSystem

REPORT_SCHEMA = "file string, action string, rows_staged long"


class FileImport:
    """A staging table that follows the files of a source folder.

    The entries of the folder (files, or folders that hold one delivery) are
    compared with a stored list of what was imported.  New and rewritten ones
    are read in one job, each into a staging folder of its own; then the list is
    switched in one step.  Thus a run that stops loses nothing and doubles
    nothing, and entries that are gone leave the staging table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema, self.fs = spark, root.rstrip("/"), schema, FileSystem(spark)

    def imported(self) -> dict[str, dict]:
        """Each imported entry with its state and staging folder."""
        return json.loads(self.fs.current_pointer(f"{self.root}/_imported") or "{}")

    def run(self, folder: str) -> DataFrame:
        """Import ``folder``; (file, action, rows_staged) of each entry: new, replaced or unchanged."""
        folder, known = folder.rstrip("/"), self.imported()
        states = {name: self.fs.fingerprint([f"{folder}/{name}"]) for name in self.fs.names(folder)}
        arrived = sorted(name for name, state in states.items() if known.get(name, {}).get("state") != state)
        run = f"{self.root}/staged/run={hashlib.sha1(json.dumps([[n, states[n]] for n in arrived]).encode()).hexdigest()[:16]}"
        if arrived and not self.fs.is_committed(run):
            path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
            below = F.substring_index(path, folder.split(":", 1)[-1].lstrip("/") + "/", -1)
            rows = self.spark.read.schema(self.schema).parquet(*[f"{folder}/{name}" for name in arrived])
            materialize(rows.select("*", F.md5(F.substring_index(below, "/", 1)).alias("_file")), run, partition_by=["_file"])
        staged = set(self.fs.list_dirs(run)) if arrived else set()
        listed = {}
        for name, state in states.items():
            part = f"_file={hashlib.md5(name.encode()).hexdigest()}"
            listed[name] = {"state": state, "path": f"{run}/{part}" if part in staged else None} if name in arrived else known[name]
        if listed != known:
            self.fs.publish_pointer(f"{self.root}/_imported", json.dumps(listed))
        actions = self.spark.createDataFrame(
            [(name, "unchanged" if name not in arrived else "replaced" if name in known else "new",
              hashlib.md5(name.encode()).hexdigest()) for name in states], "file string, action string, _file string")
        counts = self.spark.read.parquet(run).groupBy("_file").count() if staged else self.spark.createDataFrame([], "_file string, count long")
        return actions.join(counts, "_file", "left").select("file", "action", F.coalesce("count", F.lit(0)).alias("rows_staged"))

    def read(self) -> DataFrame:
        """The staged rows of all entries present at the last run."""
        paths = [entry["path"] for entry in self.imported().values() if entry["path"]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
