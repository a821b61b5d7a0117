"""Steps that several text operators share."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.workspace import PACKAGE_FOLDER, checkpoint_root


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not the steps before it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{PACKAGE_FOLDER}/text/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` for a step that needs a unique doc_id in each row.

    If ids are missing or repeated, the step sees a number of each row instead,
    and the rows it returns get their own ids back.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return step(docs)
    numbered = stored(docs.withColumnRenamed("doc_id", "_own_id").withColumn("doc_id", F.monotonically_increasing_id()))
    return step(numbered).drop("doc_id").withColumnRenamed("_own_id", "doc_id").select(docs.columns)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """A broadcast hint for a stored table of at most ``max_rows`` narrow rows.

    A larger table comes back as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lower_ascii(text: Column) -> Column:
    """The text, null as empty, with A-Z in lower case and nothing else changed."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
