"""Mixing sources to target weights along a training curriculum.

Every source gets a share of the tokens by its weight, and a schedule that
says whether the source is wanted early or late in training.  Integrating the
schedule gives the source's cumulative demand; inverting that demand at a
document's place in its source gives the document's position in training.

Running totals inside a source are taken over buckets of a hashed order, so a
source that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_BUCKET = 2_000


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], trends: tuple[float, ...], budget: float, max_epochs: float
) -> DataFrame:
    """The target of each source (source, source_size).

    Sources are taken by code point, null last, and get ``weights`` and
    ``trends`` in turn.  They share ``budget`` times all sizes by weight; a
    target stops at ``max_epochs`` times its source's size and the rest is
    shared again.  With caps c and weights w the targets are min(c, l * w),
    where l is the greatest of the levels at which a source, in ascending order
    of c / w, takes less than its cap after those before it have taken theirs.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.row_number().over(by_name) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn % len(values) + 1).cast("int"))
    ranked = sources.select(
        "source", "source_size", pick(weights).cast("double").alias("weight"), pick(trends).cast("double").alias("trend")
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    level = (
        F.lit(float(budget)) * F.sum("source_size").over(everything)
        - F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("cap")
    ) / F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", "trend",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def position(share: Column, trend: Column) -> Column:
    """When in training (0 to 1) a source has spent ``share`` of its tokens.

    The source's weight runs linearly from 1 - trend to 1 + trend times its
    mean, so its cumulative demand at time t is t + trend * (t * t - t).
    """
    rest = 1 - trend
    return F.when(share <= 0, 0.0).otherwise(
        F.least(F.lit(1.0), 2 * share / (rest + F.sqrt(rest * rest + 4 * trend * share)))
    )


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    trends: tuple[float, ...] = (0.0, -0.5, 0.5),
    budget: float = 1.5,
    max_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often and when each document is used, in order of its first use.

    A document's size is its number of words; null and blank texts have size 0
    and are never taken.  A source is read in a fixed hashed order, again from
    the start if its target exceeds its size, and a document is taken in each
    pass whose target reaches its middle.  So a source misses its target by
    half a document at most, and no document is used more than ``max_epochs``
    times.  Null is a source of its own.  Rows that repeat an id are planned
    one by one.

    Returns doc_id, source, size, source_size, target, copies, taken (words)
    and positions (one for each copy, 0 to 1), a row for each input row.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    buckets = sized.count() // DOCS_PER_BUCKET + 1
    placed = sized.withColumn("place", F.xxhash64("doc_id")).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sums = stored(placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, trends, budget, max_epochs
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0))).alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))
    ).select(F.col("s.source").alias("in_source"), F.col("bucket").alias("in_bucket"), "bucket_start",
             "source_size", "target", "trend")
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("bucket_start") + F.col("running") - F.col("size")
    passes = F.ceil((F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size"))
    share = lambda k: (F.col("start") + k * F.col("source_size")) / F.col("target")
    return (
        placed.withColumn("running", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket")))
        .withColumn("start", start)
        .withColumn("copies", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_epochs), passes)))
                    .otherwise(0).cast("int"))
        .withColumn("positions", F.when(
            F.col("copies") > 0,
            F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: position(share(k), F.col("trend"))),
        ).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"), "positions")
        .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")
    )


def lay_out(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in training order, one row for each copy; all columns stay.

    Ids must be unique, as the plan is joined by id.
    """
    copies = plan.select(F.col("doc_id").alias("_id"), F.explode("positions").alias("_position"))
    return (
        docs.join(copies, F.col(id_col) == F.col("_id"))
        .orderBy("_position", "_id")
        .select(docs.columns)
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training plan of all documents: weights 3, 1, 2 in turn, 1.5 passes, each document twice at most."""
    return plan_mix(documents(spark, source_dir))
