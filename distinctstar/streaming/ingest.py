"""Structured Streaming jobs over delivered sale lines.

Both jobs read ``sales_fact`` as a file stream and process each micro-batch in
``foreachBatch``.  Every batch writes its output into a folder named by the
batch id and counts as done once Spark committed that folder, so a batch that
is replayed after a restart is skipped instead of written twice; together with
the stream checkpoint this gives each input row exactly one effect.

A stream only ever sees new files.  When files that it has read are gone or
rewritten, its results no longer match the table, so it starts over in a state
of its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from distinctstar.operators import dimensions as dim_ops
from distinctstar.operators.preaggregate import PREAGGREGATE_COLUMNS, added_stored_months, month_counts
from distinctstar.plans.builds import MODEL_FACT_SQL
from distinctstar.plans.bundle import Sources, current_lookups
from distinctstar.plans.maintenance import content_token
from distinctstar.plans.stored_days import SaleDays
from distinctstar.sources.folders import FolderTable
from distinctstar.sources.schemas import SOURCE_SCHEMAS
from distinctstar.sources.sinks import materialize
from distinctstar.sources.tables import source_path
from distinctstar.workspace import FileSystem, namespace


def sales_stream(spark: SparkSession, source_dir: str, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """The sale lines of ``source_dir`` as a stream, in load order within each file.

    A folder may be partitioned by columns of the table.  Spark streams a single
    file only by recursive lookup, which would leave partition columns null.
    """
    path = source_path(source_dir, "sales_fact")
    reader = spark.readStream.schema(SOURCE_SCHEMAS["sales_fact"]).option("maxBytesPerTrigger", bytes_per_batch)
    if not FileSystem(spark).is_folder(path):
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def committed_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of the batch folders below ``path`` whose write was committed."""
    fs = FileSystem(spark)
    folders = [f"{path}/{name}" for name in fs.list_dirs(path) if name.startswith("batch=")]
    done = [folder for folder in folders if fs.is_committed(folder)]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


FACT_SCHEMA = (
    "product_key bigint, date_key int, store_key bigint, territory_key bigint, "
    "order_quantity bigint, extended_amount decimal(19,4), store_date bigint"
)
MONTH_COUNTS_SCHEMA = "sale_month int, store_key bigint, date_range_key bigint, signature_key bigint, store_day_count bigint"


@contextmanager
def stream_state(spark: SparkSession, source_dir: str, job: str) -> Iterator[str]:
    """Folder of a stream's state, for one run of the stream.

    The same folder is given as long as every file seen before is still there
    unchanged; otherwise the stream starts over in a new one.
    """
    fs, table = FileSystem(spark), [source_path(source_dir, "sales_fact")]
    root = f"{namespace(spark, source_dir)}/streams/{job}"
    state = json.loads(fs.current_pointer(f"{root}/_files") or '{"folder": null, "files": []}')
    files = fs.data_files(table)
    if state["folder"] is None or not set(state["files"]) <= set(files):
        state["folder"] = uuid.uuid4().hex
    fs.publish_pointer(f"{root}/_files", json.dumps(state | {"files": files}))
    yield f"{root}/{state['folder']}"
    arrived = fs.data_files(table)
    if arrived != files and set(files) <= set(arrived):
        fs.publish_pointer(f"{root}/_files", json.dumps(state | {"files": arrived}))


def sales_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sale lines into the model fact, quarantining lines off the calendar."""
    fs = FileSystem(spark)
    cal = Sources(spark, source_dir).calendar()
    with stream_state(spark, source_dir, "ingest") as root:

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            on, off = dim_ops.split_on_calendar(batch, cal)
            fact_path = f"{root}/fact/batch={batch_id}"
            quarantine_path = f"{root}/quarantine/batch={batch_id}"
            if not fs.is_committed(quarantine_path):
                materialize(off, quarantine_path)
            if not fs.is_committed(fact_path):
                materialize(dim_ops.model_fact_columns(on), fact_path)

        _run(sales_stream(spark, source_dir), write_batch, f"{root}/_checkpoint")
    return committed_batches(spark, f"{root}/fact", FACT_SCHEMA).select(*dim_ops.MODEL_FACT_COLUMNS)


def store_days_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the store-day pre-aggregate current while sale lines stream in.

    The state is the sale days and, from them, the counts of every stored range
    and product set, both kept by sale month.  A batch changes only the months
    that it brings lines for, however late they are, and the counts add up over
    months.  Days are kept as sets, so repeated lines and second lines on a known
    store day never raise a count.  When the stored sets or ranges change, the
    counts are made anew from the sale days, without reading old lines again.
    """
    lookups = current_lookups(spark, source_dir)
    cal = Sources(spark, source_dir).calendar()
    with stream_state(spark, source_dir, "sale_days") as root:
        days = SaleDays(spark, f"{root}/sale_days")
        counts = FolderTable(spark, f"{root}/counts/{content_token(lookups.bridge, lookups.ranges)}", "sale_month", MONTH_COUNTS_SCHEMA)

        def count(months: list[str], change: str) -> None:
            counts.replace(month_counts(days.read(months), lookups.bridge, lookups.ranges), months, change)

        def update(batch: DataFrame, batch_id: int) -> None:
            days.merge(dim_ops.split_on_calendar(batch, cal)[0], f"batch {batch_id}")
            if not counts.known(f"batch {batch_id}"):
                count(list(days.manifest()["replaced"]), f"batch {batch_id}")

        if not counts.known("start"):
            count(list(days.manifest()["folders"]), "start")
        _run(sales_stream(spark, source_dir), update, f"{root}/_checkpoint")
    return added_stored_months(counts.read()).select(*PREAGGREGATE_COLUMNS)


# Oracle SQL: once the whole table has streamed, the fact equals the batch model fact.
SALES_INGEST_STREAM_SQL = MODEL_FACT_SQL
