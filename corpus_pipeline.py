"""From raw documents to token ids: the stages of a training corpus, each written before the next.

Toxic documents go first, then exact copies, then near-duplicates; what is left
is mixed by source along the training curriculum and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from distinctstar.llm import bpe, exact_dedup, mixing, near_duplicates, toxicity
from distinctstar.llm.frames import documents, stored, with_row_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score rejects go; the labels of the source folder train it."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group of equal texts."""
    return exact_dedup.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group that shares four fifths of its five-word shingles."""
    return with_row_ids(docs, near_duplicates.without_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    return with_row_ids(docs, lambda rows: mixing.lay_out(rows, mixing.plan_mix(rows)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each but the last is written to the shared folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
