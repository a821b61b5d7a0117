"""Exact duplicate removal against an index of the texts seen before.

The distinct digests of the historical texts are indexed by a minimal perfect
hash: n digests fill exactly n slots, and each slot holds its whole digest, the
id of the text that stays and the number of copies.  A new text is looked up in
one slot and counts as a repeat only if all 32 bytes agree; texts the index
does not know are grouped among themselves.

The index is cut into shards of bounded size by digest.  Copies are counted
before anything is shuffled, so a text that fills a third of the table arrives
at its shard as one row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents, lower_ascii, stored

DIGESTS_PER_SHARD = 50_000
#: Stands for a missing id inside the index; any real id wins over it.
NO_ID = -(2**63)
ODD = 0x9E3779B97F4A7C15

INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, winners binary, copies binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long, historical boolean"


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls on one level of the hash."""
    mixed = (words[:, level % 4] ^ (words[:, (level + 1) % 4] * np.uint64(ODD))) + np.uint64(level * ODD % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(ODD)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def build_levels(words: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests.

    On each level the digests that fall on a place of their own take it, and
    the others go on to the next level.
    """
    levels = []
    while len(words):
        size = 2 * len(words) + 7
        places = _places(words, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[places]]
    return levels


def find_slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has a place for it.

    A digest that was not indexed may get another one's slot, so callers
    compare the digest stored there.
    """
    slots = np.full(len(words), -1, np.int64)
    open_rows, before = np.arange(len(words)), 0
    for k, bits in enumerate(levels):
        places = _places(words[open_rows], k, len(bits))
        found = bits[places]
        slots[open_rows[found]] = before + np.cumsum(bits)[places[found]] - 1
        open_rows, before = open_rows[~found], before + int(bits.sum())
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    words = _words(rows["digest"])
    levels = build_levels(words)
    order = np.argsort(find_slots(levels, words))
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1],
        "levels": [[np.append(np.packbits(x), np.uint8(len(x) % 8)).tobytes() for x in levels]],
        "digests": [words[order].tobytes()],
        "winners": [rows["winner"].to_numpy(np.int64)[order].tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
    })


def _bits(packed: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(packed[:-1], np.uint8)).astype(bool)
    return bits[: len(bits) - (8 - packed[-1]) % 8]


def _look_up(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The groups of one shard: historical ones with their new copies, then new texts."""
    new_words, new_winners = _words(new["digest"]), new["winner"].to_numpy(np.int64)
    new_copies = new["copies"].to_numpy(np.int64)
    if len(index):
        row = index.iloc[0]
        digests = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        winners, copies = (np.frombuffer(row[c], np.int64).copy() for c in ("winners", "copies"))
        slots = find_slots([_bits(x) for x in row["levels"]], new_words)
        member = (slots >= 0) & (digests[slots] == new_words).all(axis=1)
        at = slots[member]
        winners[at] = np.maximum(winners[at], new_winners[member])
        copies[at] += new_copies[member]
    else:
        digests, winners, copies = np.empty((0, 4), np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        member = np.zeros(len(new), bool)
    every = np.concatenate([digests, new_words[~member]])
    return pd.DataFrame({
        "digest": [x.tobytes() for x in every],
        "keep_id": np.concatenate([winners, new_winners[~member]]),
        "group_size": np.concatenate([copies, new_copies[~member]]),
        "historical": np.arange(len(every)) < len(digests),
    })


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest): SHA-256 of each whole text with A-Z in lower case; null counts as empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.unhex(F.sha2(lower_ascii(F.col(text_col)), 256)).alias("digest"),
    )


def _counted(digests: DataFrame, shards: int) -> DataFrame:
    return (
        digests.groupBy("digest")
        .agg(F.max(F.coalesce("doc_id", F.lit(NO_ID))).alias("winner"), F.count("*").alias("copies"))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    )


def build_index(digests: DataFrame, shards: int) -> DataFrame:
    """The perfect-hash index of all distinct digests, one row per shard."""
    return _counted(digests, shards).groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA)


def group_texts(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """One row per distinct text of the index and of ``digests`` together."""
    new = _counted(digests, shards)
    groups = (
        index.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(_look_up, GROUP_SCHEMA)
    )
    return groups.withColumn("keep_id", F.when(F.col("keep_id") != NO_ID, F.col("keep_id")))


def deduplicate(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", historical: Column | None = None
) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty, and empty texts equal each other.  Of equal texts the greatest id
    stays; a missing id never wins over another.  Rows that repeat an id are
    copies like any other, and all of them carry ``kept`` if that id stays.
    ``historical`` is a condition on ``doc_id`` that tells which documents the
    index is built from; by default the lower half of the id range.

    Returns doc_id, keep_id, group_size, kept and text_sha256, a row for each
    input row.
    """
    digests = stored(text_digests(docs, id_col, text_col))
    if historical is None:
        low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        historical = F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2)
    shards = digests.count() // DIGESTS_PER_SHARD + 1
    old = F.coalesce(historical, F.lit(False))
    index = build_index(digests.where(old), shards)
    groups = stored(group_texts(digests.where(~old), index, shards))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts; all columns stay.

    The row that stays is found by text and id together, so texts that share an
    id, or have none, don't displace each other.
    """
    groups = deduplicate(docs, id_col, text_col).where("kept")
    winners = groups.groupBy(F.col("doc_id").alias("_keep"), F.col("text_sha256").alias("_sha256")).agg(F.count("*").alias("_rows"))
    same_text = F.sha2(lower_ascii(F.col(text_col)), 256) == F.col("_sha256")
    kept = docs.join(winners, same_text & F.col(id_col).cast("long").eqNullSafe(F.col("_keep")))
    once = kept.where("_rows = 1").select(docs.columns)
    return once.unionByName(kept.where("_rows > 1").dropDuplicates(["_sha256"]).select(docs.columns))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which row stays of each group of equal texts in ``documents``."""
    return deduplicate(documents(spark, source_dir))
