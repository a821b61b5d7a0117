"""Groups of near-duplicate texts by the Jaccard likeness of their shingle sets.

A document is a point: its shingles are hashed into groups, and the numbers per
group are its coordinates.  The summed minima of two points bound how many
shingles the documents share.

One index over all points cannot prune: in many dimensions unrelated documents
of equal length all lie about as near.  So points first meet in cells that lose
no pair.  If two sets differ in at most d shingles and the groups are cut into
more than d segments, they agree in a whole segment.  Each document therefore
files one key per segment, and only documents with a common key can be linked.
The points of a cell meet at its first document, where a tree of bounding boxes
(each node holds the greatest count per group) drops those that are near to no
other.  The shingles of the rest are compared exactly.  Pairs that are connected already are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents, small_side, stored
from distinctstar.llm.words import FACTORS, scramble, shingle_set

GROUPS, FANOUT, PAIRS_AT_ONCE = 256, 16, 1_000
#: Bytes of shingle sets that meet in one task; a larger cell is cut into blocks, and every two blocks meet.
BLOCK_BYTES = 48_000_000
#: Rows of two numbers up to which a table is broadcast.
SMALL_ROWS = 1_000_000

PROFILE_SCHEMA = "doc_id long, n_shingles long, set_id binary, keys array<long>"


class Segments:
    """The keys under which a shingle set is filed for one likeness threshold (in percent)."""

    def __init__(self, percent: int):
        self.percent = percent
        first = -(-percent // (100 - percent))
        starts = [first]
        while starts[-1] < 2**40:
            starts.append(max(starts[-1] + 1, int(starts[-1] * (1 + 2.5 * (100 - percent) / 100))))
        #: Sizes at which the number of segments changes; smaller sets only link when equal.
        self.starts = np.array(starts)

    def most_differing(self, size: int) -> int:
        """Shingles in which two linked sets can differ, the smaller one having ``size``."""
        return (100 - self.percent) * size // self.percent

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Linked sets have a key in common, unless they are equal.

        Sets meet in the size class of the smaller one, so a set is filed in
        the classes of all sizes it can be linked with from above.  Segments
        without shingles are left out; as many are spared from the count, and a
        set with more of them files those too.
        """
        size = len(shingles)
        if size < self.starts[0]:
            return np.empty(0, np.int64)
        low, high = np.searchsorted(self.starts, [max(self.starts[0], -(-self.percent * size // 100)), size], "right") - 1
        found = []
        for c in range(low, high + 1):
            needed = self.most_differing(int(self.starts[c + 1]) - 1) + 1
            spare = 1 + needed * (100 - self.percent) // 320
            count = needed + spare
            segment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            at = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1])
            sums, filled = np.add.reduceat(shingles, at), segment[at]
            if count - len(at) > spare:
                empty = np.setdiff1d(np.arange(count, dtype=np.uint64), filled)
                sums, filled = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([filled, empty])
            found.append(scramble(sums + filled * FACTORS[1] + np.uint64(c) * FACTORS[2:3]))
        return np.concatenate(found).view(np.int64)


def point(shingles: np.ndarray) -> np.ndarray:
    """Shingles per hash group: at least GROUPS groups, and about four shingles in each of more."""
    bits = max(GROUPS.bit_length() - 1, (len(shingles) // 4).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits)


def may_link(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether the summed minima of two points allow the likeness; the finer point is summed up to the other's groups."""
    n = min(len(left), len(right))
    shared = np.minimum(left.reshape(n, -1).sum(axis=1), right.reshape(n, -1).sum(axis=1)).sum()
    return (100 + percent) * int(shared) >= percent * int(left.sum() + right.sum())


def possible_pairs(points: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) whose counts in GROUPS groups allow the likeness, from a tree of bounding boxes."""
    sizes = np.array([p.sum() for p in points], np.int64)
    counts = np.array([p.reshape(GROUPS, -1).sum(axis=1) for p in points], np.float32)
    ones = np.ones(GROUPS, np.float32)
    order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
    levels = [(counts[order], sizes[order], sizes[order])]
    while len(levels[-1][0]) > FANOUT:
        high, least, most = levels[-1]
        at = np.arange(0, len(high), FANOUT)
        levels.append((np.maximum.reduceat(high, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)))
    step_a, step_b = (x.ravel() for x in np.mgrid[:FANOUT, :FANOUT])
    stack = [(len(levels) - 1, *np.triu_indices(len(levels[-1][0])))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        high, least, most = levels[level]
        fits = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        a, b = a[fits], b[fits]
        shared = (np.minimum(high[a], high[b]) @ ones).astype(np.int64)
        fits = (100 + percent) * shared >= percent * (least[a] + least[b])
        a, b = a[fits], b[fits]
        if level:
            below = len(levels[level - 1][0])
            a = (a[:, None] * FANOUT + step_a).ravel()
            b = (b[:, None] * FANOUT + step_b).ravel()
            inside = (a <= b) & (b < below)
            stack.append((level - 1, a[inside], b[inside]))
        else:
            yield order[a[a != b]], order[b[a != b]]


def linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def keep_near(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Keeps the documents of a cell (hub, doc_id, point) that another one of it may be linked with."""

    def keep(cell: pd.DataFrame) -> pd.DataFrame:
        points = [np.frombuffer(x, "<u2").astype(np.int64) for x in cell["point"]]
        near = np.zeros(len(points), bool)
        for a, b in possible_pairs(points, percent):
            unsure = ~(near[a] & near[b])
            for i, j in zip(a[unsure].tolist(), b[unsure].tolist()):
                if not (near[i] and near[j]) and may_link(points[i], points[j], percent):
                    near[i] = near[j] = True
        return cell.loc[near, ["hub", "doc_id"]]

    return keep


def link_cell(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Joins the documents of a cell (doc_id, shingles) to the least document each is connected with."""

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        ids = cell["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for a, b in possible_pairs([point(x) for x in sets], percent):
            for i, j in zip(a.tolist(), b.tolist()):
                i_root, j_root = find(i), find(j)
                if i_root != j_root and linked(sets[i], sets[j], percent):
                    root[max(i_root, j_root)] = min(i_root, j_root)
        tops = np.array([find(i) for i in range(len(ids))])
        moved = tops != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[tops[moved]]})

    return link


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the least node that each node of an edge (a, b) is connected with.

    Each round points every node to its least neighbour, follows the pointers
    to their ends, and carries the edges over to those ends.
    """
    edges = stored(edges.where("a != b").distinct())
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("top")))
        while True:
            further = up.select(F.col("a").alias("top"), F.col("top").alias("next"))
            jumped = stored(up.join(further, "top").select("a", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")))
            up = jumped.select("a", "top")
            if jumped.where("moved").isEmpty():
                break
        roots = stored(roots.join(up.withColumnRenamed("a", "root"), "root", "left")
                       .select("node", F.coalesce("top", "root").alias("root")))
        over = edges.join(up, "a").select(F.col("top").alias("new_a"), F.col("b").alias("a")).join(up, "a")
        edges = stored(over.select(F.col("new_a").alias("a"), F.col("top").alias("b")).where("a != b").distinct())
    return roots


def _meetings(members: DataFrame, content: DataFrame, column: str) -> DataFrame:
    """The members (hub, doc_id) of each cell with their content, cut into blocks of which every two meet."""
    sized = members.join(content.select("doc_id", F.length(column).alias("bytes")), "doc_id")
    blocks = sized.groupBy("hub").agg((F.sum("bytes") / BLOCK_BYTES).cast("int").alias("last_block"))
    placed = members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("last_block") + 1))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), "last_block"))).select(
        "hub", "doc_id", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other"))
    # A cell costs far more work than its bytes suggest, so small partitions must not be joined into one.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.join(content, "doc_id").repartition(tasks, "hub", "block", "other")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of each document (doc_id, text).

    Two documents are linked when their sets of ``width``-word shingles (A-Z in
    lower case) have at least ``percent`` per cent of all their shingles in
    common.  A text of fewer words is one shingle; null, empty and blank texts
    have none and are linked with nothing.  Ids must not be null; rows that
    repeat an id are one document if their texts agree.

    Returns doc_id, n_shingles, component_id (the least id reachable by links)
    and copy_of (the least id with the same set), a row for each input row.
    """
    segments = Segments(percent)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, width)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), segments.keys(shingles)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(("n_shingles", "set_id", "keys"), zip(*rows)))})

    def content_of(members: DataFrame, column: str, make: Callable[[np.ndarray], bytes]) -> DataFrame:
        """What ``make`` gives for the shingle set of each member."""

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"doc_id": batch["doc_id"], column: [make(shingle_set(x, width)) for x in batch["text"]]})

        wanted = stored(members.select("doc_id").distinct())
        found = texts.join(small_side(wanted, SMALL_ROWS), "doc_id", "left_semi")
        return stored(found.mapInPandas(rows, f"doc_id long, {column} binary").dropDuplicates(["doc_id"]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(texts.mapInPandas(profile, PROFILE_SCHEMA))
    sets = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n"))
    copies = stored(profiles.select("doc_id", "set_id").join(sets.where("n > 1"), "set_id")
                    .where("doc_id != copy_of").select("doc_id", "copy_of").distinct())
    filed = profiles.join(small_side(copies, SMALL_ROWS), "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    # Most keys belong to one document, so each row is shuffled once, and its cell is found where it arrives.
    cell = Window.partitionBy("key")
    members = stored(filed.select("doc_id", F.min("doc_id").over(cell).alias("hub"), F.max("doc_id").over(cell).alias("last"))
                     .where("hub != last").select("hub", "doc_id").distinct())
    points = content_of(members, "point", lambda x: point(x).astype("<u2").tobytes())
    near = stored(_meetings(members, points, "point").groupBy("hub", "block", "other")
                  .applyInPandas(keep_near(percent), "hub long, doc_id long").distinct())
    sets_of_near = content_of(near, "shingles", np.ndarray.tobytes)
    edges = _meetings(near, sets_of_near, "shingles").groupBy("hub", "block", "other").applyInPandas(
        link_cell(percent), "a long, b long")
    roots = components(edges)

    first = F.coalesce("copy_of", "doc_id")
    return (
        profiles.select("doc_id", "n_shingles").join(small_side(copies, SMALL_ROWS), "doc_id", "left")
        .withColumn("copy_of", first)
        .join(small_side(roots, SMALL_ROWS), F.col("copy_of") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "copy_of").alias("component_id"), "copy_of")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the least id left of each group of near-duplicates; all columns stay."""
    dropped = stored(near_duplicate_groups(docs, width, percent).where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(small_side(dropped, SMALL_ROWS), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(documents(spark, source_dir), width=3, percent=90)
