"""Ranked search: the highest-scoring documents of each query, with exact scores.

The score of a document is the sum of the impacts of the query's terms in it.
Documents are cut into shards.  Within a shard each term has a list of its
documents, sorted by impact, and a query reads its lists from the top, never
looking a document up.  What has been read gives each document a lower bound;
the next impact of the lists it has not been met in gives the upper bound.
Reading goes on until no document outside the best could still enter them, no
tie is open, and the scores of the best are known exactly.

The scores are integers throughout, so every plan gives the same ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents, stored

QUERIES_PER_BLOCK = 10_000
DOCS_PER_SHARD = 20_000
FIRST_READ = 256
#: Stands for a missing doc_id inside the search; it comes first among equal scores.
NO_ID = -(2**63)

#: Bytes outside terms (ASCII signs and white space) become blanks, and A-Z lower case.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND_SCHEMA = "query int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """How many terms each document has, and how often each wanted term occurs in it."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                sizes, terms, counts = [], [], []
                for text in part["text"]:
                    found = terms_of(text)
                    known = np.array([k for k in map(number, found) if k is not None], np.int32)
                    distinct, often = np.unique(known, return_counts=True)
                    sizes.append(len(found))
                    terms.append(distinct)
                    counts.append(often.astype(np.int32))
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_terms": sizes, "terms": terms, "counts": counts})

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(ids.alias("doc_id"), "text").mapInPandas(count, COUNTS_SCHEMA)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a shard that may be among the ``top`` best, and their exact scores.

    ``lists`` holds (documents, impacts) of each term, the highest impact first.
    Scores below ``floor`` are of no interest.
    """
    lower = np.zeros(size, np.int64)
    met = np.zeros((len(lists), size), bool)
    depth, until = 0, FIRST_READ
    while True:
        following = np.zeros(len(lists), np.int64)
        for k, (found, impacts) in enumerate(lists):
            part = found[depth:until]
            lower[part] += impacts[depth:until]
            met[k, part] = True
            if until < len(found):
                following[k] = impacts[until]
        least = max(floor, 1)
        if size > top:
            least = max(least, np.partition(lower, size - top)[size - top])
        open_lists = np.flatnonzero(following)
        contenders = np.flatnonzero(lower + following.sum() >= least)
        unread = following[open_lists] @ ~met[np.ix_(open_lists, contenders)]
        possible = lower[contenders] + unread >= least
        if not unread[possible].any():
            return contenders[possible], lower[contenders[possible]]
        depth, until = until, 4 * until


class Shards:
    """Searches shard after shard of one task, keeping the best documents of each query."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, top: int):
        self.queries, self.weights, self.n_docs, self.all_terms, self.top = queries, weights, n_docs, all_terms, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

    def search(self, docs: pd.DataFrame) -> None:
        ids, sizes = docs["doc_id"].to_numpy(np.int64), docs["n_terms"].to_numpy(np.int64)
        per_doc = docs["terms"].map(len).to_numpy()
        if not per_doc.sum():
            return
        row = np.repeat(np.arange(len(docs)), per_doc)
        term = np.concatenate(docs["terms"].to_numpy()).astype(np.int64)
        count = np.concatenate(docs["counts"].to_numpy()).astype(np.int64)
        length = 10 + 90 * sizes * self.n_docs // self.all_terms
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
        order = np.lexsort((-impact, term))
        row, impact = row[order], impact[order]
        starts = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        for q, terms in enumerate(self.queries):
            lists = [(row[a:b], impact[a:b]) for a, b in zip(starts[terms], starts[terms + 1]) if a < b]
            if not lists:
                continue
            known, scores = self.best[q]
            floor = scores[-1] if len(scores) == self.top else 0
            found, exact = best_documents(lists, len(docs), self.top, floor)
            known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, exact])
            chosen = np.lexsort((known, -scores))[: self.top]
            self.best[q] = known[chosen], scores[chosen]


def search(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each query, given as its place in ``queries``.

    Holds at least the ``top`` best of all documents for each query, and only
    scores above 0.
    """
    wanted = {term: k for k, term in enumerate(sorted({t for terms in queries for t in terms}))}
    counted = stored(term_counts(docs, wanted))
    totals = counted.where("n_terms > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, all_terms = totals["docs"], totals["terms"] or 1
    weights = np.full(len(wanted), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    numbered = [np.array(sorted({wanted[t] for t in terms}), np.int64) for terms in queries]
    shared = docs.sparkSession.sparkContext.broadcast((numbered, weights))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards, waiting = Shards(*shared.value, n_docs, all_terms, top), []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= DOCS_PER_SHARD:
                shards.search(pd.concat(waiting, ignore_index=True))
                waiting = []
        if waiting:
            shards.search(pd.concat(waiting, ignore_index=True))
        for q, (ids, scores) in enumerate(shards.best):
            if len(ids):
                yield pd.DataFrame({"query": q, "doc_id": ids, "score": scores})

    return counted.where(F.size("terms") > 0).mapInPandas(find, FOUND_SCHEMA)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each item, by score and then by doc_id.

    ``items`` has item_id and text.  Null texts have no terms; an item without
    terms, or whose terms occur nowhere, finds nothing.  Equal items count once;
    items that share an id but not a text are ranked each on its own.  Documents
    that share an id are ranked each on its own; a missing id comes first among
    equal scores.  The items are searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").distinct()
    blocks = asked.count() // QUERIES_PER_BLOCK + 1
    found = spark.createDataFrame([], "item_id long, item_text string, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = [terms_of(r["text"]) for r in rows]
        if not any(queries):
            continue
        names = spark.createDataFrame([(q, r["item_id"], r["text"]) for q, r in enumerate(rows)],
                                      "query int, item_id long, item_text string")
        found = found.unionByName(search(docs, queries, top).join(F.broadcast(names), "query").drop("query"))
    best = Window.partitionBy("item_id", "item_text").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return rank_documents(documents(spark, source_dir), spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))
