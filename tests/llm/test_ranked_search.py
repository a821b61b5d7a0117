"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from distinctstar.llm import ranked_search
from distinctstar.llm.ranked_search import best_documents, rank_documents

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def by_scoring_everything(docs, items, top):
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score:
                scores.append((-score, i))
        found |= {(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scores)[:top])}
    return found


def made_up_rows():
    rng = random.Random(12)
    vocabulary = [f"w{k}" for k in range(60)] + ["Été", "東京", "a1"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, weights, k=n))
    docs = [(k * 7 % 401, text(rng.randrange(1, 40))) for k in range(401)]
    docs += [(1000 + k, docs[k][1].upper()) for k in range(30)] + [(2000, None), (2001, ""), (2002, " .;"), (2003, text(50_000))]
    items = [(k, text(rng.randrange(1, 12))) for k in range(40)] + [(100, None), (101, "?!"), (102, "nowhere"), (103, docs[5][1])]
    return docs, items


def test_equals_scoring_every_document(spark, monkeypatch):
    docs, items = made_up_rows()
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 25)
    found = rank_documents(spark.createDataFrame([(*d, "clash") for d in docs], DOCS),
                           spark.createDataFrame([(*i, "clash") for i in items + items[:2]], ITEMS), 10)
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == by_scoring_everything(docs, items, 10)


def test_reading_stops_before_the_lists_end():
    size = 100_000
    found, impacts = np.arange(size), np.concatenate([np.full(5, 1000), np.ones(size - 5, int)])

    class Watched(np.ndarray):
        read = 0

        def __getitem__(self, part):
            Watched.read = max(Watched.read, part.stop if isinstance(part, slice) else 0)
            return super().__getitem__(part)

    best, scores = best_documents([(found.view(Watched), impacts), (found, impacts)], size, 5, 0)
    assert best.tolist() == [0, 1, 2, 3, 4] and set(scores) == {2000} and Watched.read < 1000


def test_empty_tables_and_missing_ids(spark):
    docs, items = [(None, "blue sky"), (4, "blue sky"), (5, "red")], [(None, "blue")]
    none, asked = spark.createDataFrame([], DOCS), spark.createDataFrame([(*i, "") for i in items], ITEMS)
    assert rank_documents(none, asked).collect() == []
    some = spark.createDataFrame([(*d, "") for d in docs], DOCS)
    assert rank_documents(some, spark.createDataFrame([], ITEMS)).collect() == []
    assert [r[:3] for r in map(tuple, rank_documents(some, asked).orderBy("rank").collect())] == [(None, 1, None), (None, 2, 4)]
