"""Text quality by hierarchical empirical Bayes.

A classifier judges each text by its form.  Its verdicts are summed by site and
by section of a site, and give each of them a posterior share of good texts:
sites are shrunk towards the corpus and sections towards their site, the more
so the fewer texts they have and the more alike sites are.  A document's final
score adds what is known of its section to the evidence of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents, stored

SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")


def features(text: str | None) -> list[float]:
    """The form of a text: length, variety, repetition, capitals, symbols, digits and word length."""
    text = text or ""
    words, lines = text.split(), text.splitlines()
    n, chars = max(1, len(words)), max(1, len(text))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        1.0, np.log1p(len(words)), len(set(words)) / n, repeats / n, len(set(lines)) / max(1, len(lines)),
        sum(map(str.isupper, words)) / n, min(1.0, len(SYMBOLS.findall(text)) / n), text.count("!") / n,
        sum(map(str.isdigit, text)) / chars, min(20.0, chars / n) / 10, len(set(words)) / n**0.5 / 10,
    ]


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method; without rows every text scores one half."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - good) + ridge * weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = 10_000) -> np.ndarray:
    """Classifier weights from at most ``max_texts`` labelled documents, drawn by a hash of their ids."""
    drawn = (
        labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_id"), "quality")
        .orderBy(F.xxhash64("_id"), "_id").limit(max_texts)
    )
    rows = docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("_id", "text", "quality")
    pairs = [(r["_id"], r["quality"], features(r["text"])) for r in rows.toLocalIterator()]
    pairs.sort()
    return fit(np.array([x for _, _, x in pairs]).reshape(len(pairs), len(features(""))), np.array([q for _, q, _ in pairs], float))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posterior(prior: Column, strength: Column) -> Column:
    return (F.col("good") + prior * strength) / (F.col("n") + strength)


def score(docs: DataFrame, weights: np.ndarray, site: str = "source", section: str = "lang") -> DataFrame:
    """Quality of each document from 0 to 1, by its text, its site and the section of the site.

    Null sites and sections are groups of their own.  Null and empty texts are
    judged by their form like others.  The strength of the prior, in texts,
    comes from how far the shares of sites differ beyond chance.  Returns
    doc_id, text_score, site_share, section_share and score, a row for each
    input row.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([features(x) for x in batch["text"]]).reshape(len(batch), len(weights))
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -15, 15)))
            yield batch.drop(columns="text").assign(text_score=p)

    judged = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.to_json(F.array(site)).alias("site"),
        F.to_json(F.array(F.col(section).cast("string"))).alias("section"), "text",
    ).mapInPandas(judge, "doc_id long, site string, section string, text_score double"))
    sections = stored(judged.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count("*").alias("n")))
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))

    total = sites.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.count("*").alias("sites")).first()
    share = min(0.999, max(0.001, total["good"] / total["n"])) if total["n"] else 0.5
    spread = sites.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - share) ** 2)).first()[0] or 0.0
    chance = share * (1 - share)
    between = max(1e-6, (spread - chance * total["sites"]) / max(1, total["n"] or 1))
    strength = F.lit(min(10_000.0, max(1.0, chance / between - 1)))

    site_shares = sites.select("site", _posterior(F.lit(share), strength).alias("site_share"))
    shares = sections.join(site_shares, "site").withColumn("section_share", _posterior(F.col("site_share"), strength))
    return judged.join(shares.select("site", "section", "site_share", "section_share"), ["site", "section"]).select(
        "doc_id", "text_score", "site_share", "section_share",
        (1 / (1 + F.exp(-(_logit(F.col("text_score")) + _logit(F.col("section_share")) - _logit(F.lit(share)))))).alias("score"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels outside a held-out fifth of the ids."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return score(docs, learn(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "text_score", "site_share", "section_share", "score",
        (F.col("score") >= 0.5).alias("kept"),
    )
