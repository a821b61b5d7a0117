"""Language-model scores of texts from a hidden Markov model.

Latent states emit word classes (hash buckets), and a word's share of its class
comes from exact counts over the whole training corpus.  Baum-Welch counts are
summed by class across partitions in each round, and every round reads all
training texts.  The scaled forward recursion then gives the exact probability
of each text under the model.

Word counts reach the documents in two ways: the words that make up a fixed
share of the corpus each, whose number is bounded, are sent to every task, and
all others are joined by a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents, stored
from distinctstar.llm.words import word_hashes, words

STATES, CLASSES = 8, 2**14
#: A word is frequent if it makes up 1 / FREQUENT of all tokens, so there are at most so many.
FREQUENT = 2**17
ROUNDS = 5
START_TEXTS, START_ROUNDS = 400, 12
TOKENS_AT_ONCE = 400_000
#: The end of a text as a token; no word contains white space.
END = b"\n"

ENCODED_SCHEMA = "doc_id long, training boolean, n_tokens long, classes binary, log_counts double, n_known long, rare array<long>"


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    moves: np.ndarray
    #: Probability of each class (rows) in each state.
    emits: np.ndarray

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each class sequence."""
        result = np.zeros(len(texts))
        for rows, steps in _side_by_side(texts):
            logs, state = np.zeros(len(rows)), None
            for classes in steps:
                n = len(classes)
                state = (self.start if state is None else state[:n] @ self.moves) * self.emits[classes]
                scale = state.sum(axis=1)
                state /= scale[:, None]
                logs[:n] += np.log10(scale)
            result[rows] = logs
        return result

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected counts given the texts: a row for each class, one for starts, and one for each state left."""
        total = np.zeros((CLASSES + 1 + STATES, STATES))
        for _, steps in _side_by_side(texts):
            states, scales, emitted = [], [], []
            for classes in steps:
                n = len(classes)
                emitted.append(self.emits[classes])
                state = (self.start if not states else states[-1][:n] @ self.moves) * emitted[-1]
                scales.append(state.sum(axis=1, keepdims=True))
                states.append(state / scales[-1])
            later, moves = np.ones_like(states[-1]), np.zeros((STATES, STATES))
            seen = [states[-1]]
            for t in range(len(steps) - 2, -1, -1):
                ahead = emitted[t + 1] * later / scales[t + 1]
                n = len(ahead)
                moves += states[t][:n].T @ ahead
                later = np.ones_like(states[t])
                later[:n] = ahead @ self.moves.T
                seen.append(states[t] * later)
            seen.reverse()
            flat, weights = np.concatenate(steps), np.concatenate(seen)
            for k in range(STATES):
                total[:CLASSES, k] += np.bincount(flat, weights[:, k], minlength=CLASSES)
            total[CLASSES] += seen[0].sum(axis=0)
            total[CLASSES + 1 :] += moves * self.moves
        return total


def _side_by_side(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Texts in blocks of bounded size, longest first, as the classes at each step and the rows they belong to."""
    lengths = np.array([len(x) for x in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[order]) // TOKENS_AT_ONCE)) + 1
    for rows in np.split(order, cuts):
        if len(rows):
            flat = np.concatenate([texts[i] for i in rows]).astype(np.int64)
            size = lengths[rows]
            starts = np.cumsum(size) - size
            active = np.searchsorted(-size, -np.arange(size[0]), "left")
            yield rows, [flat[starts[:n] + t] for t, n in enumerate(active.tolist())]


def _model(counts: np.ndarray, class_shares: np.ndarray) -> HiddenMarkovModel:
    """The model that fits expected counts, each smoothed towards the corpus as a whole."""
    emits = counts[:CLASSES] + 50 * STATES * class_shares[:, None]
    start, moves = counts[CLASSES] + 1, counts[CLASSES + 1 :] + np.eye(STATES) + 0.01
    return HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _starting_model(texts: list[np.ndarray], class_shares: np.ndarray) -> HiddenMarkovModel:
    """A first model from a few texts, each of which starts in a state chosen at random."""
    counts = np.zeros((CLASSES + 1 + STATES, STATES))
    for text, state in zip(texts, np.random.default_rng(0).integers(0, STATES, len(texts))):
        counts[:CLASSES, state] += np.bincount(text, minlength=CLASSES)
    counts[CLASSES + 1 :] = np.eye(STATES) * 1000
    model = _model(counts, class_shares)
    for _ in range(START_ROUNDS if texts else 0):
        model = _model(model.expected_counts(texts), class_shares)
    return model


def _tokens(text: str | None) -> np.ndarray:
    return word_hashes([*words(text), END])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word hash, and the end of a text, occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, n = np.unique(np.concatenate([_tokens(x) for x in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """Each text as word classes, with the summed log counts of its frequent words and the hashes of the others."""
    frequent = frequent.sort_values("word")
    sent = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, logs = sent.value
        known, logs = np.append(known, 0), np.append(logs, 0.0)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = _tokens(text).view(np.int64)
                at = np.searchsorted(known[:-1], tokens)
                found = (known[at] == tokens) & (at < len(known) - 1)
                rows.append((len(tokens), (tokens & (CLASSES - 1)).astype("<u2").tobytes(),
                             float(logs[at[found]].sum()), int(found.sum()), tokens[~found]))
            columns = dict(zip(("n_tokens", "classes", "log_counts", "n_known", "rare"), zip(*rows)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "training": batch["training"], **columns})

    return docs.mapInPandas(encode, ENCODED_SCHEMA)


def _classes(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column]


def train(encoded: DataFrame, class_shares: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over the training texts; counts are summed by class before they reach the driver."""
    learnt = encoded.where("training").select("doc_id", "classes")
    first = learnt.orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_TEXTS).toPandas()
    model = _starting_model(_classes(first["classes"]), class_shares)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(ROUNDS):
        sent = encoded.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((CLASSES + 1 + STATES, STATES))
            for batch in batches:
                total += sent.value.expected_counts(_classes(batch["classes"]))
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=names).assign(row=used)

        sums = (
            learnt.select("classes").mapInPandas(count, ", ".join(f"{n} double" for n in names) + ", row long")
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        )
        counts = np.zeros((CLASSES + 1 + STATES, STATES))
        counts[sums["row"].to_numpy()] = sums[names].to_numpy()
        model = _model(counts, class_shares)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learnt from those with ``training`` set.

    Needs doc_id, text and training.  Tokens are the words, with A-Z in lower
    case, and one end; null, empty and blank texts consist of the end alone.  A
    word that training lacks counts as seen once in its class.  base_score is
    the add-one unigram probability; without any training text it is 0, and so
    is score.  Returns doc_id, training, n_tokens, n_known, train_tokens,
    base_score and score, a row for each input row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "training")
    vocabulary = stored(word_counts(docs.where("training")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = F.col("n") * FREQUENT >= total
    encoded = stored(_encode(docs, vocabulary.where(often).toPandas()))

    by_class = vocabulary.groupBy(F.col("word").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    in_class = np.ones(CLASSES)
    in_class[by_class["class"].to_numpy(np.int64)] += by_class["n"].to_numpy(np.float64)
    sent = docs.sparkSession.sparkContext.broadcast((train(encoded, in_class / in_class.sum()), np.log10(in_class)))

    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, log_sizes = sent.value
        for batch in batches:
            texts = _classes(batch["classes"])
            shares = np.array([log_sizes[x].sum() for x in texts])
            yield batch.drop(columns="classes").assign(states=model.forward(texts) - shares)

    rare = (
        encoded.select("doc_id", F.explode("rare").alias("word")).join(vocabulary.where(~often), "word")
        .groupBy("doc_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("n_rare"))
    )
    scored = encoded.select("doc_id", "training", "n_tokens", "n_known", "log_counts", "classes").mapInPandas(
        forward, "doc_id long, training boolean, n_tokens long, n_known long, log_counts double, states double")
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (logs + F.col("states") if total else F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by the CRC of the id, is kept from training."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs.withColumn("training", ~held_out)).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
