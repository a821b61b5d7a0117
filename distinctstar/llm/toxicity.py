"""Toxicity scores from the compression distance to two zstandard dictionaries.

One dictionary holds what is typical of toxic texts, the other what is typical
of ordinary ones; both start with the same common words.  A window is one word
with its delimiters.  Scripts without blanks make very long words, so these are
covered to their end by overlapping windows, and the dictionaries learn short
pieces of them.  The bytes a window saves under the toxic dictionary depend on
its length, so the threshold is calibrated for each length: from the labelled
texts comes how much more often a pair (length, bytes saved) occurs in toxic
texts, and a document is judged by its most telling windows.

Windows repeat, so each task compresses a distinct word once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents
from distinctstar.llm.words import words

#: Every window ends in these bytes, in the dictionaries too, so a known word costs no more than the end alone.
PADDING = b"0123456789abcdefghijkl"
#: Compression level from which every place of a dictionary is searched.
LEVEL = 9
SHARED_BYTES, OWN_BYTES = 48_000, 32_000
#: A longer word is covered by windows of so many bytes, each STEP bytes after the one before.
LONGEST, STEP = 31, 8
#: Bytes of the pieces that are learnt from longer words: three characters of most scripts without blanks.
PIECE = 9
MARKS = b".,;:!?\"'()"
#: A word is typical of toxic texts if it is in so many of them, and its share there is e^3 times that elsewhere.
LEAST_TEXTS, LEAST_LOG_RATIO = 8, 3.0
MAX_REMEMBERED = 500_000
SCORE_SCHEMA = "doc_id long, score double"


def _window(word: bytes) -> bytes:
    return b" " + word.strip(MARKS) + b" " + PADDING


def _split(text: str | None) -> tuple[set[bytes], list[bytes]]:
    """The distinct words of a text, split at any white space: those that fit a window, and the longer ones."""
    distinct = set(words(" ".join((text or "").split())))
    longer = [w for w in distinct if len(w) > LONGEST]
    return distinct.difference(longer), longer


def covered(text: str | None) -> set[bytes]:
    """What the windows of a text hold: its words, and overlapping parts of each longer word up to its end."""
    held, longer = _split(text)
    for word in longer:
        word = word.strip(MARKS)
        last = max(0, len(word) - LONGEST)
        held.update(word[i : i + LONGEST] for i in (*range(0, last, STEP), last))
    return held


def _terms(text: str | None) -> set[bytes]:
    """What a dictionary can learn from a text: its words, and the pieces that start at each character of longer ones."""
    terms, longer = _split(text)
    for word in longer:
        terms.update(word[i : i + PIECE] for i in range(len(word) - PIECE + 1) if word[i] & 0xC0 != 0x80)
    return terms


def _content(ranked: list[bytes], size: int) -> bytes:
    """The windows of the best words (best first) that fit, the best at the end, where references are shortest."""
    taken, total = [], 0
    for word in ranked:
        total += len(_window(word))
        if total > size:
            break
        taken.append(_window(word))
    return b"".join(reversed(taken))


def _log_ratio(toxic: int, toxic_texts: int, ordinary: int, ordinary_texts: int) -> float:
    return math.log((toxic + 0.5) / (toxic_texts + 1)) - math.log((ordinary + 0.5) / (ordinary_texts + 1))


@dataclass
class ToxicityModel:
    """Two dictionaries, the evidence of each (length, bytes saved), and a logistic calibration."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[tuple[int, int], float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self._compressors: tuple | None = None
        self._known: dict[bytes, tuple[int, int]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None, "_known": {}}

    def saved(self, word: bytes) -> tuple[int, int]:
        """The length of a word's window, and by how many bytes the toxic dictionary compresses its window better."""
        found = self._known.get(word)
        if found is None:
            if self._compressors is None:
                self._compressors = tuple(_compressor(x) for x in (self.ordinary, self.toxic))
            if len(self._known) >= MAX_REMEMBERED:
                self._known.clear()
            window = _window(word)
            ordinary, toxic = (len(c.compress(window)) for c in self._compressors)
            found = self._known[word] = (len(window), ordinary - toxic)
        return found

    def strongest(self, text: str | None) -> float:
        """The evidence of the text's most telling window; 0 without words."""
        return max((self.evidence.get(x, 0.0) for x in {self.saved(w) for w in covered(text)}), default=0.0)

    def score(self, text: str | None) -> float:
        at = self.offset + self.slope * self.strongest(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, at))))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=len(content), min_match=4, write_content_size=False, write_dict_id=False
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def train(labelled: Iterable[tuple[str | None, int]]) -> ToxicityModel | None:
    """Dictionaries and thresholds from (text, toxic) pairs; None unless both kinds are there."""
    labelled = [(text, bool(toxic)) for text, toxic in labelled]
    texts = Counter(toxic for _, toxic in labelled)
    if not texts[True] or not texts[False]:
        return None
    counts = {True: Counter(), False: Counter()}
    for text, toxic in labelled:
        counts[toxic].update(_terms(text))
    ratio = {
        w: _log_ratio(n, texts[True], counts[False][w], texts[False])
        for w, n in counts[True].items() if n >= min(LEAST_TEXTS, max(2, texts[True] // 10))
    }
    telling = sorted((w for w in ratio if ratio[w] > LEAST_LOG_RATIO), key=lambda w: (-counts[True][w] * ratio[w], w))
    common = sorted(counts[False], key=lambda w: (-counts[False][w], w))[: SHARED_BYTES // 20]
    shared = _content(common, SHARED_BYTES)
    model = ToxicityModel(shared + _content(telling, OWN_BYTES), shared + _content(common, OWN_BYTES))

    seen = {True: Counter(), False: Counter()}
    for text, toxic in labelled:
        seen[toxic].update({model.saved(w) for w in covered(text)})
    model.evidence = {
        x: _log_ratio(seen[True][x], texts[True], seen[False][x], texts[False]) for x in seen[True] | seen[False]
    }
    points = [(model.strongest(text), toxic) for text, toxic in labelled]
    model.slope, model.offset = _logistic(points)
    return model


def _logistic(points: list[tuple[float, bool]], steps: int = 30) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (value, outcome), by Newton's method with a small ridge."""
    slope, offset, ridge = 0.0, 0.0, 1.0
    for _ in range(steps):
        g0 = g1 = 0.0
        h00 = h01 = h11 = 1e-9
        for x, y in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, offset + slope * x))))
            w = p * (1 - p)
            g0, g1 = g0 + p - y, g1 + (p - y) * x
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        g1, h11 = g1 + ridge * slope, h11 + ridge
        det = h00 * h11 - h01 * h01
        offset, slope = offset - (h11 * g0 - h01 * g1) / det, slope - (h00 * g1 - h01 * g0) / det
    return slope, offset


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = 16_000) -> ToxicityModel | None:
    """A model from at most ``max_texts`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and toxic; rows without a label or document are skipped.
    """
    drawn = (
        labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic")
        .orderBy(F.xxhash64("_id"), "_id").limit(max_texts)
    )
    rows = docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("_id", "text", "toxic")
    return train((r["text"], r["toxic"]) for r in sorted(rows.toLocalIterator(), key=lambda r: r["_id"]))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: a fold chosen by the CRC of its id."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) of each whole text, from 0 to 1; higher is likelier toxic.

    Null, empty and blank texts get the score of a text without any evidence.
    Without a model every score is 0.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(x) for x in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scores, SCORE_SCHEMA)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns stay."""
    model = learn(docs, labels)
    if model is None:
        return docs

    @F.pandas_udf("double")
    def toxic_score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return docs.where(toxic_score("text") < threshold)


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
