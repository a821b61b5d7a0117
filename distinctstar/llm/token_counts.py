"""Token counts under a unigram vocabulary, without the tokens themselves.

An Aho-Corasick automaton lists every vocabulary piece inside a segment of
text, and dynamic programming carries the best score and the number of pieces
that reaches it.  Of equal scores the earlier start wins, as in the tokenizer.

No piece joins a blank to what stands before it, so a text is cut before its
blanks, and each task counts a distinct segment once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.llm.frames import documents

BLANK = "▁"
#: How far below the lowest score of the vocabulary an unknown character stands.
UNKNOWN_PENALTY = 10.0
SEGMENT = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
MAX_REMEMBERED = 500_000


class PieceCounter(dict):
    """(number of pieces, score) of text segments, worked out when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, segment: str) -> tuple[int, float]:
        # Matches come by their end, the longest and so the earliest start first.
        matches = self.automaton.iter(segment)
        last, match = next(matches, (len(segment), None))
        counts, scores = [0], [0.0]
        for end, letter in enumerate(segment):
            best, count, known = float("-inf"), 0, False
            while last == end:
                length, score = match
                known |= length == 1
                if scores[end + 1 - length] + score > best:
                    best, count = scores[end + 1 - length] + score, counts[end + 1 - length] + 1
                last, match = next(matches, (len(segment), None))
            if not known and scores[end] + self.unknown > best:
                best, count = scores[end] + self.unknown, counts[end] + len(letter.encode())
            counts.append(count)
            scores.append(best)
        found = self[segment] = counts[-1], scores[-1]
        return found

    def count(self, text: str | None) -> tuple[int, float]:
        """Pieces and score of a text; an unknown character counts a piece for each of its bytes."""
        if not text:
            return 0, 0.0
        if len(self) > MAX_REMEMBERED:
            self.clear()
        found = list(map(self.__getitem__, SEGMENT.findall(BLANK + text.replace(" ", BLANK))))
        return sum(n for n, _ in found), sum(s for _, s in found)


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a vocabulary file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


def log_probabilities(pieces: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """Pieces with log probabilities for scores.

    A vocabulary of merges only ranks its pieces, by whole numbers downwards.
    Their probabilities then follow Zipf's law: in inverse proportion to the
    rank.  Other scores are log probabilities already and stay.
    """
    if not all(float(score).is_integer() for _, score in pieces):
        return pieces
    top = max(score for _, score in pieces)
    total = math.log(math.fsum(1 / (top - score + 1) for _, score in pieces))
    return [(piece, -math.log(top - score + 1) - total) for piece, score in pieces]


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, log_score) of each whole text; log_score is its best segmentation's log probability.

    Each row is counted on its own, so repeated rows and ids stay.  Null and
    empty texts have no tokens and score 0.  The vocabulary file is read here
    and sent to the tasks; by default it is piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = docs.sparkSession.sparkContext.broadcast(log_probabilities(read_pieces(path)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            found = [counter.count(x) for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [n for n, _ in found], "log_score": [s for _, s in found]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        count, "doc_id long, n_tokens long, log_score double")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, source_dir))
