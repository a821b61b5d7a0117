"""Byte-pair encoding of whole texts, and decoding.

Two bytes that are never neighbours inside any token of the vocabulary cannot
be merged into one token, so a text may be cut between them: the fragments are
encoded on their own and their tokens put together.  This keeps the work on
very long words in proportion to their length, and lets each task encode every
distinct word once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from distinctstar.llm.frames import documents

MAX_REMEMBERED = 500_000
ENCODED_SCHEMA = "doc_id long, ids binary, decoded string"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable Latin-1, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Packed token ids of words, worked out when first asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str):
        super().__init__()
        self.vocabulary, self.word_end = vocabulary, word_end
        self.ranks = {tuple(pair): k for k, pair in enumerate(merges)}
        self.letters = byte_letters()
        plain = (t.removesuffix(word_end) for t in vocabulary)
        #: Neighbours inside some token; between any others is a certain cut.
        self.neighbours = {pair for token in plain for pair in zip(token, token[1:])}

    def __missing__(self, word: str) -> bytes:
        letters = [self.letters[b] for b in word.encode()]
        ids, start = [], 0
        for k in range(1, len(letters) + 1):
            if k == len(letters) or (letters[k - 1], letters[k]) not in self.neighbours:
                fragment = letters[start:k]
                if k == len(letters):
                    fragment[-1] += self.word_end
                ids += [self.vocabulary[t] for t in self._merge(fragment)]
                start = k
        packed = self[word] = np.array(ids, "<u4").tobytes()
        return packed

    def _merge(self, parts: list[str | None]) -> list[str]:
        """Merges the pair of least rank, the leftmost first, until none is left."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = [(self.ranks[p], k, *p) for k, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, k, left, right = heapq.heappop(queue)
            other = after[k]
            if parts[k] != left or other < 0 or parts[other] != right:
                continue
            parts[k], parts[other], after[k] = left + right, None, after[other]
            if after[k] >= 0:
                before[after[k]] = k
            for at in (before[k], k):
                if at >= 0 and after[at] >= 0 and (pair := (parts[at], parts[after[at]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], at, *pair))
        return [p for p in parts if p is not None]


class WordBpe:
    """A word-level BPE tokenizer from the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        #: Characters on whose class two regular-expression libraries may differ.
        self.uncommon = regex.compile(r"[^\x20-\u024F\u2010-\u2027\u20AC]")
        self.controls = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
        self.words = WordEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.tokens = {i: t for t, i in (model["vocab"] | self.special).items()}

    def split(self, text: str) -> list[str]:
        """The words of a text after normalisation, which only changes case and white space in plain ASCII."""
        if text.isascii() and not self.controls.search(text):
            return self.pieces.findall(text.lower())
        text = self.normalizer.normalize_str(text)
        if not self.uncommon.search(text):
            return self.pieces.findall(text)
        code = {letter: b for b, letter in enumerate(self.words.letters)}
        return [bytes(map(code.__getitem__, word)).decode() for word, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, each as four bytes, the lowest first; special tokens in the text are recognised."""
        packed = []
        for part in self.special_pattern.split(text or ""):
            if part in self.special:
                packed.append(np.uint32(self.special[part]).astype("<u4").tobytes())
            elif part:
                packed += map(self.words.__getitem__, self.split(part))
        if len(self.words) > MAX_REMEMBERED:
            self.words.clear()
        return b"".join(packed)

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, with blanks between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded): the packed token ids of each whole text, and the text decoded from them.

    Null counts as empty, and an empty text has no ids.  The tokenizer file is
    read here and sent to the tasks; by default it is word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordBpe(definition.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = [tokenizer.encode(text) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [tokenizer.decode(x) for x in ids]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, ENCODED_SCHEMA)


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token numbers and digests of all documents, encoded and decoded whole."""
    return token_digests(encode_documents(documents(spark, source_dir)))
