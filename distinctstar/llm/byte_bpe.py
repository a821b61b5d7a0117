"""Byte-level byte-pair encoding of whole texts by a rank file, and decoding.

A split pattern cuts a text into pieces, and each piece is merged on its own:
the neighbours whose joined bytes have the lowest rank become one token, the
leftmost first, until no neighbours have a rank.

Candidates wait in a bucket per rank.  A bitmap of two levels tells which
buckets hold any, so the next rank is found by looking at one word a level,
however long the piece is.  Candidates whose neighbours have changed since are
skipped when their turn comes.  A piece of a million bytes thus takes a few
steps a byte, where scanning for the lowest rank takes a million.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distinctstar.llm.bpe import token_digests
from distinctstar.llm.frames import documents

#: How the rank files' tokenizer cuts a text: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_REMEMBERED = 400_000
COMMON = 0x250
WORD_BITS = 9
LOW_BITS = (1 << WORD_BITS) - 1
BITS = [1 << k for k in range(1 << WORD_BITS)]
ENCODED_SCHEMA = "doc_id long, ids binary, decoded binary"


class PieceEncoder(dict):
    """Packed token ids of pieces, worked out when first asked for.

    Pieces seen lately are remembered; see ``forget``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}
        #: Buckets are numbered from the highest rank down, so that the lowest rank is the first bit set from the top.
        self.last = max(ranks.values())
        self.bucket_of = {token: self.last - rank for token, rank in ranks.items()}
        self.words = [0] * ((self.last >> WORD_BITS) + 1)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.pop(piece, None)
        if packed is None:
            data = piece.encode()
            whole = self.ranks.get(data)
            packed = array("I", self._merge(data) if whole is None else [whole]).tobytes()
        self[piece] = packed
        return packed

    def forget(self) -> None:
        """Drops the pieces not asked for since the last call, and starts to watch the others."""
        self.older = dict(self)
        self.clear()

    def _merge(self, data: bytes) -> list[int]:
        """The tokens of a piece.

        Part k starts at byte k; a part that was merged away ends at 0.  The
        bits of ``words`` mark the buckets that hold positions, and the bits of
        ``filled`` the words that are not zero.
        """
        bucket_of, size, words, filled = self.bucket_of.get, len(data), self.words, 0
        end, before, waiting = [*range(1, size + 1), size], [*range(-1, size)], [None] * size
        buckets: dict[int, list[int]] = {}
        changed = range(size - 1)
        while True:
            for k in changed:
                waiting[k] = bucket = bucket_of(data[k : end[end[k]]]) if end[k] < size else None
                if bucket is None:
                    continue
                if bucket in buckets:
                    heappush(buckets[bucket], k)
                else:
                    buckets[bucket] = [k]
                    word = bucket >> WORD_BITS
                    words[word] |= BITS[bucket & LOW_BITS]
                    filled |= BITS[word]
            if not filled:
                return [self.ranks[data[k:e]] for k, e in enumerate(end[:size]) if e]
            word = filled.bit_length() - 1
            bit = words[word].bit_length() - 1
            bucket = word << WORD_BITS | bit
            positions = buckets[bucket]
            left = heappop(positions)
            if not positions:
                del buckets[bucket]
                words[word] ^= BITS[bit]
                if not words[word]:
                    filled ^= BITS[word]
            if waiting[left] != bucket:
                changed = ()
                continue
            right = end[left]
            after = end[left] = end[right]
            before[after] = left
            end[right], waiting[right] = 0, None
            changed = (before[left], left) if left else (left,)


def common_pattern() -> str:
    """The split pattern with its classes written out, for texts of characters below U+0250 only."""
    def members(kind: str) -> str:
        return "".join(c for c in map(chr, range(COMMON)) if unicodedata.category(c)[0] == kind)

    letters, digits, space = members("L"), members("N"), "\t-\r \x85\xa0"
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letters}{digits}]")
    for name, found in ((r"\p{L}", letters), (r"\p{N}", digits), (r"\s", space), (r"\S", "^" + space)):
        pattern = pattern.replace(name, f"[{found}]")
    return pattern


class CharacterClasses:
    """Characters that the tokenizer's library counts as letters or digits where this pattern matcher differs.

    The two know different versions of Unicode.  The library is asked by a
    vocabulary in which a letter, a digit or a line break joins any byte after
    it, so two characters meet in a token just if the pattern keeps them together.
    """

    PROBES = {"a": "é", "1": "²", "\n": "　"}

    def __init__(self):
        pairs = [bytes([b]) for b in range(256)] + [p.encode() + bytes([b]) for p in self.PROBES for b in range(256)]
        self.library = tiktoken.Encoding("probe", pat_str=SPLIT_PATTERN, special_tokens={},
                                         mergeable_ranks={pair: k for k, pair in enumerate(pairs)})
        self.matcher = regex.compile(SPLIT_PATTERN)
        self.known, self.stand_ins = set(map(chr, range(128))), {}

    def learn(self, text: str) -> None:
        for character in set(text) - self.known:
            self.known.add(character)
            kind = next((k for k in self.PROBES if self.library.encode_ordinary(k + character)[0] > 255), None)
            here = next((k for k in self.PROBES if self.matcher.match(k + character).end() > 1), None)
            if kind != here:
                self.stand_ins[ord(character)] = self.PROBES.get(kind, "§")


class ByteBpe:
    """A byte-level tokenizer from the text of its rank file."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.pieces = PieceEncoder(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find, self.find_common = regex.compile(SPLIT_PATTERN).findall, re.compile(common_pattern()).findall
        self.uncommon = re.compile(f"[^\0-{chr(COMMON - 1)}]").search
        self.classes = CharacterClasses()

    def split(self, text: str) -> list[str]:
        if text.isascii() or not self.uncommon(text):
            return self.find_common(text)
        self.classes.learn(text)
        read_as = text.translate(self.classes.stand_ins) if self.classes.stand_ins else text
        pieces = self.find(read_as)
        if read_as == text:
            return pieces
        ends = np.cumsum([0, *map(len, pieces)]).tolist()
        return [text[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, each as four bytes, the lowest first."""
        packed = b"".join(map(self.pieces.__getitem__, self.split(text or "")))
        if len(self.pieces) > MAX_REMEMBERED:
            self.pieces.forget()
        return packed

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def tokenizer(rank_lines: bytes) -> ByteBpe:
    """The tokenizer of a rank file, kept with its known pieces while a worker process lives."""
    return ByteBpe(rank_lines)


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded): the packed token ids of each whole text, and the bytes decoded from them.

    Null counts as empty, an empty text has no ids, and repeated rows give
    repeated results.  The rank file is read here and sent to the tasks; by
    default it is byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR
    names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        rank_lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(rank_lines.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = [bpe.encode(text) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": list(map(bpe.decode, ids))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, ENCODED_SCHEMA)


def byte_encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token numbers and digests of all documents, encoded by bytes and decoded whole."""
    return token_digests(encode_documents(documents(spark, source_dir)))
