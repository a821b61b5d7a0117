"""Words and shingles of a text as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd factors that tell the places inside a shingle apart.
FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
     0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    np.uint64,
)


def words(text: str | None) -> list[bytes]:
    """The words of a text, split at ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * FACTORS[3]
    values = (values ^ (values >> np.uint64(29))) * FACTORS[0]
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, as ascending hashes.

    A shorter text has its whole word sequence as its one shingle; a text
    without words has none.
    """
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += hashes[k : k + count] * FACTORS[k]
    ordered = np.sort(scramble(total))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
