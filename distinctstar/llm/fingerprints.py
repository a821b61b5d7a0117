"""Document fingerprints that keep every shingle hash below a fixed threshold.

A fingerprint is a fixed fraction of a document's distinct shingles, chosen by
hash.  It therefore grows with the document, and the share of a short text
inside a very long one can be estimated, which sketches of equal size cannot
do.  The fingerprint of two documents together follows from their fingerprints.

All functions are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
HASH_BITS = 31
#: Hashes below this are kept: one in two, as texts of a few sentences have only a few shingles in common.
THRESHOLD = 2**HASH_BITS // 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shingle_hashes(words: Column) -> Column:
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]),
    )
    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.transform(
        F.when(F.size(words) >= SHINGLE_WORDS, shingles).otherwise(whole),
        lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS).cast("int"),
    )


def _kept(hashes: Column) -> Column:
    """The hashes below the threshold or, if there are none, the least one."""
    below = F.filter(hashes, lambda h: h < THRESHOLD)
    least = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return _let(below, lambda x: F.when(F.size(x) > 0, F.sort_array(F.array_distinct(x))).otherwise(least))


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text's 5-word shingles, ascending.

    Case and white space don't count.  A text of fewer words is one shingle; a
    text none of whose hashes is below the threshold keeps its least one; null,
    empty and blank texts have an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return _let(words, lambda w: _let(_shingle_hashes(w), _kept))


def merged(left: Column, right: Column) -> Column:
    """The fingerprint of two documents' shingles together."""
    return _let(F.array_union(left, right), _kept)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles among all of two documents; 1 for two empty ones."""
    both = F.size(F.array_intersect(left, right))
    return F.coalesce(F.try_divide(both, F.size(left) + F.size(right) - both), F.lit(1.0))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first document's shingles that the second has; 1 for an empty first."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part)), F.lit(1.0))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string, eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")
