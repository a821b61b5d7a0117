"""Column expressions shared by the build and the query side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store key multiplier that leaves eight decimal digits for a yyyymmdd day.
STORE_DATE_FACTOR = 100_000_000
# Modulus of the non-linear member checksum term.
CHECKSUM_MODULUS = 77


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(day: str | Column) -> Column:
    """``yyyymmdd`` integer key of a date."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: str | Column) -> Column:
    """Date of a ``yyyymmdd`` key; null for a key that is not a real day."""
    return F.try_to_date(F.lpad(_col(key).cast("string"), 8, "0"), "yyyyMMdd")


def composite_key(entity: str | Column, day_key: str | Column) -> Column:
    """Pack an entity key and a day key into one 64-bit key: ``entity × 10^8 + yyyymmdd``."""
    return _col(entity).cast("long") * F.lit(STORE_DATE_FACTOR) + _col(day_key).cast("long")


def member_checksum(key: str | Column) -> Column:
    """``(k × k × 100) mod 77`` computed without overflow for any 64-bit key.

    Reducing the key first keeps every intermediate below 600,000 and gives the
    same residue, because ``k ≡ k mod 77``.
    """
    reduced = F.pmod(_col(key).cast("long"), F.lit(CHECKSUM_MODULUS))
    return F.pmod(reduced * reduced * F.lit(100), F.lit(CHECKSUM_MODULUS)).cast("long")


def blank_subtract(a: str | Column, b: str | Column) -> Column:
    """``a − b`` where one blank side counts as zero and two blanks stay blank."""
    a, b = _col(a), _col(b)
    return F.when(
        a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a ÷ b`` as a double; blank when either side is blank or ``b`` is zero."""
    return F.try_divide(_col(a).cast("double"), F.nullif(_col(b).cast("double"), F.lit(0.0)))


def relative_change(current: str | Column, prior: str | Column) -> Column:
    """``(current − prior) ÷ prior`` with a blank current counting as zero."""
    return safe_divide(blank_subtract(current, prior), prior)
