"""Text column helpers.

All trimming here removes the ASCII space (U+0020) only, the way SQL ``TRIM``
does: tabs and no-break spaces are data and stay.  Spark's ``trim``/``rtrim``
have exactly these semantics and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces, keeping case."""
    return F.trim(_col(c))


def upper_stripped(c: str | Column) -> Column:
    """Upper-case (full Unicode, so ã becomes Ã) after stripping spaces."""
    return F.upper(F.trim(_col(c)))


def stored_length(c: str | Column) -> Column:
    """Character length once trailing spaces are removed.

    A ``VARCHAR(n)`` column accepts a longer value only when the excess is
    trailing spaces, so this is the length that decides whether text fits.
    """
    return F.length(F.rtrim(_col(c)))


def text_too_long(c: str | Column, limit: int) -> Column:
    """True when the text cannot be stored in ``VARCHAR(limit)``; NULL never violates."""
    return F.coalesce(stored_length(c) > F.lit(limit), F.lit(False))


def fit_text(c: str | Column, limit: int) -> Column:
    """Cut text that exceeds ``limit`` only by trailing spaces down to ``limit`` characters.

    Text that fits is returned unchanged; text that does not fit at all is
    rejected earlier by the file checks, so it never reaches this cut.
    """
    col = _col(c)
    return F.when(F.length(col) > F.lit(limit), F.substring(col, 1, limit)).otherwise(col)


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (given as ``^...$``).

    Java's ``$`` also matches just before a final line break, so the anchors
    are replaced by ``\\A`` and ``\\z`` to demand a match of the entire value.
    NULL text gives NULL, which a filter treats as false.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$"):
        body = body[:-1]
    return _col(c).rlike("\\A(?:" + body + ")\\z")
