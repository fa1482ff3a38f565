"""Typed parsing of delivered values, NULL on anything that is not exact.

Every parser is built from built-in expressions (regex extraction plus
``try_make_timestamp_ntz`` / ``try_cast``), so it stays JVM-side, never raises
under ANSI mode, and does not depend on the session time zone: results are
zone-free ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Largest absolute amount a DECIMAL(10,2) column holds is 99,999,999.99.
MONEY_LIMIT = 10**8

# Layouts of delivered date-time text: year-month-day with a space, ISO with
# "T" or a space, and day-first with a space.  Each is matched in full.
YMD_SPACE = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
YMD_ISO = r"\A(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})\z"
DMY_SPACE = r"\A(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"

# 1-based start of each field in the fixed-width layouts above.
_POSITIONS_YMD = {"year": (1, 4), "month": (6, 2), "day": (9, 2), "hour": (12, 2), "minute": (15, 2), "second": (18, 2)}
_POSITIONS_DMY = {"day": (1, 2), "month": (4, 2), "year": (7, 4), "hour": (12, 2), "minute": (15, 2), "second": (18, 2)}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(c: str | Column, pattern: str, positions: dict[str, tuple[int, int]]) -> Column:
    """Validate the whole text against ``pattern`` once, then read fields at fixed positions.

    The full match pins every field to its position, so cheap substrings
    replace per-field regex extraction.
    """
    col = _col(c)
    part = {name: F.substring(col, pos, length).try_cast("int") for name, (pos, length) in positions.items()}
    ts = F.try_make_timestamp_ntz(
        part["year"], part["month"], part["day"], part["hour"], part["minute"], part["second"]
    )
    # try_make_timestamp_ntz rolls second 60 over into the next minute; a real
    # time of day has seconds 0..59, so reject 60 explicitly.
    return F.when(col.rlike(pattern) & (part["second"] < 60), ts)


def parse_ymd_datetime(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; anything else is NULL."""
    return _parse(c, YMD_SPACE, _POSITIONS_YMD)


def parse_iso_datetime(c: str | Column) -> Column:
    """ISO local date-time, ``yyyy-MM-ddTHH:mm:ss`` or with a space, to ``timestamp_ntz``."""
    return _parse(c, YMD_ISO, _POSITIONS_YMD)


def parse_dmy_datetime(c: str | Column) -> Column:
    """Day-first ``dd/MM/yyyy HH:mm:ss`` text to ``timestamp_ntz`` with its time of day."""
    return _parse(c, DMY_SPACE, _POSITIONS_DMY)


def parse_dmy_date(c: str | Column) -> Column:
    """Day-first date-time text to its ``date``; impossible or malformed text is NULL."""
    return F.to_date(parse_dmy_datetime(c))


def parse_dmy_midnight(c: str | Column) -> Column:
    """Day-first date-time text cut to its day and stored as a midnight ``timestamp_ntz``."""
    return parse_dmy_date(c).cast("timestamp_ntz")


def round_cents(c: str | Column) -> Column:
    """Round a double to cents, half away from zero, from its shortest decimal form.

    Spark converts a double to decimal through its shortest text (1.005 is
    "1.005", so it rounds to 1.01 rather than to the binary value's 1.00).
    The wide type keeps values of any stored size; NaN and infinities are NULL.
    """
    return _col(c).try_cast("decimal(38,2)")


def money_out_of_range(c: str | Column) -> Column:
    """True when a non-NULL double does not fit ``DECIMAL(10,2)`` after rounding."""
    col = _col(c)
    rounded = round_cents(col)
    return F.coalesce(
        F.when(col.isNull(), F.lit(False)).otherwise(
            rounded.isNull() | (F.abs(rounded) >= F.lit(MONEY_LIMIT))
        ),
        F.lit(False),
    )


def to_money(c: str | Column) -> Column:
    """Rounded amount as the stored ``decimal(10,2)``; call after the range check."""
    return round_cents(c).try_cast("decimal(10,2)")


def int32_out_of_range(c: str | Column) -> Column:
    """True when a non-NULL integer does not fit a signed 32-bit column."""
    col = _col(c)
    return F.coalesce((col < F.lit(INT32_MIN)) | (col > F.lit(INT32_MAX)), F.lit(False))


def to_int32(c: str | Column) -> Column:
    """Narrow to ``int``; out-of-range values become NULL instead of wrapping or raising."""
    return _col(c).try_cast("int")
