"""Validation rules of the silver layer, as boolean column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import full_match

# Well-formed e-mail address accepted by the member rules.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Account types accepted by the account rules, compared after upper-casing.
ACCOUNT_TYPES = ("CORRENTE", "POUPANCA", "EMPRESARIAL")

# Run time of the jobs that rebuild the layers from a folder of past deliveries, which end before it.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The run time as a zone-free timestamp literal; None reads the clock."""
    if as_of is None:
        as_of = dt.datetime.now()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def valid_email(c: str | Column) -> Column:
    return full_match(c, EMAIL_PATTERN)


def known_account_type(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(*ACCOUNT_TYPES)


def not_after(c: str | Column, as_of: Column) -> Column:
    """Present and at or before the run time; NULL fails."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col <= as_of)


def positive(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col > 0)
