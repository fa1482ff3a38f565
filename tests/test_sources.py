"""Delivery files and JDBC: exact round trips of awkward values."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.operators.acceptance import bounds_violations
from strata.specs import TRANSACTIONS
from strata.testing import diff

# Made-up member rows: quotes, commas, line breaks, tabs, no-break spaces, NULLs and an id out of range.
MEMBERS = [
    (1, ' ana "a" ', "silva, s", 30, "ana@example.com", "associado_1.csv"),
    (2, "li\nne", "\ttab", None, None, "associado_1.csv"),
    (3, "nbsp ", "", -1, " x@y.com ", "associado_2.csv"),
    (3_000_000_000, "big", "id", 1, "b@c.de", "associado_2.csv"),
    (3, "nbsp ", "", -1, " x@y.com ", "associado_2.csv"),
]


def test_very_large_amounts_are_reported_in_plain_digits(spark):
    rows = [(i, v, "x", "01/01/2024 00:00:00", 1, "m", dt.datetime(2024, 1, 1)) for i, v in enumerate([1e30, -2.5e29, 1.5e8, 12.0])]
    found = bounds_violations(spark.createDataFrame(rows, TRANSACTIONS.raw_schema()), TRANSACTIONS)
    assert {r["id"]: r["valor"] for r in found.collect()} == {0: "1" + "0" * 30, 1: "-25" + "0" * 28, 2: "150000000"}
