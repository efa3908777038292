"""Strict number parsing: a value is accepted only when its whole text has the stated form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns (\z: end of input, so a trailing newline is not accepted).
DIGITS = r"^[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def digits_int(text: Column) -> Column:
    """Unsigned digits forming a 32-bit integer, else NULL."""
    return F.when(text.rlike(DIGITS), text.try_cast("int"))


def signed_int(text: Column) -> Column:
    """Optionally signed digits forming a 32-bit integer, else NULL."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("int"))


def signed_long(text: Column) -> Column:
    """Optionally signed digits forming a 64-bit integer, else NULL."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def decimal(text: Column) -> Column:
    """A plain decimal number (no exponent, NaN or infinity) as a double, else NULL."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))
