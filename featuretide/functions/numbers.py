"""Numeric parsing and division helpers that do not raise on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from featuretide.functions.columns import ColumnOrName, to_column

# The grammar of a JSON number.
JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, returning null unless it is exactly a finite JSON number."""
    value = to_column(text).try_cast("double")
    return when(
        to_column(text).rlike(JSON_NUMBER_PATTERN) & (F.abs(value) < float("inf")),
        value,
    )


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and truncate toward zero, returning null if the divisor is 0."""
    divisor = to_column(divisor)
    return when(divisor != 0, call_function("div", to_column(dividend), divisor))


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def relative_difference(base: ColumnOrName, other: ColumnOrName) -> Column:
    """Return ``|base - other| / |base|``: 0 if equal, null if either is null or only base is 0."""
    base, other = to_column(base), to_column(other)
    return when(base == other, 0.0).otherwise(
        try_divide(F.abs(base - other), F.abs(base))
    )


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def null_to_false(condition: ColumnOrName) -> Column:
    return coalesce(condition, lit(False))
