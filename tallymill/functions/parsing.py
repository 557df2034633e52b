"""Strict numeric parsing and normalization of missing values to null.

Spark treats NaN as a regular value greater than any number, so a single NaN can corrupt filters
and means. Pass raw columns through these functions first.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Up to 18 digits always fit in 64 bits. Whitespace, plus signs and exponents are rejected.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal from one SQL expression, avoiding a JVM call per element."""
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<long>")


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optional minus sign and up to 18 digits as a long. Any other text becomes null."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def to_decimal(text: ColumnOrName) -> Column:
    """Parse text like ``to_integer``, but allow a fractional part and return a double."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when((number > -math.inf) & (number < math.inf), number)


def non_empty(text: ColumnOrName, *markers: str) -> Column:
    """Replace empty strings and the given missing-value ``markers`` with null."""
    text = as_column(text)
    return F.when(~text.isin("", *markers), text)


def zero_if_missing(number: ColumnOrName, include_infinite: bool = False) -> Column:
    """Cast to double and replace null, NaN and, optionally, infinite values with 0."""
    number = as_column(number).cast("double")
    valid_number = (
        finite(number) if include_infinite else F.when(~F.isnan(number), number)
    )
    return F.coalesce(valid_number, F.lit(0.0))
