"""Text cleanup and number parsing for values exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every exported text value.
QUOTE_CHARS = "'\""

# A decimal or exponent number with an optional sign and surrounding white
# space: 12, -15.5, 1e3, .5, ' 77.25 '. Anything else (nan, 1,250.00, $5,
# Infinity, 1d) is not a number here, although Spark's own cast accepts some.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_quotes(c: Column | str) -> Column:
    """Remove every leading and trailing ' or " character; keep the rest."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(QUOTE_CHARS))


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal or exponent number, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Text to int when it is a number without a fractional part, else NULL.

    ``12.0`` gives 12 and ``1e2`` gives 100; ``12.5`` and out-of-range values
    give NULL. When the parsed double is already a column, prefer
    :func:`whole_from_double` on it, so the text is parsed once.
    """
    return whole_from_double(parse_decimal(c))


def whole_from_double(d: Column | str) -> Column:
    """A double to int when it has no fractional part and fits, else NULL."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when((d % 1) == 0, d.try_cast("int"))


def finite_or_null(c: Column | str) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
