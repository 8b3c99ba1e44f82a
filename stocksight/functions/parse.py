"""Typing of landed text.

Spark's own casts are lenient in ways the warehouse typing is not: a bare
cast turns '2024' into a date, '1.5d' into a number and 'inf' into infinity.
Each parser below therefore checks the text's shape with a regular expression
first and casts only what passes, so a bad value becomes NULL (or 0 where the
extract rules say so) instead of a wrong value or a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocksight.schema import SKU_TYPE

# yyyy-MM-dd with exactly two-digit month and day.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# The same, plus the spellings of infinity that a float parser accepts.
_NUMBER_OR_INF = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(c) -> Column:
    """A date only when the text is a valid yyyy-MM-dd date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def to_sku(c) -> Column:
    """SKU text to decimal(38,0), rounding half up; non-numeric text is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"), F.trim(c).try_cast(SKU_TYPE))


# Characters a plain decimal number can hold.  Spark's string-to-double cast
# also accepts 'NaN', 'Infinity', hexadecimal floats and a trailing 'd' or 'f';
# any such letter leaves a character outside this set.
_NUMBER_CHARS = "0123456789.+-eE \t\n\r"


def parsed_number(c) -> Column:
    """Text to double when it is made of number characters and parses, else NULL.

    Meant to be materialised once (one projection) and then checked with
    `finite`; a single cast per value keeps the typing of wide rows cheap.
    """
    c = _col(c)
    return F.when(F.translate(c, _NUMBER_CHARS, "") == "", c.try_cast("double"))


def finite(c) -> Column:
    """The value when it is a finite double, else NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def finite_double(c) -> Column:
    """A double only when the text is a finite number, else NULL ('', 'n/a', 'NaN', 'inf', '1,250.00')."""
    return finite(parsed_number(c))


def lenient_double(c) -> Column:
    """A number as the extract reads it: anything that is not a number, or is NaN, becomes 0."""
    c = _col(c)
    v = F.when(c.rlike(_NUMBER_OR_INF), c.try_cast("double"))
    return F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(0.0))
