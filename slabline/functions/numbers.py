"""Quantity and integer parsing.

Square feet arrive as text. A quantity is read by deleting non-ASCII
characters, requiring a plain decimal number (optional sign, digits with an
optional fraction or a fraction alone, optional exponent, surrounding white
space), reading it as a double and truncating toward zero. Spark's own cast
also accepts forms such as '12d', '0x1p3' or 'NaN', so the shape is checked
first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slabline.functions.text import _col, ascii_only

# Plain decimal number with optional sign, fraction and exponent.
QUANTITY_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Bounds of a 64-bit integer, as doubles.
_LONG_LOW = -9.223372036854775808e18
_LONG_HIGH = 9.223372036854775808e18
# Integer text read by the Hive text format: sign, digits, optional fraction.
INTEGER_PATTERN = r"\A[+-]?\d+(\.\d*)?\z"


def is_decimal_text(c) -> Column:
    """True when the text, with non-ASCII deleted, is a plain decimal
    number; NULL for NULL."""
    return ascii_only(c).rlike(QUANTITY_PATTERN)


def _truncated(c) -> Column:
    cleaned = ascii_only(c)
    as_double = cleaned.try_cast("double")
    fits = (as_double >= F.lit(_LONG_LOW)) & (as_double < F.lit(_LONG_HIGH))
    return F.when(cleaned.rlike(QUANTITY_PATTERN) & fits, as_double.cast("long"))


def whole_quantity(c="itemQuantity", empty_as_zero: bool = True) -> Column:
    """Whole square feet of one line, or NULL when the text is not a
    number. With ``empty_as_zero`` the empty text '' (before deleting
    non-ASCII) counts as 0; otherwise it is invalid too."""
    c = _col(c)
    value = _truncated(c)
    if empty_as_zero:
        return F.when(c == "", F.lit(0).cast("long")).otherwise(value)
    return value


def quantity_outcome(c="itemQuantity") -> Column:
    """'empty', 'ok' or 'invalid' for a raw quantity text."""
    c = _col(c)
    return (
        F.when(c == "", F.lit("empty"))
        .when(_truncated(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def hive_int(c, bits: int = 32) -> Column:
    """Read text as the Hive text format reads an int column: an optional
    sign and digits, with a point and what follows it dropped (12.7 and
    '12.' give 12);
    anything else, including surrounding spaces, line ends and values out
    of range, is NULL."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?\d+)", 1)
    target = "int" if bits == 32 else "long"
    return F.when(c.rlike(INTEGER_PATTERN), whole.try_cast(target))
