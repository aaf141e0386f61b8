"""Lenient integer repair of numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space ignored around a number: space, tab, CR, LF, form feed and
# vertical tab.
_WS = " \t\r\n\f\x0b"
# After trimming: an optional sign, then digits with an optional fraction, or
# a point with only digits after it.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)\z"


def lenient_int(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Read a value as a 32-bit integer without ever raising.

    Text that is an optional sign, digits and an optional fraction gives its
    integer part; a sign, a point and digits only gives 0; anything else, or a
    value outside 32 bits, gives NULL. Numeric input is truncated toward zero,
    with NaN and out-of-range values giving NULL. The result does not depend on
    the session's ANSI setting. One regular-expression test per value.
    """
    col = F.col(c) if isinstance(c, str) else c
    if data_type is not None and not isinstance(data_type, T.StringType):
        if isinstance(data_type, (T.FloatType, T.DoubleType)):
            col = F.when(~F.isnan(col), col)
        return col.try_cast(T.IntegerType())
    text = col.cast(T.StringType()) if data_type is None else col
    trimmed = F.trim(text, F.lit(_WS))
    whole = F.substring_index(trimmed, ".", 1)
    return F.when(
        trimmed.rlike(_NUMBER),
        F.when(F.translate(whole, "+-", "") == "", F.lit(0)).otherwise(whole.try_cast(T.IntegerType())),
    )
