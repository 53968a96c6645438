"""Text helpers shared by all stages, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.isspace() treat as white space:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators
# U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  U+FEFF (byte-order mark) is not among them.
WHITE_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (the same set as Python's str.strip())."""
    return F.regexp_replace(col_of(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z", "")


def is_set(c: Column | str) -> Column:
    """True when an option holds something other than NULL or only white space."""
    c = col_of(c)
    return c.isNotNull() & (strip_ws(c) != F.lit(""))


def starts_with_ws(c: Column | str) -> Column:
    return col_of(c).rlike(f"^{WHITE_SPACE_CLASS}")


def decimal_or_null(text: Column) -> Column:
    """Read text holding a decimal number (surrounding white space allowed) as a double."""
    t = strip_ws(text)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)
