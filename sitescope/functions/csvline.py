"""First field of one CSV record: comma separator, double-quote quoting.

A field that starts with '"' is quoted: its text runs to the closing quote ('""' inside is one
quote) and anything after the closing quote up to the next comma is kept, as Python's csv
module does.  Any other field runs to the first comma and its quotes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.functions.text import col_of

# Stands for a doubled quote while the field is matched; Unicode never assigns this code point.
_TWO_QUOTES = "\ufdd0"
_QUOTED = '^([^"]*)"?([^,]*)'


def csv_first_field(line: Column | str) -> Column:
    c = col_of(line)
    rest = F.replace(F.substr(c, F.lit(2)), F.lit('""'), F.lit(_TWO_QUOTES))
    quoted = F.concat(
        F.replace(F.regexp_extract(rest, _QUOTED, 1), F.lit(_TWO_QUOTES), F.lit('"')),
        F.replace(F.regexp_extract(rest, _QUOTED, 2), F.lit(_TWO_QUOTES), F.lit('""')),
    )
    return F.when(c.startswith('"'), quoted).otherwise(F.regexp_extract(c, "^[^,]*", 0))
