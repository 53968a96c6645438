"""Display-value parsing: the auditor's rounded texts such as '1.2 s' or '1,230 ms'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.functions.text import col_of


def display_value(text: Column | str) -> Column:
    """Delete every character but ASCII digits and '.', then read the rest as a number.

    Units, signs, commas and separators are dropped ('1,230 ms' is 1230, '-5 ms' is 5); an
    empty or invalid rest ('1.2.3', '.') gives NULL.
    """
    digits = F.regexp_replace(col_of(text), "[^0-9.]", "")
    value = F.when(digits.rlike("^([0-9]+\\.?[0-9]*|\\.[0-9]+)$"), digits.try_cast("double"))
    return F.when(~F.isnan(value), value)
