"""A filter of bounded size that finds the rows a set of keys may ask for, before wide columns move.

The keys are hashed into a fixed number of bits, which are broadcast.  A row whose bit is unset is surely not
asked for; one that passes may be there by chance, so an exact join of narrow columns has to follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one bitmap, as ``bitmap_construct_agg`` makes it: 4 KiB.
BITMAP_BITS = 32768


def possible_members(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], bitmaps: int = 4096) -> DataFrame:
    """Those of ``rows`` whose ``keys`` may be among ``wanted``: all that are, and a few others.

    What is broadcast never exceeds ``bitmaps`` times 4 KiB, 16 MiB by default.  That many bits let one in five
    other rows pass at 30 million keys; with more keys the filter passes more, and never fails.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(bitmaps * BITMAP_BITS))
    bitmap, bit = (place / BITMAP_BITS).cast("int"), (place % BITMAP_BITS).cast("bigint")
    hashed = wanted.select(bitmap.alias("_bitmap"), bit.alias("_bit")).distinct()
    # Dealt by bitmap first, so that no task makes, and no shuffle carries, a part of every bitmap.
    bits = hashed.repartition("_bitmap").groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    met = rows.withColumn("_bitmap", bitmap).withColumn("_bit", bit).join(F.broadcast(bits), "_bitmap")
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return met.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns)
