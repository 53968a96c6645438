"""Byte strings of a fixed length that stand in more than one place, found by bucket-pointer refinement.

A suffix array would sort every position of the corpus.  Here only chosen positions, the anchors, get
a place in the order: of the 64-byte strings inside a window, the one with the least identifier, so
equal windows have equal anchors.  The identifier of a string is made from the identifiers at its start and at a
later offset, each round reusing those of the round before.

Windows with one anchor form a cell.  Its bucket is the string that all of its windows contain.
A cell alone in its bucket holds nothing repeated and is done; so is one that another cell equals
in full.  Only what stays open is cut into smaller cells, with longer strings as buckets, down to
single windows.  Each round shuffles a few numbers for each cell, never the text around every byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.shingles import mixed
from sitescope.session import reliable_checkpoint

GRAM = 64
#: Window starts that are worked on at once.  Positions within such a block fit into 18 bits.
BLOCK = 1 << 17
PLACE = np.uint64((1 << 18) - 1)
CELL_SCHEMA = "doc_id bigint, base int, start int, windows int, bucket bigint, whole bigint"
#: Up to this length, three 128-byte strings cover all windows of one anchor.
LONGEST = 224


def string_names(data: np.ndarray) -> dict[int, np.ndarray]:
    """64-bit identifiers of the 64-byte and the 128-byte string at each position."""
    names, width = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    found = {}
    while width < 2 * GRAM and len(names) > width:
        names = mixed(names[:-width] * np.uint64(3) + names[width:])
        width *= 2
        if width >= GRAM:
            found[width] = names
    return found


def name_of(names: dict[int, np.ndarray], at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Identifiers of strings of 64 to 384 bytes, from three shorter ones that cover them."""
    result = np.empty(len(at), np.uint64)
    for width, chosen in ((GRAM, length < 2 * GRAM), (2 * GRAM, length >= 2 * GRAM)):
        if chosen.any():
            start, rest, own = at[chosen], length[chosen] - width, names[width]
            outer = mixed(own[start] * np.uint64(3) + own[start + rest])
            result[chosen] = mixed(outer * np.uint64(3) + own[start + rest // 2] + length[chosen].astype(np.uint64))
    return result


def anchors_of(grams: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` strings, the position of the one with the least identifier, the first of equals."""
    least, width = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (least & PLACE).astype(np.int64)


def string_cells(data: np.ndarray, borders: np.ndarray, length: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cells of up to ``width`` windows: row, start within the row, number of windows, bucket, whole.

    ``borders`` are the places in ``data`` where rows begin, and the end of the last.
    """
    reach = length - GRAM
    for at in range(0, len(data) - length + 1, BLOCK):
        part = data[at : at + BLOCK + length - 1]
        n = len(part) - length + 1
        first, last = np.searchsorted(borders, [at, at + n - 1], side="right") - 1
        edges = np.clip(borders[first : last + 2] - at, 0, n)
        row = np.repeat(np.arange(first, last + 1), np.diff(edges))
        window = np.flatnonzero(np.arange(at, at + n) + length <= borders[row + 1])
        if not len(window):
            continue
        names = string_names(part)
        anchor = anchors_of(names[GRAM], reach + 1)[window]
        row, cell = row[window], (anchor - window) // width
        new = (np.diff(anchor) != 0) | (np.diff(cell) != 0) | (np.diff(row) != 0)
        begin = np.concatenate([[0], np.flatnonzero(new) + 1])
        count = np.diff(np.concatenate([begin, [len(window)]]))
        near = cell[begin] * width
        far = np.minimum(near + width - 1, reach)
        bucket = name_of(names, anchor[begin] - near, length - (far - near))
        whole = name_of(names, window[begin], count - 1 + length)
        yield row[begin], at + window[begin] - borders[row[begin]], count, bucket.view(np.int64), whole.view(np.int64)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and its borders."""
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]], borders - borders[0]


def _cells(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Cells of all ``texts`` (doc_id, base, content), where ``base`` is the content's place in its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bases = batch.column(0), batch.column(1)
            for row, start, count, bucket, whole in string_cells(*_bytes_of(batch.column(2)), length, width):
                base = bases.take(pa.array(row))
                start = start + base.to_numpy()
                columns = [ids.take(pa.array(row)), base, pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(bucket), pa.array(whole)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "start", "windows", "bucket", "whole"])

    return texts.select("doc_id", "base", "content").mapInArrow(run, CELL_SCHEMA)


def _judged(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells that another one equals in full, and those that smaller cells must decide.

    The second table also has one of each group of equal cells, if an open cell shares its bucket.
    """
    keys = cells.select(F.explode(F.array_distinct(F.array("bucket", "whole"))).alias("key"))
    several = reliable_checkpoint(keys.groupBy("key").count().where("count > 1").select("key"))
    met = cells.join(several.withColumnRenamed("key", "bucket"), "bucket")
    met = reliable_checkpoint(met.join(several.select(F.col("key").alias("whole"), F.lit(True).alias("equalled")), "whole", "left"))
    repeated, alone = met.where("equalled"), met.where("equalled IS NULL")
    place = F.struct("doc_id", "base", "start", "windows")
    mates = repeated.groupBy("bucket", "whole").agg(F.min(place).alias("place")).join(alone.select("bucket").distinct(), "bucket", "left_semi")
    return repeated, alone.select("doc_id", "base", "start", "windows").union(mates.select("place.*"))


def _excerpts(texts: DataFrame, cells: DataFrame, length: int) -> DataFrame:
    """The bytes that the windows of ``cells`` cover, cut from ``texts``: doc_id, base, content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, bases, contents = [], [], []
                for doc_id, base, content, places in zip(*(column.to_pylist() for column in part.columns)):
                    for place in places:
                        start = place["start"]
                        ids.append(doc_id)
                        bases.append(start)
                        contents.append(content[start - base : start - base + place["windows"] + length - 1])
                yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "base": pa.array(bases, pa.int32()), "content": pa.array(contents, pa.binary())})

    places = cells.groupBy("doc_id", "base").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    return texts.join(places, ["doc_id", "base"]).select("doc_id", "base", "content", "places").mapInArrow(run, "doc_id bigint, base int, content binary")


def repeated_windows(documents: DataFrame, length: int = 200) -> DataFrame:
    """Where ``documents`` hold strings of ``length`` bytes that also start elsewhere.

    Returns doc_id, start, windows: at ``start`` and the ``windows - 1`` bytes after it such strings begin.
    """
    if not GRAM <= length <= LONGEST:
        raise ValueError(f"length must be from {GRAM} to {LONGEST} bytes")
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.lit(0).alias("base"), F.col("text").cast("binary").alias("content"))
    found = []
    for width in (length, 8, 1):
        repeated, undecided = _judged(reliable_checkpoint(_cells(texts, length, width)))
        found.append(repeated.select("doc_id", "start", "windows"))
        if width > 1:
            texts = reliable_checkpoint(_excerpts(texts, undecided, length))
    return reduce(DataFrame.union, found)


def without_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``content`` less the bytes from any start to its end, and how many separate runs went."""
    change = np.zeros(len(content) + 1, np.int64)
    np.add.at(change, np.minimum(starts, len(content)), 1)
    np.add.at(change, np.minimum(ends, len(content)), -1)
    covered = np.cumsum(change[:-1]) > 0
    runs = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].any())
    return np.frombuffer(content, np.uint8)[~covered].tobytes(), runs


def remove_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` (doc_id, text) without any string of ``length`` UTF-8 bytes that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans, kept.  ``kept`` is binary, as a cut can split a
    character.  All copies go, also those within one document, and strings may overlap.  A missing text
    counts as empty, and short texts stay whole.  Rows without a doc_id stay whole too, and their text
    is no copy of any other.  Repeated rows are copies of each other; rows with one doc_id must hold
    one text.  Other columns are ignored, and an empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for content, places in zip(part.column(1), part.column(2)):
                    content, runs = content.as_py() or b"", 0
                    kept = content
                    if places.is_valid and content:
                        starts, windows = (places.values.field(k).to_numpy() for k in (0, 1))
                        kept, runs = without_ranges(content, starts, starts + windows + length - 1)
                    rows.append((len(content), len(content) - len(kept), runs, kept))
                sizes, removed, spans, kept = zip(*rows)
                columns = [part.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    places = repeated_windows(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    joined = documents.select("doc_id", F.col("text").cast("binary").alias("content")).join(places, "doc_id", "left")
    return joined.select("doc_id", "content", "places").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
