"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are packed into keys of anchor, descending score and id.  One shuffle deals them by anchor and
sorts them, and an iterator then reads each anchor's scores from the highest down: a positive opens a
window, and negatives that follow fall into the open windows until these are full.  Nothing of an
anchor is held but its open windows.

Blocks of anchors meet blocks of vectors.  The positives are found first, so that the second meeting
passes on only those of a block's negatives that a window could still take.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.top_products import exact_type, integer_vectors, meetings
from sitescope.session import reliable_checkpoint

#: Anchor, descending score, kind (positives before negatives) and id, all so that bytes sort as numbers do.
KEY = struct.Struct(">QQBQ")
MIDDLE = 1 << 63
POSITIVE, NEGATIVE = 0, 1
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def packed(anchor: int, score: int, kind: int, vec_id: int) -> bytes:
    return KEY.pack(anchor + MIDDLE, MIDDLE - 1 - score, kind, vec_id + MIDDLE)


def unpacked(key: bytes) -> tuple[int, int, int, int]:
    anchor, score, kind, vec_id = KEY.unpack(key)
    return anchor - MIDDLE, MIDDLE - 1 - score, kind, vec_id - MIDDLE


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in floating point, which is faster, if it holds them exactly."""
    kind = exact_type(a, b)
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def in_windows(scores: np.ndarray, ids: np.ndarray, tops: list[int], k: int, percent: int) -> np.ndarray:
    """Indexes of all that are among the ``k`` best from ``percent`` of one of the ``tops`` up to it."""
    chosen = [np.zeros(0, np.int64)]
    for top in set(tops):
        inside = np.flatnonzero((scores <= top) & (100 * scores >= percent * top))
        chosen.append(inside[best(scores[inside], ids[inside], k)])
    return np.unique(np.concatenate(chosen))


def mined(keys: Iterator[bytes], k: int, percent: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Read sorted keys; give each positive's first ``k`` negatives within its window."""
    current, windows = None, []
    for key in keys:
        anchor, score, kind, vec_id = unpacked(key)
        if anchor != current:
            current, windows = anchor, []
        if kind == POSITIVE:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and 100 * score >= percent * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], vec_id, window[1], score


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors each: block, ids, labels, vectors, tops (scores of each one's positives)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), size):
                part = frame.iloc[at : at + size]
                rows = np.stack(part["vector"].to_numpy()).astype("<i8")
                yield pd.DataFrame({
                    "block": [int(part["id"].iloc[0])], "ids": [part["id"].to_numpy("<i8").tobytes()],
                    "labels": [part["label"].to_numpy("<i8").tobytes()], "vectors": [rows.tobytes()], "tops": [part["tops"].tolist()],
                })

    schema = "block bigint, ids binary, labels binary, vectors binary, tops array<array<bigint>>"
    return vectors.select("id", "label", "vector", "tops").mapInPandas(run, schema)


def _met(anchors: DataFrame, blocks: DataFrame, numbers: list[int], dimensions: int, pick: Callable, schema: str) -> DataFrame:
    """``pick`` applied to each anchor's scores with each block: (anchor id, its tops, scores, ids, same label)."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, labels, asked, own = (np.frombuffer(x, "<i8") for x in (row.ids, row.labels, row.anchor_ids, row.anchor_labels))
                scores = products(np.frombuffer(row.anchor_vectors, "<i8").reshape(-1, dimensions), np.frombuffer(row.vectors, "<i8").reshape(-1, dimensions))
                found = [x for i in range(len(asked)) for x in pick(int(asked[i]), list(row.anchor_tops[i]), scores[i], ids, labels == own[i])]
                if found:
                    yield pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

    asked = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors", "tops")])
    return meetings(asked, blocks.drop("tops"), numbers).drop("block").mapInPandas(meet, schema)


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, block: int = 10_000, anchor_block: int = 256
) -> DataFrame:
    """Negatives for each of the best ``positives`` of every row of ``embeddings`` that ``anchors`` selects.

    ``embeddings`` has vec_id, label and embedding; ``anchors`` is a condition on ``id``.  Scores are inner
    products of floor(256 * x).  A positive has the anchor's label and is not the anchor; a negative has another label and
    scores from ``percent`` % of the positive up to as much.  Equal scores go by smaller vec_id.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without an id, a label or a complete finite vector take no part, and of rows that share an id
    the one with the least label and vector does.  An anchor with fewer partners has them all; one without has no rows, and an empty
    table gives none.  Vectors must have one length.  Other columns are ignored.

    The driver gets one number for each block of ``block`` vectors.
    """
    spark = embeddings.sparkSession
    table = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").select(F.struct("vec_id", "label").alias("key"), "embedding")
    rows = integer_vectors(table, "key", "embedding").select(F.col("id.vec_id").alias("id"), F.struct(F.col("id.label").cast("bigint").alias("label"), "vector").alias("row"))
    vectors = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.array().cast("array<bigint>").alias("tops"))
    blocks = reliable_checkpoint(_blocks(vectors, block))
    numbers = [row["block"] for row in blocks.select("block").collect()]
    if not numbers:
        return spark.createDataFrame([], RESULT)
    dimensions = vectors.select(F.size("vector").alias("n")).head()["n"]

    def nearest(anchor: int, tops: list[int], scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        mates = np.flatnonzero(same & (ids != anchor))
        for i in mates[best(scores[mates], ids[mates], positives)].tolist():
            yield anchor, int(ids[i]), int(scores[i])

    def candidates(anchor: int, tops: list[int], scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero(~same)
        for i in others[in_windows(scores[others], ids[others], tops, negatives, percent)].tolist():
            yield (packed(anchor, int(scores[i]), NEGATIVE, int(ids[i])),)

    asked = vectors.where(anchors)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), F.asc("id"))
    found = _met(_blocks(asked, anchor_block), blocks, numbers, dimensions, nearest, "anchor bigint, id bigint, score bigint")
    found = reliable_checkpoint(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives))

    tops = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("tops"))
    keys = _met(_blocks(asked.drop("tops").join(tops, "id"), anchor_block), blocks, numbers, dimensions, candidates, "key binary")
    opened = found.select("anchor", "score", "id").rdd.map(lambda row: (packed(row[0], row[1], POSITIVE, row[2]), None))
    scored = keys.rdd.map(lambda row: (bytes(row[0]), None)).union(opened)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = scored.repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(ordered.mapPartitions(lambda pairs: mined((key for key, _ in pairs), negatives, percent)), RESULT, verifySchema=False)
