"""Exact top-k search by inner product over norm-sorted, rotated vectors.

By Cauchy-Schwarz no product exceeds the product of both lengths.  Vectors are taken by descending
length, and each is rotated so that its first coordinates hold most of the corpus's energy: a
partial product over these, plus the product of the lengths of what remains, bounds the full one.
A vector whose bound stays below a query's k-th best score so far need not be scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.session import reliable_checkpoint

BLOCK_SCHEMA = "block bigint, ids binary, vectors binary, longest double"


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """Vectors as floor(scale * x) in 64-bit integers, with their length: id, vector, norm.

    Vectors that are missing, or hold a missing or non-finite component, are left out.
    """
    x = F.col(vector_column)
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return (
        table.where(x.isNotNull() & ~unusable)
        .select(F.col(id_column).alias("id"), vector.alias("vector"))
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)))
    )


def principal_rotation(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first, from the d x d Gram matrix.

    Tasks add up their rows' outer products, so the driver gets one small matrix of each task.
    """

    def gram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions, dimensions))
        for frame in frames:
            if len(frame):
                rows = np.stack(frame["vector"].to_numpy()).astype(float)
                total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(dimensions**2), "x": total.ravel()})

    sums = vectors.select("vector").mapInPandas(gram, "at int, x double").groupBy("at").agg(F.sum("x").alias("x"))
    matrix = np.zeros(dimensions**2)
    for at, x in sums.collect():
        matrix[at] = x
    return np.linalg.eigh(matrix.reshape(dimensions, dimensions))[1][:, ::-1]


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors each, by descending length."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), size):
                part = frame.iloc[at : at + size]
                rows = np.stack(part["vector"].to_numpy()).astype("<i8")
                yield pd.DataFrame({
                    "block": [int(part["id"].iloc[0])], "ids": [part["id"].to_numpy("<i8").tobytes()],
                    "vectors": [rows.tobytes()], "longest": [float(part["norm"].iloc[0])],
                })

    ordered = vectors.repartitionByRange(F.desc("norm"), F.asc("id")).sortWithinPartitions(F.desc("norm"), F.asc("id"))
    return ordered.mapInPandas(run, BLOCK_SCHEMA)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which all inner products of the integer rows of ``a`` and ``b`` are exact.

    By Cauchy-Schwarz no partial sum of a product exceeds the product of both lengths.
    """
    largest = max(np.linalg.norm(x.astype(float), axis=1).max(initial=0) for x in (a, b)) ** 2
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int, head: int = 16, step: int = 1024) -> pd.DataFrame:
    """Each query's k best of a block of vectors sorted by descending length: query_id, vec_id, score.

    Bounds get a small allowance for rounding; scores are exact.  Where the bounds leave over an eighth of
    the vectors, one matrix product of all of them is faster, and the rest of the block is scored that way.
    """
    kind = exact_type(queries, vectors)
    plain_queries, plain = queries.astype(kind), vectors.astype(kind)
    turned_queries, turned = queries @ rotation, vectors @ rotation
    lengths, query_lengths = np.linalg.norm(turned, axis=1), np.linalg.norm(turned_queries, axis=1)
    rest, query_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(turned_queries[:, head:], axis=1)
    slack = 1e-9 * (1 + lengths.max() * query_lengths)
    floor = np.full(len(queries), -(2**62))
    best = np.zeros((3, 0), np.int64)
    bounded = True
    for at in range(0, len(vectors), step):
        part = slice(at, at + step)
        live = np.flatnonzero(query_lengths * lengths[part].max() + slack >= floor)
        if not len(live):
            break
        if at and bounded:
            bound = turned_queries[live, :head] @ turned[part, :head].T + np.outer(query_rest[live], rest[part])
            near = bound >= (floor - slack)[live, None]
            bounded = 8 * np.count_nonzero(near) <= near.size
        if at and bounded:
            q, v = np.nonzero(near)
            scores = np.einsum("ij,ij->i", queries[live[q]], vectors[at + v])
        else:
            product = plain_queries[live] @ plain[part].T
            least = floor[live].astype(kind)
            if not at and product.shape[1] > k + 1:  # one more than k, since a query may meet itself
                least = np.partition(product, -k - 1, axis=1)[:, -k - 1]
            q, v = np.nonzero(product >= least[:, None])
            scores = product[q, v].astype(np.int64)
        q, v = live[q], at + v
        other = ids[v] != query_ids[q]
        best = np.concatenate([best, np.stack([q, ids[v], scores])[:, other]], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        last = best[:, rank == k - 1]
        floor[last[0]] = last[2]
        best = best[:, rank < k]
    return pd.DataFrame({"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]})


def meetings(asked: DataFrame, blocks: DataFrame, numbers: list[int]) -> DataFrame:
    """Every row of ``asked`` beside every one of the ``blocks``, whose column ``block`` holds the ``numbers``.

    Both sides are shuffled.  Spark would choose a broadcast by the size of ``asked`` alone, but its copies,
    one for each block, would all pass through the driver and grow with the square of the data.
    """
    copies = asked.withColumn("block", F.explode(F.lit(numbers)))
    return copies.repartition(len(numbers), "block").join(blocks.repartition(len(numbers), "block").hint("merge"), "block")


def top_products(queries: DataFrame, vectors: DataFrame, k: int, block: int = 10_000, query_block: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own id.

    Both tables come from ``integer_vectors``.  Returns query_id, rank, vec_id, score; equal scores
    go to the smaller vec_id, and a query with fewer partners has them all.  Blocks of queries meet
    blocks of vectors, each pair in a task of its own size, and return k rows a query.  Vectors must
    have one common length; without any, the result is empty.

    The blocks are written to the shared work folder first, so that their borders stay the same when
    a task is repeated.  The driver gets one number for each block of ``block`` vectors.
    """
    first = vectors.select(F.size("vector").alias("n")).head()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    dimensions = first["n"]
    rotation = principal_rotation(vectors, dimensions)

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield best_of_block(
                    np.frombuffer(row.query_vectors, "<i8").reshape(-1, dimensions), np.frombuffer(row.query_ids, "<i8"),
                    np.frombuffer(row.vectors, "<i8").reshape(-1, dimensions), np.frombuffer(row.ids, "<i8"), rotation, k,
                )

    data = reliable_checkpoint(_blocks(vectors, block))
    numbers = [row["block"] for row in data.select("block").collect()]
    asked = _blocks(queries, query_block).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    found = meetings(asked, data, numbers).select("query_ids", "query_vectors", "ids", "vectors").mapInPandas(meet, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
