"""Binary token files: a corpus's ids in document order, for training jobs to read.

A shard file holds whole documents in ascending ``doc_id`` order:

    8 bytes   "TOKENS01"
    3 x u8    documents, ids, blocks
    i8 each   doc_id of every document
    u8 each   ids of every document
    u8 each   first word of every block
    u8 each   coded words (see simple8b)
    1 byte    line feed, which Spark's writer puts after each record

All numbers are little-endian.  Shards sort by file name, and so do their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.llm import simple8b
from sitescope.llm.word_memo import tokenizer_memo

MAGIC = b"TOKENS01"


def shard_bytes(doc_ids: list[int], documents: list[bytes]) -> bytes:
    """A shard of documents given as little-endian unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    words, block_words = simple8b.encode(ids)
    head = np.array([len(doc_ids), len(ids), len(block_words)], "<u8")
    lengths = np.array([len(d) // 4 for d in documents], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), block_words.tobytes(), words.tobytes()])


def read_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, ids per document, and all ids of a shard file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    documents, n, blocks = np.frombuffer(content, "<u8", 3, 8).tolist()
    doc_ids = np.frombuffer(content, "<i8", documents, 32)
    lengths = np.frombuffer(content, "<u8", documents, 32 + 8 * documents)
    at = 32 + 16 * documents
    block_words = np.frombuffer(content, "<u8", blocks, at)
    at += 8 * blocks
    words = np.frombuffer(content, "<u8", (len(content) - at) // 8, at)
    return doc_ids, lengths, simple8b.decode(words, block_words, n)


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, path: str, shard_ids: int = 4_000_000) -> None:
    """Tokenise ``documents`` (doc_id, text) and write their ids as shard files below ``path``.

    ``end_id`` closes each document; a missing or empty text is that id alone.  Documents are in
    ascending doc_id order over all files; repeated doc_ids follow each other, a missing doc_id is
    left out.  A shard closes at ``shard_ids`` ids.  An empty table writes no shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end = tokenizer_memo(tokenizer_path), np.array([end_id], "<u4").tobytes()
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), memo.encode_texts(batch.column(1))):
                doc_ids.append(doc_id.as_py())
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= shard_ids:
                    yield pa.record_batch({"shard": pa.array([shard_bytes(doc_ids, held)], pa.binary())})
                    doc_ids, held, size = [], [], 0
        if held:
            yield pa.record_batch({"shard": pa.array([shard_bytes(doc_ids, held)], pa.binary())})

    ordered = documents.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(run, "shard binary")
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shard files below ``path``: doc_id, start, n_tokens, ids (4 bytes each).

    ``start`` counts the ids of all documents before it.  The totals of the shards are broadcast: one
    row for some millions of ids.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 8")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(head.as_py(), "<i8", 4, 8)[[1, 3]] for head in batch.column(1)]
            sizes, first = zip(*heads) if heads else ((), ())
            yield pa.record_batch({"path": batch.column(0), "n_ids": pa.array(sizes, pa.int64()), "first": pa.array(first, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                doc_ids, lengths, ids = read_shard(content.as_py())
                ends = np.cumsum(lengths.astype(np.int64))
                starts = ends - lengths.astype(np.int64)
                for a in range(0, len(doc_ids), 512):
                    b = min(a + 512, len(doc_ids))
                    rows = [ids[s:e].tobytes() for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                    yield pa.record_batch({
                        "path": pa.array([file.as_py()] * (b - a), pa.string()),
                        "doc_id": pa.array(doc_ids[a:b]),
                        "place": pa.array(starts[a:b]),
                        "ids": pa.array(rows, pa.binary()),
                    })

    heads = files.select("path", F.substring("content", 1, 40).alias("head")).mapInArrow(totals, "path string, n_ids bigint, first bigint")
    # Numbers in file names grow longer, so shards that begin with copies of one document go by length first.
    before = Window.orderBy("first", F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    bases = heads.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    documents = files.select("path", "content").mapInArrow(run, "path string, doc_id bigint, place bigint, ids binary")
    return documents.join(F.broadcast(bases), "path").select(
        "doc_id",
        (F.col("base") + F.col("place")).alias("start"),
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
    )
