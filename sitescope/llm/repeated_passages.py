"""Passages that several documents share, found by content-defined chunking.

A gear hash rolls over each text, and a chunk ends at the words where it is least around: borders
depend on a few words near them, so the chunks of a passage are the same wherever it stands and
whatever was inserted before it.  Two neighbouring chunks make one digest.  The document with the
smallest doc_id keeps a passage; later ones lose it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.shingles import mixed

#: One random 64-bit number for each byte value.
GEAR = mixed(np.arange(1, 257, dtype=np.uint64))
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@dataclasses.dataclass(frozen=True)
class PassageRule:
    """``reach``: words on each side of a border with a larger hash; chunks have about twice as many words.

    A run of shared chunks counts as a passage from ``words`` words on.  Chunks cut at a passage's
    ends stay behind, so this is below the length of the passages to be caught.
    """

    reach: int = 2
    words: int = 24


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the first byte of each word."""
    space = SPACES[data]
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))


def chunk_borders(data: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
    """Indexes into ``starts`` of the words that begin a chunk; the first word always does."""
    rolling, width = GEAR[data], 1
    while width < 16:
        rolling[width:] += rolling[:-width] << np.uint64(width)
        width *= 2
    hashes = rolling[starts]
    padded = np.concatenate([np.full(reach, 2**64 - 1, np.uint64), hashes, np.full(reach, 2**64 - 1, np.uint64)])
    least = np.ones(len(hashes), bool)
    for k in range(1, reach + 1):
        least &= (hashes < padded[reach - k : len(padded) - reach - k]) & (hashes <= padded[reach + k : len(padded) - reach + k])
    least[0] = True
    return np.flatnonzero(least)


def chunk_digests(text: bytes, reach: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Word starts, first word of each chunk, and the digest of each chunk with the one after it.

    A text of one chunk has the digest of that chunk; one without words has none.
    """
    data = np.frombuffer(text, np.uint8)
    starts = word_starts(data) if len(data) else np.zeros(0, int)
    if not len(starts):
        return starts, starts, []
    borders = chunk_borders(data, starts, reach)
    edges = [*starts[borders].tolist(), len(text.rstrip())]
    pairs = zip(edges, edges[2:]) if len(edges) > 2 else [edges]
    return starts, borders, [xxhash.xxh3_64_intdigest(text[a:b].rstrip()) - 2**63 for a, b in pairs]


def without_passages(text: str, shared: set[int], rule: PassageRule) -> tuple[str, int]:
    """The text without runs of shared chunks that make a passage, and how many runs were cut."""
    data = text.encode()
    starts, borders, digests = chunk_digests(data, rule.reach)
    marked = np.zeros(len(borders) + 1, bool)
    for at, digest in enumerate(digests):
        if digest in shared:
            marked[at : at + 2] = True
    marked[len(borders)] = False
    changes = np.flatnonzero(np.diff(np.concatenate([[False], marked]).astype(np.int8)))
    first_word, first_byte = [*borders.tolist(), len(starts)], [*starts[borders].tolist(), len(data)]
    kept, end, cuts = [], 0, 0
    for a, b in changes.reshape(-1, 2).tolist():
        if first_word[b] - first_word[a] >= rule.words:
            kept.append(data[end : first_byte[a]])
            end, cuts = first_byte[b], cuts + 1
    return (b"".join([*kept, data[end:]]).decode() if cuts else text), cuts


def remove_repeated_passages(documents: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """``documents`` without the passages that a document with a smaller doc_id has too.

    All columns stay; ``text`` is the remaining text, and ``passages_removed`` counts the cuts.  A
    copy of an earlier document becomes empty.  Repetitions inside one document stay.  Missing,
    empty and unshared texts are returned as they are; an empty table gives no rows.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, found, counts = batch.slice(at, 512), [], []
                for text in part.column(1):
                    own = set(chunk_digests((text.as_py() or "").encode(), rule.reach)[2])
                    found += own
                    counts.append(len(own))
                owners = np.repeat(part.column(0).to_numpy(zero_copy_only=False), counts)
                yield pa.record_batch({"owner": pa.array(owners, pa.int64()), "digest": pa.array(found, pa.int64())})

    chunks = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(digests, "owner bigint, digest bigint")
    first = chunks.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    shared = chunks.join(first.select("digest", "first"), "digest").where("owner > first")
    shared = shared.groupBy("owner").agg(F.collect_set("digest").alias("shared_digests"))

    columns = [c for c in documents.columns if c != "passages_removed"]
    rest = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"])
    joined = documents.select(F.col("doc_id").alias("owner"), F.col("text").alias("text_"), rest.alias("rest_")).join(shared, "owner", "left")

    @F.pandas_udf("text string, cuts int")
    def cleaned(texts, digests):
        import pandas as pd

        rows = [without_passages(t, set(d.tolist()), rule) if t and d is not None else (t, 0) for t, d in zip(texts, digests)]
        return pd.DataFrame(rows, columns=["text", "cuts"])

    # Spark would run a deterministic function a second time, in further Python workers, for a filter on its result.
    result = joined.withColumn("clean_", cleaned.asNondeterministic()("text_", "shared_digests"))
    return result.select(*[F.col("clean_.text") if c == "text" else F.col(f"rest_.`{c}`") for c in columns], F.col("clean_.cuts").alias("passages_removed"))
