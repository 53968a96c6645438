"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that can end its encoding: the token
whose neighbour, the last token of the prefix before it, doesn't merge with it.  Storing that
token's length for each prefix gives the encoding by walking back from the end.  It also lets a
string grow at its end, or change in the middle, without encoding the rest again.
"""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.word_memo import WordMemo

#: How the vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Bytes at the start of a word whose encoding is shared between words.
STEM_BYTES = 6


class Vocabulary:
    """Ranks of byte strings; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.apart = Apart(self)

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})

    def merge(self, text: bytes) -> list[bytes]:
        """Encode by the definition: join the adjacent pair of lowest rank until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Apart(dict):
    """Whether two tokens stay as they are when they meet; the left one is empty at a start."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 300_000):
        super().__init__()
        self._vocabulary = vocabulary
        self._limit = limit

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        left, right = pair
        apart = self._vocabulary.merge(left + right) == ([left, right] if left else [right])
        if len(self) < self._limit:
            self[pair] = apart
        return apart


class PrefixEncoding:
    """The encoding of a byte string that can be appended to and edited.

    ``lengths[i]`` is the length of the last token of the first ``i + 1`` bytes.
    """

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary = vocabulary
        self.text = b""
        self.lengths: list[int] = []
        self.append(text)

    def append(self, more: bytes) -> None:
        """Encode ``text + more``, looking only at the new prefixes."""
        self.text += more
        for end in range(len(self.lengths) + 1, len(self.text) + 1):
            self.lengths.append(self._last_length(end))

    def appended(self, more: bytes) -> PrefixEncoding:
        """A copy with ``more`` at its end."""
        copy = PrefixEncoding(self.vocabulary)
        copy.text, copy.lengths = self.text, self.lengths.copy()
        copy.append(more)
        return copy

    def _last_length(self, end: int) -> int:
        text, lengths, ranks, apart = self.text, self.lengths, self.vocabulary.ranks, self.vocabulary.apart
        for start in range(end - 1, max(0, end - self.vocabulary.longest) - 1, -1):
            token = text[start:end]
            if token in ranks and apart[text[start - lengths[start - 1] : start] if start else b"", token]:
                return end - start
        raise ValueError(f"no token ends with byte {text[end - 1]}")

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; return how many prefixes were encoded.

        Last tokens depend on no more than ``longest`` prefixes before them, so as many unchanged
        ones in a row past the edit mean that all later ones are unchanged too.
        """
        old, tail = self.lengths[stop:], self.text[stop:]
        self.text, self.lengths = self.text[:start] + new + tail, self.lengths[:start]
        done = same = 0
        for end in range(start + 1, len(self.text) + 1):
            self.lengths.append(self._last_length(end))
            done += 1
            at = end - start - len(new) - 1
            same = same + 1 if at >= 0 and old[at] == self.lengths[-1] and self.lengths[-1] <= at + 1 else 0
            if same > self.vocabulary.longest:
                self.lengths += old[at + 1 :]
                break
        return done

    def tokens(self) -> list[bytes]:
        found, end = [], len(self.text)
        while end:
            start = end - self.lengths[end - 1]
            found.append(self.text[start:end])
            end = start
        return found[::-1]

    def ids(self) -> list[int]:
        return [self.vocabulary.ranks[token] for token in self.tokens()]


def text_memo(vocabulary: Vocabulary) -> WordMemo:
    """Whole-text encoder: each match of the split pattern is encoded on its own.

    Words that begin alike share the encoding of their first bytes and append the rest to it.
    """
    matches = regex.compile(SPLIT_PATTERN).findall
    stem = functools.lru_cache(50_000)(lambda start: PrefixEncoding(vocabulary, start))

    def word_ids(word: str) -> list[int]:
        text = word.encode()
        return stem(text[:STEM_BYTES]).appended(text[STEM_BYTES:]).ids()

    def encode(piece: str) -> Iterator[int]:
        return itertools.chain.from_iterable(map(word_ids, matches(piece)))

    return WordMemo(encode, word_ids)


_VOCABULARIES: dict[int, tuple[Vocabulary, WordMemo]] = {}


def _shared(content: bytes) -> tuple[Vocabulary, WordMemo]:
    """Vocabulary and memo of a Python worker, kept between its tasks."""
    key = hash(content)
    if key not in _VOCABULARIES:
        vocabulary = Vocabulary.parse(content)
        _VOCABULARIES[key] = vocabulary, text_memo(vocabulary)
    return _VOCABULARIES[key]


def read_ranks(path: str) -> bytes:
    """Content of a rank file, which the driver reads once (a vocabulary is about a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def _broadcast(spark: SparkSession, ranks: bytes):
    return spark.sparkContext.broadcast(ranks)


def encode_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array<int>).

    A missing or empty text has an empty array.  Repeated rows are encoded again, other columns are
    ignored, and an empty table gives no rows.
    """
    shared = _broadcast(documents.sparkSession, ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _shared(shared.value)[1]
        for batch in batches:
            for part in slices(batch):
                encoded = [memo.encode_text(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), id_lists(encoded)], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; NULL ids give no bytes."""
    shared = _broadcast(encoded.sparkSession, ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in _shared(shared.value)[0].ranks.items()}.__getitem__
        for batch in batches:
            for part in slices(batch):
                decoded = [b"".join(map(token_of, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(decoded, pa.binary())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Parts of a record batch, so that only the results of a few rows are held at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list array over ids of 4 bytes each, without copying them one by one."""
    offsets = [0]
    for ids in encoded:
        offsets.append(offsets[-1] + len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def token_digests(decoded: DataFrame) -> DataFrame:
    """Per document: token count, and SHA-256 of the comma-joined ids and of the decoded bytes."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
