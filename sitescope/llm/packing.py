"""Packing token sequences for training: vector bin packing by the dot-product heuristic.

A training sequence has several limits at once: tokens, segments (pieces of documents, each of
which costs an attention block) and tokens that bear loss.  An open sequence takes, among the
waiting examples that fit every limit, the one whose demands point most in the direction of the
room that is left.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sitescope.llm.word_memo import token_sizes, tokenizer_memo

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
LOSS_SCHEMA = ", loss_start bigint, loss_length bigint"
PARTITION_BITS = 40


@dataclasses.dataclass(frozen=True)
class PackingLimits:
    """Limits of a sequence, and when an example may be cut.

    ``pool`` examples wait in a task to be chosen from, which bounds its memory.  Room of at least
    ``shortest_cut`` tokens that no waiting example fits is filled by cutting one.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    pool: int = 512
    shortest_cut: int = 8


@dataclasses.dataclass
class Example:
    """Tokens of a document that wait for a place; ``loss`` counts loss-bearing ids before each position."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    loss: np.ndarray | None
    doc_tokens: int

    def loss_tokens(self, length: int | None = None) -> int:
        length = len(self.ids) if length is None else length
        return length if self.loss is None else int(self.loss[length] - self.loss[0])

    def loss_span(self) -> tuple[int, int]:
        """Place and number of the loss-bearing ids, which stand together."""
        count = self.loss_tokens()
        if self.loss is None or not count:
            return 0, count
        return int(np.searchsorted(self.loss, self.loss[0], side="right")) - 1, count

    def longest_head(self, tokens: int, loss_tokens: int) -> int:
        """Tokens of the longest head within both limits."""
        tokens = min(tokens, len(self.ids))
        if self.loss is None:
            return min(tokens, loss_tokens)
        return min(tokens, int(np.searchsorted(self.loss, self.loss[0] + loss_tokens, side="right")) - 1)

    def cut(self, length: int) -> tuple[Example, Example]:
        head_loss, tail_loss = (None, None) if self.loss is None else (self.loss[: length + 1], self.loss[length:])
        return (
            dataclasses.replace(self, ids=self.ids[:length], loss=head_loss),
            dataclasses.replace(self, start=self.start + length, ids=self.ids[length:], loss=tail_loss),
        )


class VectorPacker:
    """Packs a stream of examples; ``add`` and ``finish`` yield finished sequences (lists of examples)."""

    def __init__(self, limits: PackingLimits):
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.waiting: list[Example] = []
        self.demands = np.zeros((2 * limits.pool + 2, 3))

    def add(self, example: Example) -> Iterator[list[Example]]:
        while len(example.ids):
            whole = example.longest_head(self.limits.tokens, self.limits.loss_tokens)
            if whole == len(example.ids) < self.limits.tokens:
                self._wait(example)
                break
            head, example = example.cut(whole)
            if whole == self.limits.tokens:
                yield [head]
            else:
                self._wait(head)
        while len(self.waiting) > self.limits.pool:
            yield self._fill()

    def finish(self) -> Iterator[list[Example]]:
        while self.waiting:
            yield self._fill()

    def _wait(self, example: Example) -> None:
        n = len(self.waiting)
        if n == len(self.demands):
            self.demands = np.vstack([self.demands, np.zeros_like(self.demands)])
        self.waiting.append(example)
        self.demands[n] = len(example.ids), 1, example.loss_tokens()

    def _take(self, at: int) -> Example:
        """Remove a waiting example; the last one takes its place."""
        example, last = self.waiting[at], self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at] = last
            self.demands[at] = self.demands[len(self.waiting)]
        return example

    def _fill(self) -> list[Example]:
        room, placed = self.capacity.copy(), []
        while self.waiting and room.min() >= 1:
            demands = self.demands[: len(self.waiting)]
            score = (demands / self.capacity) @ (room / self.capacity)
            score[(demands > room).any(axis=1)] = -1
            best = int(score.argmax())
            if score[best] >= 0:
                example = self._take(best)
            else:
                best = int(demands[:, 0].argmax())
                length = self.waiting[best].longest_head(int(room[0]), int(room[2]))
                if length < self.limits.shortest_cut:
                    break
                example, rest = self._take(best).cut(length)
                self._wait(rest)
            placed.append(example)
            room -= len(example.ids), 1, example.loss_tokens()
        return placed


def _rows(sequences: Iterator[list[Example]], first_id: int, with_loss: bool) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            n = len(piece.ids)
            row = piece.doc_id, piece.start, n, piece.ids.tobytes(), piece.doc_tokens, sequence_id, offset
            yield row + piece.loss_span() if with_loss else row
            offset += n


def loss_counts(text: str, start: int, length: int, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Loss-bearing ids before each position, for a span of ``text`` in code points.

    An id bears loss if any of its bytes lies in the span; the last id, which closes the text, bears
    none.  ``sizes`` has the bytes that each id stands for.
    """
    first = len(text[:start].encode())
    last = first + len(text[start : start + length].encode())
    ends = np.cumsum(sizes[ids])
    bears = (ends > first) & (ends - sizes[ids] < last) & (first < last)
    bears[-1] = False
    return np.concatenate([[0], np.cumsum(bears)])


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, limits: PackingLimits = PackingLimits(), loss: tuple[str, str] | None = None
) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack the ids into sequences within ``limits``.

    One row per piece: where it starts in its document's ids, its ids (little-endian unsigned
    32-bit), the document's token count, its sequence and its place there.  Every id lies in one
    piece.  ``end_id`` closes each document, so a missing or empty text gives that id alone.  Each
    task packs its own documents; its last sequence may stay short.  Repeated rows are packed
    again, other columns are ignored, and an empty table gives no rows.

    All ids bear loss, unless ``loss`` names two columns with the start (0-based) and length, in code
    points, of the part of the text that does.  Pieces then also have loss_start and loss_length, in
    ids of the piece.  Where either value is missing, the whole document bears loss.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, packer = tokenizer_memo(tokenizer_path), VectorPacker(limits)
        sizes = token_sizes(tokenizer_path) if loss else None
        end = np.array([end_id], dtype="<u4").tobytes()
        first_id = TaskContext.get().partitionId() << PARTITION_BITS

        def sequences() -> Iterator[list[Example]]:
            for batch in batches:
                for doc_id, text, *span in zip(*batch.columns):
                    text, span = text.as_py(), [value.as_py() for value in span]
                    ids = np.frombuffer(memo.encode_text(text) + end, dtype="<u4")
                    counts = loss_counts(text or "", *span, ids, sizes) if span and None not in span else None
                    yield from packer.add(Example(doc_id.as_py(), 0, ids, counts, len(ids)))
            yield from packer.finish()

        yield from record_batches(_rows(sequences(), first_id, bool(loss)), PIECE_LOSS_ARROW if loss else PIECE_ARROW)

    return documents.select("doc_id", "text", *(loss or ())).mapInArrow(run, PIECE_SCHEMA + LOSS_SCHEMA * bool(loss))


PIECE_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
PIECE_LOSS_ARROW = pa.schema([*PIECE_ARROW, ("loss_start", pa.int64()), ("loss_length", pa.int64())])


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Group row tuples into record batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
