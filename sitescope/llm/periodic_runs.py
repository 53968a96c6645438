"""Runs of repeating words, such as a phrase said over and over, found by block convolution.

A run of period q holds a block of B words, B being the largest power of two up to q, that comes
again exactly q words later.  For each B the words are cut into blocks, and one convolution gives a
block's squared difference from every place in the window after it.  Where that is zero the block
recurs, and the distance is a candidate period.  Convolutions use a number-theoretic transform, so
that no rounding hides a match, and each candidate is extended word by word to its full run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A prime p with 2**23 dividing p - 1, and a generator of the numbers modulo p.
PRIME, GENERATOR = 998244353, 3
P = np.uint64(PRIME)
#: A run spans this many periods, and this many words, at least.
PERIODS, WORDS = 4, 6
#: Words that are searched, and numbers that are transformed, at once.
BATCH_WORDS, TRANSFORMED = 1 << 19, 1 << 18
RUNS_SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@cache
def root_powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % P])
    return powers


def transformed(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order; rows have a power of two of numbers."""
    size = rows.shape[1]
    while size > 1:
        halves = rows.reshape(len(rows), -1, 2, size // 2)
        a, b = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack([(a + b) % P, (a + P - b) * root_powers(size, False) % P], axis=2).reshape(len(rows), -1)
        size //= 2
    return rows


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows of which ``rows`` are the transforms."""
    n, size = rows.shape[1], 2
    while size <= n:
        halves = rows.reshape(len(rows), -1, 2, size // 2)
        a, b = halves[:, :, 0], halves[:, :, 1] * root_powers(size, True) % P
        rows = np.stack([(a + b) % P, (a + P - b) % P], axis=2).reshape(len(rows), -1)
        size *= 2
    return rows * np.uint64(pow(n, -1, PRIME)) % P


def recurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``block`` words at ``starts`` come again ``block`` to ``2 * block - 1`` words later.

    Returns starts and distances.  The squared differences are taken modulo a prime: every true
    recurrence is among them, and a false one fails when it is extended.  ``words`` must have
    ``3 * block`` numbers after each start.
    """
    found = []
    for at in range(0, len(starts), max(1, TRANSFORMED // (2 * block))):
        begin = starts[at : at + max(1, TRANSFORMED // (2 * block)), None]
        own = words[begin + np.arange(block)].astype(np.uint64)
        window = words[begin + np.arange(block, 3 * block)].astype(np.uint64)
        turned = np.zeros_like(window)
        turned[:, -np.arange(block)] = own
        cross = restored(transformed(turned) * transformed(window) % P)[:, :block]
        sums = np.cumsum(np.pad(window * window % P, ((0, 0), (1, 0))), axis=1)
        squares = (own * own % P).sum(axis=1, keepdims=True) + sums[:, block : 2 * block] - sums[:, :block]
        row, shift = np.nonzero(squares % P == 2 * cross % P)
        found.append((begin[row, 0], shift + block))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def equal_stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` in which each word equals the one ``period`` later: its ends, the last excluded."""
    limit, ends = len(words) - period, []
    for step in (1, -1):
        place, width = at, 64
        while 0 <= place < limit:
            far = min(place + width, limit) if step > 0 else max(place - width, -1)
            span = slice(place, far) if step > 0 else slice(far + 1, place + 1)
            differs = np.flatnonzero(words[span] != words[span.start + period : span.stop + period])
            if len(differs):
                place = span.start + int(differs[0] if step > 0 else differs[-1])
                break
            place, width = far, 2 * width
        ends.append(place)
    return ends[1] + 1, ends[0]


def next_distances(words: np.ndarray) -> np.ndarray:
    """How many words later each word comes again; the number of words if it does not."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    distances = np.full(len(words), len(words))
    distances[order[:-1][again]] = np.diff(order)[again]
    return distances


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs in ``words``, given as numbers: (start, length, period), sorted.

    ``longest`` bounds the length of a run.  A block is compared only if each of its words comes again
    soon enough, and if it is not deep inside a run already found, whose multiples it would give.
    """
    n = len(words)
    blocks, block = next_distances(words), 1
    run_end = np.zeros(n, np.int64)
    found: dict[tuple[int, int], int] = {}
    while PERIODS * block <= longest:
        padded = np.concatenate([words, np.full(3 * block, words.max() + 1)])
        starts = np.flatnonzero(blocks < 2 * block) * block
        starts = starts[run_end[starts] < starts + 3 * block]
        new = []
        seen: dict[int, int] = {}
        for start, period in sorted(zip(*(x.tolist() for x in recurrences(padded, starts, block)))):
            if run_end[start] >= start + period + block or seen.get(period, -1) > start:
                continue
            first, last = equal_stretch(words, start, period)
            seen[period] = last
            length = last - first + period
            if last > first and length >= max(WORDS, PERIODS * period) and found.setdefault((first, length), period) == period:
                new.append((first, first + length))
        for first, end in new:
            run_end[first:end] = np.maximum(run_end[first:end], end)
        block *= 2
        blocks = np.pad(blocks, (0, len(blocks) % 2), constant_values=n).reshape(-1, 2).max(axis=1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words.  A number of its own after each text keeps runs apart."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes + 1)
    numbers = np.empty(ends[-1], np.int64)
    border = np.zeros(len(numbers), bool)
    border[ends - 1] = True
    coded = pa.array([word for words in texts for word in words], pa.large_binary()).dictionary_encode()
    numbers[~border] = coded.indices.to_numpy()
    numbers[border] = len(coded.dictionary) + np.arange(len(texts))
    runs = [[] for _ in texts]
    for start, length, period in find_runs(numbers, int(sizes.max())):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(ends[text] - sizes[text] - 1), length, period))
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of words in each of ``documents`` (doc_id, text), and the text with each said once.

    Returns doc_id, runs, collapsed.  A run (start, length, period; start counts words from 0) repeats
    its first ``period`` words over at least four periods and six words, no smaller period fits it, and
    no word next to it continues it.  Words end at ASCII white space.  Texts that are missing, empty or
    without words have no runs and collapse to an empty text.  Each row stands alone: repeated rows
    get equal results, other columns are ignored, and an empty table gives no rows.
    """

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
        first, texts, size = 0, [], 0
        for text in batch.column(1):
            texts.append((text.as_py() or "").encode().split())
            size += len(texts[-1])
            if size > BATCH_WORDS:
                yield first, texts
                first, texts, size = first + len(texts), [], 0
        if texts:
            yield first, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in groups(batch):
                runs = _runs_of(texts)
                left = [collapsed(*pair).decode() for pair in zip(texts, runs)]
                rows = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                columns = [batch.column(0).slice(first, len(texts)), pa.array(rows, pa.list_(RUN_TYPE)), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(run, RUNS_SCHEMA)
