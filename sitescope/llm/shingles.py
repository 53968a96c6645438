"""Word shingles of texts as 64-bit hashes, and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles.

    ASCII letters count in lower case; words end at ASCII white space.  A text with fewer words is
    one shingle, one without any has none.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(hashes))
    combined = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        combined = mixed(combined + hashes[k : k + len(combined)])
    return np.unique(combined)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (shifts and multiplications by odd constants)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: one hash decides a shingle's bin, and each bin keeps its least.

    An empty bin borrows from the first filled one of its own random sequence of bins (optimal
    densification), so that two sets agree in a bin with probability equal to their similarity.
    """
    values = np.full(bins, EMPTY)
    np.minimum.at(values, (shingles % np.uint64(bins)).astype(np.intp), mixed(shingles))
    filled = values != EMPTY
    open_, attempt, source = np.flatnonzero(~filled), 0, np.arange(bins)
    while len(open_):
        attempt += 1
        tried = (mixed(open_.astype(np.uint64) + np.uint64(attempt << 32)) % np.uint64(bins)).astype(np.intp)
        source[open_] = tried
        open_ = open_[~filled[tried]]
    return values[source]


def band_hashes(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of ``rows`` bins; the band's number is part of it."""
    bands = values.reshape(-1, rows)
    combined = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        combined = mixed(combined + bands[:, k])
    return combined
