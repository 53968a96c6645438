"""Word-aligned integer coding: as many ids as fit share a 64-bit word.

The top four bits of a word select how many ids it holds and how wide each is; the other 60 hold
the ids, first id lowest.  An id too wide for any shared word escapes into a word of its own.  Ids
are coded in blocks of ``BLOCK`` ids, each starting with a new word, so all blocks are encoded side
by side and any one can be decoded alone.
"""

from __future__ import annotations

import numpy as np

#: Ids per word, by selector; each takes 60 // count bits.  The last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK = 4096
#: A block's place in memory leaves room for a last word that holds fewer ids than it could.
ROW = BLOCK + int(COUNTS[0])
#: The most ids a word can hold if one of them has so many bits.
MOST_BY_BITS = np.array([COUNTS[WIDTHS >= min(bits, 60)].max() for bits in range(62)], "u1")
SELECTOR_SHIFT = np.uint64(60)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) and the first word of each block (uint64), for ids below 2**60."""
    n = len(ids)
    if not n:
        return np.zeros(0, "<u8"), np.zeros(0, "<u8")
    blocks = -(-n // BLOCK)
    rows = np.zeros((blocks, ROW), ids.dtype)
    rows[: n // BLOCK, :BLOCK] = ids[: n // BLOCK * BLOCK].reshape(-1, BLOCK)
    rows[n // BLOCK :, : n % BLOCK] = ids[n // BLOCK * BLOCK :]
    selector = np.concatenate([_widest_choice(rows[i : i + 32]).ravel() for i in range(0, blocks, 32)])

    at = np.arange(blocks) * ROW
    ends = at + BLOCK
    ends[-1] = at[-1] + n - (blocks - 1) * BLOCK
    begins = np.zeros(blocks * ROW, bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[selector[at]]
        open_ = at < ends
        if not open_.all():
            at, ends = at[open_], ends[open_]
    starts = np.flatnonzero(begins)

    padded, chosen = rows.ravel(), selector[starts]
    words = chosen.astype("u8") << SELECTOR_SHIFT
    for choice in np.flatnonzero(np.bincount(chosen)):
        own = np.flatnonzero(chosen == choice)
        places = starts[own]
        packed = words[own]
        for k in range(COUNTS[choice]):
            packed |= padded[places + k].astype("u8") << np.uint64(k * WIDTHS[choice])
        words[own] = packed
    return words.astype("<u8"), np.searchsorted(starts, np.arange(blocks) * ROW).astype("<u8")


def _widest_choice(rows: np.ndarray) -> np.ndarray:
    """For each position, the selector with the most ids that all fit from there on.

    Each row is a block with zeros behind it, which fit any word: a block's last word may hold fewer
    ids.  Where a selector fits, those with fewer and wider ids do too, so fitting ones are counted.
    """
    width = rows.shape[1]
    most = np.full((len(rows), width + COUNTS[0]), COUNTS[0], "u1")
    most[:, :width] = MOST_BY_BITS[np.frexp(rows.astype("f8"))[1]]
    selector, reach = np.full(rows.shape, len(COUNTS) - 1, "u1"), 1
    for count in COUNTS[-2::-1]:
        while 2 * reach <= count:
            most = np.minimum(most[:, :-reach], most[:, reach:])
            reach *= 2
        ahead = count - reach
        selector -= np.minimum(most[:, :width], most[:, ahead : ahead + width]) >= count
    return selector


def decode(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids (uint32) of the blocks that begin at ``block_words``."""
    if not n:
        return np.zeros(0, "<u4")
    selectors = (words >> SELECTOR_SHIFT).astype("u1")
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    first = block_words.astype(int)
    sizes = np.diff(np.append(first, len(words)))
    place = before + np.repeat(np.arange(len(first)) * ROW - before[first], sizes)
    out = np.zeros(len(first) * ROW, "<u4")
    for choice in np.flatnonzero(np.bincount(selectors)):
        own = np.flatnonzero(selectors == choice)
        places, packed = place[own], words[own]
        mask = np.uint64((1 << int(WIDTHS[choice])) - 1)
        for k in range(COUNTS[choice]):
            out[places + k] = (packed >> np.uint64(k * WIDTHS[choice])) & mask
    return out.reshape(-1, ROW)[:, :BLOCK].ravel()[:n]
