"""Token ids of whole texts from encoders of single words, whose results are remembered.

The vocabularies used here split a text before merging: runs of letters, with the space before them,
stand alone.  A text can therefore be cut at each space that follows a non-space character, and the
pieces encoded on their own; natural text repeats most of them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_AFTER_SPACE = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S)(?= )")
MARKED_WORD = re.compile(r"(\w+)([^\w\s]+)")


class WordMemo(dict):
    """Little-endian unsigned 32-bit ids by word, each word standing after ``prefix``.

    ``encode`` takes any string, ``encode_letters`` one that is a run of letters after ``prefix``.
    Up to ``limit`` words are kept in memory.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], encode_letters: Callable[[str], Iterable[int]], prefix: str = " ", limit: int = 400_000):
        super().__init__()
        self._encode, self._encode_letters = encode, encode_letters
        self._prefix, self._limit = prefix, limit
        self.unspaced = WordMemo(encode, encode_letters, "", limit // 10) if prefix else self

    def __missing__(self, word: str) -> bytes:
        """Words often end with marks or run into the next line; their parts are looked up.

        Such compounds may fill a quarter of the memory only: the frequent ones come early.
        """
        ids = self._from_parts(word)
        room = self._limit // 4 if ids else self._limit
        if not ids:
            ids = array("I", self._encode_letters(self._prefix + word)).tobytes() if word.isalpha() else self.encode_piece(self._prefix + word)
        if len(self) < room:
            self[word] = ids
        return ids

    def _from_parts(self, word: str) -> bytes:
        """Ids of letters with marks after them, or of lines; none for other words."""
        marked = MARKED_WORD.fullmatch(word)
        if marked and marked[1].isalpha():
            return self[marked[1]] + self.unspaced[marked[2]]
        first, *lines = word.split("\n")
        if lines and all(line and not line[0].isspace() and not line[-1].isspace() for line in (first, *lines)):
            line_feed = self.unspaced["\n"]
            return self[first] + b"".join(line_feed + self.unspaced[line] for line in lines)
        return b""

    def encode_piece(self, piece: str) -> bytes:
        return array("I", self._encode(piece)).tobytes()

    def encode_text(self, text: str | None) -> bytes:
        """Ids of the whole text, 4 bytes each; none for a missing or empty text."""
        if not text:
            return b""
        if SPACE_AFTER_SPACE.search(text):
            first, *rest = CUT.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        return self.encode_piece(first) + b"".join(map(self.__getitem__, rest))

    def encode_texts(self, texts: pa.Array, group_bytes: int = 16_000_000) -> Iterator[bytes]:
        """The same ids for each text of a string column in turn.

        Texts are taken in groups of about ``group_bytes``.  Each distinct word of a group is looked up
        once, and Arrow puts the words' ids together.
        """
        texts = texts.fill_null("")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8") // group_bytes
        starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            group = texts[start:end]
            content, ends = self._joined_ids(group)
            for text, first, last in zip(group, ends, ends[1:]):
                text = text.as_py()
                yield self.encode_text(text) if SPACE_AFTER_SPACE.search(text) else content[first:last].to_pybytes()
            del content
            pa.default_memory_pool().release_unused()

    def _joined_ids(self, texts: pa.Array) -> tuple[pa.Buffer, list[int]]:
        """Ids of all texts that have no space after white space, one after the other, and where each text's begin and end."""
        words = pc.split_pattern(texts, " ")
        bounds, coded = words.offsets.to_numpy(), words.values.dictionary_encode()
        ids = [self[word.as_py()] for word in coded.dictionary]
        places = coded.indices.to_numpy().copy()
        places[bounds[:-1]] = np.arange(len(ids), len(ids) + len(texts))  # no space stands before a text's first word
        ids += [self.encode_piece(text.as_py().split(" ", 1)[0]) for text in texts]
        _, ends, content = pa.array(ids, pa.large_binary()).take(pa.array(places)).buffers()
        return content, np.frombuffer(ends, "i8")[bounds].tolist()


_MEMOS: dict[str, WordMemo] = {}


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def tokenizer_memo(path: str) -> WordMemo:
    """The memo for a byte-level ``tokenizers`` file, shared by all tasks of a Python worker.

    Words are encoded without added special tokens.  Runs of letters need no further splitting and
    go straight to the tokenizer's model.
    """
    if path not in _MEMOS:
        from tokenizers import Tokenizer

        tokenizer, symbols = Tokenizer.from_file(path), byte_symbols()
        merge = tokenizer.model.tokenize
        _MEMOS[path] = WordMemo(
            lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids,
            lambda word: [token.id for token in merge(word.encode().decode("latin-1").translate(symbols))],
        )
    return _MEMOS[path]


def token_sizes(path: str) -> np.ndarray:
    """Bytes that each id of a byte-level ``tokenizers`` file stands for: one for each symbol."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, token_id in vocabulary.items():
        sizes[token_id] = len(token)
    return sizes
