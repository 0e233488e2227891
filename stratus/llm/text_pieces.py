"""Cutting batches of texts into pieces that are numbered once per batch.

A batch of texts is one run of bytes.  Numpy finds where its pieces begin and end,
and Arrow gives equal pieces equal numbers, so that whatever costs time in Python
is done once for each different piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words: digits, letters and whatever is not ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


def small_batches(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, texts)`` in slices of about ``max_bytes``; a longer text stands
    alone.  NULL becomes the empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, texts[start:stop]
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text begins, the end included."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def numbered(data: np.ndarray, borders: np.ndarray) -> pa.DictionaryArray:
    """The stretches between successive borders, equal ones with one number."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(borders) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(borders, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()


def lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case.

    Returns the different words, the number of the word at every place of all texts
    in a row, and the place where each text begins, the end included.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Where two texts meet inside a word, one word ends and another begins.
    cut = offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = ends[cut] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    found = numbered(data[inside[1:-1]], np.concatenate([[0], np.cumsum(ends - begins)]))
    return found.dictionary, np.asarray(found.indices), np.searchsorted(begins, offsets)


#: Last bytes of characters that count as white space: ASCII, and longer ones.
_BLANK, _LONG_BLANK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LONG_BLANK[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def cut_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut before every space or line feed that follows another character than
    white space.  Tokenizers that join nothing to the white space after it treat each
    piece alike wherever it stands.

    Returns the different pieces, the number of the piece at every place of all texts
    in a row, and the place where each text begins, the end included.
    """
    data, offsets = text_bytes(texts)
    cut = np.flatnonzero((data[1:] == 32) | (data[1:] == 10)) + 1
    last, lead = data[cut - 1], data[np.maximum(cut, 2) - 2]
    # Letters such as the German umlauts follow the byte 0xC3; no white space does.
    return _cut(data, offsets, cut[~(_BLANK[last] | _LONG_BLANK[last] & (lead != 0xC3))])


def joined_bytes(vocabulary: Iterable[bytes]) -> np.ndarray:
    """Table of the pairs of bytes that some entry of a vocabulary has side by side.

    A BPE tokenizer ends a token between any other two bytes.  Pairs of white space and
    what follows it, an apostrophe and what comes before it, and the bytes of one
    character count as joined too, as rules that split texts look at them together.
    """
    joined = np.zeros((256, 256), bool)
    for entry in vocabulary:
        data = np.frombuffer(entry, np.uint8)
        joined[data[:-1], data[1:]] = True
    joined[_BLANK] = joined[:, 39] = joined[:, 0x80:0xC0] = True
    return joined


def cut_apart(texts: pa.Array, joined: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like ``cut_before_spaces``, with a cut between all bytes that are not joined."""
    data, offsets = text_bytes(texts)
    cut = np.flatnonzero(~joined[data[:-1], data[1:]]) + 1
    last, lead = data[cut - 1], data[np.maximum(cut, 2) - 2]
    return _cut(data, offsets, cut[~(_LONG_BLANK[last] & (lead != 0xC3))])


def _cut(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    border = np.zeros(len(data) + 1, bool)
    border[cut] = border[offsets] = True
    borders = np.flatnonzero(border)
    found = numbered(data, borders)
    return found.dictionary, np.asarray(found.indices), np.searchsorted(borders, offsets)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` numbers for every ``i``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def text_values(packed: list[bytes], dtype: type, codes: np.ndarray, starts: np.ndarray,
                end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Values of whole texts from the packed values of their pieces.

    ``codes`` and ``starts`` say which pieces a text has.  Returns the values of all
    texts in a row, each closed with ``end`` if given, and where each text begins.
    """
    sizes = np.array(list(map(len, packed)), np.int64) // np.dtype(dtype).itemsize
    counts = sizes[codes]
    found = np.frombuffer(b"".join(packed), dtype)[spread((np.cumsum(sizes) - sizes)[codes], counts)]
    borders = np.append(0, np.cumsum(counts))[starts]
    if end is None:
        return found, borders
    return np.insert(found, borders[1:], end), borders + np.arange(len(borders))


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others,
    in ascending order, with the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PieceMemory:
    """Packed values of pieces that a process has met, bounded by their bytes.

    When they reach the bound, only those of the current batch stay: frequent pieces
    are in every batch.
    """

    #: Bytes of an entry besides its key and value.
    OVERHEAD = 150

    def __init__(self, max_bytes: int = 48 << 20):
        self.max_bytes, self.bytes = max_bytes, 0
        self.known: dict[bytes, bytes] = {}

    def values(self, pieces: list[bytes], learn: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """The value of each piece; ``learn`` finds those of new ones."""
        new = [p for p in pieces if p not in self.known]
        if self.bytes > self.max_bytes:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
            self.bytes = self._size(self.known.items())
        found = list(zip(new, learn(new) if new else ()))
        self.known.update(found)
        self.bytes += self._size(found)
        return list(map(self.known.__getitem__, pieces))

    def _size(self, entries: Iterable[tuple[bytes, bytes]]) -> int:
        return sum(len(piece) + len(value) + self.OVERHEAD for piece, value in entries)
