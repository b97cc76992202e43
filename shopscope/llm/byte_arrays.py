"""Array helpers for tasks that work on the UTF-8 bytes of many texts at once.

A group of texts is laid end to end in one byte array, so that hashing,
word splitting and counting run as a few numpy operations instead of a loop
over characters.  ``text_chunks`` keeps each such array bounded, whatever the
number or the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once by default; the arrays built from it take about 100 times as much.
CHUNK_BYTES = 1 << 20

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the finaliser of SplitMix64)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


#: A random 64-bit value for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITESPACE)] = True

#: Maps A-Z to a-z and leaves every other byte, so also every non-ASCII character, as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def utf8_buffers(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of each chunk of a string column, without copying; a null text is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        if chunk.null_count:
            chunk = chunk.fill_null("" if not pa.types.is_binary(chunk.type) else b"")
        chunk = chunk.cast(pa.large_binary())
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = chunk.buffers()[2]
        yield (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``size`` bytes.

    Yields (first row, row after the last, bytes, offsets into these bytes).  A
    text longer than ``size`` comes alone and whole.
    """
    base = 0
    for data, offsets in utf8_buffers(column):
        n, i = len(offsets) - 1, 0
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
            j = min(j, n)
            yield base + i, base + j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j
        base += n


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, dtype=_U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_WORD_BASE = 0x9E3779B97F4A7C17
_WORD_INVERSE = pow(_WORD_BASE, -1, 1 << 64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, and where each text's words start.

    Words are maximal runs of non-white-space bytes; they never cross texts.
    Returns (hashes, word offsets), the latter with one entry more than texts.
    """
    n = len(data)
    if not n:
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | starts[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(n + 1, _U64)
    np.cumsum(BYTE_CODES[data] * powers(_WORD_BASE, n), out=total[1:])
    hashes = (total[last + 1] - total[first]) * powers(_WORD_INVERSE, n)[first]
    return mix(hashes), np.searchsorted(first, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    hashes, bounds = word_hashes(data, offsets)
    multipliers = mix(np.arange(1, words + 1, dtype=_U64)) | _U64(1)
    m = max(0, len(hashes) - words + 1)
    runs = np.zeros(m, _U64)
    for i in range(words):
        runs += hashes[i:i + m] * multipliers[i]
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            s = np.sort(runs[a:b - words + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif b > a:
            whole = (hashes[a:b] * multipliers[:b - a]).sum(dtype=_U64) + _U64(b - a)
            yield mix(np.array([whole], _U64))
        else:
            yield np.zeros(0, _U64)


def concatenated(parts: Iterable[np.ndarray], dtype: type = np.uint64) -> np.ndarray:
    """The arrays end to end; an empty array if there are none."""
    parts = list(parts)
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
