"""Whole columns of text as numpy arrays: words, hashes and shingles without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def text_slices(
    column: pa.Array, max_bytes: int = 512 << 10
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``max_bytes``.

    Yields (first row, end row, UTF-8 bytes, row offsets into them). Null is an
    empty text. One longer text is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, A-Z in lower case; return the hashes and each row's bounds in them."""
    global _powers
    solid = ~_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    opens[inner] = solid[inner]
    at = np.flatnonzero(solid)
    first = np.flatnonzero(opens[at])
    if not len(first):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    if (longest := int(place.max()) + 1) > len(_powers):
        _powers = np.multiply.accumulate(np.full(2 * longest, _BASE))
    hashes = mix(np.add.reduceat(_BYTE[_LOWER[data[at]]] * _powers[place], first))
    return hashes, np.searchsorted(at[first], offsets)


def shingle_sets(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``size`` words.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    n = max(len(hashes) - size + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        runs = runs * _BASE + hashes[k : k + n]
    runs = mix(runs) >> np.uint64(1)  # so that signed and unsigned order agree
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        else:
            whole = np.full(min(end - begin, 1), end - begin, dtype=np.uint64)
            for h in hashes[begin:end]:
                whole = whole * _BASE + h
            yield mix(whole) >> np.uint64(1)


def lists(arrays: list[np.ndarray], dtype: str = "int64") -> pa.ListArray:
    """An Arrow list column from one array a row."""
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(dtype)))
