"""Words of text columns as NumPy arrays: positions and 64-bit hashes, without Python strings.

A task gets its texts as Arrow batches.  Their bytes are split at separator bytes and every word
gets a 64-bit hash, a few million bytes at a time, so that memory follows the block and not the
batch or the longest text.  All separators are ASCII, so UTF-8 sequences are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_ODD = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_ODD, -1, 1 << 64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over the 256 byte values, true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes between words that are split at white space.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words of letters and digits; every byte of a non-ASCII character is a word byte.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the usual block size."""
    if size not in _powers:
        tables = []
        for base in (_ODD, _INVERSE):
            table = np.full(size + 1, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if size != BLOCK_BYTES:
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


class Texts(NamedTuple):
    """Consecutive rows of a text column: their bytes and the byte bounds of each row."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order; ``first[i]:first[i + 1]`` are the words of row ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Rows of a text column in slices of about ``max_bytes``; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64, rows + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        stop = int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield Texts(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def _block_end(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, start: int) -> int:
    """End of a block that cuts no word: after a separator or at the bound of a text."""
    size = BLOCK_BYTES
    while start + size < len(data):
        bound = int(bounds[np.searchsorted(bounds, start + size, "right") - 1])
        if bound > start:
            return bound
        gaps = np.flatnonzero(separators[data[start + size // 2 : start + size]])
        if len(gaps):
            return start + size // 2 + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def split_words(texts: Texts, separators: np.ndarray, fold_case: bool = False) -> Words:
    """Words between separator bytes, with hashes of A-Z read as a-z if ``fold_case``."""
    data, bounds = texts.data, texts.bounds
    codes = _CODES[fold_case]
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = _block_end(data, bounds, separators, at)
        block = data[at:stop]
        size = len(block)
        powers, inverses = _power_tables(max(size, BLOCK_BYTES))
        gap = np.ones(size + 2, bool)
        gap[1:-1] = separators[block]
        cut = np.zeros(size + 1, bool)
        cut[bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop, "right")] - at] = True
        inside = ~gap[1:-1]
        start = np.flatnonzero(inside & (gap[:-2] | cut[:-1]))
        end = np.flatnonzero(inside & (gap[2:] | cut[1:])) + 1
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[block] * powers[:size], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * inverses[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = stop
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        start,
        np.concatenate(ends) if ends else np.zeros(0, np.int64),
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        np.searchsorted(start, bounds),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive values from each position on that has that many.

    Windows run on over the ends of texts; callers keep those that lie within one.
    """
    count = len(hashes) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    result, done = None, 0
    part, size, factor = hashes, 1, _ODD
    while True:
        if width & size:
            piece = part[done : done + count]
            result = piece.copy() if result is None else result * np.uint64(factor) + piece
            done += size
        if size * 2 > width:
            return mix(result)
        part = part[: len(part) - size] * np.uint64(factor) + part[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
