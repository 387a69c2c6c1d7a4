"""Vectorised word splitting and hashing of Arrow string columns.

Texts are handled as UTF-8 bytes in slices of bounded size.  A word becomes
a 64-bit hash, and runs of n words a 64-bit hash over those.  Every byte of
a multi-byte character is above 0x7F, so classes of ASCII characters can be
told apart byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

#: Word bytes: everything but blank, tab, line feed, vertical tab, form feed and return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Word bytes: digits, a-z and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2**64 for i below n or more; kept and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 1 << 22:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for many ranges at once.

    The polynomial runs from the last value back, so that equal ranges have
    equal hashes wherever they stand.
    """
    n = len(values)
    power = _power_table(base, n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * power[:n][::-1], out=total[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), n + 1)
    return (total[end] - total[start]) * inverse[n - end]


@dataclass
class Words:
    """The words of some texts: hashes, byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def runs(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; runs may reach into the next text."""
        count = max(0, len(self.hashes) - n + 1)
        at = np.arange(count)
        return mix(_range_hash(self.hashes, at, at + n, _WORD_BASE) + np.uint64(n))

    def within(self, n: int) -> np.ndarray:
        """For each run of n words, whether it lies within one text."""
        last = np.repeat(self.bounds[1:], self.counts)
        count = max(0, len(self.hashes) - n + 1)
        return np.arange(count) + n <= last[:count]

    def whole(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Hash of the words lo to hi (exclusive) for many ranges."""
        return mix(_range_hash(self.hashes, lo, hi, _WORD_BASE) + (hi - lo).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool) -> Words:
    """The words of texts that stand end to end in data, text i from offsets[i] on."""
    if lower:
        data = _LOWER[data]
    is_word = word_bytes[data]
    # a word begins after a non-word byte and at the start of a text
    before = np.zeros(len(data) + 1, bool)
    before[1:] = is_word
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[first] = False
    start = np.flatnonzero(is_word & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = is_word
    after[offsets] = False
    end = np.flatnonzero(is_word & ~after[1:]) + 1
    hashes = mix(_range_hash(data + np.uint64(1), start, end, _BYTE_BASE) + (end - start).astype(np.uint64))
    return Words(hashes, start, end, np.searchsorted(start, offsets), data)


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices (first row, end row, bytes, offsets).

    A slice holds about ``size`` bytes, or one text that is longer.  A null
    text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        lo, hi = offsets[row], offsets[end]
        yield row, end, data[lo:hi], offsets[row:end + 1] - lo
        row = end


def sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """op over each run of ``width`` values (np.minimum or np.maximum), by doubling."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = op(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Whether each hash is the smallest of some ``width`` hashes in a row (ties all count)."""
    least = sliding(np.minimum, grams, width)
    if not len(least):
        return np.zeros(len(grams), bool)
    pad = np.zeros(width - 1, np.uint64)
    return sliding(np.maximum, np.concatenate([pad, least, pad]), width) == grams


class KeySet:
    """Sorted distinct 64-bit keys with a bit table in front, for fast lookups of many values."""

    BITS = 20

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(np.asarray(keys, np.uint64))
        self.table = np.zeros(1 << self.BITS, bool)
        self.table[self.keys >> np.uint64(64 - self.BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the values that are keys, and which keys they are."""
        at = np.flatnonzero(self.table[values >> np.uint64(64 - self.BITS)])
        if not len(at):
            return at, at
        where = np.searchsorted(self.keys, values[at])
        found = self.keys[np.minimum(where, len(self.keys) - 1)] == values[at]
        return at[found], where[found]


def stems(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` characters of each word."""
    # a character begins at each byte that doesn't continue one
    begins = np.flatnonzero((words.data & 0xC0) != 0x80)
    after = np.append(begins, np.full(size, len(words.data)))[np.searchsorted(begins, words.start) + size]
    return mix(_range_hash(words.data + np.uint64(1), words.start, np.minimum(words.end, after), _BYTE_BASE))
