"""Text columns as numpy arrays: the bytes of many texts at once, their words and hashes.

Operators that look at every word or byte of a corpus run inside ``mapInArrow``. These helpers hand
them the UTF-8 bytes of an Arrow text column without making a Python object per word, in slices of
bounded size, so that memory in a task depends on the longest single text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 21
# Words beyond this many bytes get a hash of their own.
LONG_WORD = 32

# White space of the plain word rule [^\x20\x09-\x0D]+.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHash:
    """64-bit hashes of any ranges of a symbol array, after one pass over it.

    Sums of powers modulo 2^64: some texts built on purpose, of hundreds of symbols, hash alike. Use
    ``strong_hashes`` where long ranges must be told apart.
    """

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table("up", _BASE, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power_table("down", _INVERSE, len(self.sums))
        return (self.sums[ends] - self.sums[starts]) * down[starts]

    def windows(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` symbols, by its start."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[size:] - self.sums[:n]) * _power_table("down", _INVERSE, n)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def strong_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges, each from all its bytes at once."""
    size, data = symbols.itemsize, memoryview(np.ascontiguousarray(symbols)).cast("B")
    spans = zip((starts * size).tolist(), (ends * size).tolist(), strict=True)
    return np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(starts))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges of bytes: quick for short ones, sound for long ones."""
    hashes = mix(RangeHash(byte_codes(data)).of(starts, ends))
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        hashes[long] = strong_hashes(data, starts[long], ends[long])
    return hashes


def text_keys(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text of a column; null counts as empty."""
    data, offsets = text_bytes(column)
    return span_hashes(data, offsets[:-1], offsets[1:])


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row in them; a null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_table(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


PLAIN_WORDS = word_table(SPACES)
# Letters, digits and all bytes of non-ASCII characters; ASCII punctuation separates.
BARE_WORDS = word_table(bytes(i for i in range(128) if not chr(i).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words:
    """The words of many texts: byte ranges, and the range of words of each row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray = PLAIN_WORDS):
        inside = table[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        first[begins] = inside[begins]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        self.data = data

    def __len__(self) -> int:
        return len(self.starts)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(LOWER[self.data] if fold_case else self.data, self.starts, self.ends)


def to_arrow(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


class HashTable:
    """Finds which of many hashes are among a fixed set of keys, and which key each one is."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key, and the index of that key as it was given."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        spot = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[spot] == hashes[at]
        return at[same], self.order[spot[same]]
