"""Hashes of words, lines and word runs over whole batches of texts with numpy.

Texts of an Arrow batch are read as one flat byte array, so that no Python
code runs per word.  Equal words get equal 64-bit hashes on every executor and
in every run; different words get different ones but for a chance of about
n^2 / 2^65 among n distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\v\f\r"

# Odd multipliers of the polynomial hashes and their inverses modulo 2^64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 1 << 16)
            tables = [np.full(size, base, np.uint64) for base in self.bases]
            for table in tables:
                table[0] = 1
                np.cumprod(table, out=table)
            self.tables = tuple(tables)
        return self.tables[0][:n], self.tables[1][:n]


BYTE_POWERS = Powers(BYTE_BASE)
WORD_POWERS = Powers(WORD_BASE)


def byte_codes(lower: bool) -> np.ndarray:
    """A random-looking 64-bit code for each byte; A-Z share those of a-z if ``lower``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


CODES = {lower: byte_codes(lower) for lower in (False, True)}


def separators(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def flat_texts(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole rows of about ``max_bytes``.

    Yields the first row's number, the UTF-8 bytes and the row offsets within
    them.  A null text has no bytes.  A text longer than ``max_bytes`` comes
    alone, so memory follows the longest text and not the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_runs(data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words between separators, and word offsets by text."""
    inside = ~is_separator[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]  # no word crosses from text to text
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = firsts[1:] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash for each run of bytes; equal bytes (ignoring A-Z case if ``lower``) hash alike."""
    powers, inverses = BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[lower][data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    powers, inverses = WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * inverses[:len(words) - length + 1])


def byte_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of ``column``, or one longer row."""
    sizes = np.diff(np.asarray(batch[column].offsets if pa.types.is_list(batch[column].type)
                               else text_offsets(batch[column])), prepend=0)[1:]
    ends = np.cumsum(sizes)
    row = 0
    while row < len(batch):
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(row, end - row)
        row = end


def text_offsets(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_string())
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]


def gather_runs(values: np.ndarray, cuts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[cuts[r]:cuts[r + 1]]`` for each r of ``runs``; also their new cuts."""
    lengths = (cuts[1:] - cuts[:-1])[runs]
    ends = np.cumsum(lengths)
    where = np.repeat(cuts[:-1][runs] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    return values[where], np.concatenate([[0], ends])
