"""Whole texts as numpy arrays of UTF-8 bytes, as the vectorised operators read them.

Spark hands a task its rows as Arrow batches. ``pieces`` cuts them into pieces of about a
megabyte of text without copying or decoding, so a task's memory is bounded by the piece size
(or by its longest single text). Fingerprints of words are 64-bit sums of random byte values
times powers of an odd base, so that one running sum serves every word of a piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
#: Values of the bytes when every byte differs.
EXACT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Values of the bytes when A-Z count as a-z.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


@dataclass
class Piece:
    """Some rows of a batch: ``data`` is their texts end to end, text i at offs[i]:offs[i+1]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offs: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offs[i]:self.offs[i + 1]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column end to end and the offsets of its rows; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type)
                              or pa.types.is_large_string(column.type) else b"")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offs = np.frombuffer(offsets, np.int64 if large else np.int32)
    offs = offs[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The rows of the batches in pieces of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        data, offs = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offs, offs[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield Piece(batch.slice(at, to - at), data[offs[at]:offs[to]], offs[at:to + 1] - offs[at])
            at = to


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, int(n - 1).bit_length())
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                out = np.ones(size, np.uint64)
                done = 1
                while done < size:
                    step = np.uint64(pow(base, done, 1 << 64))
                    out[done:2 * done] = out[:done] * step
                    done *= 2
                setattr(self, name, out)
        return self.up, self.down


_POWERS = _Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Fingerprints spread over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def spans(inside: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values that stays within one text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offs[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_fingerprints(data: np.ndarray, inside: np.ndarray, starts: np.ndarray,
                      values: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit fingerprint of each word; equal words (after ``values``) have equal ones."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.of(len(data))
    terms = values[data]
    terms *= up[:len(data)]
    terms[~inside] = 0
    return mixed(np.add.reduceat(terms, starts) * down[starts])


def owners(starts: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """For each of ``n`` texts plus one: the index of its first word in ``starts``."""
    return np.searchsorted(starts, offs, "left")


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words, and where each begins; none crosses texts.
    ``first`` is what ``owners`` returns."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_ODD)
        h ^= h >> np.uint64(29)
        h += words[k:n + k]
    ends = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mixed(h[at]), at


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``; 0 for empty texts."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
