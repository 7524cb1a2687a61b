"""Words of many texts at once, as 64-bit hashes with their places.

The bytes of a whole Arrow batch are scanned with array operations, which is
many times faster than splitting text by text.  A word's hash is a polynomial
in its bytes, read off running sums, so no word is ever cut out or copied.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradeflow.llm.words import mix

#: Bytes looked at in one go; longer texts are scanned piece by piece.
SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(271_828).integers(1, 2**63, size=256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    powers[1:] = np.uint64(base)
    return np.multiply.accumulate(powers)


class _Tables:
    """Powers of the base and of its inverse modulo 2^64, for slices up to the longest one seen."""

    up = _powers(_BASE, SLICE + 1)
    down = _powers(pow(_BASE, -1, 2**64), SLICE + 1)

    @classmethod
    def reach(cls, count: int) -> None:
        if count >= len(cls.up):
            cls.up = _powers(_BASE, count + 1)
            cls.down = _powers(pow(_BASE, -1, 2**64), count + 1)


@dataclass
class Words:
    """The words of a batch in order: hash, first byte, byte after the last, and the row each belongs to."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last``, both included, joined by one space."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first : last + 1], self.ends[first : last + 1]))


def byte_set(*parts: bytes) -> np.ndarray:
    """A table that tells of each byte whether it is in the set."""
    table = np.zeros(256, bool)
    table[np.frombuffer(b"".join(parts), np.uint8)] = True
    return table


#: ASCII white space: what separates words.
WHITE = byte_set(b"\x20\x09\x0a\x0b\x0c\x0d")


def scan(texts: pa.Array, gaps: np.ndarray = WHITE, fold: bool = False) -> Words:
    """Find the words of all texts: runs of bytes that are not in ``gaps``.

    ``texts`` is a string or binary array without nulls in which every text
    ends in a byte of ``gaps``, so that no word runs on into the next text.
    With ``fold`` the letters A-Z count as a-z.  Memory is 8 bytes a word and
    what one slice needs, however long the texts are.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    width = np.int64 if wide else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    values = _BYTE_VALUES
    if fold:
        values = values.copy()
        values[65:91] = values[97:123]
    found, at, end = [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + SLICE, end)
        while stop < end and not gaps[data[stop - 1]]:  # a slice ends between words
            rest = np.flatnonzero(gaps[data[stop : stop + SLICE]])
            stop = min(stop + (int(rest[0]) + 1 if len(rest) else SLICE), end)
        part = data[at:stop]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gaps[part], [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        _Tables.reach(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _Tables.up[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _Tables.down[starts])
        found.append((hashes, starts + at, ends + at))
        at = stop
    if not found:
        nothing = np.empty(0, np.int64)
        return Words(nothing.view(np.uint64), nothing, nothing, nothing, data)
    hashes, starts, ends = (np.concatenate(parts) for parts in zip(*found))
    return Words(hashes, starts, ends, passed(offsets[1:], starts), data)


def passed(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, how many of the ascending ``marks`` lie at its start or before."""
    return np.cumsum(np.bincount(np.searchsorted(starts, marks), minlength=len(starts) + 1)[: len(starts)])
