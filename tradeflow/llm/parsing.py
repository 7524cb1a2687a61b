"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a sequence of symbols into phrases using only
the few symbols around each cut, and names each phrase by a hash of its
symbols.  The names are the symbols of the next level.  Equal substrings
therefore get equal names, whatever their offset, but for a few phrases at
their ends.  A fingerprint keeps the smallest names of levels two and three
(phrases of about ten and thirty characters), so the share of common names
estimates how much text two documents have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tradeflow.llm.words import mix

NAMES = 32
LEVELS = 3
#: Code points parsed at a time, which bounds memory however long a batch's texts are together.
_CHUNK = 400_000
_ONE = np.uint64(1)


def _coin_toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus that bit's value."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    low = before ^ symbols
    low &= ~low + _ONE
    return (np.bitwise_count(low - _ONE).astype(np.uint64) << _ONE) | ((symbols & low) != 0)


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level, and where each document starts among them.

    A run of one symbol becomes a single symbol that knows the run's length.
    """
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    starts = np.flatnonzero(new)
    runs = np.diff(starts, append=len(symbols)).astype(np.uint64)
    symbols = symbols[starts]
    symbols = np.where(runs > 1, mix(symbols + runs), symbols)
    first = np.searchsorted(starts, first)

    labels = symbols
    for _ in range(4):  # 64 bits, then fewer than 128, 14, 8 and 6 labels
        labels = _coin_toss(labels, first)
    cut = np.zeros(len(symbols), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[first[1:] - 1] = False  # a document's last symbol has no successor of its own
    cut[first] = True
    starts = np.flatnonzero(cut)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    names = mix(np.add.reduceat(mix(symbols + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts))
    return names, np.searchsorted(starts, first)


def _chunk_fingerprints(texts: list[str]) -> list[str]:
    lengths = np.array([len(text) for text in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    symbols, first = mix(points + _ONE), np.cumsum(lengths) - lengths
    kept: list[list[np.ndarray]] = [[] for _ in texts]
    for level in range(1, LEVELS + 1):
        symbols, first = _phrases(symbols, first)
        if level > 1:
            for names, part in zip(kept, np.split((symbols >> np.uint64(32)).astype(">u4"), first[1:]), strict=True):
                names.append(part)
    return [np.unique(np.concatenate(names))[:NAMES].astype(">u4").tobytes().hex() for names in kept]


def fingerprints(texts: pd.Series) -> list[str]:
    """The fingerprint of each text: up to 32 names of eight hex digits, ascending; empty for null and empty texts."""
    result, waiting, size = [""] * len(texts), [], 0
    for i, text in enumerate(texts):
        if text:
            waiting.append((i, text))
            size += len(text)
        if waiting and (size >= _CHUNK or i == len(texts) - 1):
            for (place, _), value in zip(waiting, _chunk_fingerprints([x for _, x in waiting]), strict=True):
                result[place] = value
            waiting, size = [], 0
    return result


def similarity(a: str, b: str) -> float:
    """The estimated share of names that two fingerprints' texts have in common, from 0 to 1; two empty texts are equal."""
    if a == b:
        return 1.0
    left, right = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (a, b))
    least = sorted(left | right)[:NAMES]
    return sum(name in left and name in right for name in least) / len(least)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of a text."""
    return pd.Series(fingerprints(texts), dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: how much two fingerprints have in common."""
    return pd.Series([similarity(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)
