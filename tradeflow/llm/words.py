"""Words of a text as 64-bit hashes, and the shingles, word windows and digests built on them.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``); only the letters A-Z are lower-cased.  Texts are
handled as UTF-8 bytes, whose ``lower`` and ``split`` follow exactly these
rules.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers, one per place in a window of words.
_PLACES = np.random.default_rng(20_240_229).integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    return hash_words(split_words(text))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; empty when there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total += hashes[place : place + count] * _PLACES[place]
    return mix(total)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingles of a text.

    A text with fewer words than ``width`` has one shingle, the whole
    sequence; a text without words has none.
    """
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    shingles = np.sort(windows(hashes, min(width, len(hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
