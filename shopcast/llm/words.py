"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shopcast.functions.shipping import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 4_000_000   # texts handled together; a longer text is a block of its own


FOLD = np.arange(256, dtype=np.uint8)   # lower-cases A-Z
FOLD[65:91] += 32

_BYTES = np.arange(256)
# Bytes of words that only white space separates.
SPACED = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
# Bytes of words made of digits, letters and anything beyond ASCII.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((FOLD >= 0x61) & (FOLD <= 0x7A)) | (_BYTES >= 0x80))


@dataclass
class Words:
    """Lower-cased words of several texts, joined by single spaces in ``joined``.

    Word ``i`` is ``joined[start[i]:end[i]]``, belongs to text ``owner[i]`` and
    begins at byte ``origin[i]`` of the texts' own bytes.
    """

    joined: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    origin: np.ndarray


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each, without splitting a text."""
    at, n = 0, len(bounds) - 1
    while at < n:
        upto = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
        upto = min(n, max(at + 1, upto))
        yield at, upto
        at = upto


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts whose bytes are ``data[bounds[i]:bounds[i + 1]]``."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    origin = np.flatnonzero(begins)
    if not len(origin):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none, none)
    # Each word keeps its bytes and gains one space before it.
    kept = np.flatnonzero(inside)
    rank = np.searchsorted(kept, origin)
    start = rank + np.arange(1, len(origin) + 1)
    length = np.diff(np.append(rank, len(kept)))
    joined = np.full(len(kept) + len(origin), 0x20, np.uint8)
    body = np.ones(len(joined), bool)
    body[start - 1] = False
    joined[body] = FOLD[data[kept]]
    owner = np.searchsorted(bounds, origin, side="right") - 1
    return Words(joined, start, start + length, owner, origin)
