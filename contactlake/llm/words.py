"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a run of texts: ``data[starts[i]:ends[i]]`` is word i, and text t has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a text column into runs of about ``limit`` bytes; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts at ASCII white space; ``lower`` turns A-Z into a-z and changes nothing else.

    NULL and blank texts have no words.  Runs of white space become single
    spaces in ``data``, so neighbouring words of a text are joined by one space.
    """
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    kept = ~space | ~before
    place = np.cumsum(kept)
    data = np.where(space, np.uint8(32), data)[kept]
    return Words(data, place[starts] - 1, place[ends - 1], first)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, then mixed."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    place = np.arange(len(words.data)) - np.repeat(words.starts, np.diff(np.append(words.starts, len(words.data))))
    longest = int(lengths.max()) + 2
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(longest, 0x9E3779B97F4A7C15, np.uint64))
        inside = place < np.repeat(lengths, np.diff(np.append(words.starts, len(words.data))))
        terms = (words.data.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, longest - 1)] * inside
        return mixed(np.add.reduceat(terms, words.starts))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (multiply and shift, two rounds)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))
