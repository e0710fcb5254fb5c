"""Word shingles and lines of whole texts as 64-bit hashes.

Words are the runs of characters outside space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. All of those are single bytes in UTF-8, so the hashes are
computed on the encoded text with array arithmetic and no word is ever made a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_WRAP = 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix((letters + np.uint64(1)) * np.uint64(_BASE))


_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown to the longest text seen."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(pow(_BASE, -1, _WRAP), 1 << 12)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, _WRAP), size)


#: Bytes of text that a task works on at once.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cuts a batch of texts into runs of about ``limit`` bytes, so that memory does not grow with the batch."""
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float))
    run = np.cumsum(sizes + 64) // limit
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    yield from (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of the encoded text, equal for spans equal up to the case of A-Z."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _Powers.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))


def word_spans(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The encoded text, the start of each word in it and one hash per word."""
    data = text_bytes(text)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    return data, edges[::2], span_hashes(data, edges[::2], edges[1::2])


def line_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One hash per line of the text, stripped of white space at both ends, and whether it is blank."""
    data = text_bytes(text)
    breaks = np.flatnonzero(data == 0x0A)
    solid = np.append(np.flatnonzero(~_SPACE[data]), len(data))
    first = np.searchsorted(solid, np.append(0, breaks + 1))
    last = np.searchsorted(solid, np.append(breaks, len(data))) - 1
    blank = last < first
    starts = np.where(blank, 0, solid[first])
    return span_hashes(data, starts, np.where(blank, starts, solid[last] + 1)), blank


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text.

    A text with fewer words than a shingle holds gives its whole word sequence as the only
    shingle; a text without words, or null, gives an empty set.
    """
    hashes = word_spans(text)[2]
    width = min(words, len(hashes))
    if not width:
        return hashes
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(total))
