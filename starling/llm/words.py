"""Words of whole Arrow batches as 64-bit hashes, computed without a Python loop per word.

The byte ``b`` at position ``i`` of a batch adds ``value(b) * BASE**i`` to a running sum
(modulo 2**64). A word's hash is the sum over its bytes divided by ``BASE**start``, which an
odd base allows, so equal words have equal hashes wherever they stand. ASCII capitals have
the values of their small letters. Two different words share a hash with a chance of 2**-64.

Nulls count as empty texts. Texts of any length are worked through in slices that end
between words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 400_000
#: Text that a column function works on at once; arrays over its words need many times the memory.
PART_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
_WORD = 2**64


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word; all but ``separators`` do."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    return inside


SPACED = byte_class(b" \t\n\v\f\r")
#: Runs of ASCII letters, digits and whatever lies beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """The words of a batch, in order."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    data: np.ndarray  # all texts, end to end
    offsets: np.ndarray  # text i has the bytes offsets[i] to offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text(self, first: int, last: int) -> bytes:
        """The words ``first`` to ``last`` in lower case, one space between them."""
        return b" ".join(self.data[self.starts[i] : self.ends[i]].tobytes() for i in range(first, last)).lower()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    inverse = pow(BASE, -1, _WORD)
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.full(length, base, np.uint64)]).cumprod(dtype=np.uint64)
        for base in (BASE, inverse)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text starts (and the last one ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """The same rows of all columns in parts of about ``PART_BYTES`` of text or list entries, one row at least."""
    length = lambda c: pc.binary_length(c) if pa.types.is_string(c.type) else pc.list_value_length(c)
    sized = [c for c in columns if pa.types.is_string(c.type) or pa.types.is_list(c.type)]
    size = sum(pc.fill_null(length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in sized)
    ends, at = np.cumsum(size), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield tuple(c.slice(at, end - at) for c in columns)
        at = end


def in_parts(work: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """A column function that does its ``work`` part by part, so that memory doesn't follow the batch."""

    @wraps(work)
    def whole(*columns: pa.Array) -> pa.Array:
        done = [work(*part) for part in parts(*columns)]
        return pa.concat_arrays(done) if done else work(*columns)

    return whole


def _slice_words(piece: np.ndarray, breaks: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes, starts and ends of the words of a slice; no word reaches over a break."""
    member = inside[piece]
    begins = member.copy()
    begins[1:] &= ~member[:-1]
    begins[breaks] = member[breaks]
    closes = member.copy()
    closes[:-1] &= ~member[1:]
    before = breaks[breaks > 0] - 1
    closes[before] = member[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    powers, inverse = _powers(1 << max(19, len(piece).bit_length()))
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_VALUES[piece] * powers[: len(piece)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


def split_words(texts: pa.Array, inside: np.ndarray = SPACED) -> Words:
    """The words of every text, ``inside`` saying which bytes words are made of."""
    data, offsets = text_bytes(texts)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and inside[data[end]]:
            end += 1
        first, last = np.searchsorted(offsets, [at, end])
        hashes, starts, ends = _slice_words(data[at:end], offsets[first:last] - at, inside)
        parts.append((hashes, starts + at, ends + at))
        at = end
    if parts:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    ends = np.repeat(words.bounds[1:], words.counts)
    whole = np.arange(n) + size <= ends
    out = np.zeros(n, np.uint64)
    factors = mixed(np.arange(size, dtype=np.uint64) + np.uint64(BASE)) | np.uint64(1)
    for i in range(min(size, n)):
        out[: n - i] += words.hashes[i:] * factors[i]
    return mixed(out), whole


def beginnings(words: Words, sizes: tuple[int, ...]) -> np.ndarray:
    """For each of the ascending ``sizes``, the hash of every word's first bytes, or 0 where it has fewer."""
    out = np.zeros((len(sizes), len(words.starts)), np.uint64)
    sums = np.zeros(len(words.starts), np.uint64)
    length, powers = words.ends - words.starts, _powers(sizes[-1])[0]
    for i in range(sizes[-1]):
        has = np.flatnonzero(length > i)
        sums[has] += _VALUES[words.data[words.starts[has] + i]] * powers[i]
        if i + 1 in sizes:
            out[sizes.index(i + 1), has] = mixed(sums[has])
    return out
