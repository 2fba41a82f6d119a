"""Vectorised word scanning of whole texts inside Spark tasks.

``mapInArrow`` hands a task its texts as one UTF-8 buffer with offsets.  The helpers
here find the words of many texts at once with NumPy, and give every word and every
run of ``n`` words a 64-bit hash.  A batch is worked on in slices of a few megabytes,
so that memory follows the slice, or the longest single text, and not the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Words of this many bytes get a cryptographic hash, as sums modulo 2^64 agree on some long patterns of two letters.
LONG_WORD = 256

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_powers = {}


@dataclass
class Alphabet:
    """Which bytes belong to words, and the byte that stands for each of them."""

    inside: np.ndarray
    folded: np.ndarray


def alphabet(separators: bytes) -> Alphabet:
    """Words are runs of bytes that are not in ``separators``; A-Z count as a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A"):ord("Z") + 1] += 32
    return Alphabet(inside[folded.astype(np.int64)], folded + np.uint64(1))


#: Words are separated by ASCII white space.
SPACED = alphabet(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and any character beyond ASCII.
LETTERS = alphabet(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    """The words of some texts, in order: byte range, hash, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more than there are texts


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of rows of about ``limit`` bytes.

    A null text counts as an empty one.  A text longer than ``limit`` has a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary()) if pa.types.is_string(column.type) else column
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        end = min(end, n)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(_STEP)
    h ^= h >> np.uint64(32)
    h *= np.uint64(_STEP)
    h ^= h >> np.uint64(32)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    kept = _powers.get("all")
    if kept is None or len(kept[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        kept = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size <= 4 * SLICE_BYTES:  # those for an unusually long text are not kept
            _powers["all"] = kept
    return kept[0][:n], kept[1][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hashes: ``range_hash`` of them costs the same for any length."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[start, end)``, equal for equal contents wherever they lie."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def scan_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """All words of the texts that ``offsets`` mark out in ``data``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = letters.inside[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = range_hash(prefix_hashes(letters.folded[data]), start, end)
    for k in np.flatnonzero(end - start >= LONG_WORD):
        hashes[k] = int.from_bytes(hashlib.blake2b(data[start[k]:end[k]].tobytes().lower(), digest_size=8).digest())
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` values, by the position of its first one."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k:k + count]
    return mix(out + np.uint64(n))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the hashes of each text's runs of ``n`` words, in order.

    A text of fewer words, but not none, has one: all of its words.
    """
    count = np.diff(words.first)
    each = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(each)])
    grams = np.concatenate([gram_hashes(words.hash, n), np.zeros(min(n - 1, len(words.hash)), np.uint64)])
    out = grams[np.repeat(words.first[:-1] - first[:-1], each) + np.arange(first[-1])]
    for text in np.flatnonzero((count > 0) & (count < n)):
        out[first[text]] = gram_hashes(words.hash[words.first[text]:words.first[text + 1]], count[text])[0]
    return out, first


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of several ranges, one range after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(start - ends + length, length) + np.arange(total)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow column with the run ``first[i]:first[i + 1]`` of ``values`` in row ``i``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
