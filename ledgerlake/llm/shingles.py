"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of characters other than U+0020 and U+0009 to U+000D, with
A-Z lower-cased.  The shingles of a text are its runs of five words; a text
of one to four words has one shingle, the whole sequence; a text without
words has none.  Equal shingles have equal hashes, and different ones share
a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes, so the work arrays of
# a task stay small; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_BYTE_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Every byte but ASCII letters and the bytes of other scripts' characters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between slices."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[:n]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into (first row, bytes, row offsets) slices."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, raw[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def word_hashes(
    raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE, length: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a slice, the word offsets of its rows, and the
    byte at which each word starts.  ``gaps`` tells which byte values part
    words; with ``length``, only that many bytes of a word count."""
    space = gaps[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    values = _BYTE_VALUES[raw]
    values[space] = 0
    values *= _powers(_BYTE_BASE, len(raw))
    if length:
        # Gaps are zero, so a range may run past a shorter word's end.
        stops = np.minimum(starts + length, np.append(starts[1:], len(raw)))
        sums = np.add.reduceat(np.append(values, np.uint64(0)), np.stack([starts, stops]).T.ravel())[::2]
    else:
        sums = np.add.reduceat(values, starts)
    inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
    sums *= _powers(inverse, len(raw))[starts]
    return mix(sums), np.searchsorted(starts, offsets), starts


def shingle_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of a slice in text order, and the rows' offsets."""
    words, bounds, _ = word_hashes(raw, offsets)
    counts = np.diff(bounds)
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return words, out_bounds
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_powers(_WORD_BASE, SHINGLE_WORDS)):
        sums += padded[k : k + len(words)] * factor
    rows = np.repeat(np.arange(len(n)), n)
    at = np.arange(out_bounds[-1]) - out_bounds[rows] + bounds[rows]
    out = sums[at]
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[bounds[row] : bounds[row + 1]]
        out[out_bounds[row]] = (own * _powers(_WORD_BASE, len(own))).sum() + np.uint64(len(own))
    return mix(out), out_bounds


def run_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside a row, ``length`` being less
    than a shingle's, and the row of each.  A text of just these words has the
    same hash as its only shingle."""
    starts = np.arange(max(0, len(words) - length + 1))
    rows = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + length <= bounds[rows + 1]
    sums = np.full(len(starts), length, np.uint64)
    for k, factor in enumerate(_powers(_WORD_BASE, length)):
        sums += words[k : k + len(starts)] * factor
    return mix(sums[inside]), rows[inside]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values among ``hashes``, in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, raw, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(raw, offsets)
        for row in range(len(bounds) - 1):
            yield distinct(hashes[bounds[row] : bounds[row + 1]])
