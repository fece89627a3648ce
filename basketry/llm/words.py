"""Word and shingle hashes of whole Arrow text columns, computed with numpy on the raw UTF-8 bytes.

Words are maximal runs of bytes outside space and 0x09-0x0D; A-Z is lower-cased.  The hash of a word
is a polynomial over a table of random 64-bit values, taken from one running sum per slice of text,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text bytes handled at once; a longer text is a slice of its own

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([value < 0x80 and not chr(value).isalnum() for value in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if count <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for slices of about SLICE_BYTES; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_bounds(raw: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """First and last byte (exclusive) of all words in a slice, and for each row where its words begin (one more at the end).

    gaps tells for each byte value whether it separates words.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    word = ~gaps[raw]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hashes of parts of a slice; values has a random number for each byte value."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * powers_of(_BASE, len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers_of(_BASE_INVERSE, len(raw) + 1)[starts])


def hash_words(raw: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a slice, and for each row where its words begin (one more at the end)."""
    starts, ends, at = word_bounds(raw, bounds, gaps)
    return hash_spans(raw, starts, ends), at


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a row's word n-grams; a shorter row is one shingle, an empty row none."""
    if not len(words):
        return words
    width = min(size, len(words))
    factors = powers_of(0xD6E8FEB86659FD93, size + 1)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        total += words[place:len(words) - width + 1 + place] * factors[place + 1]
    return np.unique(mix(total))


def distinct_terms(column: pa.Array, gaps: np.ndarray = SPACES) -> list[np.ndarray]:
    """The sorted distinct word hashes of each text."""
    terms = []
    for _, raw, bounds in text_slices(column):
        hashes, at = hash_words(raw, bounds, gaps)
        terms += [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
    return terms
