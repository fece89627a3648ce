"""Periodic runs in the word sequence of each text, such as a sentence that a model or a crawler repeats without end.

A run is a longest stretch of words that repeats with a period.  Every run holds a Lyndon root: a longest Lyndon word
at its place, for the order of words or for the reverse order.  The first phase of a grouping suffix sorter gives the
lengths of these Lyndon words directly, once for each order.  Each is then extended to both sides as far as the words
keep repeating (the longest common extension), which gives the run or rules it out.

Words of a long enough run lie in word n-grams that occur again in the text, so all other words are left out first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import SPACES, hash_spans, mix, text_slices, word_bounds

_BYTE_VALUES = np.random.default_rng(20260212).integers(1, 2**63, 256, dtype=np.uint64)
_PRIMES = 2**31 - 1, 2**31 - 19  # hashes of word sequences are taken modulo each
_BASES = 1_103_515_245, 1_220_703_125
RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(symbols: np.ndarray, reverse: bool = False) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place; 0 is a border that no word crosses.

    symbols are whole numbers from 0, and the first is 0.  Places are grouped by the Lyndon word known for them, and
    groups are taken from the greatest down.  Every place of a group ends the word of the nearest smaller place before
    it, which so moves to a new group just above its old one.
    """
    sizes = np.bincount(symbols)
    members = [part.tolist() for part in np.split(np.argsort(symbols, kind="stable"), np.cumsum(sizes)[:-1])]
    highest, letters = len(members) - 1, len(members)
    group = symbols.tolist()
    if reverse:  # all but the border change places
        members[1:] = members[:0:-1]
        group = [letters - g if g else 0 for g in group]
    below, above = list(range(-1, highest)), list(range(1, letters + 1))
    width = [1] * letters  # length of the word of each group
    lengths = [1] * len(group)
    before = list(range(-1, len(group) - 1))  # the nearest place to the left that may still be open
    is_open = bytearray(b"\1") * len(group)
    now = highest
    while now > 0:
        own = [i for i in members[now] if group[i] == now]
        for i in own:
            is_open[i] = 0
        followed: dict[int, int] = {}
        for i in own:
            at = before[i]
            if not is_open[at]:
                passed = [i]
                while not is_open[at]:
                    passed.append(at)
                    at = before[at]
                for j in passed:
                    before[j] = at
            if group[at]:
                followed[at] = followed.get(at, 0) + 1
        if followed:
            moved: dict[tuple[int, int], list[int]] = {}
            for at, times in followed.items():
                moved.setdefault((times, group[at]), []).append(at)
            for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                new, places = len(members), moved[times, old]
                members.append(places)
                width.append(width[old] + times * width[now])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
                for at in places:
                    group[at] = new
                    lengths[at] = width[new]
        now = below[now]
    return np.array(lengths, np.int64)


class _Extensions:
    """Longest common extensions by binary search over hashes of word sequences."""

    def __init__(self, symbols: np.ndarray):
        self.size, self.sums = len(symbols), []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(1, np.int64)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * (pow(base, len(powers), prime)) % prime])
            values = (mix(symbols.astype(np.uint64) + np.uint64(1)) % np.uint64(prime)).astype(np.int64)
            self.sums.append((np.concatenate([[0], np.cumsum(values * powers[:self.size] % prime)]) % prime, powers, prime))

    def _equal(self, one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of this length at one and other (further right) are equal."""
        same = np.ones(len(one), bool)
        for sums, powers, prime in self.sums:
            left = (sums[one + length] - sums[one]) % prime * powers[other - one] % prime
            same &= left == (sums[other + length] - sums[other]) % prime
        return same

    def common(self, one: np.ndarray, other: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from one and other on (or just before them) are equal; one < other."""
        low, high = np.zeros(len(one), np.int64), one.copy() if backwards else self.size - other
        while len(one) and (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if backwards else 0
            same = self._equal(one - back, other - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def runs_of(symbols: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of at least two periods and least_words; 0 is a border, also at the front."""
    extend, found = _Extensions(symbols), []
    for reverse in False, True:
        period = lyndon_lengths(symbols, reverse)
        one = np.flatnonzero(symbols)
        other = one + period[one]
        open_ = other < len(symbols)
        again = symbols[one] == symbols[np.where(open_, other, 0)]
        one, other = (x[again | (symbols[one - 1] == symbols[other - 1])] for x in (one, other))
        start = one - extend.common(one, other, backwards=True)
        length = other + extend.common(one, other) - start
        long = length >= np.maximum(least_words, 2 * (other - one))
        found.append(np.stack([start, other - one, length])[:, long])
    start, period, length = np.unique(np.concatenate(found, 1), axis=1)
    return start, length, period


def _repeated(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in an n-gram of this size that occurs again in the same text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= size:
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        grams = text[:len(words) - size + 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for place in range(size):
            grams = mix(grams + words[place:len(words) - size + 1 + place])
        places = np.flatnonzero(text[:len(grams)] == text[size - 1:])
        ordered = np.sort(grams[places])
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            near = np.minimum(np.searchsorted(twice, grams[places]), len(twice) - 1)
            places = places[twice[near] == grams[places]]
            np.add.at(covered, places, 1)
            np.add.at(covered, places + size, -1)
    return np.cumsum(covered[:-1]) > 0


def _text_runs(words: np.ndarray, at: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Start, length and period of all runs in a slice, by start and period; starts count from the slice's first word."""
    used = _repeated(words, at, -(-least_words // 2))
    first = used.copy()
    first[1:] &= ~used[:-1]
    inner = at[(at > 0) & (at < len(words))]
    first[inner] = used[inner]
    places = np.flatnonzero(used)
    if not len(places):
        return places, places, places
    # A border goes before each stretch of used words.
    shift = np.cumsum(first[places])
    symbols = np.zeros(len(places) + shift[-1], np.int64)
    index = np.arange(len(places)) + shift
    symbols[index] = np.unique(words[places], return_inverse=True)[1] + 1
    back = np.zeros(len(symbols), np.int64)
    back[index] = places
    start, length, period = runs_of(symbols, least_words)
    start = back[start]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """The texts' words that are not dropped, joined by one space."""
    keep, joined = ~SPACES[raw], raw.copy()
    if dropped.any():
        change = np.zeros(len(raw) + 1, np.int8)
        change[starts[dropped]] = 1
        change[ends[dropped]] -= 1
        keep &= np.cumsum(change[:-1], dtype=np.int8) == 0
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(at, kept, "right")
    followed = kept[:-1][text[:-1] == text[1:]]
    keep[ends[followed]] = True
    joined[ends[followed]] = 0x20
    sizes = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(keep, out=sizes[1:])
    return joined[keep], sizes


def find_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Reads doc_id and text.  Words are split at ASCII white space and numbered from 0; case counts.  A run is a stretch of
    at least least_words words and two periods, with its smallest period, that no neighbouring word extends.

    Returns doc_id, n_words, runs (start, length and period, sorted by start and period) and text: the words that no run
    holds after its first period, joined by one space.  A null or blank text has no words and gives an empty text.
    Repeated rows are handled one by one, other columns are left out, and an empty table gives an empty result.
    """
    def search(batches):
        for batch in batches:
            for row, raw, bounds in text_slices(batch.column(1)):
                starts, ends, at = word_bounds(raw, bounds)
                start, length, period = _text_runs(hash_spans(raw, starts, ends, _BYTE_VALUES), at, least_words)
                cut = np.zeros(len(starts) + 1, np.int64)
                np.add.at(cut, start + period, 1)
                np.add.at(cut, start + length, -1)
                data, sizes = _joined(raw, starts, ends, at, np.cumsum(cut[:-1]) > 0)
                text = np.searchsorted(at, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(start - at[text]), pa.array(length), pa.array(period)],
                                                  names=["start", "length", "period"])
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(at)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(bounds))), pa.int32()), runs),
                     pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes[bounds]), pa.py_buffer(data)).cast(
                         pa.string())],
                    names=["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string")
