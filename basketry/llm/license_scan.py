"""Find licence notices in documents by patience alignment with notice templates.

Words that occur once in a passage and once in a template are anchors.  The longest run of anchors in rising
order holds the alignment, and the gaps between anchors are aligned in the same way.  The coverage is the share
of the template's words that the passage holds in order, so reworded and reflowed notices are found too.  Phrases
that tell a licence from others, such as its name and version, are in braces and must be there unbroken.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.license_texts import NOTICES
from basketry.llm.words import PUNCTUATION, hash_words, text_slices

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_LOWER = str.maketrans({chr(value): chr(value + 32) for value in range(ord("A"), ord("Z") + 1)})


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Rising pairs of places with equal words in text and template."""
    found: list[tuple[int, int]] = []
    open_ = [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {word: i for i, word in enumerate(text[a:b], a) if here[word] == 1 == there[word]}
        anchors = [(places[word], j) for j, word in enumerate(template[c:d], c) if word in places]
        # The longest rising run: the smallest end of a run of each length, and every anchor's predecessor.
        ends: list[int] = []
        last: list[int] = []
        before = []
        for k, (i, _) in enumerate(anchors):
            length = bisect_left(ends, i)
            before.append(last[length - 1] if length else -1)
            ends[length:length + 1], last[length:length + 1] = [i], [k]
        k, right = (last[-1] if last else -1), (b, d)
        while k >= 0:
            i, j = anchors[k]
            found.append((i, j))
            open_.append((i + 1, right[0], j + 1, right[1]))
            right, k = (i, j), before[k]
        if anchors:
            open_.append((a, right[0], c, right[1]))
    return sorted(found)


class _Template:
    def __init__(self, licence: str, text: str):
        self.licence = licence
        self.words = [word.translate(_LOWER) for word in _WORD.findall(text)]
        (_, raw, bounds), = text_slices(pa.array([text]))
        hashes = hash_words(raw, bounds, PUNCTUATION)[0]
        self.hashes = np.unique(hashes)
        phrases = [_WORD.findall(phrase.translate(_LOWER)) for phrase in re.findall(r"\{(.*?)\}", text)]
        self.phrases = [f" {' '.join(phrase)} " for phrase in phrases]
        # A text without the first word of the first phrase needs no closer look.
        self.key = int(hashes[self.words.index(phrases[0][0])]) if phrases else None

    def named_in(self, words: list[str]) -> bool:
        text = f" {' '.join(words)} "
        return all(phrase in text for phrase in self.phrases)

    def passages(self, words: np.ndarray, coverage: float) -> list[tuple[int, int]]:
        """Stretches of a text with enough of the template's words close together."""
        size = min(len(self.words) * 3 // 2, len(words))
        hits = np.concatenate([[0], np.cumsum(np.isin(words, self.hashes))])
        dense = np.flatnonzero(hits[size:] - hits[:len(hits) - size] >= coverage * len(self.words))
        if not len(dense):
            return []
        breaks = np.flatnonzero(np.diff(dense) > 1)
        return [(int(a), int(b) + size) for a, b in zip(dense[[0, *(breaks + 1)]], dense[[*breaks, -1]])]


def _notices(text: str, words: np.ndarray, templates: list[_Template], coverage: float) -> list[dict]:
    """All notices of a text, without those that a longer match overlaps."""
    found, spans = [], None
    for template in templates:
        queue = template.passages(words, coverage)
        while queue:
            start, end = queue.pop()
            spans = spans or [(m.start(), m.end(), m[0].translate(_LOWER)) for m in _WORD.finditer(text)]
            first = next((i for i in range(start, end) if spans[i][2] == template.words[0]), start)
            stop = min(end, first + len(template.words) * 3 // 2)
            window = [word for *_, word in spans[first:stop]]
            pairs = align(window, template.words) if template.named_in(window) else []
            share = len(pairs) / len(template.words)
            if pairs and share >= coverage and template.named_in(window[pairs[0][0]:pairs[-1][0] + 1]):
                a, b = first + pairs[0][0], first + pairs[-1][0]
                found.append({"license": template.licence, "coverage": share, "start": spans[a][0], "end": spans[b][1],
                              "matched": len(pairs)})
                stop = b + 1
            else:
                stop = first + 1
            if end - stop >= coverage * len(template.words):
                queue.append((stop, end))
    kept: list[dict] = []
    for notice in sorted(found, key=lambda x: (-x["matched"], -x["coverage"], x["start"], x["license"])):
        if all(notice["end"] <= other["start"] or notice["start"] >= other["end"] for other in kept):
            kept.append(notice)
    return sorted(kept, key=lambda x: x["start"])


def find_licenses(docs: DataFrame, coverage: float = 0.8, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per licence notice found: doc_id, license, coverage, and its place as characters start to end.

    notices maps a licence to its template texts, with phrases that may not differ in braces.  Of overlapping finds the one with most words stays.  A null or
    empty text has no notice; repeated rows are searched one by one.
    """
    templates = [_Template(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    keys = np.array(sorted({template.key for template in templates} - {None}), np.uint64)
    unmarked = any(template.key is None for template in templates)
    fields = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "start": pa.int64(), "end": pa.int64()}

    def run(batches):
        for batch in batches:
            rows = []
            for first, raw, bounds in text_slices(batch.column(1)):
                words, at = hash_words(raw, bounds, PUNCTUATION)
                hits = np.isin(words, keys)
                counts = np.diff(np.concatenate([[0], np.cumsum(hits)])[at])
                for row in range(len(counts)) if unmarked else np.flatnonzero(counts).tolist():
                    own = slice(at[row], at[row + 1])
                    present = {None, *words[own][hits[own]].tolist()}
                    text = batch.column(1)[first + row].as_py()
                    doc_id = batch.column(0)[first + row].as_py()
                    rows += [{"doc_id": doc_id, **notice} for notice in _notices(
                        text or "", words[own], [x for x in templates if x.key in present], coverage)]
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in fields} for row in rows], pa.schema(fields))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, coverage double, start long, end long")
