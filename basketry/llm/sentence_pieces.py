"""SentencePiece encoding and decoding of whole texts by batched numpy Viterbi search.

A text is cut before each run of spaces; no piece crosses such a cut.  Words, sorted by length, then advance
together through the search: substring hashes are looked up among the sorted piece keys, and the best way
to reach each position is kept as a backpointer.

For a unigram vocabulary the best path has the highest sum of piece scores.  For a merge (BPE) vocabulary a
path is open only where merging would leave two neighbouring pieces apart, and just one path is; it equals
the result of the merges.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import mix, powers_of, text_slices

SPACE = 0x2581  # the character that stands for a space in pieces
FILL = 0x10FFFF  # a code point that stands for no character
LONG_WORD = 64
TOGETHER = 1 << 14  # words searched at once
NO_PIECE = -1e6  # score of a character that is no piece
KEPT_IDS = 1 << 23  # ids of known words that a worker keeps
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class _Recent:
    """Values of recently seen 64-bit keys; a key may displace another one."""

    def __init__(self, bits: int, kind: type):
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, kind)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = mix(keys) >> self.shift
        return self.keys[slots] == keys, self.values[slots]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        slots = mix(keys) >> self.shift
        slots, first = np.unique(slots, return_index=True)
        self.keys[slots], self.values[slots] = keys[first], values[first]


class PieceVocabulary:
    """Pieces with their ids and scores; merges says whether words are encoded by merging.

    byte_ids are the ids of the 256 single bytes that stand for characters without a piece; where they are
    empty, such a character becomes unknown_id.
    """

    def __init__(self, pieces: list[str], scores: list[float], ids: list[int], byte_ids: list[int],
                 unknown_id: int = 0, merges: bool = True):
        self.merges, self.byte_ids, self.unknown_id = merges, byte_ids, unknown_id
        self.longest = max(map(len, pieces))
        self.powers = powers_of(_BASE, self.longest + 1)
        self.chars = np.full((max(ids) + 1, self.longest), FILL, np.uint64)
        self.sizes = np.zeros(max(ids) + 1, np.int64)
        for piece, i in zip(pieces, ids):
            self.chars[i, :len(piece)] = [ord(char) for char in piece]
            self.sizes[i] = len(piece)
        keys = np.zeros(len(pieces), np.uint64)
        for place in range(self.longest):
            inside = self.sizes[ids] > place
            keys[inside] = keys[inside] * np.uint64(_BASE) + self.chars[ids, place][inside] + np.uint64(1)
        order = np.argsort(keys)
        self.keys, self.key_ids, self.key_scores = keys[order], np.array(ids)[order], np.array(scores, float)[order]
        self.possible = np.zeros(1 << 20, bool)
        self.possible[keys >> np.uint64(44)] = True
        joined = {ord(p[i]) << 21 | ord(p[i + 1]) for p in pieces for i in range(len(p) - 1)}
        self.joined = np.array(sorted(joined or {0}), np.uint64)
        self.apart = _Recent(21, bool)
        self.forget()
        texts = {i: piece.replace(chr(SPACE), " ").encode() for piece, i in zip(pieces, ids)}
        texts |= {i: bytes([value]) for value, i in enumerate(byte_ids)}
        texts.setdefault(unknown_id, " ⁇ ".encode())
        table = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.text_starts = np.cumsum([0, *map(len, table)])
        self.text_bytes = np.frombuffer(b"".join(table), np.uint8)

    @classmethod
    def load(cls, path: str, merges: bool = True) -> PieceVocabulary:
        """Read a .model file with sentencepiece; merges must say which kind of model it is."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(len(model)) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        return cls([model.id_to_piece(i) for i in usable], [model.get_score(i) for i in usable], usable,
                   byte_ids if model.is_byte(byte_ids[0]) else [], model.unk_id(), merges)

    def forget(self) -> None:
        """Start anew with the words known so far."""
        self.known = _Recent(20, np.int64)
        self.flat: list[np.ndarray] = []
        self.kept = 0

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys (flat) are pieces, and their places in the sorted table."""
        maybe = np.flatnonzero(self.possible[keys >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        hit = self.keys[place] == keys[maybe]
        return maybe[hit], place[hit]

    def _scores_of(self, keys: np.ndarray) -> np.ndarray:
        scores = np.full(keys.size, -np.inf)
        hit, place = self._find(keys.ravel())
        scores[hit] = self.key_scores[place]
        return scores.reshape(keys.shape)

    def _merge_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbouring pieces gives these pieces; left -1: a word's start.

        In each step every text joins its best-scored pair of neighbours, the leftmost among equals.  A text
        is settled when a step would join across the cut, or when nothing is left to join.
        """
        cuts = np.where(left >= 0, self.sizes[left], 0)
        lengths = cuts + self.sizes[right]
        width = int(lengths.max()) + 1
        column = np.arange(width)
        after = np.clip(column - cuts[:, None], 0, self.longest - 1)
        before = np.minimum(column, self.longest - 1)
        keys = np.where(column < cuts[:, None], self.chars[left][:, before], self.chars[right[:, None], after])
        keys = np.where(column < lengths[:, None], keys, np.uint64(FILL)) + np.uint64(1)
        answer = np.zeros(len(left), bool)
        rows = np.arange(len(left))
        ends = np.tile(column + 1, (len(left), 1))
        sizes = np.ones_like(ends)
        scores = self._scores_of(keys[:, :-1] * self.powers[1] + keys[:, 1:])
        while len(rows):
            line = np.arange(len(rows))
            place = scores.argmax(1)
            done = scores[line, place] == -np.inf
            cut, first = cuts[rows[done]], ends[done, 0]
            answer[rows[done]] = np.where(
                cut > 0, (first == cut) & (ends[done, min(1, width - 1)] == lengths[rows[done]]),
                first == lengths[rows[done]])
            going = ~done & (ends[line, place] != cuts[rows])
            rows, place, keys, ends, sizes, scores = (x[going] for x in (rows, place, keys, ends, sizes, scores))
            line = np.arange(len(rows))
            keys[line, place] = keys[line, place] * self.powers[sizes[line, place + 1]] + keys[line, place + 1]
            sizes[line, place] += sizes[line, place + 1]
            ends[line, place] = ends[line, place + 1]
            stay = np.ones((len(rows), width), bool)
            stay[line, place + 1] = False
            width -= 1
            keys, ends, sizes = (x[stay].reshape(len(rows), width) for x in (keys, ends, sizes))
            scores = scores[stay[:, 1:]].reshape(len(rows), width - 1)
            for at in (place - 1, place):
                inside = np.flatnonzero((at >= 0) & (at < width - 1))
                here = at[inside]
                fits = sizes[inside, here] + sizes[inside, here + 1] <= self.longest
                joined = keys[inside, here] * self.powers[sizes[inside, here + 1]] + keys[inside, here + 1]
                scores[inside, here] = np.where(fits, self._scores_of(joined), -np.inf)
        return answer

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = (left + 1).astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        seen, answer = self.apart.get(codes)
        if not seen.all():
            new, first, place = np.unique(codes[~seen], return_index=True, return_inverse=True)
            fresh = np.empty(len(new), bool)
            first = np.flatnonzero(~seen)[first]
            for at in range(0, len(new), TOGETHER):
                part = first[at:at + TOGETHER]
                fresh[at:at + TOGETHER] = self._merge_apart(left[part], right[part])
            self.apart.put(new, fresh)
            answer[~seen] = fresh[place]
        return answer

    def _search(self, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words (one a row, longest first), joined, and how many each word has.

        A character that is no piece counts as the negative of its code point, less one.
        """
        count, longest = chars.shape
        prefix = np.zeros((longest + 1, count), np.uint64)
        for i in range(longest):
            prefix[i + 1] = prefix[i] * np.uint64(_BASE) + chars[:, i] + np.uint64(1)
        best = np.full((longest + 1, count), -np.inf)
        best[0] = 0
        last = np.full((longest + 1, count), -1, np.int64)
        back = np.ones((longest + 1, count), np.int64)
        for end in range(1, longest + 1):
            going = int(np.searchsorted(-sizes, -end, "right"))  # words that reach this far
            lengths = np.arange(1, min(end, self.longest) + 1)
            keys = prefix[end, :going] - prefix[end - lengths, :going] * self.powers[lengths, None]
            hit, place = self._find(keys.ravel())
            way, row = np.divmod(hit, going)
            value = np.full(keys.shape, -np.inf)
            value[0] = NO_PIECE
            value[0, row[way == 0]] = -np.inf
            value[0] += best[end - 1, :going]
            piece = self.key_ids[place]
            before = end - lengths[way]
            open_ = best[before, row] > -np.inf
            if self.merges:
                open_[open_] = self._stay_apart(last[before[open_], row[open_]], piece[open_])
            way, row, piece, place, before = (x[open_] for x in (way, row, piece, place, before))
            value[way, row] = best[before, row] + (0 if self.merges else self.key_scores[place])
            ids = np.full(keys.shape, -1, np.int64)
            ids[way, row] = piece
            chosen, every = value.argmax(0), np.arange(going)
            best[end, :going], back[end, :going] = value[chosen, every], lengths[chosen]
            last[end, :going] = ids[chosen, every]
        steps, end, every = [], sizes.copy(), np.arange(count)
        while (end > 0).any():
            piece = last[end, every]
            lone = -1 - chars[every, end - 1].astype(np.int64)
            steps.append(np.where(end > 0, np.where(piece >= 0, piece, lone), FILL))
            end = np.maximum(end - back[end, every], 0)
        found = np.array(steps[::-1]).T
        real = found != FILL
        return found[real], real.sum(1)

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put bytes, or the unknown id, in the place of characters that are no piece."""
        lone = np.flatnonzero(ids < 0)
        if not len(lone):
            return ids, counts
        if not self.byte_ids:
            ids[lone] = self.unknown_id
            return ids, counts
        spelled = [[self.byte_ids[value] for value in chr(-1 - i).encode()] for i in ids[lone].tolist()]
        width = np.ones(len(ids), np.int64)
        width[lone] = [len(x) for x in spelled]
        longer = np.repeat(ids, width)
        longer[np.repeat(ids < 0, width)] = [i for x in spelled for i in x]
        ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(counts)])]
        return longer, np.diff(ends)

    def _encode_slice(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice of text, joined, and how many each row has."""
        rows = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[bounds]
        chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        filled = rows[1:] > rows[:-1]
        chars = np.insert(chars, rows[:-1][filled], SPACE)
        chars = np.where(chars == 0x20, SPACE, chars).astype(np.uint64)
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(filled), np.int64)
        begins = np.zeros(len(chars) + 1, bool)
        begins[1:-1] = (chars[1:] == SPACE) & (chars[:-1] != SPACE)
        begins[rows] = True
        starts = np.flatnonzero(begins)
        for start, end in zip(starts[:-1], starts[1:], strict=True) if np.diff(starts).max() > LONG_WORD else ():
            if end - start > LONG_WORD:  # cut between characters that stand side by side in no piece
                pairs = chars[start:end - 1] << np.uint64(21) | chars[start + 1:end]
                place = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
                begins[start + 1:end] = self.joined[place] != pairs
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts)
        total = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(mix(chars + np.uint64(1)) * powers_of(_BASE, len(chars)), out=total[1:])
        hashes = (total[starts[1:]] - total[starts[:-1]]) * powers_of(_BASE_INVERSE, len(chars))[starts[:-1]]
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)

        seen, spans = self.known.get(words)  # a span holds where a word's ids begin and how many there are
        new = np.flatnonzero(~seen)
        new = new[np.argsort(-sizes[first[new]], kind="stable")]
        at = 0
        while at < len(new):
            part = new[at:at + max(1, min(TOGETHER, (1 << 20) // int(sizes[first[new[at]]])))]
            at += len(part)
            begun, lengths = starts[first[part]], sizes[first[part]]
            column = np.arange(lengths[0])
            matrix = chars[np.minimum(begun[:, None] + column, len(chars) - 1)]
            matrix[column >= lengths[:, None]] = FILL
            ids, counts = self._spell(*self._search(matrix, lengths))
            spans[part] = (self.kept + np.cumsum(counts) - counts) << 24 | counts
            self.flat.append(ids.astype(np.int32))
            self.kept += len(ids)
        self.known.put(words[new], spans[new])
        if len(self.flat) > 1:
            self.flat = [np.concatenate(self.flat)]
        begun, counts = spans[place] >> 24, spans[place] & 0xFFFFFF
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = self.flat[0][np.arange(ends[-1]) + np.repeat(begun - ends[:-1], counts)]
        if self.kept > KEPT_IDS:
            self.forget()
        return flat, np.diff(ends[np.searchsorted(starts, rows)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of each text; an empty text has none, and a null has a null."""
        parts = [self._encode_slice(raw, bounds) for _, raw, bounds in text_slices(texts)]
        ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in parts)]))
        flat = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of piece ids, without the space that encoding puts in front; a null has a null."""
        ends = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy())])
        flat = ids.flatten().to_numpy().astype(np.int64)
        flat = np.where((flat >= 0) & (flat < len(self.text_starts) - 1), flat, len(self.text_starts) - 1)
        starts = np.append(self.text_starts, self.text_starts[-1])
        counts = starts[flat + 1] - starts[flat]
        bytes_to = np.concatenate([[0], np.cumsum(counts)])
        raw = self.text_bytes[np.arange(bytes_to[-1]) + np.repeat(starts[flat] - bytes_to[:-1], counts)]
        bounds = bytes_to[ends]
        texts = [raw[a:b].tobytes().decode("utf-8", "replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:])]
        return pa.array(texts, pa.string(), mask=np.array(ids.is_null()))


@lru_cache(maxsize=2)
def _vocabulary(path: str, merges: bool) -> PieceVocabulary:
    return PieceVocabulary.load(path, merges)


def _with_column(df: DataFrame, source: str, target: str, kind: str, path: str, merges: bool, size, work) -> DataFrame:
    """Add a column made from another one, some 100 rows or one very long row at a time."""
    df = df.drop(target)
    place = df.columns.index(source)

    def run(batches):
        vocabulary = _vocabulary(path, merges)
        for batch in batches:
            held = np.cumsum(pa.compute.fill_null(size(batch.column(place)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                done = held[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(held, done + (1 << 20), "right")))
                part = batch.slice(start, end - start)
                made = work(vocabulary, part.column(place))
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*batch.schema.names, target])
                start = end

    return df.mapInArrow(run, df.withColumn(target, F.lit(None).cast(kind)).schema)


def encode(docs: DataFrame, model_path: str, merges: bool = True) -> DataFrame:
    """Add pieces (array<int>) to every row: the ids of its whole text, as sentencepiece gives them.

    model_path is a .model file that all workers can read.  A null text gives null and an empty text an
    empty list.  A column named pieces is replaced; all other columns and repeated rows stay.
    """
    return _with_column(docs.withColumn("text", F.col("text").cast("string")), "text", "pieces", "array<int>",
                        model_path, merges, pa.compute.binary_length, PieceVocabulary.encode)


def decode(encoded: DataFrame, model_path: str, column: str = "decoded") -> DataFrame:
    """Add the text of each row's pieces as a column.

    The text is the encoded one, but for U+2581 (which SentencePiece reads as a space) and characters that
    a vocabulary without byte pieces lacks.  Null pieces give null; ids outside the vocabulary give nothing.
    """
    return _with_column(encoded, "pieces", column, "string", model_path, True, pa.compute.list_value_length,
                        PieceVocabulary.decode)
