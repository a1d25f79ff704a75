"""SentencePiece encoding and decoding with an automaton over all pieces.

One pass over a text finds every piece that ends at each position, longest first over the automaton's output links,
and keeps the best way to get there. In a unigram model the best has the highest sum of scores. In a BPE model it is
the one that merging would give: a segmentation is what merges produce exactly if it is so for each two neighbours,
which a small merge of just these two tells. Short words that are new to a task go through this pass together, position
by position.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNKNOWN_PENALTY = 10.0
# Words and neighbours whose pieces a task remembers, and the longest such word.
REMEMBERED_WORDS = 200_000
REMEMBERED_NEIGHBOURS = 1 << 20
LONGEST_REMEMBERED = 48
# Texts whose results are held at a time.
TEXTS_AT_ONCE = 256


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model file with their scores and types, in order of ids."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    kind: int
    dummy_prefix: bool

    @cached_property
    def unknown_id(self) -> int:
        return self.types.index(UNKNOWN)

    @cached_property
    def byte_ids(self) -> list[int]:
        return [i for i, t in enumerate(self.types) if t == BYTE]


def read_model(path: str) -> PieceModel:
    """Reads a SentencePiece model of type unigram or BPE that leaves texts as they are but for spaces."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal = model.normalizer_spec
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
        raise ValueError(f"{path}: models that normalise texts aren't supported")
    if model.trainer_spec.model_type not in (UNIGRAM, BPE) or any(p.type == USER_DEFINED for p in model.pieces):
        raise ValueError(f"{path}: only unigram and BPE models without user-defined pieces are supported")
    return PieceModel(tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces),
                      tuple(p.type for p in model.pieces), model.trainer_spec.model_type, normal.add_dummy_prefix)


class Encoder:
    """Encodes texts within one task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {p: i for i, (p, t) in enumerate(zip(model.pieces, model.types)) if t == NORMAL}
        # Names by number: pieces by their id, then "" for the start of a text, then characters that are no piece.
        self.names = [*model.pieces, ""]
        self.start = len(model.pieces)
        self.sizes = np.array([*map(len, model.pieces), 1])
        self.characters: dict[str, int] = {}
        self.by_point = np.full(sys.maxunicode + 1, -1, np.int32)
        self.automaton = ahocorasick.Automaton()
        # Merging leaves a single character wherever no longer piece fits, so these needn't be looked for.
        shortest = 2 if model.kind == BPE else 1
        for piece, i in self.ids.items():
            if len(piece) >= shortest:
                self.automaton.add_word(piece, i)
        if len(self.automaton):
            self.automaton.make_automaton()
        # Where no piece goes on past a word's end, words can be encoded one by one, and repeated ones looked up.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words: dict[str, bytes] = {}
        # Whether two neighbours fit: each pair of numbers has one place, which the latest such pair takes.
        self.neighbours = np.full(REMEMBERED_NEIGHBOURS, -1, np.int64)
        self.fitting = np.zeros(REMEMBERED_NEIGHBOURS, bool)
        self.rank = {p: -model.scores[i] for p, i in self.ids.items()}
        self.histories: dict[str, tuple[list[float], list[str], list[str], bool]] = {}
        self.unknown_score = min((model.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        self.best_path: Callable[[str], list[int]] = self._merged if model.kind == BPE else self._likeliest

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = (SPACE if self.model.dummy_prefix else "") + text.replace(" ", SPACE)
        if not self.by_word:
            return self._ids_of(text)
        # A run of spaces belongs to the word after it.
        return [i for word in WORDS.findall(text) for i in self._ids_of(word)]

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """`encode` for many texts, which looks up all their new words together."""
        if not self.by_word or self.model.kind != BPE:
            yield from (np.array(self.encode(t), np.int32) for t in texts)
            return
        prefix = SPACE if self.model.dummy_prefix else ""
        cut = [WORDS.findall(prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        distinct = set(chain.from_iterable(cut))
        if len(self.words) + len(distinct) > REMEMBERED_WORDS:
            self.words.clear()
        new = [w for w in distinct if w not in self.words]
        known = self.words
        known.update(self._merged_together([w for w in new if len(w) <= LONGEST_REMEMBERED]))
        long = {w: np.array(self._ids_of(w), np.int32).tobytes() for w in new if len(w) > LONGEST_REMEMBERED}
        if long:
            known = known | long
        for words in cut:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def _ids_of(self, text: str) -> list[int]:
        last, names, start = self.best_path(text), self.names, self.start
        out, at, known = [], len(text), True
        while at:
            i = last[at]
            out.append(i)
            known = known and i < start
            at -= len(names[i])
        out.reverse()
        return out if known else self._without_characters(out)

    def _without_characters(self, path: list[int]) -> list[int]:
        """Characters that are no piece become their bytes, or one unknown piece for each run."""
        out: list[int] = []
        for i in path:
            if i < self.start:
                out.append(i)
            elif self.model.byte_ids:
                out.extend(self.model.byte_ids[b] for b in self.names[i].encode("utf-8", "surrogatepass"))
            elif not out or out[-1] != self.model.unknown_id:
                out.append(self.model.unknown_id)
        return out

    def _character(self, character: str) -> int:
        i = self.ids.get(character, self.characters.get(character))
        if i is None:
            i = self.characters[character] = len(self.names)
            self.names.append(character)
        return i

    def _matches(self, text: str) -> Iterator[tuple[int, int]]:
        return self.automaton.iter(text) if len(self.automaton) else iter(())

    def _likeliest(self, text: str) -> list[int]:
        """For each position the last piece of the way there with the highest sum of scores; of equal ones, the longest."""
        scores, unreached = self.model.scores, -math.inf
        best, last = [0.0, *[unreached] * len(text)], [-1] * (len(text) + 1)
        done = 0

        def pass_unknown(upto: int) -> None:
            # A character is passed as unknown only where it is no piece itself.
            nonlocal done
            while done < upto:
                done += 1
                if text[done - 1] not in self.ids and best[done - 1] + self.unknown_score > best[done]:
                    best[done], last[done] = best[done - 1] + self.unknown_score, self._character(text[done - 1])

        for end, i in self._matches(text):
            pass_unknown(end)
            size = len(self.names[i])
            score = best[end + 1 - size] + scores[i]
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, i
        pass_unknown(len(text))
        return last

    def _merged(self, text: str) -> list[int]:
        """For each position the last piece that merging the best-scored neighbours again and again gives up to there."""
        last, names = [self.start, *map(self._character, text)], self.names
        for end, i in self._matches(text):
            before = last[end + 1 - len(names[i])]
            # Just one piece can end here, so the order in which they are tried doesn't matter.
            if self._stay_apart(names[before], names[i]):
                last[end + 1] = i
        return last

    def _merged_together(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as int32, by the same pass over all of them, one position in every word at a time."""
        if not words:
            return
        text, lengths = "".join(words), np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        start = np.repeat(starts, lengths)
        # Behind the last character stands the start of a text, for words' first pieces to look back at.
        last = np.append(self._characters(text), self.start)
        ends, pieces = np.fromiter(chain.from_iterable(self._matches(text)), np.int64).reshape(-1, 2).T
        begins, place = ends - self.sizes[pieces], ends - start[ends]
        order = np.argsort(place.astype(np.uint8), kind="stable")
        order = order[(begins - start[ends] >= -1)[order]]
        ends, pieces, begins, place = ends[order], pieces[order], begins[order], place[order]
        begins[begins < start[ends]] = -1
        borders = np.searchsorted(place, np.arange(LONGEST_REMEMBERED + 1)).tolist()
        for low, high in zip(borders, borders[1:]):
            if low < high:
                fits = self._fit(last[begins[low:high]] << 32 | pieces[low:high])
                last[ends[low:high][fits]] = pieces[low:high][fits]
        # The way back from each word's end.
        last = last[:-1]
        used, at = np.zeros(len(text), bool), starts + lengths - 1
        while len(at):
            used[at] = True
            before = at - self.sizes[np.minimum(last[at], self.start)]
            at = before[before >= start[at]]
        path = last[used].astype(np.int32)
        ends = np.cumsum(np.add.reduceat(used, starts, dtype=np.int64))
        data, highs = path.tobytes(), (4 * ends).tolist()
        yield from zip(words, map(data.__getitem__, map(slice, [0, *highs], highs)))
        for word in np.unique(np.searchsorted(ends, np.flatnonzero(path >= self.start), "right")).tolist():
            own = path[ends[word - 1] if word else 0:ends[word]].tolist()
            yield words[word], np.array(self._without_characters(own), np.int32).tobytes()

    def _characters(self, text: str) -> np.ndarray:
        """The number of each character."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        numbers = self.by_point[points]
        if len(new := np.flatnonzero(numbers < 0)):
            for point in set(points[new].tolist()):
                self.by_point[point] = self._character(chr(point))
            numbers = self.by_point[points]
        return numbers.astype(np.int64)

    def _fit(self, pairs: np.ndarray) -> np.ndarray:
        """`_stay_apart` for pairs of numbers, the left one in the upper half."""
        slots = (pairs * 0x9E3779B97F4A7C1 >> 20) & (REMEMBERED_NEIGHBOURS - 1)
        fits, new = self.fitting[slots], np.flatnonzero(self.neighbours[slots] != pairs)
        if len(new):
            first, places = np.unique(pairs[new], return_inverse=True)
            found = [self._stay_apart(self.names[p >> 32], self.names[p & 0xFFFFFFFF]) for p in first.tolist()]
            fits[new] = np.array(found)[places]
            # Of pairs with one place, the same must leave both its number and its answer there.
            taken, one = np.unique(slots[new], return_index=True)
            self.neighbours[taken], self.fitting[taken] = pairs[new[one]], fits[new[one]]
        return fits

    def _merges(self, piece: str) -> tuple[list[float], list[str], list[str], bool]:
        """How merging builds a piece from its characters: the rank of each merge, then infinity; the first and the
        last part before each; and whether the piece is what comes out."""
        found = self.histories.get(piece)
        if found is None:
            parts, rank = [*piece], self.rank
            ranks, firsts, lasts = [], [parts[0]], [parts[-1]]
            while pairs := [(rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]:
                best, i = min(pairs)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                ranks.append(best)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            found = self.histories[piece] = [*ranks, math.inf], firsts, lasts, parts == [piece]
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends with just these pieces.

        Both are built side by side, best merge first and from the left among equals, until a merge across their
        border would come next.
        """
        right_ranks, firsts, _, whole = self._merges(right)
        if not left or not whole:
            return whole
        left_ranks, _, lasts, _ = self._merges(left)
        i = j = 0
        while True:
            across = self.rank.get(lasts[i] + firsts[j], math.inf)
            if across < left_ranks[i] and across <= right_ranks[j] and across < math.inf:
                return False
            if left_ranks[i] == right_ranks[j] == math.inf:
                return True
            if left_ranks[i] <= right_ranks[j]:
                i += 1
            else:
                j += 1


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for low in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(low, TEXTS_AT_ONCE)


@lru_cache(maxsize=1)
def _encoder(model: PieceModel) -> Encoder:
    """Python workers serve many tasks, so later ones find the words and neighbours of earlier ones."""
    return Encoder(model)


def encoded(text: Column, model: PieceModel) -> Column:
    """The ids of a text's pieces; a null text has none."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in _parts(batches):
            ids = list(encoder.encode_all([t.as_py() or "" for t in texts]))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))

    return encode(text)


def decoded(ids: Column, model: PieceModel) -> Column:
    """The text of piece ids. Control pieces have no text, and bytes that are no UTF-8 become U+FFFD."""
    surface = []
    for piece, kind in zip(model.pieces, model.types):
        surface.append(bytes([int(piece[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL
                       else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _parts(batches):
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = []
            for a, b in zip(ends[:-1], ends[1:]):
                text = b"".join([surface[i] for i in values[a:b].tolist()]).decode("utf-8", "replace")
                texts.append(text[1:] if model.dummy_prefix and text[:1] == " " else text)
            yield pa.array(texts, pa.string())

    return decode(F.coalesce(ids, F.array().cast("array<int>")))
