"""Personal data in texts: what patterns find, and further mentions of it that only the whole document gives away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. People also write them without what the
pattern needs: a phone number without its country, a card number with a wrong digit, an account name without its host.
Such mentions and the found ones are the nodes of a skip-chain conditional random field for each document. Neighbours in
the text share a potential, and so do mentions that repeat each other, however far apart. Loopy message passing then
settles all labels of a document together.

The potentials are learned piecewise from counts over all documents: how often a way of writing is found by a pattern
once that pattern's own cue is left out, which labels follow each other, and how often repeats agree.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(1, 5)
LABELS = len(KINDS) + 1

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts within a row of digits, as none before it could have stopped there.
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PLUS_DIGITS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers that may be personal data, apart from what the patterns find.
NUMBER = re.compile(r"(?<![0-9A-Za-z+.])\(?[0-9][0-9 ().-]{5,28}[0-9](?![0-9A-Za-z])")
WORD = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]*[A-Za-z0-9])?")
COUNTRY = re.compile(r"\+(?:[0-9]{1,3}[ .-]+)?")
NUMBER_DIGITS = range(7, 20)
# Two numbers repeat each other if so many of their last digits agree.
SAME_DIGITS = 8
SHORTEST_NAME = 5

# Ways of writing are told apart by so many hash values, which bounds the model.
WRITINGS = 4096
SMOOTHING = 10.0
MOST_ROUNDS = 50
SETTLED = 1e-4

SPANS = "array<struct<kind: string, start: int, end: int>>"


class Mention(NamedTuple):
    """A place in a text, how it is written, what repeats of it have in common, and the label a pattern gave it, or 0."""

    start: int
    end: int
    writing: int
    key: str
    label: int


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def found_by_pattern(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of all personal data that patterns find, in order. Kinds are looked for independently."""
    found = [(a, EMAIL, b) for a, b in _addresses(text)]
    found += [(m.start(), IP, m.end()) for m in FOUR_NUMBERS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append((m.start(), CARD, m.end()))
    if "+" in text:
        found += [(m.start(), PHONE, m.end()) for m in PLUS_DIGITS.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _writing(text: str) -> int:
    """A hash of the text's shape: numbers count by their length, words as one letter."""
    shape = re.sub("[0-9]+", lambda m: str(len(m[0])), re.sub("[A-Za-z]+", "a", text.strip()))
    return zlib.crc32(shape.encode()) % WRITINGS


def _mention(text: str, start: int, end: int, label: int) -> Mention:
    said = text[start:end]
    if label == EMAIL or not said[-1].isdigit() or said[0].isalpha():
        said = said.partition("@")[0]
        return Mention(start, end, _writing(said), said.lower(), label)
    if label == IP:
        return Mention(start, end, _writing(said), said, label)
    return Mention(start, end, _writing(COUNTRY.sub("", said)), _digits(said)[-SAME_DIGITS:], label)


def mentions(text: str, found: list[tuple[int, int, int]]) -> list[Mention]:
    """What patterns found, and what else may be personal data, in order."""
    out, taken = [_mention(text, a, b, label) for a, label, b in found], []
    for a, _, b in found:
        if taken and a < taken[-1][1]:
            taken[-1][1] = max(b, taken[-1][1])
        else:
            taken.append([a, b])
    starts = np.array([a for a, _ in taken])
    names = {m.key for m in out if m.label == EMAIL and len(m.key) >= SHORTEST_NAME and not m.key.isalpha()}
    others = [m.span() for m in NUMBER.finditer(text) if len(_digits(m[0])) in NUMBER_DIGITS]
    # An account name counts only where the document has its address as well.
    others += [m.span() for m in WORD.finditer(text) if m[0].lower() in names] if names else []
    for a, b in others:
        before = int(np.searchsorted(starts, b)) - 1
        if before < 0 or taken[before][1] <= a:
            out.append(_mention(text, a, b, 0))
    return sorted(out)


def _links(nodes: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours in the text, and repeats: each mention with the next like it and the last found one like it.

    So there are at most two links for a mention, however many repeat it.
    """
    repeats, last, last_found = set(), {}, {}
    for i, m in enumerate(nodes):
        for seen in (last, last_found):
            if m.key in seen:
                repeats.add((seen[m.key], i))
        last[m.key] = i
        if m.label:
            last_found[m.key] = i
    last_found.clear()
    for i in range(len(nodes) - 1, -1, -1):
        if nodes[i].label:
            last_found[nodes[i].key] = i
        elif nodes[i].key in last_found:
            repeats.add((i, last_found[nodes[i].key]))
    return [(i - 1, i) for i in range(1, len(nodes))], sorted(repeats)


def marginals(own: np.ndarray, links: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """The probability of each label for each node by loopy sum-product message passing.

    `own` has the log potentials of the nodes' labels, and `potentials` those of both ends' labels for each link.
    """
    if not len(links):
        rows = np.exp(own - own.max(axis=1, keepdims=True))
        return rows / rows.sum(axis=1, keepdims=True)
    source, target = np.concatenate((links[:, 0], links[:, 1])), np.concatenate((links[:, 1], links[:, 0]))
    both = np.exp(np.concatenate((potentials, potentials.transpose(0, 2, 1))))
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(MOST_ROUNDS):
        beliefs = own.copy()
        np.add.at(beliefs, target, messages)
        sent = beliefs[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        new = np.log(np.einsum("ea,eab->eb", sent, both))
        new -= new.max(axis=1, keepdims=True)
        change, messages = np.abs(new - messages).max(), (new + messages) / 2
        if change < SETTLED:
            break
    beliefs = own.copy()
    np.add.at(beliefs, target, messages)
    rows = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return rows / rows.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class PersonalDataModel:
    """Log potentials of labels by way of writing, of labels next to each other, and of repeats that agree."""

    writings: np.ndarray = field(default_factory=lambda: np.zeros((WRITINGS, LABELS)))
    neighbours: np.ndarray = field(default_factory=lambda: np.zeros((LABELS, LABELS)))
    agreement: float = 0.0

    def added(self, text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """(start, label, end) of mentions that the document as a whole shows to be personal data."""
        nodes = mentions(text, found)
        if all(m.label for m in nodes):
            return []
        own = self.writings[[m.writing for m in nodes]]
        for i, m in enumerate(nodes):
            if m.label:
                own[i] = -50.0
                own[i, m.label] = 0.0
        chain, repeats = _links(nodes)
        potentials = np.concatenate((np.broadcast_to(self.neighbours, (len(chain), LABELS, LABELS)),
                                     np.broadcast_to(self.agreement * np.eye(LABELS), (len(repeats), LABELS, LABELS))))
        labels = marginals(own, np.array(chain + repeats, np.int64).reshape(-1, 2), potentials)
        return [(m.start, int(row.argmax()), m.end) for m, row in zip(nodes, labels) if not m.label and row.argmax() and row.max() > 0.5]

    def spans(self, text: Column) -> Column:
        """A struct of two arrays of (kind, start, end), by start: `found` by patterns, and `added`. Places count code
        points, and end is exclusive. Null and empty texts have none. Added spans overlap no found ones."""
        @F.arrow_udf(f"struct<found: {SPANS}, added: {SPANS}>")
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            for texts in batches:
                columns: tuple[list, list] = [], []
                for value in texts:
                    said = value.as_py() or ""
                    found = found_by_pattern(said)
                    for column, spans in zip(columns, (found, self.added(said, found))):
                        column.append([{"kind": KINDS[label - 1], "start": a, "end": b} for a, label, b in spans])
                yield pa.StructArray.from_arrays([pa.array(c, pa.list_(span)) for c in columns], ["found", "added"])

        return search(text)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task saw: (writing, label), then labels of neighbours behind all writings, then agreement of repeats."""
    seen: Counter[tuple[int, int]] = Counter()
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            nodes = mentions(text, found_by_pattern(text))
            chain, repeats = _links(nodes)
            seen.update((m.writing, m.label) for m in nodes)
            seen.update((WRITINGS + nodes[a].label, nodes[b].label) for a, b in chain)
            seen.update((WRITINGS + LABELS, int(nodes[a].label == nodes[b].label)) for a, b in repeats if nodes[a].label and nodes[b].label)
    rows = list(seen.items())
    yield pa.RecordBatch.from_arrays([pa.array([k[i] for k, _ in rows], pa.int32()) for i in (0, 1)] + [
        pa.array([n for _, n in rows], pa.int64())], ["row", "label", "n"])


def fit_personal_data(docs: DataFrame, text_column: str = "text") -> PersonalDataModel:
    """Learns the potentials from all texts. Only counts leave the tasks, at most WRITINGS x LABELS and some more."""
    counts = np.zeros((WRITINGS + LABELS + 1, LABELS))
    seen = docs.select(text_column).mapInArrow(_counts, "row int, label int, n long").groupBy("row", "label").agg(F.sum("n").alias("n"))
    for row in seen.collect():
        counts[row["row"], row["label"]] = row["n"]
    writings, pairs, (apart, alike) = counts[:WRITINGS], counts[WRITINGS:-1], counts[-1, :2]
    usual = (writings.sum(axis=0) + [SMOOTHING, 1, 1, 1, 1]) / (writings.sum() + SMOOTHING + 4)
    # Where a way of writing is rare, labels are as likely as everywhere.
    chances = (writings + usual) / (writings.sum(axis=1, keepdims=True) + 1)
    expected = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0) / max(1.0, pairs.sum())
    return PersonalDataModel(np.log(chances), np.log((pairs + SMOOTHING) / (expected + SMOOTHING)), float(np.log((alike + SMOOTHING) / (apart + 1))))


def masked(docs: DataFrame, model: PersonalDataModel, text_column: str = "text") -> DataFrame:
    """`docs` with `<kind>` in place of all personal data in their texts. Of overlapping spans the first, longest counts."""
    places = F.array_sort(F.concat("__spans.found", "__spans.added"), lambda a, b: F.coalesce(
        F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    text = F.col(text_column)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(F.concat(
        done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("text"), s["end"].alias("at")))
    found = docs.withColumn("__spans", model.spans(text)).withColumn("__cut", F.aggregate(places, start, step))
    rest = F.concat("__cut.text", F.substring(text, F.col("__cut.at") + 1, F.length(text)))
    return found.withColumn(text_column, F.when(text.isNotNull(), rest)).select(*docs.columns)
