"""Chat formatting: conversations as training texts with a loss mask over what the assistant says.

A turn reads `<|start|>role<|message|>text<|end|>`. Control strings within roles and texts, also those of other
common templates, get a backslash after their first character, so none can act as control; removing one restores
them. Texts are assembled by columns: lengths and offsets of all segments first, then one copy into one buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# Control strings of this and other templates; each begins with < or [, which occur nowhere else in them.
CONTROLS = (START, MESSAGE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE, _UNESCAPE = rf"([<\[])(\\*)({_RESTS})", re.compile(rf"([<\[])\\(\\*)({_RESTS})")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MESSAGE)}(.*?){re.escape(END)}", re.DOTALL)
# Longer texts are copied as slices, others by index.
LONG_TEXT = 1 << 16
FORMATTED = "formatted string, loss_starts array<int>, loss_ends array<int>"


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _escaped(column: pa.ChunkedArray) -> pa.Array:
    filled = pc.fill_null(column, "").combine_chunks()
    return pc.replace_substring_regex(filled, _ESCAPE, r"\1\\\2\3").cast(pa.large_string())


def _scatter(out: np.ndarray, at: np.ndarray, texts: pa.Array) -> None:
    """Copies each text to its place in `out`."""
    _, ends, data = texts.buffers()
    if data is None or not len(texts):
        return
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    source, lengths = np.frombuffer(data, np.uint8), np.diff(ends)
    for i in np.flatnonzero(lengths > LONG_TEXT):
        out[at[i]:at[i] + lengths[i]] = source[ends[i]:ends[i + 1]]
    short = np.flatnonzero(lengths <= LONG_TEXT)
    # Index arrays take eight bytes for each copied one, so a few megabytes go at once.
    upto = np.cumsum(lengths[short])
    for low in range(0, int(upto[-1]) if len(short) else 0, 1 << 22):
        part = short[np.searchsorted(upto, low, "right"):np.searchsorted(upto, low + (1 << 22), "right")]
        size = lengths[part]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(at[part], size) + within] = source[np.repeat(ends[:-1][part], size) + within]


def format_turns(turns: pa.Table, learned_role: str) -> pa.RecordBatch:
    """One row for each conversation of `turns` (conversation, role, text), whose rows are together and in order."""
    group, roles, texts = turns.column(0).combine_chunks(), _escaped(turns.column(1)), _escaped(turns.column(2))
    fixed = [np.frombuffer(x.encode(), np.uint8) for x in (START, MESSAGE, END)]
    count = len(roles)
    lengths = np.empty((count, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = map(len, fixed)
    lengths[:, 1], lengths[:, 3] = pc.binary_length(roles).to_numpy(), pc.binary_length(texts).to_numpy()
    ends = np.cumsum(lengths.ravel())
    at = (ends - lengths.ravel()).reshape(count, 5)
    out = np.empty(int(ends[-1]), np.uint8)
    for segment, value in zip((0, 2, 4), fixed):
        out[at[:, segment][:, None] + np.arange(len(value))] = value
    _scatter(out, at[:, 1], roles)
    _scatter(out, at[:, 3], texts)

    known, ids = group.is_valid().to_numpy(False), group.fill_null(0).to_numpy()
    first = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (known[1:] != known[:-1]))))
    # The mask counts characters from the conversation's start.
    characters = lengths.copy()
    characters[:, 1], characters[:, 3] = pc.utf8_length(roles).to_numpy(), pc.utf8_length(texts).to_numpy()
    passed = np.cumsum(characters.ravel()).reshape(count, 5)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, count)))
    base = (passed[:, 4] - characters.sum(axis=1))[first][owner]
    learned = pc.equal(turns.column(1), learned_role).fill_null(False).to_numpy()
    masks = np.concatenate(([0], np.cumsum(np.bincount(owner[learned], minlength=len(first))))).astype(np.int32)
    bounds = [pa.ListArray.from_arrays(masks, pa.array((passed[:, s] - base)[learned].astype(np.int32))) for s in (2, 3)]
    offsets = np.append(at[first, 0], ends[-1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return pa.RecordBatch.from_arrays([group.take(pa.array(first)), formatted.cast(pa.string()), *bounds],
                                      ["conversation", "formatted", "loss_starts", "loss_ends"])


def _format(learned_role: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last conversation may go on in the next batch.
            ids = batch.column(0).to_pylist()
            open_from = len(ids) - 1
            while open_from and ids[open_from - 1] == ids[-1]:
                open_from -= 1
            if held and held[-1].column(0)[-1].as_py() != ids[0]:
                yield format_turns(pa.Table.from_batches(held), learned_role)
                held = []
            if open_from:
                yield format_turns(pa.Table.from_batches([*held, batch.slice(0, open_from)]), learned_role)
                held = []
            held.append(batch.slice(open_from))
        if held:
            yield format_turns(pa.Table.from_batches(held), learned_role)
    return run


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text", learned_role: str = "assistant") -> DataFrame:
    """(id, formatted, loss_starts, loss_ends): a row for each conversation, its rows in order of turn.

    The loss mask lists character ranges of `formatted`, which cover the texts of `learned_role` exactly. Null roles
    and texts count as empty; rows without an id are one conversation; repeated turns all stay, ordered by role and
    text. A conversation becomes one text, so a task must be able to hold its longest one.
    """
    rows = turns.select(*[F.col(c) for c in (id_column, turn_column, role_column, text_column)])
    ordered = rows.repartition(id_column).sortWithinPartitions(id_column, turn_column, role_column, text_column)
    id_type = turns.schema[id_column].dataType.simpleString()
    return ordered.select(id_column, role_column, text_column).mapInArrow(_format(learned_role), f"{id_column} {id_type}, {FORMATTED}")
