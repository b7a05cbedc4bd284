"""Format conversations as training text, with a mask of what is learned.

A user turn becomes ``<s>[INST] text [/INST]``, an assistant turn `` text </s>``
and any other turn ``[TURN role] text [/TURN]``.  A control string inside a text
gets a backslash after its first character, so it can never end a turn, and one
that has backslashes there gets one more, so reading takes exactly one away.

A batch of turns is written in one go: the lengths of all headers, texts and
endings give their offsets, and numpy copies their bytes into one buffer that
becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import SLICE_BYTES, raw_bytes

LEARNED = "assistant"
SPANS = "array<struct<start:int,end:int>>"
_CONTROL = r"(/?(?:s>|INST\]|TURN[ \]]))"
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\]|\[TURN ([^\]]*)\] (.*?) \[/TURN\]| (.*?) </s>", re.DOTALL)


def _frame(role: str) -> tuple[bytes, bytes]:
    """What stands before and after a text of this role."""
    if role == "user":
        return b"<s>[INST] ", b" [/INST]"
    if role == LEARNED:
        return b" ", b" </s>"
    return f"[TURN {quote(role, safe='')}] ".encode(), b" [/TURN]"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def _copy(out: np.ndarray, at: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    """Put ``data[start : start + size]`` at each position of ``out``."""
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(at, sizes) + within] = data[np.repeat(starts, sizes) + within]


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Whole conversations from their turns in order; ``place`` 1 starts a new one."""
    roles = pc.dictionary_encode(turns["role"].combine_chunks())
    frames = [_frame(role) for role in roles.dictionary.to_pylist()]
    code = roles.indices.to_numpy()
    texts, text_at = raw_bytes(escape(turns["text"].combine_chunks()))
    sizes = np.empty((len(code), 3), np.int64)
    sizes[:, 0] = np.array([len(head) for head, _ in frames])[code]
    sizes[:, 1] = np.diff(text_at)
    sizes[:, 2] = np.array([len(tail) for _, tail in frames])[code]
    ends = np.cumsum(sizes).reshape(sizes.shape)
    at = ends - sizes
    out = np.empty(int(sizes.sum()), np.uint8)
    _copy(out, at[:, 1], texts, text_at[:-1], sizes[:, 1])
    for column, part in ((0, 0), (2, 1)):
        pieces = [frame[part] for frame in frames]
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        _copy(out, at[:, column], np.frombuffer(b"".join(pieces), np.uint8), starts[code], sizes[:, column])

    first = np.flatnonzero(turns["place"].to_numpy() == 1)
    last = np.append(first[1:], len(code))
    begin = at[first, 0]
    points = np.append(0, np.cumsum((out & 0xC0) != 0x80))  # code points before each byte
    learned = np.flatnonzero(np.array([role == LEARNED for role in roles.dictionary.to_pylist()])[code])
    zero = points[begin[np.searchsorted(first, learned, "right") - 1]]
    spans = pa.StructArray.from_arrays(
        [pa.array((points[place[learned, 1]] - zero).astype(np.int32)) for place in (at, ends)], ["start", "end"]
    )
    offsets = np.append(begin, len(out)).astype(np.int32)
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].combine_chunks().take(pa.array(first)),
            "n_turns": last - first,
            "formatted": pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)]),
            "learned": pa.ListArray.from_arrays(np.searchsorted(learned, np.append(first, len(code))).astype(np.int32), spans),
        }
    )


def _assembled(turns: pa.Table) -> Iterator[pa.RecordBatch]:
    """:func:`assemble` for as many whole conversations at a time as have about
    :data:`SLICE_BYTES` of text, which bounds the memory of a task."""
    first = np.append(np.flatnonzero(turns["place"].to_numpy() == 1), len(turns))
    text = np.append(0, np.cumsum(pc.binary_length(turns["text"]).to_numpy(), dtype=np.int64))[first]
    at = 0
    while at < len(first) - 1:
        stop = max(at + 1, int(np.searchsorted(text, text[at] + SLICE_BYTES, "right")) - 1)
        yield assemble(turns.slice(first[at], first[stop] - first[at]))
        at = stop


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, learned) from (conv_id, turn, role, text) rows.

    ``learned`` lists the assistant's texts as (start, end) in code points of
    ``formatted``.  Turns with equal numbers follow by role and text; null roles
    and texts count as empty, null conversation ids as one conversation.  A
    conversation is one row, so it has to fit into a task.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("place", F.row_number().over(order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # since the start of the last conversation
        for batch in batches:
            starts = np.flatnonzero(batch["place"].to_numpy() == 1)
            if len(starts):
                held.append(batch.slice(0, starts[-1]))
                if sum(map(len, held)):
                    yield from _assembled(pa.Table.from_batches(held))
                held = []
                batch = batch.slice(starts[-1])
            held.append(batch)
        if sum(map(len, held)):
            yield from _assembled(pa.Table.from_batches(held))

    return rows.select("conv_id", "role", "text", "place").mapInArrow(run, f"conv_id long, n_turns long, formatted string, learned {SPANS}")


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for m in _TURN.finditer(formatted):
        role = "user" if m[1] is not None else LEARNED if m[4] is not None else unquote(m[2])
        turns.append((role, unescape(m[m.lastindex])))
    return turns


def read_turns(formatted: Column | str) -> Column:
    """Array of (role, text) read back from formatted conversations."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [[{"role": r, "text": t} for r, t in turns_of(text)] for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return F.arrow_udf(run, "array<struct<role:string,text:string>>")(formatted)


def learned_text(formatted: Column | str, learned: Column | str) -> Column:
    """All text under the mask, unescaped and joined without anything between."""

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(["".join(unescape(text[s["start"] : s["end"]]) for s in row) for text, row in pairs], pa.string())

    return F.arrow_udf(run, "string")(formatted, learned)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the output:
    digests of all turns and of the learned text, and the lengths."""
    done = format_conversations(turns)
    read = F.transform(read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    done = done.select("*", F.array_join(read, "").alias("turns"), learned_text("formatted", "learned").alias("loss"))
    return done.select(
        "conv_id", F.size(F.col("learned")).cast("long").alias("n_learned"), "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
