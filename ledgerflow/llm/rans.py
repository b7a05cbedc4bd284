"""Range asymmetric numeral system over token ids, with a static model.

A block of ids is dealt over many lanes: lane ``i`` codes the ids ``i``,
``i + lanes``, and so on, with a state of its own, and all lanes push their
32-bit words to one stream.  One step codes an id in every lane at once.  Blocks
share a frequency table but are otherwise independent.  Within a block the
states and the stream's position are kept every :data:`CHECKPOINT` steps, so
that decoding can start there; a checksum guards the stream.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT = 128
_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class Model:
    """Frequencies that add up to ``2**bits``, and where each id's range starts."""

    bits: int
    frequencies: np.ndarray
    starts: np.ndarray
    ids: np.ndarray  # id that owns each slot

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """Scale counts to a power of two; every id that occurs keeps a slot."""
        counts = np.asarray(counts, np.int64)
        present = counts > 0
        bits = max(12, int(present.sum()).bit_length() + 3)
        free = (1 << bits) - int(present.sum())
        scaled = present + (counts / max(1, counts.sum()) * free).astype(np.int64)
        scaled[int(counts.argmax())] += (1 << bits) - int(scaled.sum())
        return cls.from_frequencies(scaled)

    @classmethod
    def from_frequencies(cls, frequencies: np.ndarray) -> Model:
        starts = np.cumsum(frequencies) - frequencies
        ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        return cls(len(ids).bit_length() - 1, frequencies.astype(np.uint64), starts.astype(np.uint64), ids)


@dataclass(frozen=True)
class Block:
    count: int
    lanes: int
    states: bytes  # uint64 of every lane at every checkpoint
    positions: list[int]  # of the stream at every checkpoint
    stream: bytes  # uint32
    checksum: int


def encode(ids: np.ndarray, model: Model) -> Block:
    count, lanes = len(ids), max(1, min(LANES, len(ids) // 64))
    steps = -(-count // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    bits, words, kept, left = np.uint64(model.bits), [], [], []
    frequencies, starts = model.frequencies[ids], model.starts[ids]
    limits = frequencies << np.uint64(63 - model.bits)
    written = 0
    for step in range(steps - 1, -1, -1):  # the decoder reads what is written last
        here = slice(step * lanes, min(count, (step + 1) * lanes))
        f, x = frequencies[here], state[: here.stop - here.start]
        full = x >= limits[here]
        if full.any():
            words.append(x[full].astype(np.uint32))
            written += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        high = x // f
        state[: len(x)] = (high << bits) + (x - high * f) + starts[here]
        if step % CHECKPOINT == 0:
            kept.append(state.tobytes())
            left.append(written)
    stream = np.concatenate(words[::-1]).tobytes() if words else b""
    return Block(count, lanes, b"".join(kept[::-1]), [written - n for n in left[::-1]], stream, zlib.crc32(stream))


def decode(block: Block, model: Model, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` of a block, from the nearest checkpoint on."""
    if zlib.crc32(block.stream) != block.checksum:
        raise ValueError("a block of token ids is damaged: its checksum does not match")
    last = block.count if last is None else min(last, block.count)
    if first >= last:
        return np.zeros(0, np.uint32)
    lanes, stream = block.lanes, np.frombuffer(block.stream, np.uint32)
    mark = first // lanes // CHECKPOINT
    state = np.frombuffer(block.states, np.uint64)[mark * lanes : (mark + 1) * lanes].copy()
    at, begin = block.positions[mark], mark * CHECKPOINT * lanes
    bits, mask = np.uint64(model.bits), np.uint64((1 << model.bits) - 1)
    out = np.empty(last - begin + lanes, np.uint32)
    for start in range(begin, last, lanes):
        size = min(lanes, block.count - start)
        x = state[:size]
        slot = x & mask
        ids = model.ids[slot]
        out[start - begin : start - begin + size] = ids
        x = model.frequencies[ids] * (x >> bits) + slot - model.starts[ids]
        empty = np.flatnonzero(x < _LOW)
        if len(empty):
            x[empty] = (x[empty] << _WORD) | stream[at : at + len(empty)]
            at += len(empty)
        state[:size] = x
    return out[first - begin : last - begin]
