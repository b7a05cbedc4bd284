"""Token ids of a corpus as a compressed binary table, in document order.

A token table has two parts below its path: ``frequencies`` (one row per id of
the vocabulary, shared by all blocks) and ``blocks``.  A block holds the coded
ids of consecutive documents (see :mod:`rans`) and their index, so blocks can be
read in any order and on any executor.  Both are Parquet, so any shared store
that Spark can write to will do.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import rans
from ledgerflow.llm.bpe import byte_symbols
from ledgerflow.llm.columns import Words, distinct, text_slices
from ledgerflow.llm.tables import materialise

BLOCK_IDS = 1 << 18  # ids of a block; a longer document makes a longer block
REMEMBERED = 1_000_000  # words a task keeps
_BLOCKS = (
    "part int, offset long, doc_ids array<long>, counts array<int>, n int, lanes int, states binary,"
    " positions array<int>, stream binary, checksum long"
)
_SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}
_SIMPLE = "\u0130"  # letters below have no special rules for case or composition
_KNOWN: dict[int, _Words] = {}


class _Words:
    """Ids of single words, encoded once and remembered.

    Hashes only tell the words of one slice of texts apart; what is remembered is
    found by the word itself.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = id_type(self.tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and ``end_id``, as bytes."""
        words = Words(texts)
        _, first, places = distinct(words.hashes())
        ids = self._ids(words, first)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.type.itemsize
        counts = sizes[places]
        ends = np.append(0, np.cumsum(counts))
        begins = (np.cumsum(sizes) - sizes)[places]
        found = np.frombuffer(b"".join(ids), self.type)[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        stops = ends[words.first]
        found = np.insert(found, stops[1:], end_id)
        offsets = (self.type.itemsize * (stops + np.arange(len(stops)))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(found)])

    def _ids(self, words: Words, first: np.ndarray) -> list[bytes]:
        """Ids of the words that stand at ``first``."""
        if len(self.known) > REMEMBERED:  # what came first is frequent, the rest mostly occurs once
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
            self.plain = dict(islice(self.plain.items(), REMEMBERED // 2))
        data = words.data.tobytes()
        keys = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        others = []
        for key in keys:
            if key in self.known:
                continue
            word = key.decode()
            stem, mark = (word[:-1], word[-1]) if word[-1] in ".,;:!?" else (word, "")
            if stem.isalpha() and (stem.isascii() or max(stem) < _SIMPLE):
                ids = self._plain(stem.lower())
                self.known[key] = ids + self._plain(mark) if mark else ids
            else:
                others.append((key, word))
        for start in range(0, len(others), 2000):
            self._encode(others[start : start + 2000])
        return [self.known[key] for key in keys]

    def _plain(self, word: str) -> bytes:
        """Lower-case letters or one mark: the model takes their bytes as they are."""
        ids = self.plain.get(word)
        if ids is None:
            symbols = word if word.isascii() else "".join(map(_SYMBOLS.__getitem__, word.encode()))
            ids = self.plain[word] = array(self.type.char, [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()
        return ids

    def _encode(self, words: list[tuple[bytes, str]]) -> None:
        """Encode many words in one call and keep the ids of each."""
        ends = np.cumsum([len(w) + 1 for _, w in words])
        coded = self.tokenizer.encode(" ".join(w for _, w in words), add_special_tokens=False)
        first = np.fromiter((o[0] for o in coded.offsets), np.int64, len(coded.ids))
        ids, cuts = np.array(coded.ids, self.type), (self.type.itemsize * np.searchsorted(first, ends)).tolist()
        ids = ids.tobytes()
        self.known.update((key, ids[a:b]) for (key, _), a, b in zip(words, [0, *cuts], cuts, strict=False))


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """Two bytes are enough for the ids of most vocabularies."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _tokenise(documents: DataFrame, spec: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of (doc_id, text): each text's ids and ``end_id`` as bytes.

    The words of a text do not influence each other here, because the vocabulary
    drops white space.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        words = _KNOWN.get(key) or _KNOWN.setdefault(key, _Words(shared.value))
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": words.encode(part["text"], end_id)})

    return documents.mapInArrow(run, "doc_id long, ids binary")


def _counter(kind: np.dtype) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts how often each id occurs in the rows of one task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                found = np.bincount(np.frombuffer(b"".join(part["ids"].to_pylist()), kind), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.record_batch({"id": used.astype(np.int64), "n": counts[used].astype(np.int64)})

    return count


def write_tokens(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, partitions: int | None = None,
    doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode each whole text, add ``end_id`` and write all as a token table, in
    ascending order of doc_id (null first, equal ids by content).

    A null text has the end id only.  The tokenizer's vocabulary must be one that
    drops white space; its file is read by the driver alone.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    kind = id_type(Tokenizer.from_str(spec))
    columns = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = materialise(_tokenise(columns, spec, end_id), "token-ids")
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # At most one row per id of the vocabulary, however large the corpus.
    counted = tokens.select("ids").mapInArrow(_counter(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"]
    counts[0] += not counts.any()
    model = rans.Model.from_counts(counts)
    table = pa.table({"id": np.arange(len(counts)), "frequency": model.frequencies.astype(np.int64)})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(model)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        rows: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            b = rans.encode(np.frombuffer(b"".join(rows), kind), shared.value)
            row = (part, offset, docs, [len(r) // kind.itemsize for r in rows], b.count, b.lanes, b.states, b.positions, b.stream, b.checksum)
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if rows and size + len(ids) > kind.itemsize * BLOCK_IDS:
                    yield block()
                    offset += size // kind.itemsize
                    docs, rows, size = [], [], 0
                docs.append(doc)
                rows.append(ids)
                size += len(ids)
        if rows:
            yield block()

    names = [c.split()[0] for c in _BLOCKS.split(",")]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.int64()]
    ordered = tokens.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of a token table; ``start`` counts the ids of all
    documents before, ``ids`` is little-endian uint32."""
    frequencies = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()["frequency"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(rans.Model.from_frequencies(frequencies))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per written part, so this table is as small as the list of files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = rans.Block(row["n"], row["lanes"], row["states"], row["positions"], row["stream"], row["checksum"])
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                ids = rans.decode(block, shared.value)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["base"] + row["offset"] + ends - counts,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(counts), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)]
                        ),
                    }
                )

    return blocks.join(F.broadcast(parts), "part").mapInArrow(unpack, "doc_id long, start long, ids binary")
