"""Packing of tokenised documents into sequences of fixed length.

Each partition packs its documents in order. A document's full sequences are cut
off first; the rest goes into a partly filled sequence, or a new one, chosen by
the sum-of-squares rule: among all fill levels it fits in, the one after which the
squared counts of sequences per level add up to the least. That keeps many
different gaps open, so that later documents fill them exactly. At the end, the
sequences that are still open are cut up to fill each other, and what remains is
cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE = 2048
#: The id that ends each document.
END = 1
#: Longer texts are encoded in parts of about this many characters.
LONG_TEXT = 1 << 20

_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
_PIECES = "doc_id {}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
#: The split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, with the end id, for a byte-level BPE file.

    The file is a ``tokenizers`` JSON file whose merges have the order of their ids.
    The ids equal those of ``tokenizers`` without added special tokens; ``tiktoken``
    computes them, as it is several times as fast on the same vocabulary.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        ids = array("I")
        for part in _parts(text):
            ids.fromlist(encoding.encode(part, allowed_special="all"))
        ids.append(END)
        return np.frombuffer(ids, np.uint32)

    return encode


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that begin at a single space between two letters, where every token ends."""
    at = 0
    while len(text) - at > LONG_TEXT and (cut := _CUT.search(text, at + LONG_TEXT)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class Packer:
    """Sum-of-squares packing of a stream of documents; yields pieces of closed sequences.

    A piece is (document, start, ids, ids of the document, sequence, offset).
    """

    def __init__(self, length: int = SEQUENCE, first_sequence: int = 0):
        self.length, self.next = length, first_sequence
        self.count = np.zeros(length + 1, np.int64)  # open sequences of each fill level
        self.open: list[list[list]] = [[] for _ in range(length + 1)]

    def _close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.next, offset
            offset += len(ids)
        self.next += 1

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        total, cut = len(ids), len(ids) - len(ids) % self.length
        for start in range(0, cut, self.length):
            yield from self._close([(doc, start, ids[start : start + self.length], total)])
        size = total - cut
        if not size:
            return
        room = self.length - size
        # by how much the sum of squares grows: one sequence less at a level, one more ``size`` above it
        grows = 2 * (self.count[size:] - self.count[: room + 1]) + 2
        grows[0] = 2 * self.count[size] + 1  # a new sequence
        grows[room] = 1 - 2 * self.count[room] if room else 0  # a full sequence is not counted
        grows[1:][self.count[1 : room + 1] == 0] = np.iinfo(np.int64).max
        level = int(grows.argmin())
        pieces = self.open[level].pop() if level else []
        pieces.append((doc, cut, ids[cut:], total))
        self.count[level] -= level > 0
        if level == room:
            yield from self._close(pieces)
        else:
            self.count[level + size] += 1
            self.open[level + size].append(pieces)

    def finish(self) -> Iterator[tuple]:
        left = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        total = sum(len(ids) for _, _, ids, _ in left)
        sizes = [self.length] * (total // self.length) + [1 << b for b in reversed(range(self.length.bit_length())) if total % self.length >> b & 1]
        left.reverse()
        for size in sizes:
            pieces = []
            while size:
                doc, start, ids, of = left.pop()
                if len(ids) > size:
                    left.append((doc, start + size, ids[size:], of))
                pieces.append((doc, start, ids[:size], of))
                size -= len(pieces[-1][2])
            yield from self._close(pieces)


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE
) -> DataFrame:
    """The documents' ids, packed into sequences of at most ``length`` (a power of two).

    ``tokenizer`` is the path of the vocabulary file on every machine. A document is
    its text's ids and the id 1. Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence). Every sequence is full or
    has a power of two as its length, so none needs padding. NULL and empty texts
    have the end id alone. Repeated rows are packed as they come. Other columns are
    not read. An empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        kind = None
        for batch in batches:
            ids = batch.column(0)
            for at in range(0, len(ids), 256):
                pieces = []
                for i, text in enumerate(pc.fill_null(batch.column(1)[at : at + 256], "")):
                    pieces += packer.add(ids[at + i], encode(text.as_py()))
                yield _table(pieces, ids.type)
            kind = ids.type
        if kind is not None:
            yield _table(list(packer.finish()), kind)

    kind = docs.schema[id_column].dataType.simpleString()
    packed = docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, _PIECES.format(kind))
    return packed.withColumnRenamed("doc_id", id_column)


@lru_cache(1)
def _encoder(path: str) -> Callable[[str], np.ndarray]:
    return load_encoder(path)


def _table(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces, strict=True) if pieces else [()] * 6
    numbers = [pa.array(x, pa.int64()) for x in (start, [len(x) for x in ids], total, sequence, offset)]
    columns = [pa.array([x.as_py() for x in doc], kind), *numbers[:2], pa.array([x.tobytes() for x in ids], pa.binary()), *numbers[2:]]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048, each piece with a checksum of its ids.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names, unless ``tokenizer`` gives a path.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
