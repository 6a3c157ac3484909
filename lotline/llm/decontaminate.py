"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a number, a name (a capitalised word within a sentence) and
a unit after a number each turn into a typed placeholder. Windows of eight template
words are hashed and joined with those of the benchmark. Along one alignment, equal
values of the question must stand for equal values in the document; otherwise the
match is a coincidence of form and does not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.shared import saved
from lotline.llm.words import mix, powers, slices, split_words

WINDOW = 8
#: Words of a window that must not be placeholders.
LITERAL = 4
#: Share of a question's windows that a document must hold.
SHARE = 0.25
#: Benchmark windows up to this number are sent to every executor (about 64 bytes each).
BROADCAST_WINDOWS = 1_000_000

#: Units that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons "
    "ounce ounces pound pounds ml l liter liters litre litres second seconds s minute minutes min hour hours h "
    "day days week weeks month months year years cent cents dollar dollars euro euros percent degrees "
    "meter meters metre metres kilometer kilometers kilometre kilometres"
).split()


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(split_words(pa.array([w.encode() for w in words], pa.large_binary())).hash)


_UNIT_HASHES = _hashes(UNITS)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\n\r\"'()[]"))


def template_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row, place and hash of every template window, with the hashes of the values in its placeholders."""
    words = split_words(texts)
    total = words.hash.size
    head = words.data[words.start] if total else np.zeros(0, np.uint8)
    number = (head >= 0x30) & (head <= 0x39)
    after_number = np.zeros(total, bool)
    after_number[1:] = number[:-1]
    after_number[words.first[:-1][words.first[:-1] < total]] = False
    unit = after_number & np.isin(words.hash, _UNIT_HASHES)
    begins = np.zeros(total, bool)
    begins[words.first[:-1][words.first[:-1] < total]] = True
    gap_end = words.data[np.maximum(words.start - 2, 0)] if total else head
    before = words.data[np.maximum(words.start - 1, 0)] if total else head
    begins |= _SENTENCE_END[gap_end] | _SENTENCE_END[before]
    name = (head >= 0x41) & (head <= 0x5A) & ~begins
    template = words.hash.copy()
    for kind, value in ((number, _NUMBER), (name, _NAME), (unit, _UNIT)):
        template[kind] = value
    slot = np.flatnonzero(number | name | unit)

    count = np.maximum(np.diff(words.first) - WINDOW + 1, 0)
    ends = np.cumsum(count)
    row = np.repeat(np.arange(count.size), count)
    place = np.arange(row.size) - np.repeat(ends - count, count)
    at = words.first[row] + place
    low, high = np.searchsorted(slot, at), np.searchsorted(slot, at + WINDOW)
    useful = high - low <= WINDOW - LITERAL
    row, place, at, low, high = (x[useful] for x in (row, place, at, low, high))
    window = np.zeros(at.size, np.uint64)
    for k, factor in enumerate(powers(WINDOW + 1, 0xA0761D6478BD642F)[1:]):
        window += template[at + k] * factor
    size = high - low
    first = np.concatenate([[0], np.cumsum(size)])
    inner = np.repeat(low, size) + np.arange(first[-1]) - np.repeat(first[:-1], size)
    values = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words.hash[slot[inner]].view(np.int64)))
    return row, place, mix(window).view(np.int64), values


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text", 1 << 20):
            row, place, window, values = template_windows(texts)
            columns = [part.column("id").take(pa.array(row)), pa.array(place, pa.int64()), pa.array(window), values]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "place", "window", "slots"])


def windows(table: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The template windows of all texts: ``id``, ``place``, ``window``, ``slots``."""
    rows = table.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_windows, f"id {kind}, place bigint, window bigint, slots array<bigint>")


def find_benchmark_questions(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """The documents that hold a benchmark question, as it stands or re-parameterised.

    Returns one row per document and question: the document's id, the question's id,
    ``share`` (of the question's windows that occur in order) and ``changed`` (whether
    values differ). NULL texts and texts below eight words hold no window, so such
    questions are never found. Repeated questions or documents count once per id;
    documents without an id count as one, questions without one are not looked for.
    Other columns are not read. Either table may be empty; the result is then empty.
    """
    questions = saved(windows(benchmark.where(F.col(item_column).isNotNull()), item_column, "text").distinct(), "questions")
    sizes = questions.groupBy(F.col("id").alias("item")).agg(F.count("*").alias("windows"))
    known = questions.toDF("item", "item_place", "window", "item_slots")
    if questions.count() <= BROADCAST_WINDOWS:
        known, sizes = F.broadcast(known), F.broadcast(sizes)
    hits = windows(docs, id_column, text_column).join(known, "window")
    pair = F.explode_outer(F.arrays_zip(F.col("item_slots").alias("of_item"), F.col("slots").alias("of_doc")))
    aligned = hits.select("id", "item", (F.col("place") - F.col("item_place")).alias("shift"), "item_place", pair.alias("pair"))
    matches = aligned.groupBy("id", "item", "shift").agg(
        F.count_distinct("item_place").alias("found"),
        F.count_distinct("pair.of_item").alias("values"),
        F.count_distinct("pair.of_item", "pair.of_doc").alias("pairs"),
        F.bool_or(F.col("pair.of_item") != F.col("pair.of_doc")).alias("changed"),
    )
    share = F.least(F.sum("found") / F.first("windows"), F.lit(1.0))
    return (
        matches.where("pairs = values")
        .join(sizes, "item")
        .groupBy("id", "item")
        .agg(share.alias("share"), F.coalesce(F.bool_or("changed"), F.lit(False)).alias("changed"))
        .where(F.col("share") >= SHARE)
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "share", "changed")
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The questions of ``benchmark`` that stand in ``documents``."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_questions(docs, benchmark)
