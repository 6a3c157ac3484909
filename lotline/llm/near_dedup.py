"""Near duplicates: documents whose bags of five-word shingles overlap by 0.8 or more.

Two documents are linked when the weighted Jaccard similarity of their shingle
bags (shared occurrences over all occurrences) reaches the threshold, and
documents connected by links form a group.

1. BagMinHash gives every document a signature whose registers agree between two
   documents with a chance equal to that similarity.
2. Bands of registers put likely pairs into buckets. In each bucket all documents are
   compared with its most central one, the one that shares the most buckets with
   others; of many variants of a text that is the least changed one. This connects most
   of a large group at the cost of one comparison for each document.
3. Pairs that share a bucket and are still unconnected may yet be links. Such documents
   differ from the centre in the same shingles, so they are found by a join on the rarest
   of these differences, which loses none.
4. A pair is linked only after its two bags are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.graph import components
from lotline.llm.shared import saved
from lotline.llm.words import mix, powers, slices, split_words

SHINGLE = 5
THRESHOLD = 0.8
#: Bands of registers: at a similarity of 0.8 a pair shares a band with a chance of 0.99998.
BANDS, ROWS = 20, 4

#: Documents apart from a centre that are compared with all others around it; more are found by their differences.
FEW = 8

_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every text's five-word shingles, sorted within each text.

    Returns the fingerprints and the index where each text's begin (and the total).
    A text of one to four words has one shingle, a text without words none.
    """
    words = split_words(texts)
    count = np.diff(words.first)
    count = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(count.size), count)
    at = words.first[row] + np.arange(first[-1]) - first[row]
    bag = np.zeros(first[-1], np.uint64)
    for k, factor in enumerate(powers(SHINGLE + 1, 0xA0761D6478BD642F)[1:]):
        within = at + k < words.first[row + 1]
        bag[within] += words.hash[at[within] + k] * factor
    bag = mix(bag)
    for a, b in zip(first[:-1], first[1:], strict=True):
        bag[a:b].sort()
    return bag, first


def bag_signatures(bag: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """BagMinHash signatures of sorted bags, one row of 32-bit registers each.

    Every distinct shingle owns a Poisson process over its weight axis, cut at the
    weights 1, 2, 4, 8, ... A document that holds it ``w`` times sees the points
    below ``w``; a point falls on a random register, and a register keeps its
    earliest point. Points come in order of time, and a process ends once it is
    later than all registers of its document. A bag without shingles has zeros.
    """
    rows = first.size - 1
    owner = np.repeat(np.arange(rows), np.diff(first))
    new = np.ones(bag.size, bool)
    new[1:] = (bag[1:] != bag[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, bag.size))
    bag, owner = bag[at], owner[at]

    parts = [(bag, owner, weight, np.zeros_like(weight))]  # weights from low up to twice low; the first up to 1
    low = 1
    while (more := weight > low).any():
        level = mix(bag[more] ^ np.uint64(low))
        parts.append((level, owner[more], weight[more], np.full(more.sum(), low)))
        low *= 2
    key, owner, weight, low = (np.concatenate(x) for x in zip(*parts, strict=True))

    best = np.full(rows * registers, np.inf)
    time = np.zeros(key.size)
    while key.size:
        key = mix(key + _STEP)
        width = np.maximum(low, 1)
        time = time - np.log(((key >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (width * registers)
        place = mix(key ^ _STEP)
        register = (place >> np.uint64(32)).astype(np.int64) % registers
        seen = low + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % width < weight
        np.minimum.at(best, (owner * registers + register)[seen], time[seen])
        going = time < best.reshape(rows, registers).max(axis=1)[owner]
        key, owner, weight, low, time = key[going], owner[going], weight[going], low[going], time[going]
    best[np.isinf(best)] = 0
    return (mix(best.view(np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(rows, registers)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            bag, first = shingle_bags(texts)
            ends = np.concatenate([[np.uint64(0)], np.cumsum(mix(bag + _STEP))])
            total = ends[first[1:]] - ends[first[:-1]]
            ends = np.concatenate([[np.uint64(0)], np.cumsum(mix(bag ^ _STEP))])
            other = ends[first[1:]] - ends[first[:-1]]
            registers = bag_signatures(bag, first, BANDS * ROWS).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.diff(first).astype(np.int64)),
                    pa.array(total.view(np.int64)),
                    pa.array(other.view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(len(texts) + 1, dtype=np.int32) * BANDS * ROWS, pa.array(registers.ravel())
                    ),
                ],
                names=["id", "size", "bag_a", "bag_b", "registers"],
            )


def _pack_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            bag, first = shingle_bags(texts)
            packed = [np.sort((bag[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(packed, pa.binary())], names=["id", "bag"])


def bag_similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed bags."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    values, first = np.unique(x, return_index=True)
    count = np.diff(np.append(first, x.size))
    other = np.searchsorted(y, values, "right") - np.searchsorted(y, values, "left")
    shared = int(np.minimum(count, other).sum())
    return shared / max(1, x.size + y.size - shared)


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = zip(batch.column("bag_of_a"), batch.column("bag_of_b"), strict=True)
        close = [bag_similarity(x.as_buffer(), y.as_buffer()) >= THRESHOLD for x, y in bags]
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs whose bags overlap enough."""
    kind = bags.schema["id"].dataType.simpleString()
    with_bags = pairs.join(bags.toDF("a", "bag_of_a"), "a").join(bags.toDF("b", "bag_of_b"), "b")
    return with_bags.select("a", "b", "bag_of_a", "bag_of_b").mapInArrow(_overlap, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per document: its id, ``group_id`` (the smallest id of its
    group) and ``kept`` (whether it is that document). NULL and empty texts hold no
    words and form one group, as do all texts with equal bags. Shorter texts than
    five words match only as a whole. Rows that repeat an id are one document; rows
    without an id are compared as wholes only.
    Other columns are not read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = saved(
        rows.mapInArrow(_sign, f"id {kind}, size bigint, bag_a bigint, bag_b bigint, registers array<int>"), "signatures"
    )
    bag = ["size", "bag_a", "bag_b"]
    first = saved(signed.groupBy(*bag).agg(F.min("id").alias("first_id")), "distinct_bags")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.slice("registers", i * ROWS + 1, ROWS)))
    singles = signed.where("size > 0").join(first.select(F.col("first_id").alias("id")), "id", "left_semi")
    buckets = singles.select("id", band.alias("band", "part")).select("id", F.xxhash64("band", "part").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(buckets.join(sizes, "bucket"), "buckets")
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    bags = saved(rows.join(weights, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_pack_bags, f"id {kind}, bag binary"), "bags")

    pairs = saved(_with_centres(shared.select(F.col("bucket").alias("place"), "id").join(weights, "id")), "pairs")
    links = saved(_verified(pairs, bags), "links")
    rest = saved(_unconnected(pairs, components(links), bags), "pairs")
    links = links.union(saved(_verified(rest, bags), "links"))

    groups = components(links).toDF("first_id", "component")
    groups = first.join(groups, "first_id", "left").select(*bag, F.coalesce("component", "first_id").alias("group_id"))
    return signed.select("id", *bag).join(groups, bag).select(
        F.col("id").alias(id_column), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def _with_centres(places: DataFrame) -> DataFrame:
    """Pairs of the document with the largest weight in each place (``a``) with all others there (``b``)."""
    centres = places.groupBy("place").agg(F.max_by("id", F.struct("weight", "id")).alias("a"))
    return places.join(centres, "place").where("id <> a").select("a", F.col("id").alias("b")).distinct()


def bag_differences(bag: bytes, centre: bytes) -> np.ndarray:
    """Fingerprints of the shingle occurrences that only one of two packed bags has."""
    values, which = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in (bag, centre)]), return_inverse=True)
    size = len(bag) // 4
    here, there = (np.bincount(x, minlength=values.size) for x in (which[:size], which[size:]))
    low, more = np.minimum(here, there), np.abs(here - there)
    copy = np.repeat(low - np.cumsum(more) + more, more) + np.arange(more.sum())
    side = np.repeat(here > there, more)
    return mix(np.repeat(values, more).astype(np.uint64) << np.uint64(32) | copy.astype(np.uint64) << np.uint64(1) | side.astype(np.uint64))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = zip(batch.column("bag_of_b"), batch.column("bag_of_a"), strict=True)
        found = [bag_differences(x.as_buffer(), y.as_buffer()).view(np.int64) for x, y in bags]
        ends = np.cumsum([0, *(x.size for x in found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
        kept = [batch.column(x) for x in ("a", "b", "component", "outside", "size", "centre_size")]
        yield pa.RecordBatch.from_arrays([*kept, lists], names=["a", "b", "component", "outside", "size", "centre_size", "differences"])


def _unconnected(pairs: DataFrame, groups: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs around a common centre that no chain of links connects and that may still be links.

    One of two such documents is outside the centre's component (``x``). Few of them are
    compared with all documents around the centre. Many are found by their differences from
    the centre: documents that overlap by 0.8 share some of these, and how many follows from
    their sizes. So they meet on one of the rarest differences of each (prefix filtering).
    """
    sizes = bags.select("id", (F.length("bag") / 4).cast("bigint").alias("size"))
    of = lambda name: groups.toDF(name, f"component_{name}")
    around = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", F.coalesce("component_b", "b").alias("component"), (F.coalesce("component_b", "b") != F.coalesce("component_a", "a")).alias("outside")
    )
    mixed = around.groupBy("a").agg(F.count_if("outside").alias("apart")).where("apart > 0")
    around = saved(
        around.join(mixed, "a").join(sizes.withColumnRenamed("id", "b"), "b").join(sizes.toDF("a", "centre_size"), "a"), "around"
    )
    close = F.least("size", "size_y") / F.greatest("size", "size_y") >= THRESHOLD
    needed = (F.col("component") != F.col("component_y")) & close & (~F.col("outside_y") | (F.col("b") < F.col("y")))
    few = around.where(F.col("apart") <= FEW)
    others = few.select("a", F.col("b").alias("y"), F.col("component").alias("component_y"), F.col("outside").alias("outside_y"), F.col("size").alias("size_y"))
    compared = few.where("outside").join(others, "a").where(needed).select("b", "y")

    kind = bags.schema["id"].dataType.simpleString()
    many = around.where(F.col("apart") > FEW).join(bags.toDF("a", "bag_of_a"), "a").join(bags.toDF("b", "bag_of_b"), "b")
    many = saved(
        many.mapInArrow(_differences, f"a {kind}, b {kind}, component {kind}, outside boolean, size bigint, centre_size bigint, differences array<bigint>"),
        "differences",
    )
    each = many.select("a", "b", F.explode("differences").alias("difference"))
    known = each.groupBy("a", "difference").agg(F.count("*").alias("n")).where("n > 1")
    ordered = each.join(known, ["a", "difference"]).groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("n", "difference"))).alias("known"))
    count = F.size("differences")
    # how many differences two linked documents share at least; more if both are apart from the centre
    least = F.greatest(F.lit(1), F.ceil(count - F.col("size") / 4))
    least_y = F.greatest(least, F.floor((9 * count - F.col("size") + F.col("centre_size")) / 18) + 1)
    rows = saved(
        many.join(ordered, ["a", "b"]).select("a", "b", "component", "outside", "size", count.alias("count"), least.alias("least"), least_y.alias("least_y"), "known"),
        "rare_differences",
    )

    def rarest(rows: DataFrame, least: str, *names: str) -> DataFrame:
        """The rarest differences of each document, with their places; those that no other document has come first and meet nobody."""
        own = F.col("count") - F.size("known")
        first = F.slice("known.difference", F.lit(1), F.greatest(F.lit(0), F.col("count") - F.col(least) + 1 - own).cast("int"))
        placed = rows.select("a", F.struct("b", "component", "size", "count").alias(names[0]), own.alias("own"), F.posexplode(first).alias("at", "difference"))
        return placed.select("a", "difference", names[0], (F.col("own") + F.col("at") + 1).alias(names[1]))

    outside = rows.where("outside")
    y = rarest(rows.where("not outside"), "least_y", "y", "y_at")
    met = rarest(outside, "least", "x", "x_at").join(y, ["a", "difference"]).where("x.component <> y.component")
    y = rarest(outside, "least_y", "y", "y_at")
    met = met.union(rarest(outside, "least_y", "x", "x_at").join(y, ["a", "difference"]).where("x.component <> y.component and x.b < y.b"))
    # what both share: the differences they met on, and at most as many as follow the last of these
    shared = F.col("met") + F.least(F.col("x.count") - F.col("x_at"), F.col("y.count") - F.col("y_at"))
    wanted = 9 * (F.col("x.count") + F.col("y.count")) - F.col("x.size") - F.col("y.size")
    met = met.groupBy("a", "x", "y").agg(F.count("*").alias("met"), F.max("x_at").alias("x_at"), F.max("y_at").alias("y_at"))
    met = met.where(18 * shared >= wanted).select("x.b", F.col("y.b").alias("y"))
    return compared.union(met).select(F.least("b", "y").alias("a"), F.greatest("b", "y").alias("b")).distinct()


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
