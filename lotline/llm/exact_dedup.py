"""Exact duplicates, found through minimal perfect hash indexes of known texts.

Texts are equal when they are identical after lower-casing A-Z. The digests of a
corpus' history are kept in an index: per shard, a minimal perfect hash function
gives each distinct digest its own slot, which holds the full digest, the document
that stays for it and the number of its copies. New texts are looked up there and
count as known only if all bytes of the digest agree; the others are grouped among
themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.shared import saved
from lotline.llm.words import mix

#: Digests per shard of an index, on average.
SHARD_KEYS = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INDEX = "shard bigint, levels array<binary>, digests binary, winners binary, copies binary"
_GROUPS = "digest binary, keep_id bigint, group_size bigint"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), 256))


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys[:, level % 4] ^ np.uint64(level)) % np.uint64(size)).astype(np.int64)


def build_levels(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash function of distinct digests (rows of four 64-bit words).

    On each level the keys fall on a bit table; keys that are alone on their bit
    stay, the others go to the next level. A key's slot is the number of set bits
    before its own. Returns the tables and each slot's key.
    """
    levels, order, left = [], [], np.arange(len(keys))
    while left.size:
        at = _positions(keys[left], len(levels), 2 * left.size)
        alone = np.bincount(at, minlength=2 * left.size)[at] == 1
        table = np.zeros(2 * left.size, bool)
        table[at[alone]] = True
        levels.append(table)
        order.append(left[alone][np.argsort(at[alone])])
        left = left[~alone]
    return levels, np.concatenate(order) if order else left


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot that the function gives each key, or -1; a key it was not built for may get any slot."""
    slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, table in enumerate(levels):
        at = _positions(keys[left], level, table.size)
        hit = table[at]
        slots[left[hit]] = before + np.cumsum(table)[at[hit]] - 1
        left, before = left[~hit], before + int(table.sum())
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build_shard(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
    levels, order = build_levels(_words(groups["digest"]))
    groups = groups.iloc[order]
    return pd.DataFrame(
        {
            "shard": [key[0]],
            "levels": [[np.int64(x.size).tobytes() + np.packbits(x).tobytes() for x in levels]],
            "digests": [b"".join(groups["digest"])],
            "winners": [groups["keep_id"].to_numpy(np.int64).tobytes()],
            "copies": [groups["group_size"].to_numpy(np.int64).tobytes()],
        }
    )


def _look_up(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    new = new[["digest", "keep_id", "group_size"]]
    if index.empty:
        return new
    row = index.iloc[0]
    levels = [np.unpackbits(np.frombuffer(x, np.uint8, offset=8))[: np.frombuffer(x, np.int64, 1)[0]].astype(bool) for x in row["levels"]]
    digests = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    winners, copies = np.frombuffer(row["winners"], np.int64).copy(), np.frombuffer(row["copies"], np.int64).copy()
    keys = _words(new["digest"])
    slots = find_slots(levels, keys)
    known = (slots >= 0) & (digests[slots] == keys).all(axis=1)
    at = slots[known]
    winners[at] = np.maximum(winners[at], new["keep_id"].to_numpy()[known])
    copies[at] += new["group_size"].to_numpy()[known]
    stored = pd.DataFrame({"digest": [x.tobytes() for x in digests], "keep_id": winners, "group_size": copies})
    return pd.concat([stored, new[~known]])


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """An index of distinct digests (``digest``, ``keep_id``, ``group_size``), one row per shard."""
    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(_build_shard, _INDEX)


def merge_groups(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """All groups of an index and of new distinct digests; of equal ones the largest id stays."""
    return (
        groups.withColumn("shard", _shard(shards))
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInPandas(_look_up, _GROUPS)
    )


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def exact_duplicates(docs: DataFrame, known: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of equal texts that every document belongs to.

    ``known`` says which rows form the history that is indexed; the others are
    looked up. The result does not depend on that split. Returns one row per
    document: its id (a whole number), ``keep_id`` (the largest id of its group,
    which stays), ``group_size``, ``kept`` and ``text_sha256``. NULL texts count as
    empty; rows that repeat an id count as copies and are kept or dropped together.
    Other columns are not read, apart from those in ``known``. An empty table gives
    an empty result.
    """
    rows = saved(
        docs.select(
            F.col(id_column).cast("bigint").alias("id"),
            text_digest(F.col(text_column)).alias("digest"),
            F.coalesce(known, F.lit(False)).alias("known"),
        ),
        "digests",
    )
    shards = rows.count() // SHARD_KEYS + 1
    groups = rows.groupBy("digest", "known").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    index = build_index(groups.where("known").drop("known"), shards)
    merged = merge_groups(groups.where("not known").drop("known"), index, shards)
    return rows.join(merged, "digest").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.expr("id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, known: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that stay, with all their columns: of each group of equal texts the one with the largest id.

    Of rows that repeat an id, each different one stays once if any of their texts does.
    Rows without an id stay. See :func:`exact_duplicates` for ``known``.
    """
    groups = exact_duplicates(docs, known, id_column, text_column).groupBy(id_column)
    rows = groups.agg(F.bool_or("kept").alias("any_kept"), F.count("*").alias("rows"))
    marked = saved(rows.where("not any_kept or rows > 1"), "dropped_or_repeated")
    single = docs.join(marked.select(id_column), id_column, "left_anti")
    repeated = docs.join(marked.where("any_kept").select(id_column), id_column, "left_semi").distinct()
    return single.select(docs.columns).union(repeated.select(docs.columns))


def earlier_half(docs: DataFrame, id_column: str = "doc_id") -> Column:
    """Marks the rows in the lower half of the range of ids: what came in first."""
    low, high = docs.agg(F.min(id_column), F.max(id_column)).first()
    return F.col(id_column) <= F.lit(((low or 0) + (high or 0)) // 2)


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every row of ``documents``; the earlier half is the indexed history."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return exact_duplicates(docs, earlier_half(docs))
