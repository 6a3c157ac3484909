"""Language identification by the nearest centroid of character n-grams.

A text is a TF-IDF vector of its hashed three-byte grams, scaled to length one.
Every language has several centroids, clustered from labelled texts, so that one
language may hold different kinds of text. The language of the centroid with the
largest cosine wins; a text that is far from all centroids is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.shared import saved
from lotline.llm.words import LOWER, buffer, slices

#: Labelled texts per language that the centroids are fitted on, about.
SAMPLE = 1000
CENTROIDS = 4
#: Length of the hashed vectors.
SIZE = 4096
#: A text whose cosine with every centroid is below this is rejected.
FAR = 0.03
UNKNOWN = "und"

_SPACE = 32
#: Lower-cased bytes with everything but letters turned into spaces.
_LETTERS = np.where((np.arange(256) >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)), LOWER, _SPACE).astype(np.uint8)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of the hashed three-byte grams of each text, one row each."""
    data, rows = buffer(pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary()))
    out = np.zeros((len(texts), SIZE), np.float32)
    for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
        letters = _LETTERS[data[a:b]].astype(np.uint32)
        grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        grams = grams[(letters[1:-1] != _SPACE) | (letters[:-2] != _SPACE) & (letters[2:] != _SPACE)]
        out[i] = np.bincount(grams * np.uint32(2654435769) >> 20, minlength=SIZE)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors with damped counts, scaled to length one."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, steps: int = 10) -> np.ndarray:
    """Spherical k-means, started from points far from each other."""
    centers = [vectors.mean(axis=0)]
    while len(centers) < min(most, len(vectors)):
        centers.append(vectors[np.argmin(np.max(vectors @ np.array(centers).T, axis=1))])
    centers = np.array(centers)
    for _ in range(steps):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centers[k] for k in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = np.zeros(SIZE), 0
    for part, texts in _rows(batches):
        seen += part.num_rows
        total += (gram_counts(texts) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([total.tobytes()], pa.binary())], names=["texts", "frequency"])


def _rows(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for part, texts in slices(batch, column):
            for at in range(0, part.num_rows, 512):
                yield part.slice(at, 512), texts.slice(at, 512)


def fit_centroids(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages of the centroids, the centroids, and the grams' weights.

    ``labelled`` has ``id``, ``text`` and ``lang``. Rows without a label teach
    nothing. Per language about ``sample`` texts are used, chosen by a hash of the
    id; only their centroids and gram counts reach the driver.
    """
    labelled = labelled.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, SIZE), np.float32), np.ones(SIZE, np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    texts = saved(labelled.where(chosen).repartition(8), "labelled_texts")

    seen = texts.mapInArrow(_document_frequency, "texts bigint, frequency binary").collect()
    frequency = sum(np.frombuffer(r["frequency"]) for r in seen)
    idf = (np.log((1 + sum(r["texts"] for r in seen)) / (1 + frequency)) + 1).astype(np.float32)

    def centers(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows["text"].fillna(""), pa.large_string()).cast(pa.large_binary())
        found = cluster(unit_vectors(gram_counts(texts), idf))
        return pd.DataFrame({"lang": key[0], "center": [x.astype(np.float32).tobytes() for x in found]})

    rows = texts.groupBy("lang").applyInPandas(centers, "lang string, center binary").orderBy("lang", "center").collect()
    return [r["lang"] for r in rows], np.array([np.frombuffer(r["center"], np.float32) for r in rows]), idf


class Classifier(NamedTuple):
    """Centroids with their languages, and the weights of the grams."""

    languages: list[str]
    centers: np.ndarray
    idf: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The language, the score and whether it is rejected, for each text."""
        letters = pc.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}").to_numpy(zero_copy_only=False)
        readable = letters.astype(bool) & bool(self.languages)
        cosine = np.zeros((len(texts), 1))
        if self.languages:
            cosine = np.clip(unit_vectors(gram_counts(texts), self.idf) @ self.centers.T, 0, 1)
        best = np.where(readable, cosine.argmax(axis=1), len(self.languages))
        score = np.where(readable, cosine.max(axis=1), 0.0).astype(float)
        return pa.array([*self.languages, UNKNOWN], pa.string()).take(pa.array(best)), score, score < FAR


def fit_classifier(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> Classifier:
    """A classifier learned from the labelled rows that ``training`` marks."""
    columns = [F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")]
    return Classifier(*fit_centroids(docs.where(training).select(*columns)))


def keep_identified(docs: DataFrame, classifier: Classifier, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text is not rejected."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _rows(batches, text_column):
            yield part.filter(pa.array(~classifier.predict(texts)[2]))

    return docs.mapInArrow(keep, docs.schema)


def identify_languages(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The language of every text, learned from the labelled rows that ``training`` marks.

    Returns one row per input row: its id, ``lang_pred``, ``score`` (the cosine with the
    nearest centroid) and ``rejected`` (too far from every learned language). A text that
    is NULL or has no letter is ``und`` and rejected, as is every text if no row has a label.
    Of equally near centroids the first language by name wins. Texts count as a whole;
    repeated rows get equal results; other columns are not read.
    """
    classifier = fit_classifier(docs, training, id_column, text_column, lang_column)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _rows(batches):
            lang, score, rejected = classifier.predict(texts)
            columns = [part.column("id"), lang, pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(classify, f"id {kind}, lang_pred string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_column)


def fold(id_column: str = "doc_id") -> Column:
    """The fold, 0 to 4, of a document by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all ``documents``, learned without those of fold 0, which are held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs, fold() != 0)
    return found.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
