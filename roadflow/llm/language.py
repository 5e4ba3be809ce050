"""Language of a text by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import broadcast_if_small
from roadflow.llm.words import in_chunks

UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For every code point: its lower-case form if it is a letter, else a space."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def counts_of(text: str, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-letter sequences of a whole text: feature numbers and counts.

    Everything but letters counts as a space, and runs of spaces as one.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    a = letters()[np.minimum(points, 0x10FFFF)]
    a = np.concatenate(([32], a, [32])).astype(np.uint32)
    a = a[np.concatenate(([True], (a[1:] != 32) | (a[:-1] != 32)))]
    if len(a) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    h1 = a * np.uint32(0x9E3779B1)
    h2 = (h1[:-1] ^ a[1:]) * np.uint32(0x85EBCA77)
    h3 = (h2[:-1] ^ a[2:]) * np.uint32(0xC2B2AE3D)
    features = np.concatenate([h1[a != 32], h2, h3]) >> np.uint32(8)
    found = np.bincount(features % np.uint32(dims), minlength=dims)
    at = np.flatnonzero(found)
    return at, found[at].astype(np.float64)


@dataclass
class Centroids:
    """Unit vectors in TF-IDF space, the language of each, and what is too far."""

    idf: np.ndarray
    vectors: np.ndarray
    langs: list[str]
    least: float

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        at, n = counts_of(text, len(self.idf))
        w = (1 + np.log(n)) * self.idf[at]
        return at, w / max(np.linalg.norm(w), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine similarity (0 to 1), and whether the text is too far from all."""
        at, w = self.vector(text or "")
        if not len(at) or not self.langs:
            return UNKNOWN, 0.0, True
        cosines = self.vectors[:, at] @ w
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.langs[best], score, score < self.least


def _cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors, by spherical k-means.

    Starts from the mean and then the vectors farthest from those chosen.
    """
    centres = [x.mean(0)]
    nearest = x @ centres[0]
    while len(centres) < min(k, len(x)):
        centres.append(x[nearest.argmin()])
        nearest = np.maximum(nearest, x @ centres[-1])
    c = np.array(centres)
    for _ in range(rounds):
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
        own = (x @ c.T).argmax(1)
        c = np.array([x[own == i].sum(0) if (own == i).any() else c[i] for i in range(len(c))])
    used = np.bincount(own, minlength=len(c)) > 0
    return (c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12))[used]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_lang: int = 400,
        centroids_per_lang: int = 4, dims: int = 4096, least_share: float = 0.15) -> Centroids:
    """Learn centroids from at most ``rows_per_lang`` labelled texts per language.

    The sample is the rows whose text has the smallest hash, so it doesn't
    depend on order or layout. Only hashed letter-sequence counts reach the
    driver, ``dims`` numbers a row at most. A text is rejected when its
    similarity to the nearest centroid is below ``least_share`` of the median
    similarity of the sample.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    ranked = Window.partitionBy("lang").orderBy("h")
    # hashes are spread evenly, so a low enough share of them is sure to hold the smallest ones;
    # four times as many as needed leave room for the error of the estimated number of texts
    sizes = broadcast_if_small(rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")))
    low = (F.col("h") / F.lit(2.0 ** 64) + 0.5) * F.col("texts") <= 4 * rows_per_lang
    chosen = (rows.select("lang", F.xxhash64("text").alias("h")).join(sizes, "lang").where(low).select("lang", "h").distinct()
              .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= rows_per_lang).select("lang", "h"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, 0):
            found = [counts_of(t, dims) for t in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(1), pa.array([a.tolist() for a, _ in found], pa.list_(pa.int32())),
                                   pa.array([n.tolist() for _, n in found], pa.list_(pa.float32()))], ["lang", "at", "n"])

    picked = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"])
    sample = sorted((r for r in picked.select("text", "lang").mapInArrow(featurize, "lang string, at array<int>, n array<float>")
                     .collect() if r["at"]), key=lambda r: (r["lang"], r["at"], r["n"]))
    if not sample:
        return Centroids(np.ones(dims), np.zeros((0, dims)), [], 0.0)
    present = np.zeros(dims)
    for r in sample:
        present[r["at"]] += 1
    idf = np.log((1 + len(sample)) / (1 + present)) + 1
    vectors, langs, typical = [], [], []
    for lang in sorted({r["lang"] for r in sample}):
        own = [r for r in sample if r["lang"] == lang]
        x = np.zeros((len(own), dims))
        for i, r in enumerate(own):
            x[i, r["at"]] = (1 + np.log(np.array(r["n"]))) * idf[r["at"]]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        c = _cluster(x, centroids_per_lang)
        typical.append((x @ c.T).max(1))
        vectors.append(c)
        langs += [lang] * len(c)
    return Centroids(idf, np.concatenate(vectors), langs, least_share * float(np.median(np.concatenate(typical))))


def language_of(model: Centroids, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``rejected`` for each whole text."""

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.nearest(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang_pred", "score", "rejected"])

    return predict(text.cast("string"))


def identify(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    Returns ``id_col``, ``lang_pred``, ``score`` (cosine similarity to the
    nearest centroid, 0 to 1) and ``rejected``, true if the text is too far
    from every centroid. A null text or one without a letter is ``und`` with
    score 0 and rejected, and so is every text if nothing was learned.
    Repeated rows get equal results. Only the two named columns are read.
    """
    return docs.select(F.col(id_col), language_of(model, F.col(text_col)).alias("found")).select(id_col, "found.*")
