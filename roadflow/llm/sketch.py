"""Bottom-k sketches of documents, as column expressions.

A sketch is the k smallest distinct hashes of a text's shingles, ascending.
Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much their texts share. All of it runs in Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5


def bottom_k(text: Column, k: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sketch of a text's runs of ``shingle_words`` words in lower case.

    A text with fewer words is one shingle; a null text and one without words
    have an empty sketch.
    """
    words = F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return _let(words, lambda w: F.when(F.size(w) > 0, F.slice(F.sort_array(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - shingle_words, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(shingle_words)))))), 1, k)).otherwise(
            F.array().cast("array<bigint>")))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, even if used inside another lambda."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """Sketch of two texts' shingles together, from their sketches."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts have, 0 to 1.

    Two empty sketches are alike.
    """
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has.

    1 for a first text without shingles.
    """
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hex digits per hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SIZE,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``id_col``, ``sketch`` and estimated ``shingles``.

    One row per input row, repeats included. Null and empty texts have an
    empty sketch and no shingles. Only the two named columns are read.
    """
    sketch = docs.select(F.col(id_col), bottom_k(F.col(text_col).cast("string"), k, shingle_words).alias("sketch"))
    return sketch.withColumn("shingles", distinct_shingles(F.col("sketch"), k))
