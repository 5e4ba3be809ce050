"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm.words import as_bytes, split_words
from roadflow.operators.components import connected_components
from roadflow.session import checkpointed

BITS = 64
#: Bits of the blocks whose value counts estimate how many fingerprints are near.
BLOCK = 8


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text: bit i is set if over half of the shingle hashes have it.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter
    text is one shingle. A text without words has fingerprint 0.
    """
    words = split_words(text)
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + count] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [simhash(text, shingle_words) for text in as_bytes(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["id", "fp"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and 64-bit fingerprint ``fp`` of every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words),
                           f"id {rows.schema['id'].dataType.simpleString()}, fp long")


# -- which bits go together ----------------------------------------------------

def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often two bits are both set, among the fingerprints of one task."""
    both = np.zeros((BITS, BITS))
    rows = 0
    for batch in batches:
        bits = _bits(batch.column(0)).astype(np.float32)
        both += bits.T @ bits
        rows += len(bits)
    if rows:
        yield pa.record_batch([pa.array(np.arange(BITS * BITS + 1, dtype=np.int32)),
                               pa.array(np.append(both.ravel(), rows).astype(np.int64))], ["cell", "n"])


def _bits(column: pa.Array) -> np.ndarray:
    values = np.ascontiguousarray(column.to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def group_bits(both: np.ndarray, rows: int) -> list[int]:
    """An order of the bits in which each block of 8 holds bits that vary together.

    A block starts with the free bit that has the strongest correlation left
    and takes the bits that correlate most with those it has.
    """
    share = both / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    strength = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    free, order = list(range(BITS)), []
    while free:
        block = [max(free, key=lambda b: strength[b, free].max())]
        free.remove(block[0])
        while len(block) < BLOCK:
            block.append(max(free, key=lambda b: strength[b, block].sum()))
            free.remove(block[-1])
        order += block
    return order


def _ordered(column: pa.Array, order: list[int]) -> np.ndarray:
    """Fingerprints as rows of 8 bytes, their bits in ``order``."""
    return np.packbits(_bits(column)[:, order], axis=1, bitorder="little")


def _block_counts(batches: Iterator[pa.RecordBatch], order: list[int]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((BITS // BLOCK, 256), np.int64)
    for batch in batches:
        for i, values in enumerate(_ordered(batch.column(0), order).T):
            counts[i] += np.bincount(values, minlength=256)
    yield pa.record_batch([pa.array(np.arange(counts.size, dtype=np.int32)), pa.array(counts.ravel())], ["cell", "n"])


def _summed(df: DataFrame, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    for row in df.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row.cell] = row.n
    return out


# -- thresholds and probes -----------------------------------------------------

def near_shares(counts: np.ndarray, most: int) -> np.ndarray:
    """For each block, value and distance up to ``most``: the share of values at that distance."""
    apart = np.array([bin(x).count("1") for x in range(256)])[np.arange(256)[:, None] ^ np.arange(256)]
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    return np.stack([(counts @ (apart == d).T) / total for d in range(most + 1)], axis=2)


def allocate(costs: np.ndarray, budget: int) -> np.ndarray:
    """Cheapest threshold per part whose sum is ``budget``, for every row.

    ``costs[row, part, t + 1]`` is the price of threshold t; t = -1 leaves the
    part out. Dynamic programming over the parts and the sum spent so far.
    """
    rows, parts, choices = costs.shape
    width = budget + parts + 1  # sums from -parts to budget
    best = np.full((rows, width), np.inf)
    best[:, 0] = 0
    picks = []
    for part in range(parts):
        # each part adds t + 1 >= 0 to a sum that starts at 0 and ends at budget + parts
        options = np.full((rows, choices, width), np.inf)
        for c in range(min(choices, width)):
            options[:, c, c:] = best[:, :width - c] + costs[:, part, c, None]
        picks.append(options.argmin(1))
        best = options.min(1)
    at, out = np.full(rows, width - 1), np.empty((rows, parts), np.int64)
    for part in reversed(range(parts)):
        choice = picks[part][np.arange(rows), at]
        out[:, part] = choice - 1
        at = at - choice
    return out


def _masks(width: int, most: int) -> list[np.ndarray]:
    """For thresholds -1 to ``most``: all differences of that many bits or fewer."""
    out, so_far = [np.zeros(0, np.int64)], []
    for d in range(most + 1):
        so_far += [sum(1 << b for b in bits) for bits in combinations(range(width), d)]
        out.append(np.array(so_far, np.int64))
    return out


def _part_values(column: pa.Array, order: list[int], parts: int) -> np.ndarray:
    blocks = _ordered(column, order).astype(np.int64).reshape(-1, parts, BITS // BLOCK // parts)
    return (blocks << (BLOCK * np.arange(blocks.shape[2]))).sum(2)


def _stored(batches: Iterator[pa.RecordBatch], order: list[int], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _part_values(batch.column(0), order, parts)
        for part in range(parts):
            yield pa.record_batch([pa.array((part << 32) | values[:, part]), batch.column(0)], ["key", "fp"])


def _probes(batches: Iterator[pa.RecordBatch], order: list[int], parts: int, distance: int,
            shares: np.ndarray, total: int) -> Iterator[pa.RecordBatch]:
    """The keys under which each fingerprint looks for its neighbours."""
    masks = _masks(BITS // parts, distance)
    per_part = BITS // BLOCK // parts
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            column = batch.column(0).slice(start, 4096)
            blocks = _ordered(column, order)
            costs = np.zeros((len(blocks), parts, distance + 2))
            for part in range(parts):
                near = np.zeros((len(blocks), distance + 1))
                near[:, 0] = 1
                for b in range(part * per_part, (part + 1) * per_part):
                    one = shares[b, blocks[:, b]]
                    near = np.stack([(near[:, :d + 1] * one[:, d::-1]).sum(1) for d in range(distance + 1)], 1)
                costs[:, part, 1:] = total * near.cumsum(1) + [len(m) for m in masks[1:]]
            thresholds = allocate(costs, distance - parts + 1)
            values = _part_values(column, order, parts)
            fps = column.to_numpy(zero_copy_only=False)
            for part in range(parts):
                for t in np.unique(thresholds[:, part]):
                    if t < 0:
                        continue
                    rows = np.flatnonzero(thresholds[:, part] == t)
                    step = max(1, (1 << 20) // len(masks[t + 1]))
                    for i in range(0, len(rows), step):
                        some = rows[i:i + step]
                        keys = values[some, part][:, None] ^ masks[t + 1]
                        yield pa.record_batch([pa.array((part << 32) | keys.ravel()),
                                               pa.array(np.repeat(fps[some], keys.shape[1]))], ["key", "fp"])


def links_within(fps: DataFrame, distance: int = 3, parts: int = 2) -> DataFrame:
    """Pairs ``src``, ``dst`` of different fingerprints at most ``distance`` bits apart.

    ``fps`` has each fingerprint once, in column ``fp``. The bits are grouped
    into ``parts`` (2 or 4) equal parts, correlated bits together. If the
    thresholds of the parts sum to ``distance - parts + 1``, two fingerprints
    within ``distance`` are within the threshold of at least one part. So
    each fingerprint gets the thresholds with the fewest estimated
    candidates, is looked up under all values within them, and candidates
    are verified on all bits. No pair is missed; a pair may come twice.
    Wide parts keep the candidates few in very large corpora.
    """
    both = _summed(fps.select("fp").mapInArrow(_pair_counts, "cell int, n long"), BITS * BITS + 1)
    total = int(both[-1])
    order = group_bits(both[:-1].reshape(BITS, BITS), total)
    counts = _summed(fps.select("fp").mapInArrow(partial(_block_counts, order=order), "cell int, n long"),
                     BITS // BLOCK * 256)
    shares = near_shares(counts.reshape(-1, 256), distance)
    probes = fps.select("fp").mapInArrow(
        partial(_probes, order=order, parts=parts, distance=distance, shares=shares, total=total),
        "key long, fp long").withColumnRenamed("fp", "src")
    stored = fps.select("fp").mapInArrow(partial(_stored, order=order, parts=parts),
                                         "key long, fp long").withColumnRenamed("fp", "dst")
    return (probes.join(stored, "key")
            .where((F.col("src") < F.col("dst"))
                   & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance))
            .select("src", "dst"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Documents in groups joined by chains of near fingerprints.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in the group. Only these
    two columns of ``docs`` are read, so others may have any name. Null and
    empty texts have fingerprint zero and are linked like any other; repeated
    rows stay; a group in which every id is null has a null ``component_id``.

    Equal fingerprints are reduced to one row before any pairing, so a group
    of exact copies costs no pairs.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    unique = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    members = connected_components(links_within(unique, distance)).select(F.col("node").alias("fp"), "component")
    groups = checkpointed(unique.join(members, "fp", "left")
                          .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = groups.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return (prints.join(classes, "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
