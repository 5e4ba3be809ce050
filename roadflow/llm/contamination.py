"""Test items that leaked into a training corpus, also in edited form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import WordHashes, as_bytes, in_chunks, split_words
from roadflow.session import checkpointed

MIX = np.uint64(0x9E3779B97F4A7C15)


def seed_keys(words: np.ndarray, n: int) -> np.ndarray:
    """One key for each run of ``n`` words, given their hashes."""
    key = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        key = (key ^ words[i:len(key) + i]) * MIX
        key ^= key >> np.uint64(32)
    return key


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment (Smith-Waterman) of two word sequences.

    An equal word gains 1; another word, a word left out and a word put in
    cost 1 each. Returns the score and the aligned part of ``passage``.
    """
    steps = np.arange(len(passage) + 1)
    score, start = np.zeros(len(passage) + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, 1, -1)
        cell = np.concatenate(([0], np.maximum(np.maximum(diagonal, score[1:] - 1), 0)))
        origin = np.concatenate(([0], np.where(diagonal >= score[1:] - 1, start[:-1], start[1:])))
        origin = np.where(cell > 0, origin, steps)
        # words put in: a cell may extend any cell to its left at 1 per word
        lifted = cell + steps
        reach = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reach, steps, 0))
        score, start = reach - steps, origin[source]
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (int(score[at]), int(start[at]), at)
    return best


class Items:
    """A block of test items prepared for lookup by their seeds."""

    def __init__(self, ids: list, texts: list[bytes | None], n: int) -> None:
        hashes = WordHashes()
        self.n = n
        self.ids, self.words = [], []
        for id_, text in zip(ids, texts):
            words = hashes.of(split_words(text))
            if id_ is not None and len(words) >= n:
                self.ids.append(id_)
                self.words.append(words)
        self.vocabulary = np.unique(np.concatenate(self.words)) if self.words else np.zeros(0, np.uint64)
        keys = [seed_keys(w, n) for w in self.words]
        self.item = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        self.at = np.concatenate([np.arange(len(k)) for k in keys]) if keys else np.zeros(0, np.int64)
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        self._order()

    def _order(self) -> None:
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.item, self.at = self.keys[order], self.item[order], self.at[order]

    def keep_rare(self, counts: np.ndarray, total: int, most: float) -> None:
        """Keep the seeds expected ``most`` times or less by chance in the corpus.

        The expectation comes from how often each word of the seed occurs, so a
        passage that was copied a thousand times doesn't make its seeds common.
        An item with no such seed keeps its rarest.
        """
        if not self.words:
            return
        share = np.log(np.maximum(counts, 0.5) / max(total, 1))
        chance = np.zeros(len(self.keys))
        for i, words in enumerate(self.words):
            logs = share[np.searchsorted(self.vocabulary, words)]
            sums = np.convolve(logs, np.ones(self.n), "valid") + np.log(max(total, 1))
            own = self.rows_of(i)
            chance[own] = sums[self.at[own]]
        rarest = np.full(len(self.words), np.inf)
        np.minimum.at(rarest, self.item, chance)
        rare = (chance <= np.log(most)) | (chance == rarest[self.item])
        self.keys, self.item, self.at = self.keys[rare], self.item[rare], self.at[rare]

    def rows_of(self, i: int) -> np.ndarray:
        if not hasattr(self, "_by_item"):
            self._by_item = np.argsort(self.item, kind="stable")
            self._cuts = np.searchsorted(self.item[self._by_item], np.arange(len(self.words) + 1))
        return self._by_item[self._cuts[i]:self._cuts[i + 1]]

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a text's words: items that share a seed, and where the item would start."""
        keys = seed_keys(words, self.n)
        left = np.searchsorted(self.keys, keys)
        found = np.flatnonzero(self.keys[np.minimum(left, len(self.keys) - 1)] == keys)
        if not len(found):
            return found, found
        size = np.searchsorted(self.keys, keys[found], "right") - left[found]
        rows = np.repeat(left[found] - np.concatenate(([0], size.cumsum()[:-1])), size) + np.arange(size.sum())
        return self.item[rows], np.repeat(found, size) - self.at[rows]

    def leaks(self, words: np.ndarray, least: float) -> list[tuple[object, float, int, int]]:
        """Items found in a text: id, similarity, first word, word after the last."""
        items, starts = self.hits(words)
        order = np.lexsort((starts, items))
        items, starts = items[order], starts[order]
        out = []
        for i in np.unique(items):
            item, own, best = self.words[i], starts[items == i], (0, 0, 0)
            # hits whose windows meet are aligned once, each window a quarter wider than the item at both ends
            wide = len(item) // 4 + self.n
            cuts = np.flatnonzero(np.diff(own) > len(item) + 2 * wide) + 1
            for group in np.split(own, cuts):
                low, high = max(0, int(group[0]) - wide), min(len(words), int(group[-1]) + len(item) + wide)
                score, first, last = align(item, words[low:high])
                if score > best[0]:
                    best = (score, low + first, low + last)
            if best[0] >= least * len(item):
                out.append((self.ids[i], best[0] / len(item), best[1], best[2]))
        return out


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of a vocabulary occurs in the corpus, and all words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hashes = shared.value, WordHashes()
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in in_chunks(batches, 0):
            for text in as_bytes(batch.column(0)):
                words = hashes.of(split_words(text))
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                counts += np.bincount(at[known[at] == words], minlength=len(known) + 1)
                counts[-1] += len(words)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts[:-1], int(counts[-1])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", seed_words: int = 3,
               least: float = 0.6, chance_hits: float = 1.0, block_items: int = 50_000) -> DataFrame:
    """Documents that hold a test item, verbatim or edited.

    Runs of ``seed_words`` words of the items that are rare in the corpus
    (expected ``chance_hits`` times or less by chance) find passages; each
    passage is aligned with its item word by word (Smith-Waterman), and kept
    if the score reaches ``least`` of the score of a verbatim copy.

    Returns one row per document and item found: ``id_col``, ``item_id_col``,
    ``similarity`` (1 for a verbatim copy), ``first_word`` and ``end_word`` of
    the passage. Case of A-Z and white space don't count. Null texts hold
    nothing; items with fewer than ``seed_words`` words or a null id can't be
    told from chance and are never found. Repeated rows are each reported. An
    empty corpus or item table gives no row. Only the named columns are read.

    Items are taken in blocks of ``block_items``, each looked up in the whole
    corpus, so what a worker holds doesn't grow with the number of items.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    id_type, item_type = (df.schema[c].dataType for df, c in ((rows, "id"), (wanted, "item")))
    schema = (f"id {id_type.simpleString()}, item {item_type.simpleString()}, similarity double, "
              "first_word long, end_word long")
    blocks = max(1, -(-wanted.count() // block_items))
    found = None
    for block in range(blocks):
        own = wanted if blocks == 1 else wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        some = own.distinct().orderBy("item", "text").collect()
        prepared = Items([r["item"] for r in some], [(r["text"] or "").encode() for r in some], seed_words)
        if len(prepared.keys):
            prepared.keep_rare(*_word_counts(rows, prepared.vocabulary), chance_hits)
            part = _leaks_of(rows, prepared, least, schema)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], schema)
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})


def _leaks_of(rows: DataFrame, items: Items, least: float, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        items, hashes = shared.value, WordHashes()
        for batch in in_chunks(batches):
            out = [(i, *leak) for i, text in enumerate(as_bytes(batch.column(1)))
                   for leak in items.leaks(hashes.of(split_words(text)), least)]
            at, ids, *numbers = zip(*out) if out else [()] * 5
            yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int64())), pa.array(ids),
                                   pa.array(numbers[0], pa.float64()), pa.array(numbers[1], pa.int64()),
                                   pa.array(numbers[2], pa.int64())],
                                  ["id", "item", "similarity", "first_word", "end_word"]) if out else None

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (b for b in search(batches) if b is not None)

    return checkpointed(rows.mapInArrow(kept, schema))
