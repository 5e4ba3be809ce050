"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Words are counted and numbered first, frequent ones with small numbers, so that runs of
words take little room. Runs are then counted as two grouped Spark jobs: one over the runs, dealt
by their last two words, and one over what may follow them. The model is a folder of sorted hash arrays on
shared storage; workers map the files into memory to score texts, so its size
isn't bound by a worker's heap.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import as_bytes, hash_words, in_chunks
from roadflow.session import checkpointed, shared_root

#: Word hashes are kept to 48 bits: a quarter less to shuffle, and in a vocabulary
#: of a million words still only one pair in 500 such corpora shares its hash.
WORD_MASK = np.uint64((1 << 48) - 1)
#: Token that ends each document and stands before its first word, as a hash and as a number.
END = np.uint64(0)
MIX = np.uint64(0x9E3779B97F4A7C15)
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_FLUSH_TOKENS = 3_000_000
#: Text that one shard of the model is learned from.
SHARD_BYTES = 8 << 20

#: What is known of a word: its own count (how many different words stand before it);
#: the summed own counts of the word pairs that it begins; and how many of those have the
#: count 1, 2, and 3 or more. A longer run has an own count, and the next four as a
#: context. The longest runs' own count is how often they occur.
OWN = 0
#: Facts, by how many there are, of what is found once. Most entries have them, so only others are stored.
_USUAL = {1: [1], 4: [1, 1, 0, 0], 5: [1, 1, 1, 0, 0]}


def _mixed(words: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit key for each run; ``words`` has a row per place in the run."""
    key = np.zeros(words.shape[1], np.uint64)
    for word in words:
        key = (key * MIX) ^ (word + np.uint64(0x632BE59BD9B4E019))
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> HALF
    return key


def _run_shards(runs: np.ndarray, shards: int) -> np.ndarray:
    """The last two words choose the shard, so that a run lies beside its own endings."""
    return ((_mixed(runs[-2:]) >> HALF) * np.uint64(shards)) >> HALF


def _run_places(runs: np.ndarray, shards: int) -> np.ndarray:
    """Where runs of two words or more are looked up: the shard, then 32 bits of their hash.

    About two runs in 10,000 share their place with another one. Counting
    tells runs apart by all 64 bits, and words by their numbers.
    """
    return (_run_shards(runs, shards) << HALF) | (_mixed(runs) & LOW)


def _word_places(numbers: np.ndarray, shards: int) -> np.ndarray:
    """Where numbered words are looked up: words with near numbers lie in different shards."""
    return ((numbers % np.uint64(shards)) << HALF) | (numbers // np.uint64(shards))


def _word_shards(words: np.ndarray, shards: int) -> np.ndarray:
    """Shard that numbers a word; shards hold ascending ranges of word hashes."""
    return ((words >> np.uint64(16)) * np.uint64(shards)) >> HALF


def _borders(in_shard: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each shard in ascending ``in_shard``, and where its entries start and end."""
    borders = np.append(np.flatnonzero(np.diff(in_shard, prepend=in_shard[:1] + np.uint64(1))), len(in_shard))
    return ((int(in_shard[i]), i, j) for i, j in zip(borders[:-1], borders[1:]))


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by END, and the end offset of each text."""
    hashes, sizes = hash_words(texts)
    ends = np.cumsum(sizes)
    return np.insert(hashes & WORD_MASK, ends, END), ends + np.arange(1, len(texts) + 1)


def _runs(tokens: np.ndarray, order: int) -> np.ndarray:
    """For each token the words before it, oldest first, and itself. Nothing
    reaches into the text before: END fills the places before the first word."""
    rows = [tokens]
    for _ in range(order - 1):
        before = np.concatenate(([END], rows[0][:-1]))
        rows.insert(0, before if len(rows) == 1 else np.where(rows[0] == END, END, before))
    return np.stack(rows)


def _squeeze(values: np.ndarray) -> bytes:
    """Compress integers byte by byte: all lowest bytes first, then the next ones."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _expand(blob: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(width, -1).T).view(kind).ravel()


def _squeeze_ascending(keys: np.ndarray) -> bytes:
    return _squeeze(np.diff(keys, prepend=keys.dtype.type(0)))


def _expand_ascending(blob: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_expand(blob, kind), dtype=kind)


def _small(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts as one byte each, and place and value of those of 255 or more."""
    flat = counts.ravel()
    large = np.flatnonzero(flat >= 255)
    return np.minimum(counts, 255).astype(np.uint8), np.stack([large, flat[large]])


def _squeeze_counts(counts: np.ndarray) -> tuple[bytes, bytes]:
    small, large = _small(counts)
    return zstandard.compress(small.tobytes(), 1), large.astype(np.int64).tobytes()


def _expand_counts(small: bytes, large: bytes, kinds: int) -> np.ndarray:
    counts = np.frombuffer(zstandard.decompress(small), np.uint8).astype(np.int64)
    at, value = np.frombuffer(large, np.int64).reshape(2, -1)
    counts[at] = value
    return counts.reshape(kinds, -1)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each run of equal ones starts in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _summed(keys: np.ndarray, facts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where each is found first, and its summed facts."""
    order, starts = _grouped(keys)
    first = order[starts]
    return keys[first], first, np.stack([np.add.reduceat(f[order], starts, dtype=np.int64) for f in facts])


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Token hashes of whole texts, some millions at a time."""
    held, size = [], 0
    for batch in in_chunks(batches, 0):
        held.append(_tokens(as_bytes(batch.column(0)))[0])
        size += len(held[-1])
        if size >= _FLUSH_TOKENS:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


#: Entries of one shard with their counts: ascending word hashes, or runs of numbered words.
COUNTED = "shard int, entries binary, counts binary, large binary"
_COUNTED_NAMES = [c.split()[0] for c in COUNTED.split(", ")]


def _counted_row(shard: int, entries: bytes, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([shard], pa.int32()), *(pa.array([b], pa.binary()) for b in (
        entries, *_squeeze_counts(counts)))], _COUNTED_NAMES)


def _word_task(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Distinct words in a task with their counts, one row per shard."""
    for tokens in _token_batches(batches):
        words, counts = np.unique(tokens, return_counts=True)
        for shard, i, j in _borders(_word_shards(words, shards)):
            yield _counted_row(shard, _squeeze_ascending(words[i:j]), counts[i:j])


def _run_task(batches: Iterator[pa.RecordBatch], folder: str, order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Distinct runs of ``order`` words in a task with their counts, one row per shard."""
    files = ModelFiles(folder, shards)
    for tokens in _token_batches(batches):
        runs = _runs(files.numbered(tokens)[0], order)
        at, starts = _grouped(_mixed(runs))
        runs, counts = runs[:, at[starts]], np.diff(np.append(starts, len(at)))
        in_shard = _run_shards(runs, shards)
        by_shard = np.argsort(in_shard.astype(np.min_scalar_type(shards)), kind="stable")
        for shard, i, j in _borders(in_shard[by_shard]):
            some = runs[:, by_shard[i:j]]
            alike = np.argsort((some[-2] << HALF) | some[-1])
            some = some[:, alike]
            some[-2] = np.diff(some[-2], prepend=END)
            yield _counted_row(shard, _squeeze(some.ravel()), counts[by_shard[i:j]][alike])


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it whole."""
    path = os.path.join(folder, f"{name}.npy")
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, path)


def _save_facts(folder: str, name: str, shard: int, facts: np.ndarray) -> None:
    """Store the facts of those entries that differ from the usual ones."""
    other = np.flatnonzero((facts != np.array(_USUAL[len(facts)])[:, None]).any(axis=0))
    small, large = _small(facts[:, other])
    for part, values in (("other", other.astype(np.uint32)), ("facts", small), ("large", large)):
        _save(folder, f"{name}-{part}-{shard}", values)


def _save_table(folder: str, name: str, shard: int, keys: np.ndarray, facts: np.ndarray) -> None:
    """Store ascending 32-bit keys as their lower halves, and where each upper half begins."""
    _save(folder, f"{name}-low-{shard}", keys.astype(np.uint16))
    _save(folder, f"{name}-start-{shard}", np.searchsorted(keys, np.arange((1 << 16) + 1) << 16).astype(np.uint32))
    _save_facts(folder, name, shard, facts)


def _tally(own: np.ndarray) -> list[int]:
    return [int((own == k).sum()) for k in (1, 2, 3, 4)]


#: Facts about words (``level`` 1) or about longer contexts; ``tally`` has the number
#: of runs with the counts 1 to 4, for the longest runs first.
ABOUT = "shard int, level int, keys binary, facts binary, large binary, tally array<long>"
_ABOUT_NAMES = [c.split()[0] for c in ABOUT.split(", ")]


def _about_rows(level: int, places: np.ndarray, facts: np.ndarray) -> Iterator[tuple]:
    keys = (places & LOW).astype(np.uint32)
    for shard, i, j in _borders(places >> HALF):
        yield (shard, level, _squeeze_ascending(keys[i:j]), *_squeeze_counts(facts[:, i:j]), None)


TOTALS = "tokens long, types long"


def _word_merger(folder: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge_words(rows: pd.DataFrame) -> pd.DataFrame:
        """Store one shard's words with their counts and ranks; return its share of the totals."""
        shard = int(rows["shard"].iloc[0])
        words, _, counts = _summed(np.concatenate([_expand_ascending(w, np.uint64) for w in rows["entries"]]), [
            np.concatenate([_expand_counts(c, large, 1)[0] for c, large in zip(rows["counts"], rows["large"])])])
        ranks = np.empty(len(words), np.uint32)
        ranks[np.lexsort((-counts[0], words != END))] = np.arange(len(words))  # END is number 0
        _save(folder, f"words-key-{shard}", words)
        _save(folder, f"words-rank-{shard}", ranks)
        _save_facts(folder, "words", shard, counts)
        return pd.DataFrame([(int(counts.sum()), len(words))], columns=["tokens", "types"])

    return merge_words


def _merger(folder: str, order: int, shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge_runs(rows: pd.DataFrame) -> pd.DataFrame:
        """Store one shard's runs and their endings; pass on what they say about contexts and words."""
        shard, runs = int(rows["shard"].iloc[0]), []
        for entries in rows["entries"]:
            runs.append(_expand(entries, np.uint64).reshape(order, -1))
            runs[-1][-2] = np.cumsum(runs[-1][-2])
        runs, own = np.concatenate(runs, axis=1), None
        raw = np.concatenate([_expand_counts(c, large, 1)[0] for c, large in zip(rows["counts"], rows["large"])])
        out, tally = [], []
        for level in range(order, 1, -1):
            keys = _mixed(runs)  # the half that is stored comes first, so that it ascends
            keys, first, facts = _summed((keys << HALF) | (keys >> HALF), [raw] if level == order else [np.ones_like(raw), raw])
            runs, raw, own = runs[:, first], facts[-1], facts[0]
            if level < order:  # only END stands before a text's first words, so their occurrences count
                own = np.where(runs[0] == END, raw, own)
            _save_table(folder, f"runs-{level}", shard, (keys >> HALF).astype(np.uint32), own[None])
            tally += _tally(own)
            follow = [own, own == 1, own == 2, own >= 3]
            if level > 2:
                places, _, facts = _summed(_run_places(runs[:-1], shards), follow)
                out += _about_rows(level - 1, places, facts)
                runs = runs[1:]
        none = np.zeros_like(own)
        ends, begins = [np.ones_like(own), none, none, none, none], [none, *follow]
        places, _, facts = _summed(_word_places(runs[::-1].ravel(), shards), [np.concatenate(f) for f in zip(ends, begins)])
        out += _about_rows(1, places, facts)
        out[-1] = (*out[-1][:-1], tally)
        return pd.DataFrame(out, columns=_ABOUT_NAMES)

    return merge_runs


TALLIES = "total long, tally array<long>"


def _about_merger(folder: str, order: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge_about(rows: pd.DataFrame) -> pd.DataFrame:
        """Store one shard's contexts and words; return its share of the totals."""
        shard, own = int(rows["shard"].iloc[0]), np.zeros(0, np.int64)
        for level, some in rows.groupby("level"):
            keys, _, facts = _summed(np.concatenate([_expand_ascending(k, np.uint32) for k in some["keys"]]), list(np.concatenate(
                [_expand_counts(f, large, 5 if level == 1 else 4) for f, large in zip(some["facts"], some["large"])], axis=1)))
            _save_table(folder, f"contexts-{level}", shard, keys, facts)
            if level == 1:
                own = facts[OWN]
        tally = np.sum([np.zeros(4 * (order - 1), np.int64), *(t for t in rows["tally"] if t is not None)], axis=0)
        return pd.DataFrame([(int(own.sum()), [int(n) for n in tally] + _tally(own))], columns=["total", "tally"])

    return merge_about


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more.

    Estimated from how many entries have counts 1 to 4. Where a small corpus
    leaves one of those empty, the discount is 0.5.
    """
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    n = [n1, n2, n3, n4]
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) if n[k - 1] and n[k] else 0.5
                             for k in (1, 2, 3)])


@dataclass
class Model:
    """Where a trained model lies, and its totals."""

    folder: str
    shards: int
    order: int
    tokens: int
    types: int
    #: summed counts of single words, and what their discounts leave for words never seen
    total: int
    left: float
    #: discounts for runs of 1, 2, ... words
    discounts: list[np.ndarray]


def train(docs: DataFrame, folder: str, text_col: str = "text", order: int = 3) -> Model:
    """Count all texts of ``docs`` and store the model in ``folder``.

    ``folder`` is an existing folder that every worker can open. The model
    knows runs of up to ``order`` words, at least 2. The number of shards
    follows from the bytes of all texts, however they are partitioned.
    """
    if order < 2:
        raise ValueError("the model needs runs of two words or more")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    words = (texts.mapInArrow(partial(_word_task, shards=shards), COUNTED)
             .groupBy("shard").applyInPandas(_word_merger(folder), TOTALS)
             .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "types"))).first())
    tallies = (texts.mapInArrow(partial(_run_task, folder=folder, order=order, shards=shards), COUNTED)
               .groupBy("shard").applyInPandas(_merger(folder, order, shards), ABOUT)
               .groupBy("shard").applyInPandas(_about_merger(folder, order), TALLIES))
    t = tallies.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
                    F.array(*(F.coalesce(F.sum(F.get("tally", F.lit(i))), F.lit(0)) for i in range(4 * order))).alias("tally")).first()
    found = [discounts(*t.tally[4 * i:4 * i + 4]) for i in range(order)][::-1]
    once, twice = t.tally[-4:-2]
    return Model(folder, shards, order, words.tokens, words.types, t.total,
                 float(found[0][1:] @ [once, twice, words.types - once - twice]), found)


class ModelFiles:
    """The stored arrays of a model, mapped into memory, not read."""

    def __init__(self, folder: str, shards: int) -> None:
        self.folder, self.shards, self.files = folder, shards, {}

    def _map(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            path = os.path.join(self.folder, f"{name}.npy")
            self.files[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.files[name]

    def _facts_at(self, table: str, shard: int, at: np.ndarray, kinds: int) -> np.ndarray:
        """Facts of the entries at the places ``at`` of a shard's table."""
        out = np.repeat(np.array(_USUAL[kinds])[:, None], len(at), axis=1)
        other, small, (places, values) = (self._map(f"{table}-{part}-{shard}") for part in ("other", "facts", "large"))
        if len(other):
            among = np.minimum(np.searchsorted(other, at), len(other) - 1)
            found = np.flatnonzero(other[among] == at)
            among = among[found]
            for kind, column in enumerate(small):
                counts = column[among].astype(np.int64)
                large = np.flatnonzero(counts == 255)
                counts[large] = values[np.searchsorted(places, kind * len(other) + among[large])]
                out[kind, found] = counts
        return out

    def numbered(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each token; unknown words share a number that no word has."""
        words, back = np.unique(tokens, return_inverse=True)
        numbers, counts = np.full(len(words), LOW * np.uint64(self.shards)), np.zeros(len(words), np.int64)
        for shard, i, j in _borders(_word_shards(words, self.shards)):
            stored = self._map(f"words-key-{shard}")
            if stored is None:
                continue
            at = np.minimum(np.searchsorted(stored, words[i:j]), len(stored) - 1)
            known = np.flatnonzero(stored[at] == words[i:j])
            at = at[known]
            numbers[i + known] = self._map(f"words-rank-{shard}")[at].astype(np.uint64) * np.uint64(self.shards) + np.uint64(shard)
            counts[i + known] = self._facts_at("words", shard, at, 1)[0]
        numbers[words == END] = END
        return numbers[back], counts[back]

    def facts(self, table: str, places: np.ndarray, kinds: int) -> np.ndarray:
        """Facts stored for ascending places; zeros for unknown ones."""
        out = np.zeros((kinds, len(places)), np.int64)
        for shard, i, j in _borders(places >> HALF):
            low, start = self._map(f"{table}-low-{shard}"), self._map(f"{table}-start-{shard}")
            if low is None:
                continue
            keys = places[i:j] & LOW
            upper, lower = (keys >> np.uint64(16)).astype(np.int64), keys.astype(np.uint16)
            at, end = start[upper].astype(np.int64), start[upper + 1].astype(np.int64)
            last = end
            for _ in range(int((end - at).max()).bit_length()):  # halve what is left of each key's range
                middle = (at + end) >> 1
                below = (low[np.minimum(middle, len(low) - 1)] < lower) & (at < end)
                at, end = np.where(below, middle + 1, at), np.where(below, end, middle)
            known = np.flatnonzero((at < last) & (low[np.minimum(at, len(low) - 1)] == lower))
            out[:, i + known] = self._facts_at(table, shard, at[known], kinds)
        return out


def _score(model: Model, files: ModelFiles, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each token after those before it, and each token's count."""
    numbers, count = files.numbered(tokens)
    runs = _runs(numbers, model.order)
    # the run before a token ends at the token before it; before a text, all of it is END
    before = np.where(runs[-2] == END, len(tokens), np.arange(len(tokens)) - 1)
    p, total, left = np.full(len(tokens), 1.0 / (model.types + 1)), model.total, model.left
    for level in range(1, model.order + 1):
        some = np.concatenate([runs[-level:], np.full((level, 1), END)], axis=1)
        places, at = np.unique(_word_places(some[0], model.shards) if level == 1 else _run_places(some, model.shards),
                               return_inverse=True)
        if level == 1:
            own, *follow = files.facts("contexts-1", places, 5)
        else:
            own = files.facts(f"runs-{level}", places, 1)[0]
            follow = files.facts(f"contexts-{level}", places, 4) if level < model.order else None
        share = (own - model.discounts[level - 1][np.minimum(own, 3)])[at[:-1]]
        p = np.where(total > 0, (share + left * p) / np.maximum(total, 1), p)
        if level < model.order:
            total, left = follow[0][at][before], (model.discounts[level][1:] @ np.stack(follow[1:]))[at][before]
    return np.log10(p), count


SCORES = "n_tokens long, n_known long, base_score double, score double"


def _score_task(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    files = ModelFiles(model.folder, model.shards)
    for batch in in_chunks(batches):
        tokens, ends = _tokens(as_bytes(batch.column(1)))
        starts = np.concatenate(([0], ends[:-1]))
        score, count = _score(model, files, tokens)
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
        yield pa.record_batch([batch.column(0), pa.array(ends - starts),
                               pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                               pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
                              ["id", "n_tokens", "n_known", "base_score", "score"])


def mounted_folder(spark, name: str) -> str:
    """A new folder below the shared checkpoint folder, which workers can open."""
    root = urlparse(shared_root(spark))
    if root.scheme not in ("", "file"):
        raise ValueError(f"workers map model files into memory, but can't open {root.geturl()}: "
                         "pass a model folder on storage that all workers have mounted")
    path = os.path.join(root.path, f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(path)
    return path


def score_documents(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                    model_root: str | None = None, order: int = 3) -> DataFrame:
    """Score every text with a model trained on the rows where ``learn_from`` holds.

    The model knows runs of up to ``order`` words.

    Returns ``id_col``; ``n_tokens`` (words and one end); ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the log10 probability
    under single-word frequencies with 0.1 added to each count; ``score``,
    the model's log10 probability of the text; and ``perplexity`` per token.

    A null text counts as empty: it has the end token only. With no training
    rows every token is equally likely. Repeated rows are scored alike, and
    columns other than the id and the text may have any name. The model's
    files go to a new folder in ``model_root`` (by default the shared
    checkpoint folder) and are removed once the scores are stored.
    """
    spark = docs.sparkSession
    if model_root is None:
        folder = mounted_folder(spark, "language-model")
    else:
        folder = os.path.join(model_root, f"language-model-{uuid.uuid4().hex[:12]}")
        os.makedirs(folder)
    try:
        model = train(docs.where(learn_from), folder, text_col, order)
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        scores = checkpointed(rows.mapInArrow(partial(_score_task, model=model),
                                              f"id {rows.schema['id'].dataType.simpleString()}, {SCORES}"))
    finally:
        shutil.rmtree(folder, ignore_errors=True)
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
