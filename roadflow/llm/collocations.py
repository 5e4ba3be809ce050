"""Phrases whose words stand together more often than chance explains.

Every run of up to ``longest`` words gets a Rabin-Karp fingerprint from prefix
polynomials, so a text is hashed once for all its runs. Spark adds up the
fingerprints and keeps with each one a pointer to a part of the table where it
occurs. Only there are the words of frequent ones written out. One more reading
holds every occurrence against these words, by a second hash. A fingerprint that
also stands for other words is then counted by its words.

A phrase can be frequent only if all its parts are. So fingerprints of single
words are counted first, then pairs of frequent words, then longer runs of
frequent pairs. What is frequent travels to the workers in a bit table of a
fixed size: a bit set by chance costs a few rows more, never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm.tables import broadcast_if_small
from roadflow.llm.words import LOWER, as_bytes, in_chunks
from roadflow.session import checkpointed

UNKNOWN = "und"
# Stands where a piece of text ends; the byte doesn't occur in UTF-8.
_BREAK = b"\xff"
_FOLDED = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else LOWER[c] for c in range(256))
_BASE = 0x9E3779B97F4A7C15
# Counted fingerprints that a task holds before it passes them on.
_HELD = 1 << 21


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _WordHashes(dict):
    """Number of each word, in order of appearance, and its hashes under two seeds."""

    def __init__(self) -> None:
        self.hashes: tuple[list[int], list[int]] = [], []

    def __missing__(self, word: bytes) -> int:
        for seed, hashes in zip((42, 43), self.hashes):
            hashes.append(xxh64_intdigest(word, seed))
        number = self[word] = len(self)
        return number


class Runs:
    """The words of some texts in one language, and fingerprints of all runs of them."""

    def __init__(self, lang: str, texts: Sequence[bytes], hash_bits: int = 64) -> None:
        words = _WordHashes()
        self.words = _BREAK.join(texts).translate(_FOLDED).replace(_BREAK, b" \xff ").split()
        ids = np.fromiter(map(words.__getitem__, self.words), np.int64, len(self.words))
        self._breaks = np.concatenate(([0], np.cumsum(ids == words.get(_BREAK, -1))))
        size = 1 << len(self.words).bit_length()
        powers = _powers(_BASE, size)[:len(ids)]
        self._prefixes = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.array(h, np.uint64)[ids] * powers)))
                          for h in words.hashes]
        self._back = _powers(pow(_BASE, -1, 1 << 64), size)
        self._lang = xxh64_intdigest(lang.encode())
        self._shift = np.uint64(64 - hash_bits)

    def whole(self, n: int) -> np.ndarray:
        """Where a run of ``n`` words without a break starts."""
        last = len(self.words) - n + 1
        return np.flatnonzero(self._breaks[n:] == self._breaks[:last]) if last > 0 else np.zeros(0, np.int64)

    def _polynomials(self, starts: np.ndarray, n: int, seed: int) -> np.ndarray:
        prefixes = self._prefixes[seed]
        return (prefixes[starts + n] - prefixes[starts]) * self._back[starts]

    def fingerprints(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of the runs of ``n`` words; language and length are part of them."""
        own = np.uint64((self._lang + n * 0xD6E8FEB86659FD93) % (1 << 64))
        return _mixed(self._polynomials(starts, n, 0) + own) >> self._shift

    def checks(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Second, independent hashes of the same runs."""
        return self._polynomials(starts, n, 1)

    def made_of(self, part: int, table: np.ndarray, n: int) -> np.ndarray:
        """Where a run of ``n`` words starts whose runs of ``part`` words are all in the table."""
        starts = self.whole(part)
        frequent = np.zeros(len(self.words) + 1, np.int64)
        frequent[starts[in_table(table, self.fingerprints(starts, part))] + 1] = 1
        so_far = np.cumsum(frequent)
        parts = n - part + 1
        last = len(self.words) - n + 1
        return np.flatnonzero(so_far[parts:][:last] - so_far[:max(last, 0)] == parts) if last > 0 else np.zeros(0, np.int64)


def _mixed(h: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def _with(keys: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Keys of a bit table that stand for a fingerprint together with another number."""
    return _mixed(keys) + np.asarray(other, np.uint64) * np.uint64(_BASE)


def _slots(current: Callable[[], np.ndarray], bits: int) -> Iterator[np.ndarray]:
    """The three places of each of the ``current`` keys in a table of 2^bits bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9FB21C651E98DF25):
        keys = current()
        yield ((keys ^ (keys >> np.uint64(33))) * np.uint64(factor)) >> np.uint64(64 - bits)


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have all their bits set; most others are out after the first one."""
    at = np.arange(len(keys))
    for slots in _slots(lambda: keys[at], (len(table) * 64).bit_length() - 1):
        at = at[(table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1]
    found = np.zeros(len(keys), bool)
    found[at] = True
    return found


def _add_to_table(table: np.ndarray, keys: DataFrame) -> np.ndarray:
    """``table`` with the bits set of a fingerprint, or of a fingerprint and another number.

    Workers join the bits first, so the driver gets at most as many rows as
    the table has entries.
    """
    bits = (len(table) * 64).bit_length() - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, *other = (c.to_numpy().astype(np.int64).view(np.uint64) for c in batch.columns)
            keys = _with(own, other[0]) if other else own
            for slots in _slots(lambda: keys, bits):
                yield pa.record_batch([pa.array((slots >> np.uint64(6)).astype(np.int64)),
                                       pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))], ["entry", "bits"])

    rows = keys.mapInArrow(place, "entry long, bits long").groupBy("entry").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = table.copy()
    table[rows["entry"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return table


def _by_language(batch: pa.RecordBatch, hash_bits: int) -> Iterator[tuple[str, Runs]]:
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
        texts.setdefault(lang, []).append(text)
    for lang, own in texts.items():
        yield lang, Runs(lang, own, hash_bits)


def _totals(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, own = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(own, np.concatenate([n for _, n in parts])).astype(np.int64)


def _frequent_fingerprints(docs: DataFrame, lengths: Sequence[int], part: int, table, least: int,
                           hash_bits: int) -> DataFrame:
    """Fingerprints found ``least`` times and a partition of ``docs`` that holds each,
    of runs made of frequent runs of ``part`` words (0: of all runs)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in in_chunks(batches):
            for _, runs in _by_language(batch, hash_bits):
                for n in lengths:
                    starts = runs.made_of(part, table.value, n) if part else runs.whole(n)
                    held.append(np.unique(runs.fingerprints(starts, n), return_counts=True))
            if sum(len(k) for k, _ in held) > _HELD:
                held = [_totals(held)]
                if len(held[0][0]) > _HELD // 2:
                    yield from rows(held.pop())
        if held:
            yield from rows(_totals(held))

    def rows(found: tuple[np.ndarray, np.ndarray], size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(found[0]), size):
            keys, times = found[0][i:i + size].view(np.int64), found[1][i:i + size]
            yield pa.record_batch([pa.array(keys), pa.array(times), pa.array([TaskContext.get().partitionId()] * len(keys))],
                                  ["fingerprint", "found", "pointer"])

    return checkpointed(docs.mapInArrow(counted, "fingerprint long, found long, pointer long").groupBy("fingerprint")
                        .agg(F.sum("found").alias("found"), F.min("pointer").alias("pointer")).where(F.col("found") >= least))


def _spelled(docs: DataFrame, longest: int, hash_bits: int, wanted: Callable[[np.ndarray], np.ndarray],
             known: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Words and count of the runs whose fingerprints are ``wanted``, but for those ``known`` by fingerprint and check.

    The empty phrase stands for all words of a language.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            rows = []
            for lang, runs in _by_language(batch, hash_bits):
                rows.append((lang, b"", 0, 0, len(runs.whole(1))))
                for n in range(1, longest + 1):
                    starts = runs.whole(n)
                    keys = runs.fingerprints(starts, n)
                    at = wanted(keys)
                    starts, keys = starts[at], keys[at]
                    checks = runs.checks(starts, n)
                    if known:
                        new = ~known(keys, checks)
                        starts, keys, checks = starts[new], keys[new], checks[new]
                    _, first, times = np.unique(_with(keys, checks), return_index=True, return_counts=True)
                    for i, found in zip(first.tolist(), times.tolist()):
                        phrase = b" ".join(runs.words[starts[i]:starts[i] + n])
                        rows.append((lang, phrase, keys[i].view(np.int64), checks[i].view(np.int64), found))
            langs, phrases, keys, checks, found = zip(*rows)
            yield pa.record_batch([pa.array(langs), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(keys, pa.int64()),
                                   pa.array(checks, pa.int64()), pa.array(found, pa.int64())],
                                  ["lang", "phrase", "fingerprint", "check", "found"])

    return (docs.mapInArrow(spell, "lang string, phrase string, fingerprint long, check long, found long")
            .groupBy("lang", "phrase", "fingerprint", "check").agg(F.sum("found").alias("found")))


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang",
                     table_bits: int = 27, hash_bits: int = 64) -> DataFrame:
    """Per language every run of 1 to ``longest`` words found at least ``least``
    times, as ``lang``, ``phrase`` (words joined by spaces) and ``found``; and the
    number of all words under the empty phrase.

    A-Z are lower-cased. Words end at spaces and tabs; runs also at ``.,;:!?`` and
    line breaks. A null text is empty and a null language is ``und``; rows that
    repeat count each time. Without words the result is empty. Other columns
    aren't read. ``table_bits`` sets the size of the bit table (2^27 bits are
    16 MB): a corpus with more frequent phrases than that needs a larger one to
    shuffle less, the result doesn't depend on it.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    empty = np.zeros(1 << (table_bits - 6), np.uint64)
    known, frequent = send(empty), []
    for part, lengths in ((0, [1]), (1, [2]), (2, list(range(3, longest + 1)))):
        if lengths and lengths[0] <= longest:
            frequent.append(_frequent_fingerprints(docs, lengths, part, known, least, hash_bits))
            known = send(_add_to_table(known.value, frequent[-1].select("fingerprint")))
    frequent = reduce(DataFrame.union, frequent).groupBy("fingerprint").agg(
        F.sum("found").alias("all"), F.min("pointer").alias("pointer"))

    pointers = send(_add_to_table(empty, frequent.select("fingerprint", "pointer")))
    written = checkpointed(_spelled(docs, longest, hash_bits, lambda keys: in_table(
        pointers.value, _with(keys, TaskContext.get().partitionId()))))
    spelled = (written.where("phrase != ''").join(frequent, "fingerprint").groupBy("fingerprint", "all")
               .agg(F.min(F.struct("lang", "phrase", "check")).alias("run")))
    spelled = checkpointed(spelled.select("fingerprint", "all", "run.*"))

    # other words under a frequent fingerprint, or one whose pointer led nowhere: as a rule there are none
    seen = send(_add_to_table(empty, spelled.select("fingerprint", "check")))
    others = _spelled(docs, longest, hash_bits, lambda keys: in_table(known.value, keys),
                      lambda keys, checks: in_table(seen.value, _with(keys, checks))).where("phrase != ''")
    shared = checkpointed(others.join(frequent, "fingerprint", "left_semi").select("fingerprint").distinct())
    phrases = spelled.select("lang", "phrase", F.col("all").alias("found"))
    if not shared.isEmpty():
        doubtful = send(_add_to_table(empty, shared))
        counted = checkpointed(_spelled(docs, longest, hash_bits, lambda keys: in_table(doubtful.value, keys))
                               .where("phrase != ''"))
        phrases = (spelled.join(counted, "fingerprint", "left_anti").select("lang", "phrase", F.col("all").alias("found"))
                   .union(counted.select("lang", "phrase", "found"))).where(F.col("found") >= least)
    totals = written.where("phrase = '' and found > 0").select("lang", "phrase", "found")
    return checkpointed(phrases.union(totals))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score of every phrase of two or more words in ``frequent_phrases``.

    A phrase found ``a`` times is cut in two parts, found ``l`` and ``r`` times,
    among ``n`` words: ``score = floor(1000 * a * n / (l * r))``, the lowest of all
    cuts, and of equal cuts the first. A phrase that only ever occurs inside a
    longer one is dropped. To see that, the phrases longer by one word are
    enough: whatever contains it as often also contains one of them as often.
    """
    phrases = counts.where("phrase != ''")
    words = F.split("phrase", " ")
    candidates = phrases.select("lang", "phrase", F.col("found").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def some(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    size = F.size("words")
    inner = (candidates.where(size > 2)
             .select("lang", "a", F.explode(F.array(some(1, size - 1), some(2, size - 1))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce("longer", F.lit(0)) < F.col("a")).drop("longer"))
    cut = F.col("cut")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "cut", some(1, cut).alias("left"), some(cut + 1, size - cut).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("found").alias(name)), ["lang", side])
    totals = broadcast_if_small(counts.where("phrase = ''").select("lang", F.col("found").alias("n")))

    # products may pass 64 bits; decimals of 38 digits hold them exactly
    score = F.expr("(1000BD * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div"
                   " (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    return (cuts.join(totals, "lang").withColumn("score", score.cast("long"))
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def collocations(docs: DataFrame, most: int = 2000, least: int = 100, longest: int = 5, text_col: str = "text",
                 lang_col: str = "lang", table_bits: int = 27, hash_bits: int = 64) -> DataFrame:
    """The ``most`` best phrases of every language with their ``rank``, by score,
    then count, then words in byte order. See ``frequent_phrases`` for odd input."""
    scored = score_phrases(frequent_phrases(docs, least, longest, text_col, lang_col, table_bits, hash_bits))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
