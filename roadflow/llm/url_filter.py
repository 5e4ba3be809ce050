"""Which web addresses to keep: rules for known sites, a character model for the rest.

Two variable-order Markov models are learned, one from accepted and one from
rejected addresses. An address is judged by how much likelier the first model
finds it per character, against a threshold set on addresses kept apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"://([^/?#]*)([^?#]*)"
# Marks around an address; neither occurs in UTF-8 text.
_START, _END = b"\xfe", b"\xff"
# Seven bytes of context and symbol and one for their number fill a 64-bit key.
LONGEST_CONTEXT = 6


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null.

    A rule is a verdict and a pattern such as ``example.com/news/``: it fits
    that host and its subdomains where the path starts with ``/news/``. Of
    equally long rules the first is taken.
    """
    tests = []
    for verdict, pattern in sorted(rules, key=lambda rule: -len(rule[1])):
        site, slash, start = pattern.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        tests.append(F.when(fits, F.struct(F.lit(pattern).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


class _Symbols:
    """Addresses as one row of bytes, with the keys of every symbol in its contexts."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = np.frombuffer(b"".join(_START + t + _END for t in texts), np.uint8).astype(np.uint64)
        self.sizes = np.array([len(t) + 1 for t in texts], np.int64)
        starts = np.cumsum(self.sizes + 1) - (self.sizes + 1)
        place = np.arange(len(joined)) - np.repeat(starts, self.sizes + 1)
        self.at = np.flatnonzero(place > 0)
        self.place = place[self.at]
        self._joined = joined

    def keys(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which symbols have ``order`` predecessors; for these the key with and without the symbol."""
        has = self.place >= order
        at = self.at[has]
        context = np.full(len(at), order + 1, np.uint64)
        for back in range(order, 0, -1):
            context = (context << np.uint64(8)) | self._joined[at - back]
        return has, (context << np.uint64(8)) | self._joined[at], context


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class MarkovModel:
    """Per context length: sorted keys with their counts, and sorted contexts
    with how often and with how many different symbols they were seen."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @staticmethod
    def learn(texts: Sequence[bytes], longest: int = LONGEST_CONTEXT, least_seen: int = 2) -> MarkovModel:
        """A context that was seen less than ``least_seen`` times is left to the shorter one."""
        orders, symbols = [], _Symbols(texts)
        for order in range(longest + 1 if len(texts) else 0):
            _, keys, contexts = symbols.keys(order)
            if not len(keys):
                break
            keys, first, found = np.unique(keys, return_index=True, return_counts=True)
            contexts, own, kinds = np.unique(contexts[first], return_inverse=True, return_counts=True)
            seen = np.bincount(own, found).astype(np.int64)
            kept = seen >= least_seen
            orders.append((keys[kept[own]], found[kept[own]], contexts[kept], seen[kept], kinds[kept]))
        return MarkovModel([o for o in orders if len(o[0])])

    def log_likelihood(self, symbols: _Symbols) -> np.ndarray:
        """Natural logarithm of the probability of each address.

        Every context mixes what followed it with the estimate of the next
        shorter one, which weighs as much as the number of different symbols
        seen there (Witten-Bell smoothing).
        """
        p = np.full(len(symbols.at), 1 / 256)
        for order, (keys, found, contexts, seen, kinds) in enumerate(self.orders):
            has, wanted, around = symbols.keys(order)
            at, known = _look_up(contexts, around)
            rows = np.flatnonzero(has)[known]
            key_at, key_known = _look_up(keys, wanted[known])
            n = np.where(key_known, found[key_at], 0)
            p[rows] = (n + kinds[at[known]] * p[rows]) / (seen[at[known]] + kinds[at[known]])
        return np.add.reduceat(np.log(p), np.cumsum(symbols.sizes) - symbols.sizes)


@dataclass
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """How much likelier an address is among the accepted, per character."""
        if not len(texts):
            return np.zeros(0)
        symbols = _Symbols(texts)
        return (self.accepted.log_likelihood(symbols) - self.rejected.log_likelihood(symbols)) / symbols.sizes


def best_threshold(accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The score that splits both with the least sum of the two error rates; 0 if one is empty."""
    if not len(accepted) or not len(rejected):
        return 0.0
    scores = np.unique(np.concatenate([accepted, rejected]))
    cuts = np.concatenate([scores[:1] - 1, (scores[:-1] + scores[1:]) / 2, scores[-1:] + 1])
    lost = np.searchsorted(np.sort(accepted), cuts) / len(accepted)
    kept = 1 - np.searchsorted(np.sort(rejected), cuts) / len(rejected)
    errors = lost + kept
    best = np.flatnonzero(errors == errors.min())
    return float(cuts[best[len(best) // 2]])


def _sample(addresses: DataFrame, most: int) -> list[bytes]:
    """Up to ``most`` different addresses, those with the smallest hash."""
    hashed = addresses.select("address", F.xxhash64("address").alias("h"))
    # hashes are spread evenly: four times the share needed leaves room for the error of the estimate
    size = hashed.agg(F.approx_count_distinct("h").alias("n"))
    low = hashed.where((F.col("h") / F.lit(2.0 ** 64) + 0.5) * size.scalar() <= 4 * most)
    return [r["address"].encode() for r in low.distinct().orderBy("h", "address").limit(most).collect()]


def fit(labelled: DataFrame, address_col: str = "address", verdict_col: str = "verdict",
        most: int = 20_000, calibrated_on: int = 4) -> UrlModel:
    """Learn from addresses (host and path) with the verdict ``allow`` or ``block``.

    The driver takes at most ``most`` different addresses of each verdict. One
    in ``calibrated_on`` only helps to set the threshold. Without addresses of
    one verdict, its model finds every character equally likely.
    """
    models, apart = [], []
    for verdict in (ALLOW, BLOCK):
        texts = _sample(labelled.where(F.col(verdict_col) == verdict).select(
            F.col(address_col).alias("address")).where("address is not null"), most)
        models.append(MarkovModel.learn([t for i, t in enumerate(texts) if i % calibrated_on]))
        apart.append(texts[::calibrated_on])
    model = UrlModel(*models)
    model.threshold = best_threshold(model.scores(apart[0]), model.scores(apart[1]))
    return model


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
          most: int = 20_000) -> DataFrame:
    """``allow`` or ``block`` for every address: by rule, else by a model learned from the ruled ones.

    Returns ``id_col``, ``host``, ``path``, the ``rule`` that fits (else null),
    ``verdict`` and ``score``, the difference in log-likelihood per character
    less the model's threshold; from 0 on the model allows. A null url or one
    without ``://`` has neither host nor path, fits no rule and is judged as an
    empty text. If no address fits a rule, nothing is learned and all are
    allowed. Repeated rows get equal results. Other columns aren't read.
    """
    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    address = F.concat("host", "path")
    model = fit(ruled.where("found is not null").select(address.alias("address"), "found.verdict"), most=most)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.cast(pa.binary()).to_pylist()) - model.threshold)

    return ruled.withColumn("score", score(address)).select(
        id_col, "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("score") >= 0, ALLOW).otherwise(BLOCK)).alias("verdict"), "score")
