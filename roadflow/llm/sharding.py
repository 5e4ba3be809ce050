"""Shards of near equal size that keep documents with similar metadata together."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.session import checkpointed

BINS = 1024
_COORDINATE = (1 << 31) - 1


def _keys(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """``rows`` with one sortable key per dimension, in array ``keys``.

    A key is the dimension scaled to 31 bits, then a hash of all dimensions,
    then one of the row: rows with equal metadata stay side by side, and any
    group of them can still be cut.
    """
    ends = rows.agg(*(f(F.col(d).cast("double")).alias(f"{n}{i}") for i, d in enumerate(dimensions)
                      for n, f in (("low", F.min), ("high", F.max)))).first()
    tie = (F.shiftleft(F.xxhash64(*dimensions).bitwiseAND(0xFFFF), 16)
           .bitwiseOR(F.xxhash64("row").bitwiseAND(0xFFFF)))
    keys = []
    for i, d in enumerate(dimensions):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        at = (F.coalesce(F.col(d).cast("double"), F.lit(low)) - low) / ((high - low) or 1.0) * _COORDINATE
        keys.append(F.shiftleft(at.cast("long"), 32).bitwiseOR(tie))
    return rows.withColumn("keys", F.array(*keys))


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], names))


def _cuts(rows: DataFrame, dims: int, parts: dict[int, int]) -> list[tuple[int, int, int]]:
    """For each node to split: its widest dimension and the key at its weighted median.

    ``parts`` has the number of shards below each node; with an odd number the
    cut is the matching quantile. All nodes of a level are searched at once:
    each pass sums the weights of 1,024 key ranges per node and goes on within
    the range that holds the cut, until that range holds one row's key or
    next to none of the weight.
    """
    found = rows.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        *(f(F.get("keys", F.lit(i))).alias(f"{n}{i}") for i in range(dims) for n, f in (("low", F.min), ("high", F.max)))
    ).collect()
    cuts, open_ = [], {}
    for r in found:
        if parts.get(r.node, 1) > 1:
            dim = max(range(dims), key=lambda i: r[f"high{i}"] - r[f"low{i}"])
            share = (parts[r.node] // 2) / parts[r.node]
            open_[r.node] = (dim, r[f"low{dim}"], r[f"high{dim}"] + 1, share * r.weight, r.weight)
    spark = rows.sparkSession
    while open_:
        ranges = _table(spark, [(node, dim, low, max(1, -(-(high - low) // BINS)), high)
                                for node, (dim, low, high, _, _) in open_.items()],
                        ["node", "dim", "low", "width", "high"])
        sums = (rows.join(F.broadcast(ranges), "node").withColumn("key", F.get("keys", F.col("dim").cast("int")))
                .where("key >= low and key < high").groupBy("node", F.expr("(key - low) div width").alias("bin"))
                .agg(F.sum("weight").alias("weight")).collect())
        for node, (dim, low, high, goal, total) in list(open_.items()):
            width, before = max(1, -(-(high - low) // BINS)), 0
            for bin_, weight in sorted((r.bin, r.weight) for r in sums if r.node == node):
                if before + weight >= goal:
                    break
                before += weight
            start = low + bin_ * width
            if width == 1 or weight <= total * 1e-5:
                # the side of the range that comes nearer to the goal
                cuts.append((node, dim, start if goal - before < before + weight - goal else start + width))
                del open_[node]
            else:
                open_[node] = (dim, start, min(high, start + width), goal - before, total)
    return cuts


def shard(docs: DataFrame, dimensions: list[str], weight: str, shards: int | None = None,
          target_bytes: int | None = None, rows_per_bucket: int = 2000) -> DataFrame:
    """Assign every row of ``docs`` to a shard of near equal total ``weight``.

    A k-d tree over the numeric columns ``dimensions``: all rows are split at
    the weighted median of the dimension in which they spread widest, and so
    on for each half, until there are ``shards`` leaves, or leaves of about
    ``target_bytes``. Rows with equal dimensions stay together unless a cut
    has to go through them to keep the sizes equal.

    Returns the columns of ``docs`` with ``shard`` (from 0) and ``slot``
    (gapless from 0 in each shard), replacing columns of these names. A null
    dimension counts as the smallest value and a null weight as 0. Repeated
    rows are each assigned. An empty table stays empty. Pass ids and metadata
    only: texts would be stored along. At most 1,024 sums per node reach the
    driver at once.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = checkpointed(docs.select(
        F.struct(*(docs[f"`{c}`"] for c in kept)).alias("doc"), F.monotonically_increasing_id().alias("row"),
        F.lit(0).cast("long").alias("node"), F.coalesce(docs[weight].cast("long"), F.lit(0)).alias("weight"),
        *(docs[d].alias(f"d{i}") for i, d in enumerate(dimensions))))
    total = rows.agg(F.sum("weight")).first()[0]
    tree = _keys(rows, [f"d{i}" for i in range(len(dimensions))]).select(
        "doc", "row", "weight", "keys", "node")
    parts = {0: shards or max(1, round((total or 0) / target_bytes))}
    first = {0: 0}  # the first shard below each node
    while total is not None and any(n > 1 for n in parts.values()):
        cuts = _cuts(tree, len(dimensions), parts)
        if not cuts:
            break
        table = _table(docs.sparkSession, cuts, ["node", "dim", "cut"])
        upper = F.coalesce(F.get("keys", F.col("dim").cast("int")) >= F.col("cut"), F.lit(False)).cast("long")
        tree = checkpointed(tree.join(F.broadcast(table), "node", "left").select(
            "doc", "row", "weight", "keys", (2 * F.col("node") + 1 + upper).alias("node")))
        below = {}
        for node, n in parts.items():
            left = n // 2 if n > 1 else n
            below[2 * node + 1], below[2 * node + 2] = left, n - left
            first[2 * node + 1], first[2 * node + 2] = first[node], first[node] + left
        parts = {node: n for node, n in below.items() if n}
    leaves = _table(docs.sparkSession, [(node, first[node]) for node in parts], ["node", "shard"])
    # slots: rows are numbered in small buckets, each after the rows of the buckets before it
    buckets = F.lit(max(1, -(-rows.count() // (rows_per_bucket * len(parts)))))
    placed = checkpointed(tree.join(F.broadcast(leaves), "node").select(
        "doc", "row", "shard", F.pmod(F.xxhash64("row"), buckets).alias("bucket")))
    before = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    numbered = placed.withColumn("at", F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row")))
    return numbered.join(before, ["shard", "bucket"]).select(
        "doc.*", "shard", (F.col("before") + F.col("at") - 1).cast("long").alias("slot"))
