"""The monitor network implied by vehicle movements.

Both analyses iterate over the transition graph (one node per monitor, one
edge per observed move), which is tiny next to the passages it comes from.
Intermediate results are kept in the shared checkpoint folder, so plans and
lineage stay short and a lost executor only repeats the last steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.components import connected_components
from roadflow.session import checkpointed

STEPS_PER_CHECK = 4


def transition_rank(transitions: DataFrame, damping: float = 0.85, tol: float = 5e-5) -> DataFrame:
    """Long-run share of a random walk that follows the observed transition
    rates, jumps to a uniformly chosen monitor with probability 1 - damping,
    and jumps uniformly from monitors with no way out (PageRank).

    Solved as the linear system ``x = A x + b`` with ``A = damping * P^T``
    and ``b = (1 - damping) / M``, normalised to sum 1 at the end; that system
    has the same solution as the walk. Each step is one sparse product. The
    first ``x`` has sum 1 like the result, and steps keep that sum, so a
    well-connected network settles much faster than ``damping^k``.

    The change of the last step is measured every few steps. What is still
    missing is at most ``damping / (1 - damping)`` times that change, and no
    score is below ``b``, which tells when every score is within ``tol`` of
    its value.
    """
    moves = checkpointed(transitions.select(F.col("from_monitor").alias("src"), F.col("to_monitor").alias("monitor_id"),
                                            (F.lit(damping) * F.col("rate")).alias("w"), F.lit(0.0).alias("own")))
    nodes = checkpointed(moves.select(F.col("src").alias("monitor_id")).union(moves.select("monitor_id")).distinct())
    m = nodes.count()
    if m == 0:
        return nodes.withColumn("score", F.lit(0.0))
    # an edge of each monitor to itself carries its last value along and keeps monitors that nobody drives to
    edges = checkpointed(moves.union(nodes.select(F.col("monitor_id").alias("src"), "monitor_id", F.lit(0.0), F.lit(1.0))))
    jump = (1 - damping) / m
    x = nodes.select(F.col("monitor_id").alias("src"), F.lit(1.0 / m).alias("x"))
    missing = 1.0
    while missing > tol * jump:
        for _ in range(STEPS_PER_CHECK):
            x = (x.select("src", "x").join(edges, "src").groupBy(F.col("monitor_id").alias("src"))
                 .agg((F.sum(F.col("x") * F.col("w")) + jump).alias("x"), F.sum(F.col("x") * F.col("own")).alias("before")))
        x = checkpointed(x)
        change = x.agg(F.sum(F.abs(F.col("x") - F.col("before")))).first()[0]
        missing = change * damping / (1 - damping)
    return x.select(F.col("src").alias("monitor_id"), (F.col("x") / x.agg(F.sum("x")).scalar()).alias("score"))


def connected_groups(transitions: DataFrame) -> DataFrame:
    """Each monitor's group: the smallest monitor id reachable over moves in
    either direction."""
    links = transitions.select(F.col("from_monitor").alias("src"), F.col("to_monitor").alias("dst"))
    return connected_components(links).select(F.col("node").alias("monitor_id"), F.col("component").alias("group_id"))
