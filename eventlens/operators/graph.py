"""Graph reports on event networks: influence ranking and connected communities.

Both run as iterative DataFrame jobs: each round is a join of the current
values with the edge table and an aggregate by node. Values are written to the
shared checkpoint folder between rounds, which cuts the lineage so a lost
executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.workdir import ensure_checkpoint_dir, stored

CHECKPOINT_EVERY = 5


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
) -> DataFrame:
    """Weighted PageRank of a directed graph ``(src, dst, weight)``; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
    + sum over nodes u without out-edges of rank(u) / N). Iterates until the
    total absolute change over one round is below ``tol`` (checked every
    ``CHECKPOINT_EVERY`` rounds, when the ranks are checkpointed anyway).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    sinks = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti")
    nodes = nodes.checkpoint()
    sinks = sinks.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("rank"))

    def sink_mass(r: DataFrame) -> float:
        return r.join(sinks, "node", "left_semi").agg(F.sum("rank")).first()[0] or 0.0

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).cache()
    dangling = sink_mass(ranks)
    for i in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        new = nodes.join(flow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank")
        ).cache()
        dangling = sink_mass(new)
        done = False
        if i % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            change = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            cut = new.checkpoint()
            new.unpersist()
            new = cut
            done = change < tol
        ranks.unpersist()
        ranks = new
        if done:
            return ranks
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node label reachable from each node over undirected ``(a, b)`` edges.

    Each round links the larger neighbours of every node to the smallest node
    around it, then does the same with its smaller neighbours. Trees flatten
    into stars around their smallest node, so that rounds grow with the
    logarithm of the longest path. Rounds end when the edges no longer change.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    stars = stored(edges.where(F.col("a") != F.col("b")).select(high, low).distinct(), "components")
    before = None
    while (now := tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        large = stored(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b")
        stars = stored(small.union(least.select("a", F.col("to").alias("b"))).distinct(), "components")
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
