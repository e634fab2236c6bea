"""Connected components of a graph given as a table of links.

Every round, each node picks the neighbour (or itself) that comes first in a
random order, and the links are rewritten between the picks. About half of
the nodes vanish per round, whatever the graph's shape, so a long chain takes
as few rounds as a star. Picks are aggregated before the shuffle, which keeps
a node with very many links from filling one task. No links leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.workspace import materialize


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (columns ``a`` and ``b``).

    Nodes of one component, and only those, share a root, which is one of
    them. Links from a node to itself are ignored. Each round is written to
    ``work_dir``, a new folder that all executors share.
    """
    links = materialize(links.where("a != b").select("a", "b").distinct(), f"{work_dir}/links-0")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        n = len(rounds) + 1
        first = F.min(F.struct(F.xxhash64("b", F.lit(n)).alias("place"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", F.lit(n)).alias("place"), F.col("a").alias("node"))
        both = links.union(links.select("b", "a"))
        picks = materialize(
            both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["node"].alias("pick")),
            f"{work_dir}/picks-{n}",
        )
        rounds.append(picks)
        links = materialize(
            links.join(picks.select(F.col("node").alias("a"), F.col("pick").alias("to_a")), "a")
            .join(picks.select(F.col("node").alias("b"), F.col("pick").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            f"{work_dir}/links-{n}",
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[-1].select("node", F.col("pick").alias("root"))
    for picks in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("pick"), "root")
        roots = picks.join(later, "pick", "left").select("node", F.coalesce("root", "pick").alias("root"))
    return materialize(roots, f"{work_dir}/roots")
