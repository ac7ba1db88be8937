"""Connected components of an undirected graph held as a table of edges.

Large-star and small-star steps alternate: each hangs the neighbours of every
node on the smallest node it knows, until every component is a star around its
smallest node. Long chains shorten quickly, minima are aggregated before the
shuffle, and no neighbourhood is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recordflow.session import checkpoint_root

#: Edges that one task works on. A graph shrinks to a few edges long before its last step, and
#: so do the tasks, whose shuffle files would otherwise outweigh the edges in them.
EDGES_PER_TASK = 500_000


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """``edges`` lead from the larger to the smaller node."""
    least = edges.groupBy("src").agg(F.min("dst").alias("m"))
    moved = edges.join(least, "src").where("dst <> m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(least.select("src", F.col("m").alias("dst"))).coalesce(tasks).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with an edge.

    Edges may repeat and lead either way; those with a NULL end or to the node
    itself are ignored. Each step is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    stars = (edges.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct().checkpoint())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state or not now[0]:
            break
        state = now
        tasks = 1 + now[0] // EDGES_PER_TASK
        stars = _small_star(_large_star(stars.coalesce(tasks)).coalesce(tasks), tasks).coalesce(tasks).checkpoint()
    roots = stars.select("dst").distinct().select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
