"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored


def components(edges: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """The smallest node that each node can reach, for every node with an edge.

    Returns (node, component).  Nodes can be of any orderable type.  Edges
    may repeat, point either way or join a node to itself; those with a null end
    are left out.

    Each round hangs every node's larger neighbours on its smallest one, then
    the rest likewise.  Rounds grow with the logarithm of the number of nodes,
    and a node with very many neighbours is only ever aggregated or joined, never gathered.
    """
    ends = edges.select(F.col(source).alias("a"), F.col(target).alias("b")).where("a is not null and b is not null")
    own = ends.where("a = b")
    links = stored(ends.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        links = stored(small.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                       .where("high != low").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state:
            break
        state = now
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    found = links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
    return found.unionByName(own.select(F.col("a").alias("node"), F.col("a").alias("component"))
                             .distinct().join(found, "node", "left_anti"))
