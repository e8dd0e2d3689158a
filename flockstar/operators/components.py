"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.operators.staging import stage


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least of them.

    With ``both_ways`` a node looks at all its neighbours and relinks the
    greater ones; otherwise it looks at the lesser ones and relinks them and itself.
    The least is found by a grouped minimum, which is combined before the
    shuffle, so a node with very many neighbours costs no more than others.
    """
    near = edges.select("node", "low")
    if both_ways:
        near = near.union(edges.select("low", "node"))
    least = near.groupBy("node").agg(F.min("low").alias("least")).select(
        F.col("node").alias("hub"), F.least("node", "least").alias("least"))
    joined = near.join(least, near["node"] == least["hub"])
    if both_ways:
        out = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        out = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).union(
            least.select(F.col("hub").alias("node"), F.col("least").alias("low")))
    return out.where("node > low").distinct()


def components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node that is not its component's least.

    ``edges`` has two columns of one orderable type, in any direction.  Each
    round replaces edges by edges to lesser nodes until every component is a
    star; rounds grow with the logarithm of the longest path.  Each round is
    written to the shared scratch folder.
    """
    a, b = edges.columns
    current = stage(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), purpose)
    mark = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")),
                            F.count_distinct("node")).first()
        if state[0] == 0 or tuple(state) == mark:
            return current.select("node", F.col("low").alias("component"))
        mark = tuple(state)
        current = stage(_toward_least(_toward_least(current, True), False), purpose)
