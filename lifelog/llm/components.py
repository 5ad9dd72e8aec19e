"""Connected components of a graph, as DataFrame joins and minima.

Each round every node joins the first of its neighbours and itself, and the graph
shrinks to the chosen nodes. The first two rounds go by node number, which gathers
all nodes linked to one smaller node at once. Later rounds draw an order anew, by
which a constant share of the nodes goes each time, whatever the shape. Nodes with
very many links are no burden: minima are taken before rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelog.llm.common import materialise


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); equal roots mean connected."""
    links, levels = materialise(links.select("a", "b").where("a <> b")), []
    while not links.isEmpty():
        order = F.col if len(levels) < 2 else lambda node: F.xxhash64(node, F.lit(len(levels)))
        rank = lambda node: F.struct(order(node).alias("rank"), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        chosen = materialise(first.select(F.col("a").alias("node"), F.least(rank("a"), "other")["node"].alias("root")))
        levels.append(chosen)
        for end in ("a", "b"):
            links = links.join(chosen.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = materialise(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = levels[0]
    for level in levels[1:]:
        later = level.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
