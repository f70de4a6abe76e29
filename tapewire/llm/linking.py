"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewire.plans.storage import checkpoint


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links(a, b)``: the smallest node it can reach.

    Every node starts with the smallest node it is linked to.  In each pass a
    node takes the smallest label among its own and its neighbours', then jumps
    to that label's own label, which halves the way to the root.  The passes end
    when no node disagrees with a neighbour.  All tables stay distributed; each
    pass is stored, so a lost executor repeats one pass at most.
    """
    both = checkpoint(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        heard = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "root")
        votes = checkpoint(
            heard.union(labels).groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other"))
        )
        if votes.where("root < other").isEmpty():
            return votes.select("node", "root")
        ahead = votes.select(F.col("node").alias("at"), F.col("root").alias("next"))
        labels = checkpoint(votes.join(ahead, votes.root == ahead.at).select("node", F.col("next").alias("root")))
