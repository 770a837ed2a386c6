"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Members (``node``) of the components of ``links`` (left, right: long) and their ``root``.

    Each round merges every node into the neighbour that comes first in an order drawn anew,
    and goes on with the links between what remains. Chains shrink by a constant share a
    round as stars do, and no task ever holds a component. The root is some node of the
    component, the same for all its members. Nodes without a link to another have no row.
    """
    links = cut_lineage(links.where("left <> right").select("left", "right").distinct())
    members, turn = None, 0
    while not links.isEmpty():
        turn += 1
        drawn = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("place"), F.col(name).alias("node"))
        both = links.union(links.select("right", "left"))
        parents = both.groupBy("left").agg(F.min(drawn("right")).alias("first"))
        parents = cut_lineage(parents.select(F.col("left").alias("node"), F.least(drawn("left"), "first")["node"].alias("parent")))
        parents = cut_lineage(parents.join(parents.toDF("parent", "above"), "parent").select("node", F.col("above").alias("parent")))
        if members is None:
            members = parents.withColumnRenamed("parent", "root")
        else:
            up = parents.toDF("root", "parent")
            members = members.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        members = cut_lineage(members)
        for side in ("left", "right"):
            links = links.join(parents.toDF(side, f"{side}_up"), side)
        links = cut_lineage(links.where("left_up <> right_up")
                            .select(F.least("left_up", "right_up").alias("left"),
                                    F.greatest("left_up", "right_up").alias("right")).distinct())
    if members is None:
        return links.select(F.col("left").alias("node"), F.col("right").alias("root"))
    return members
