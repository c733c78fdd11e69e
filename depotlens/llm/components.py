"""Connected components of a large graph by joins on its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``), as ``node, component``.

    A component is named by its smallest node.  In each pass every node takes
    the smallest name among its neighbours, and then the name that this one
    has itself, which about halves the remaining distances; passes end when no
    name changes.  Self-loops and repeated edges are allowed.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    both = stored(both.toDF("node", "other").distinct(), "links")
    names = stored(
        both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components"
    )
    while True:
        near = names.toDF("other", "near")
        seen = both.join(near, "other").groupBy("node").agg(F.min("near").alias("near"))
        nearest = names.join(seen, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = names.toDF("component", "jump")
        renamed = stored(
            nearest.join(jump, "component", "left").select(
                "node", "old", F.least("component", "jump").alias("component")
            ),
            "components",
        )
        names = renamed.select("node", "component")
        if renamed.where("component < old").isEmpty():
            return names
