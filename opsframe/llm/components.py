"""Connected components of a link table, as joins and aggregates over checkpointed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it is connected to.

    Returns ``(node, root)``, one row per node that has a link. Node keys may have any type with an order.
    Each pass hooks a node's current root onto the smallest root among its neighbours and then halves
    all paths, so long chains need about the logarithm of their length in passes. Labels and links stay
    in checkpointed tables: nothing is collected, and joins on popular roots can be split by adaptive execution.
    """
    work_dir(links.sparkSession)
    # Both directions come from one computation of the links: a second one may bring other links between the same nodes.
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = links.select(both.alias("edge")).select("edge.*").distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        offers = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("root").alias("offer"))
        hooks = (
            labels.join(offers, labels.node == offers.a)
            .filter(F.col("offer") < F.col("root"))
            .select(F.explode(F.array("node", "root")).alias("node"), "offer")
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        hooked = (
            labels.join(hooks, "node", "left")
            .select("node", F.least("root", F.coalesce("offer", "root")).alias("root"), F.col("offer").isNotNull().alias("moved"))
            .checkpoint()
        )
        if hooked.filter("moved").isEmpty():
            return hooked.select("node", "root")
        above = hooked.select(F.col("node").alias("root"), F.col("root").alias("above"))
        labels = hooked.join(above, "root").select("node", F.col("above").alias("root")).checkpoint()
