"""Connected components of a graph held as DataFrames.

Each node starts with its own label; every round sends each node's label
across its edges, keeps the minimum per node, then shortcuts every label to
its own node's label (pointer jumping), which shrinks the number of rounds
from the graph's diameter to about its logarithm.  Each round is
checkpointed to the reliable checkpoint folder, so lineage stays short and a
lost executor recomputes one round at most.  Groups are linked through their
own node (a coalition, a candidacy row) rather than by emitting every pair
inside a group, so edges grow linearly with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votestar.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Minimum label reachable from every node.

    ``nodes``: columns ``node`` and an orderable ``label`` (null labels are
    ignored by the minimum, so helper nodes may carry none).  ``edges``:
    columns ``src`` and ``dst``, treated as undirected.  Returns ``node``,
    ``label``.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    links = (edges.select("src", "dst")
             .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .distinct().checkpoint(eager=True))
    label_type = dict(nodes.dtypes)["label"]
    endpoints = links.select(F.col("src").alias("node"), F.lit(None).cast(label_type).alias("label"))
    labels = (nodes.select("node", "label").unionByName(endpoints)
              .groupBy("node").agg(F.min("label").alias("label")).checkpoint(eager=True))
    while True:  # labels only shrink, so this ends
        sent = (links.join(labels.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node"), "label"))
        merged = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the node named by the label, when
        # labels are node names themselves (same type), else keep as is.
        if dict(merged.dtypes)["label"] == dict(merged.dtypes)["node"]:
            hop = merged.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
            merged = (merged.join(hop, "label", "left")
                      .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label")))
        merged = merged.checkpoint(eager=True)
        changed = (merged.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(~F.col("label").eqNullSafe(F.col("_old"))).limit(1).count())
        labels = merged
        if changed == 0:
            return labels
