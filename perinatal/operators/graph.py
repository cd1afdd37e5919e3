"""Connected components over a bipartite (node, shared value) relation.

Two nodes are connected when they share any value. Rather than forming all node
pairs of a value (quadratic for a popular value), labels propagate through the
values: each round gives every value the least label of its nodes and every node
the least label of its values, then every node takes over its label's own label.
That last step halves the distances, so the rounds grow with the logarithm of the
longest chain. The minima are computed partially per partition, so a value shared
by a third of all nodes is no hot spot. Each round's labels are written to the
shared work folder, and rounds go on until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.session import new_work_path


def connected_components(edges: DataFrame, node: str, value: str) -> DataFrame:
    """Label each node with the least node id of its connected component.

    ``edges`` has one row per (node, value) link; nodes must be orderable ids, and
    rows with a null on either side link nothing. Returns (node, group_id).
    """
    spark = edges.sparkSession
    path = new_work_path(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    links = edges.select(F.col(node).alias("n"), F.col(value).alias("v")).dropna().distinct()
    links = written(links, "links")
    labels = links.groupBy("n").agg(F.min("n").alias("label"), F.lit(True).alias("changed"))
    changed, step = True, 0
    while changed:
        value_labels = links.join(labels, "n").groupBy("v").agg(F.min("label").alias("label"))
        near = links.join(value_labels, "v").groupBy("n").agg(F.min("label").alias("near"))
        far = near.select(F.col("n").alias("near"), F.col("near").alias("far"))
        new = near.join(far, "near").join(labels.select("n", "label"), "n")
        labels = written(new.select("n", F.col("far").alias("label"), (F.col("far") != F.col("label")).alias("changed")), f"labels-{step}")
        changed, step = not labels.where("changed").isEmpty(), step + 1
    return labels.select(F.col("n").alias(node), F.col("label").alias("group_id"))
