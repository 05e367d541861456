"""Connected components of an edge table, by the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """(node, comp) for every node of ``edges`` (a, b): comp is the smallest node it reaches.

    Each step gives a node the smallest label among itself and its neighbours, then
    that label's own label, so labels travel twice as far every time. Every step is
    written to the shared folder; nothing is collected but the number of changes.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(both.distinct(), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("comp")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("comp").alias("near"))
        step = labels.join(near, "node").select("node", F.col("comp").alias("old"), F.least("comp", "near").alias("comp"))
        jump = labels.select(F.col("node").alias("comp"), F.col("comp").alias("further"))
        step = stage(step.join(jump, "comp").select("node", "old", F.least("comp", "further").alias("comp")), "labels")
        labels = step.select("node", "comp")
        if step.where("comp < old").isEmpty():
            return labels
