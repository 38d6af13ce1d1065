"""Connected components of a graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (a, b): the smallest id that links lead to.

    Each round gives every node the smallest label around it and then follows the
    label once more, so labels travel twice as far each time.  Rounds go on until
    nothing changes.  Labels are counted in the tasks first, so a node with very many
    links is no burden, and each round is a checkpoint.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        nearer = labels.join(near, "id").select("id", F.least("component", "near").alias("component"),
                                                F.col("component").alias("was"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        updated = (nearer.join(jump, "component", "left")
                   .select("id", F.coalesce("further", "component").alias("component"), "was").checkpoint())
        changed = updated.where("component <> was").limit(1).count()
        labels = updated.drop("was")
        if not changed:
            return labels
