"""Connected components of a large, sparse set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For ``links`` with ids ``a`` and ``b``: every linked id as ``node`` and the smallest id it reaches.

    Each round, every node joins its smallest neighbour and the links are redrawn between what the
    nodes became, so the number of links falls fast even for stars and long chains. Rounds are stored.
    """
    links = materialize(links.where("a <> b").distinct(), "links")
    labels = materialize(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                         .withColumn("component", F.col("node")), "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = materialize(both.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("least"))
                           .select("component", F.least("component", "least").alias("next")), "component-steps")
        labels = materialize(labels.join(step, "component", "left")
                             .select("node", F.coalesce("next", "component").alias("component")), "components")
        links = materialize(
            links.join(step.toDF("a", "next_a"), "a").join(step.toDF("b", "next_b"), "b")
            .select(F.col("next_a").alias("a"), F.col("next_b").alias("b")).where("a <> b").distinct(), "links")
    return labels
