"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import written_table


def components(links: DataFrame) -> DataFrame:
    """``id, component``: for every id in ``links`` (``a, b``) the smallest id it is linked with.

    Every id takes the smallest label among its neighbours, then the label of its
    label, until nothing changes. Labels and links stay in tables; only the
    number of changes reaches the program. No links give no rows.
    """
    both = written_table(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written_table(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        lower = written_table(labels.join(near, F.col("id") == F.col("a")).select(
            "id", "component", F.least("component", "near").alias("lower")), "labels")
        target = lower.select(F.col("id").alias("target"), F.col("lower").alias("lowest"))
        new = written_table(lower.join(target, F.col("lower") == F.col("target")).select(
            "id", F.least("lower", "lowest").alias("component"), F.col("component").alias("old")), "labels")
        if new.where("component <> old").isEmpty():
            return new.select("id", "component")
        labels = new.select("id", "component")
