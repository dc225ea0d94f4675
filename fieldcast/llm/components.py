"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.session import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every id in the
    links ``a``, ``b``.

    Each round gives every id the smallest label among its neighbours and then its label's own
    label, so that long chains shorten quickly. Rounds are written to the shared folder, and
    nothing but the number of changed labels comes to the driver."""
    both = write_table(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = write_table(both.groupBy(F.col("a").alias("id"))
                         .agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("label"))
        further = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        labels = write_table(lower.join(further, "label").select(
            "id", F.least("label", "further").alias("component"),
            (F.least("label", "further") < F.col("old")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
        labels = labels.drop("changed")
