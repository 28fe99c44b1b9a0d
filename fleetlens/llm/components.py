"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that has a link to another: the columns
    ``id`` and ``component``, its smallest id.

    ``links`` has the columns ``a`` and ``b``. In every round each id takes the
    smallest component among its neighbours, and then the component of that id,
    so names travel twice as far each time. Each round is checkpointed.
    """
    pairs = links.where("a <> b").select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other"))
    )).alias("pair")).select("pair.*").distinct().checkpoint()
    labels = pairs.groupBy("id").agg(F.least("id", F.min("other")).alias("component")).checkpoint()
    while True:
        near = pairs.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(F.min("component").alias("near"))
        lowest = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lowest"))
        above = labels.select(F.col("id").alias("lowest"), F.col("component").alias("above"))
        moved = lowest.join(above, "lowest").select("id", "above", (F.col("above") < F.col("component")).alias("moved")).checkpoint()
        labels = moved.select("id", F.col("above").alias("component"))
        if moved.where("moved").isEmpty():
            return labels
