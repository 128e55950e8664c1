"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalink.sinks.lake import materialize


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label``, the smallest node it is linked to by any path.

    ``links`` has bigint columns ``a`` and ``b``.  In each round a node takes the
    least label among its own and its neighbours', then that label's own label,
    so distances shrink by half or more.  Rounds end when the labels' sum, which
    only ever falls, stays.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "links")
    labels, before = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), None
    labels = labels.select("node", F.least("node", "label").alias("label"))
    while True:
        labels = materialize(labels, "labels")
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        heard = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        least = labels.unionByName(heard).groupBy("node").agg(F.min("label").alias("label"))
        over = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = least.join(over, "label").select("node", F.least("label", "next").alias("label"))
