"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b``. Each round gives a node the smallest
    label among its neighbours, then the label of that label, so that chains
    halve in length. Every round is written to the shared folder, which cuts
    the lineage and survives lost executors; only a count returns to the driver.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.where("a <> b").distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
     .select("node", F.least("node", "near").alias("component"), F.lit(True).alias("moved"))
     .write.parquet(f"{folder}/0"))
    turn = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{turn}")
        if not labels.where("moved").limit(1).count():
            return labels.select("node", "component")
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", F.col("component").alias("was"),
                         F.least("component", "near").alias("via")))
        roots = labels.select(F.col("node").alias("via"), F.col("component").alias("root"))
        turn += 1
        (lower.join(roots, "via")
         .select("node", F.least("via", "root").alias("component"),
                 (F.least("via", "root") < F.col("was")).alias("moved"))
         .write.parquet(f"{folder}/{turn}"))
