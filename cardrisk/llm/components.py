"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import run_dir, staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``u``, ``v``) with the smallest node it can reach.

    Returns ``node`` and ``component``. Links are rewired in turns: each node
    first hands its larger neighbours, then its smaller ones, to the smallest
    node it knows, until every node points at its component. The number of turns
    grows with the logarithm of the longest chain, and the number of links never
    grows. Each turn is written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession

    def rewired(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("u", "v")
        if larger:
            both = both.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        joined = both.join(least, "u")
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")) if larger else (
            joined.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select("u", F.col("least").alias("v"))))
        return moved.where("u > v").distinct()

    def turn(edges: DataFrame) -> DataFrame:
        return staged(rewired(rewired(edges, larger=True), larger=False), run_dir(spark, "links"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = staged(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u > v").distinct(), run_dir(spark, "links"))
    before, now = None, state(edges)
    while now != before:
        edges = turn(edges)
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
