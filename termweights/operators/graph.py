"""Connected components of an undirected graph held as an edge DataFrame.

Each round rewires every vertex to the smallest vertex it can see (a large
star, then a small star), so a chain of n vertices collapses in about log(n)
rounds rather than n. Every round is written to the shared folder and read
back: the lineage never grows with the rounds, and a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a vertex is linked to the vertex's smallest neighbour."""
    both = edges.union(edges.select("dst", "src")).toDF("at", "near")
    least = both.groupBy("at").agg(F.min("near").alias("near")).select("at", F.least("at", "near").alias("to"))
    return both.where("near > at").join(least, "at").select(F.col("near").alias("src"), F.col("to").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every smaller neighbour of a vertex, and the vertex, are linked to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("to"))
    rewired = edges.join(least, "src").where("dst > to").select(F.col("dst").alias("src"), F.col("to").alias("dst"))
    return rewired.union(least).distinct()


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges`` (columns ``src``, ``dst``).

    ``component`` is the smallest vertex that can be reached. Edges with a
    null end are ignored, and a vertex linked only to itself is its own
    component. ``work_dir`` must not exist yet.
    """
    spark = edges.sparkSession
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    edges.write.parquet(f"{work_dir}/edges")
    edges = spark.read.parquet(f"{work_dir}/edges")
    vertices = edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()
    stars = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    before, step = None, 0
    while True:
        path = f"{work_dir}/stars-{step:04d}"
        (stars if before is None else _small_star(_large_star(stars))).write.parquet(path)
        stars = spark.read.parquet(path)
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or state[0] == 0:
            break
        before, step = state, step + 1
    roots = stars.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    return vertices.join(roots, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))
