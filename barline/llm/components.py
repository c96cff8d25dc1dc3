"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.session import drop_table, run_path, write_table


def _hang_on_smallest(edges: DataFrame, near: DataFrame, at: str) -> DataFrame:
    """Hang the neighbours in ``near`` (u, v) of each node on its smallest neighbour or itself.

    The smallest neighbours are written to ``at``.
    """
    least = write_table(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("root")), at)
    return near.join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that has an edge; root is the smallest node it reaches.

    ``edges`` has two columns of one orderable type; direction, repeats and self-loops don't
    matter. Each pass first hangs the larger, then the smaller neighbours of every node on its
    smallest one, until nothing changes; the number of passes grows with the logarithm of the
    longest path. Every pass is written to the shared folder, so a lost executor costs one pass.
    A node with very many neighbours only meets an aggregation with map-side sums, and a join
    with its written result, which Spark can split.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    at = run_path(spark, "edges")
    now = write_table(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where("u <> v").distinct(), at)
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        half_way, before, at = run_path(spark, "edges"), at, run_path(spark, "edges")
        least = [run_path(spark, "least"), run_path(spark, "least")]
        large = write_table(_hang_on_smallest(both, both.where("v > u"), least[0]).where("u <> v").distinct(), half_way)
        small = _hang_on_smallest(large, large, least[1]).union(
            large.groupBy("u").agg(F.min("v").alias("v")))
        now = write_table(small.where("u <> v").distinct(), at)
        for written in (half_way, before, *least):
            drop_table(spark, written)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
