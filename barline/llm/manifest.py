"""A manifest of a table: Merkle trees over its rows, with a proof for each row.

Every row has a digest. The rows of a group (a language, say) are the leaves of one tree, and
the roots of the groups' trees are the leaves of a last one, whose root stands for the table. A
row's proof is the digests beside its path to that root: whoever holds the root can check the
row without the rest of the table.

A level of all trees is one join of its nodes with themselves: a node's place says where its
siblings are (the place with the last bit flipped in binary trees, the other slots of its run
in wider ones), and the node in slot 0 of each run makes the parent. Every level is written, so
a lost executor costs one level. Places are dealt by a range partitioning, so one large group
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from barline.session import run_path, write_table

SMALL_LEVEL = 4096  # nodes; a level of no more is broadcast with its proofs


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else as its length in bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda s: F.array(s.before, s.after))), "")
                  .cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to along a proof."""
    return F.aggregate(proof, leaf, lambda below, s: F.sha2(F.concat(s.before, below, s.after).cast("binary"), 256))


def _placed(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int, int, int]:
    """Leaves with their place in their tree and its size; rows, trees and the largest size."""
    spark = leaves.sparkSession
    # written before and after the range partitioning, which reads its input twice
    leaves = write_table(leaves, run_path(spark, "leaves"))
    keys = ["tree", *order, "digest"]
    rows = write_table(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("row", F.monotonically_increasing_id()), run_path(spark, "ordered_leaves"))
    part = F.shiftright("row", 33)  # the number of the task that wrote the row
    before = W.partitionBy("tree").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    parts = write_table(parts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(W.partitionBy("tree")).alias("size"), "n"), run_path(spark, "leaf_counts"))
    rows_in_all, trees, largest = parts.agg(F.sum("n"), F.count_distinct("tree"), F.max("size")).first()
    placed = rows.withColumn("part", part).join(parts.drop("n"), ["tree", "part"])
    return (placed.withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift"),
            rows_in_all or 0, trees, largest or 0)


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes (tree, size, at, digest) with the digests before and after them in their run."""
    slot = F.pmod("at", F.lit(width))
    out = nodes.withColumn("siblings", F.array().cast("array<struct<at:bigint,digest:string>>"))
    for shift in range(1, width):
        sibling = F.col("at").bitwiseXOR(F.lit(1)) if width == 2 else F.col("at") - slot + F.pmod(slot + shift, F.lit(width))
        other = nodes.select(F.col("tree").alias("its_tree"), F.col("at").alias("its_at"), F.col("digest").alias("its"))
        out = (out.join(other, (F.col("tree") == F.col("its_tree")) & (sibling == F.col("its_at")), "left")
               .withColumn("siblings", F.when(F.col("its").isNull(), F.col("siblings")).otherwise(
                   F.array_append("siblings", F.struct(F.col("its_at").alias("at"), F.col("its").alias("digest")))))
               .drop("its_tree", "its_at", "its"))

    def beside(wanted):
        return F.array_join(F.transform(F.filter(F.array_sort("siblings"), wanted), lambda s: s.digest), "")
    return (out.withColumns({"before": beside(lambda s: s.at < F.col("at")), "after": beside(lambda s: s.at > F.col("at"))})
            .drop("siblings"))


def _prove(leaves: DataFrame, order: Sequence[str], width: int) -> tuple[DataFrame, DataFrame]:
    """The leaves (tree, digest and others) with their proofs, and each tree's root."""
    spark = leaves.sparkSession
    nodes, rows, trees, size = _placed(leaves, order)
    levels, run = [], F.expr(f"at div {width}")
    while True:
        levels.append(write_table(_with_siblings(nodes, width), run_path(spark, "level")))
        if size <= width:
            break
        size = -(-size // width)
        nodes = _parents(levels[-1], width)
    lone = levels[0].where("size = 1").select("tree", F.col("digest").alias("root"))
    roots = lone
    for level in levels:
        roots = roots.union(_parents(level.where(F.col("size") <= width), width).select("tree", "digest"))

    step = F.struct("before", "after")
    proofs = None
    for depth in reversed(range(len(levels))):
        here = levels[depth].withColumn("proof", F.when(F.col("size") > 1, F.array(step)).otherwise(
            F.array().cast("array<struct<before:string,after:string>>"))).drop("before", "after")
        if depth:
            here = here.select("tree", "at", "proof")
        if proofs is not None:
            above = proofs.select(F.col("tree").alias("its_tree"), F.col("at").alias("its_at"), F.col("proof").alias("rest"))
            if rows // width ** (depth + 1) + trees <= SMALL_LEVEL:
                above = F.broadcast(above)
            here = (here.join(above, (F.col("tree") == F.col("its_tree")) & (run == F.col("its_at")), "left")
                    .withColumn("proof", F.when(F.col("rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "rest")))
                    .drop("its_tree", "its_at", "rest"))
        proofs = here
    return proofs.drop("at", "size"), roots


def _parents(level: DataFrame, width: int) -> DataFrame:
    """The nodes above a level; trees that have reached their root have none."""
    return level.where((F.col("size") > 1) & (F.pmod("at", F.lit(width)) == 0)).select(
        "tree", F.expr(f"(size + {width - 1}) div {width} as size"), F.expr(f"at div {width} as at"),
        F.sha2(F.concat("digest", "after").cast("binary"), 256).alias("digest"))


def merkle_manifest(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id",
                    group_column: str = "lang", width: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """``id, leaf, subroot, root, proof`` for every row of ``docs``, and the columns in ``keep``.

    leaf is the digest of ``columns``; subroot is the root over the rows of the same group, in
    the order of their ids, and root the one over all groups in byte order. proof holds the
    digests before and after each node on the way up; ``folded_root`` follows it. ``width`` nodes
    make a parent; the last of a level may have fewer, even one.

    Null ids and groups come first, and rows with one id go by their digest. Repeated rows each
    have a leaf. An empty table gives an empty manifest. Texts of any length are hashed whole.
    """
    if width < 2:
        raise ValueError(f"a parent needs at least two nodes, not {width}")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    rows, subroots = _prove(leaves, ["id"], width)
    groups, top = _prove(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                         F.col("root").alias("digest")), ["group"], width)
    root = top.first()
    groups = write_table(groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"),
                                       F.col("proof").alias("rest")), run_path(docs.sparkSession, "subroots"))
    return rows.join(groups, "tree").select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot",
        F.lit(root.root if root else None).cast("string").alias("root"),
        F.concat("proof", "rest").alias("proof"), *[F.col("kept").getField(c).alias(c) for c in keep])
