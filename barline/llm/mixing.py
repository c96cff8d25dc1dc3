"""Mix sources to target weights by repeating documents.

Words are counted for each source. A source's target is its share of the mix by weight, at most
``max_repeats`` times its own words; what is over goes to the other sources by weight. With
rate = target / words, each of its documents is taken floor(rate) times, and once more with a
probability equal to the rest. The draw is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from barline.session import run_path, write_table

WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source, weight``: the weights repeat over the sources by code point, null last."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sources.select("source").distinct()
            .select("source", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)).alias("weight")))


def source_targets(sizes: DataFrame, weights: DataFrame | Sequence[float], total_share: float = 1.0,
                   max_repeats: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from document sizes (source, size).

    ``weights`` is a table ``source, weight`` (a source without a weight gets nothing) or a
    sequence for ``cyclic_weights``. The mix has ``total_share`` times the words of all sources,
    less if every source reaches its limit. The table of sources, one row each, is the only thing
    that one task sees whole.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if not isinstance(weights, DataFrame):
        sums = write_table(sums, run_path(sizes.sparkSession, "source_sizes"))
        weights = cyclic_weights(sums, weights)
    table = (sums.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left")
             .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                     (F.col("source_size") * float(max_repeats)).alias("most")))
    fullest = [F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).asc_nulls_last(), "source"]
    before = W.orderBy(*fullest).rowsBetween(W.unboundedPreceding, -1)
    onwards = W.orderBy(*fullest).rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(0))
    # what each unit of weight gets once all sources before this one are at their limit
    per_weight = F.try_divide(F.sum("source_size").over(everything) * float(total_share)
                              - F.coalesce(F.sum("most").over(before), F.lit(0.0)),
                              F.sum("weight").over(onwards))
    level = F.when(F.col("per_weight") * F.col("weight") < F.col("most"), F.col("per_weight"))
    return (table.withColumn("per_weight", F.coalesce(per_weight, F.lit(0.0)))
            .withColumn("level", F.max(level).over(everything))
            .select("source", "source_size",
                    F.when(F.col("weight") <= 0, 0.0)
                    .otherwise(F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
                    .alias("target")))


def _draw(id_column: Column, text: Column, seed: int) -> Column:
    """A number from 0 to 1, below 1, fixed by the document and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text), 11) / F.lit(float(1 << 53))


def _times() -> Column:
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    return (F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("int")).cast("int")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       _draw(F.col(id_column), text, seed).alias("draw"))


def _join_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets are written first, so that Spark knows their size before it picks a join."""
    targets = write_table(targets, run_path(rows.sparkSession, "targets"))
    return rows.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))


def mixing_plan(docs: DataFrame, weights: DataFrame | Sequence[float], total_share: float = 1.0,
                max_repeats: float = 2.0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 0) -> DataFrame:
    """``id, source, size, source_size, target, times`` for every row of ``docs``.

    size is the number of words (null text: 0), times how often the mix takes the row. A null
    source is a source of its own. A source without words has target 0 and none of its rows are
    taken. Repeated rows have the same draw. An empty table gives an empty plan.
    """
    sized = write_table(_sized(docs, id_column, text_column, source_column, seed),
                        run_path(docs.sparkSession, "sizes"))
    targets = source_targets(sized, weights, total_share, max_repeats)
    return _join_targets(sized, targets).select(
        F.col("id").alias(id_column), F.col("d.source").alias("source"), "size", "source_size",
        "target", _times().alias("times"))


def mix_sources(docs: DataFrame, weights: DataFrame | Sequence[float], total_share: float = 1.0,
                max_repeats: float = 2.0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixing_plan`` says."""
    sized = _sized(docs, id_column, text_column, source_column, seed)
    targets = source_targets(sized, weights, total_share, max_repeats)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_column).alias("source"),
                       _draw(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")), seed).alias("draw"))
    return (_join_targets(rows, targets)
            .select("doc", F.explode(F.array_repeat(F.lit(0), _times())))
            .select([F.col("doc").getField(c).alias(c) for c in docs.columns]))
