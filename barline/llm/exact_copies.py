"""Rows with equal texts, found by splitting on successive bytes.

Distributed radix partitioning from the first byte on: the texts are grouped by their first
64 bytes, each group by the next 192, then by the next 768 and so on, every round reaching
four times as far. A text that is alone in its group is unique and takes no further part; a
group whose texts have ended holds equal texts. No digest decides about equality.

Groups are counted with map-side sums, and the counts are written before they are joined back to
the rows: Spark can then split the rows of a text with very many copies over several tasks. Each
round reads only the texts that the one before left undecided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.session import drop_table, run_path, write_table

FIRST_BYTES = 64
GROWTH = 4
SMALL_BYTES = 64 << 20


def _small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """``df`` for a join, broadcast if its rows of at most ``row_bytes`` are few enough."""
    return F.broadcast(df) if df.count() * row_bytes <= SMALL_BYTES else df


def _copies(rows: DataFrame) -> DataFrame:
    """``row, keep_row, keep_id, group_size`` for rows (row, id, text) that have equals."""
    spark = rows.sparkSession
    found, written, begin, end = [], [], 0, FIRST_BYTES
    left = rows.select("row", "id", "text", F.lit(0).cast("long").alias("part"))
    while True:
        bytes_now = F.substring(F.col("text").cast("binary"), begin + 1, end - begin)
        part = left.withColumns({"bytes": bytes_now, "ended": F.octet_length("text") <= end})
        keys = ["part", "bytes", "ended"]
        groups = run_path(spark, "equal_bytes")
        counted = write_table(part.groupBy(*keys)
                              .agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("last"))
                              .where("group_size > 1"), groups)
        written += [groups, run_path(spark, "undecided")]
        split = write_table(part.join(_small(counted, end - begin + 64), keys).select(
            "row", "id", F.when(~F.col("ended"), F.col("text")).alias("text"), "ended", "group_size",
            F.col("last.row").alias("keep_row"), F.col("last.id").alias("keep_id")), written[-1])
        found.append(split.where("ended").select("row", "group_size", "keep_row", "keep_id"))
        left = split.where("not ended").select("row", "id", "text", F.col("keep_row").alias("part"))
        if left.isEmpty():
            break
        begin, end = end, end * GROWTH
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    out = write_table(out, run_path(spark, "copies"))
    for path in written:
        drop_table(spark, path)
    return out


def _numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows as ``doc`` with a number each, written so that the numbers stay."""
    return write_table(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
        .withColumn("doc", F.col("doc").dropFields(text_column) if len(docs.columns) > 1 else F.lit(None)),
        run_path(docs.sparkSession, "numbered"))


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they have the same bytes; null counts as empty. Of equal texts the row
    with the largest id stays (a null id is the smallest; of rows with one id, any one). An empty
    table gives an empty result; other columns aren't read. The digest is for the reader and
    isn't used to compare.
    """
    rows = _numbered(docs.select(id_column, text_column), id_column, text_column)
    copies = _small(_copies(rows))
    return rows.join(copies, "row", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("keep_row").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one that ``equal_texts`` keeps."""
    rows = _numbered(docs, id_column, text_column)
    gone = _small(_copies(rows).where("row <> keep_row").select("row"))
    kept = rows.join(gone, "row", "left_anti")
    return kept.select([F.col("text").alias(c) if c == text_column else F.col("doc").getField(c).alias(c)
                        for c in docs.columns])
