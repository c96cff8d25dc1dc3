"""Texts that share most of their word shingles, joined exactly.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold t.
A set of n shingles can then lack at most e = n - ceil(t * n) of the shared ones, so under
any order of all shingles the first e + L of both sets, their prefixes, hold at least L shared
ones. Two sets are compared whole only if their prefixes share that many under each of these
orders:

1. by rising fingerprint;
2. by falling fingerprint;
3. from rare to common: by falling fingerprint, but shingles of more than ``OFTEN`` sets come
   last, by rising number of sets.

The first order also drops, over all texts, the sets that share too little with any other. The
third says who meets: each shingle of its prefixes has as its leader the smallest set that
holds it there, and sets meet in the groups of their leaders. A passage that many texts share
comes last in it, so texts with nothing else in common don't meet. L is chosen so large that a
set can leave out its rarest leaders and still meet every set it links with.
Copies of a text have one set and are treated as one. A group returns links that span its
components and no list of pairs; groups beyond a set size are compared block against block in
several tasks.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from barline.llm import arrow
from barline.llm.components import connected_components
from barline.llm.shingles import shingle_sets
from barline.llm.words import mix, word_slices
from barline.session import drop_table, run_path, write_table

BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 21

SMALL_ROWS = 1_000_000
OFTEN = 16
SPARE_FIRST, SPARE_LAST = 0.25, 0.5  # L as a part of e, under the fingerprint orders and the last one

_SETS = pa.schema([("row", pa.int64()), ("fingerprint", pa.int64()), ("n", pa.int32()),
                   ("set_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])
_SETS_SQL = "row long, fingerprint long, n int, set_id long, shingles array<long>"


def _missing(n: np.ndarray, similarity: Fraction) -> np.ndarray:
    """How many of its n shingles a set may have that a linked set lacks."""
    p, q = similarity.numerator, similarity.denominator
    return n - -(-n * p // q)


def _sets_of(size: int, similarity: Fraction | None, spare: float):
    """Batches (row, fingerprint, text) -> sets, with all shingles or the prefix by rising order."""
    def run(batches):
        arrow.let_go()
        for b in arrow.one_by_one(batches):
            for w in word_slices(b.column(2)):
                values, bounds = shingle_sets(w, size)
                n = np.diff(bounds)
                ids = np.zeros(len(n), np.uint64)
                if len(values):
                    full = n > 0
                    ids[full] = np.add.reduceat(mix(values), bounds[:-1][full])
                    ids[full] = mix(ids[full] + n[full].astype(np.uint64))
                if similarity is not None:
                    lacking = _missing(n, similarity)
                    keep = lacking + _spare(lacking, spare)
                    at = np.arange(len(values)) - np.repeat(bounds[:-1], n)
                    values = values[at < np.repeat(keep, n)]
                    bounds = np.concatenate([[0], np.cumsum(np.minimum(keep, n))])
                yield arrow.batch(_SETS, b.column(0).slice(w.first_row, w.n_rows),
                                  b.column(1).slice(w.first_row, w.n_rows),
                                  n.astype(np.int32), ids.view(np.int64),
                                  arrow.lists(values.view(np.int64), bounds, pa.int64()))
    return run


def _spare(lacking, share: float):
    """L: shared shingles that the prefixes of two linked sets have at least."""
    return np.floor(lacking * share).astype(np.int64) + 1


def _least_shared(n: Column, similarity: Fraction, share: float) -> Column:
    """L of the smallest set that one of n shingles can link with."""
    p, q = similarity.numerator, similarity.denominator
    smallest = F.ceil(n * p / F.lit(q))
    return F.floor((smallest - F.ceil(smallest * p / F.lit(q))) * F.lit(share)) + 1


def _if_small(table: DataFrame) -> DataFrame:
    """A written table, to be broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def _shared(rows: DataFrame, at: str) -> DataFrame:
    """Rows (set_id, n, shingle) whose shingle occurs in another row too.

    These shingles are written to ``at`` first: Spark can split a join's hot key only if no
    aggregation is part of the join's own stages.
    """
    times = rows.groupBy("shingle").agg(F.count("*").alias("times"))
    return rows.join(write_table(times.where("times > 1").select("shingle"), at), "shingle")


def _with_leader(rows: DataFrame, at: str) -> DataFrame:
    """Rows (set_id, n, shingle) whose shingle another set has too, with the smallest such set.

    The leaders are written to ``at`` first, for the same reason as in ``_shared``.
    """
    shared = (rows.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
              .where("leader <> last").drop("last"))
    return rows.join(write_table(shared, at), "shingle")


def _with_rare_first(sets: DataFrame, similarity: Fraction, at: str) -> DataFrame:
    """Add ``rare_first``, the prefix from rare to common, to sets (set_id, n, shingles).

    The shingles of more than ``OFTEN`` sets are written to ``at``.
    """
    p, q = similarity.numerator, similarity.denominator
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    often = write_table(rows.groupBy("shingle").agg(F.count("*").alias("times")).where(F.col("times") > OFTEN), at)
    common = (rows.join(_if_small(often), "shingle").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("times", "shingle")))["shingle"].alias("common")))
    common_last = F.when(F.col("common").isNull(), F.reverse("shingles")).otherwise(
        F.concat(F.array_except(F.reverse("shingles"), "common"), "common"))
    lacking = F.col("n") - F.ceil(F.col("n") * p / F.lit(q))
    length = (lacking + F.floor(lacking * SPARE_LAST) + 1).cast("int")
    return sets.join(common, "set_id", "left").select(
        "set_id", "n", "shingles", F.slice(common_last, F.lit(1), length).alias("rare_first"))


def _numbered(code: np.ndarray) -> np.ndarray:
    """Rising codes, numbered from 0 without gaps."""
    return np.cumsum(np.diff(code, prepend=code[:1]) > 0)


def _overlaps(row: np.ndarray, code: np.ndarray, m: int) -> np.ndarray:
    """How many codes each two of m sets have in common; set ``row[i]`` has ``code[i]``, codes rise."""
    code = _numbered(code)
    shared = np.bincount(code)[code] > 1
    row, code = row[shared], _numbered(code[shared])
    common = np.zeros((m, m), np.float32)
    codes, step = int(code[-1]) + 1 if len(code) else 0, max(256, (1 << 22) // m)
    for lo in range(0, codes, step):
        a, b = np.searchsorted(code, [lo, lo + step])
        part = np.zeros((m, min(step, codes - lo)), np.float32)
        part[row[a:b], code[a:b] - lo] = 1
        common += part @ part.T
    return common.astype(np.int64)


def _linked(group: pd.DataFrame, similarity: Fraction) -> np.ndarray:
    """Which two sets of the group link.

    Only sets with enough shared shingles in their prefixes under every order are compared whole.
    """
    p, q = similarity.numerator, similarity.denominator
    m, n = len(group), group["n"].to_numpy().astype(np.int64)
    lacking = _missing(n, similarity)
    length = lacking + _spare(lacking, SPARE_FIRST)
    row, at = np.repeat(np.arange(m), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    values, code = np.unique(np.concatenate(group["shingles"].to_numpy()), return_inverse=True)
    rare = np.searchsorted(values, np.concatenate(group["rare_first"].to_numpy()))
    rare_row = np.repeat(np.arange(m), group["rare_first"].map(len))
    by_code, by_rare = np.argsort(code, kind="stable"), np.argsort(rare, kind="stable")
    row, at, code = row[by_code], at[by_code], code[by_code]
    rising, falling = at < length[row], at >= (n - length)[row]
    found = ~np.eye(m, dtype=bool)
    for rows, codes, share in ((rare_row[by_rare], rare[by_rare], SPARE_LAST),
                               (row[rising], code[rising], SPARE_FIRST),
                               (row[falling], code[falling], SPARE_FIRST)):
        least = _spare(lacking, share)
        found &= _overlaps(rows, codes, m) >= np.minimum(least[:, None], least[None, :])
        if not found.any():
            return found
    close = found.any(axis=0)[row]
    common = _overlaps(row[close], code[close], m)
    return found & (common * q >= (n[:, None] + n[None, :] - common) * p)


def _compare(similarity: Fraction):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id").sort_values("set_id", ignore_index=True)
        ids, m = group["set_id"].to_numpy(), len(group)
        linked = _linked(group, similarity)
        root = np.full(m, -1)
        for first in range(m):
            if root[first] < 0:
                root[first], new = first, np.array([first])
                while len(new):
                    new = np.flatnonzero(linked[new].any(axis=0) & (root < 0))
                    root[new] = first
        rest = root != np.arange(m)
        return pd.DataFrame({"a": ids[rest], "b": ids[root[rest]]})
    return run


def _links(sets: DataFrame, similarity: Fraction, at: dict[str, str]) -> DataFrame:
    """Links (a, b) between sets (set_id, n, shingles, rare_first) that span every component.

    The leaders, which set is in which leader's group, and in which of the group's blocks, are
    written to ``at``. A set that shares too little of its prefix to link with any other joins
    no group.
    """
    rows = sets.select("set_id", "n", F.explode("rare_first").alias("shingle"))
    leaders = (_with_leader(rows, at["leaders"]).groupBy("set_id", "n", "leader").agg(F.count("*").alias("times")))
    least = _least_shared(F.col("n"), similarity, SPARE_LAST)
    rare_first = W.partitionBy("set_id").orderBy("times", "leader")
    members = (leaders
               .withColumn("so_far", F.sum("times").over(rare_first))
               .withColumn("shared", F.sum("times").over(W.partitionBy("set_id")))
               .where((F.col("shared") >= least) & (F.col("so_far") > F.floor((least - 1) / 2)))
               .select("set_id", "n", "leader"))
    members = write_table(members, at["members"])
    sizes = (members.groupBy("leader")
             .agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS),
                             F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
                  F.count("*").alias("members"))
             .where("members > 1").drop("members"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = (members.join(sizes, "leader")
              .withColumn("own", own)
              .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                  F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))))
              .select("set_id", "leader", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    placed = _if_small(write_table(placed, at["placed"]))
    return (placed.join(sets, "set_id").groupBy("leader", "i", "j")
            .applyInPandas(_compare(similarity), "a long, b long"))


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shingle_words: int = 5, similarity: str = "0.8") -> DataFrame:
    """``id, fingerprint, n_shingles, component_id`` for every row of ``docs``.

    A text's set is its distinct runs of ``shingle_words`` words (see ``words`` for what a word
    is); a shorter text is one shingle, and a text without words or a null has none and links
    with nothing. component_id is the smallest id that the links lead to, the row's own
    included; null ids are passed over unless a component has no other. ``fingerprint`` is
    Spark's xxhash64 of the text and tells rows with one id apart. Repeated rows give repeated
    results; an empty table gives an empty one; other columns aren't read.

    similarity is text so that the limit is exact: "0.85" links sets at exactly 85 in 100.
    """
    spark, limit = docs.sparkSession, Fraction(similarity)
    texts = docs.select(F.col(id_column).cast("long").alias("row"),
                        F.xxhash64(text_column).alias("fingerprint"),
                        F.col(text_column).alias("text"))
    at = {name: run_path(spark, name) for name in (
        "prefixes", "shared", "texts", "wanted", "sets", "often", "ordered", "leaders", "members", "placed")}
    first = write_table(texts.mapInArrow(_sets_of(shingle_words, limit, SPARE_FIRST), _SETS_SQL), at["prefixes"])
    rows = first.where("size(shingles) > 0").select("set_id", "n", F.explode("shingles").alias("shingle"))
    # copies only make a set seem less alone here, which keeps it in
    passed = (_shared(rows, at["shared"]).groupBy("set_id", "n").agg(F.count("*").alias("times"))
              .where(F.col("times") >= _least_shared(F.col("n"), limit, SPARE_FIRST)).select("set_id"))
    first = first.drop("shingles")
    one_each = first.where("n > 0").groupBy("set_id").agg(F.min(F.struct("row", "fingerprint")).alias("one"))
    wanted = _if_small(write_table(one_each.join(passed, "set_id").select("one.*"), at["wanted"]))
    first = write_table(first, at["texts"])
    for name in ("prefixes", "shared"):
        drop_table(spark, at[name])
    again = texts.alias("t").join(wanted.alias("w"), F.expr(
        "t.fingerprint = w.fingerprint and t.row <=> w.row"), "left_semi")
    sets = write_table(again.mapInArrow(_sets_of(shingle_words, None, 0), _SETS_SQL)
                       .select("set_id", "n", "shingles"), at["sets"])
    ordered = write_table(_with_rare_first(sets, limit, at["often"]), at["ordered"])
    for name in ("wanted", "sets", "often"):
        drop_table(spark, at[name])
    classes = connected_components(_links(ordered, limit, at))
    for name in ("ordered", "leaders", "members", "placed"):
        drop_table(spark, at[name])
    smallest = first.where("n > 0").groupBy("set_id").agg(F.min("row").alias("row"))
    smallest = smallest.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = smallest.withColumn("root", F.coalesce("root", "set_id"))
    component = smallest.groupBy("root").agg(F.min("row").alias("component_id"))
    found = smallest.join(component, "root").select("set_id", "component_id")
    return (first.select("row", "fingerprint", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id"))
            .join(found, "set_id", "left")
            .select(F.col("row").alias(id_column), "fingerprint", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "row").alias("component_id")))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 5, similarity: str = "0.8") -> DataFrame:
    """``docs`` without the texts that ``similar_texts`` links to one that stays.

    The row with the smallest id of a group stays, of several with that id the one with the
    smallest fingerprint. Rows equal in id and text stay or go together; texts without words stay.
    """
    spark = docs.sparkSession
    found = write_table(similar_texts(docs, id_column, text_column, shingle_words, similarity)
                        .select(F.col(id_column).alias("row"), "fingerprint", "n_shingles", "component_id"),
                        run_path(spark, "similar"))
    found = found.where("n_shingles > 0 and component_id is not null")
    stays = (found.where("row = component_id").groupBy("component_id")
             .agg(F.min("fingerprint").alias("stays")))
    goes = write_table(found.join(stays, "component_id")
                       .where("not (row <=> component_id and fingerprint = stays)")
                       .select("row", "fingerprint").distinct(), run_path(spark, "near_copies"))
    goes = _if_small(goes)
    return docs.join(goes, F.xxhash64(docs[text_column]).eqNullSafe(goes["fingerprint"])
                     & docs[id_column].eqNullSafe(goes["row"]), "left_anti")
