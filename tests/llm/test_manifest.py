"""Merkle manifests against plain hashing."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from barline.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, width):
    """Root of some digests, and for each the digests beside its path."""
    proofs, at, nodes = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // width * width
            proofs[i] += "".join(n for p, n in enumerate(nodes[run:run + width], run) if p != place)
            at[i] = place // width
        nodes = [sha(*nodes[i:i + width]) for i in range(0, len(nodes), width)]
    return (nodes[0] if nodes else None), proofs


def plain_manifest(rows, width):
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(field(doc_id), field(lang), field(text))))
    order = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])], width) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order], width)
    return sorted((leaf, trees[g][0], root, sha(proof, above)) for g, above in zip(order, upper)
                  for (*_, leaf), proof in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("width", [2, 3, 5])
def test_manifest_equals_plain_hashing(spark, width):
    rng = random.Random(width)
    rows = [(i, rng.choice(["en"] * 30 + ["de", "de", "fr", "Ü", "", "a", None]), rng.choice(["x" * 5000, "ä", "", None, f"t{i}"]), "t", "d")
            for i in range(300)]
    rows += [(None, "en", "no id", "", ""), (7, "en", "twice", "", ""), (7, "en", "twice", "", ""), (900, "only one", "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.merkle_manifest(docs, ["doc_id", "lang", "text"], width=width, keep=["digest"])
    found = found.withColumn("up", manifest.folded_root(F.col("leaf"), F.col("proof")))
    got = found.withColumn("proof", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == plain_manifest(rows, width)
    assert all(r.up == r.root for r in got) and {r.digest for r in got} == {"d", ""}


def test_altered_rows_lead_to_another_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.col("id").cast("string").alias("text"))
    now = docs.withColumn("now", manifest.row_digest(F.when(F.col("doc_id") == 3, "4").otherwise(F.col("text"))))
    found = manifest.merkle_manifest(now, ["text"], keep=["now"])
    wrong = found.where(manifest.folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(1, None, None, "", "")], SCHEMA)
    assert manifest.merkle_manifest(docs.where("false"), ["text"]).collect() == []
    only = manifest.merkle_manifest(docs, ["text"]).first()
    assert only.leaf == only.subroot == only.root == sha("-") and only.proof == []
    with pytest.raises(ValueError):
        manifest.merkle_manifest(docs, ["text"], width=1)
