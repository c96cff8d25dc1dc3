"""Decide by its address whether a page may be used.

A short list of rules decides first. The addresses that a rule decides are also the examples from
which gradient-boosted trees learn, and the trees decide the rest, from what an address looks like:
its length and depth, digits, entropy, parameters, and how often its host's ending was blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.session import run_path, write_table

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["length", "host_depth", "path_depth", "digits", "entropy", "parameters", "hyphens", "suffix_blocked"]


def with_parts(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lowered) and ``path``; both empty without a ``://``."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(url, _PARTS, 1), _CAPITALS, _CAPITALS.lower()))
            .withColumn("path", F.regexp_extract(url, _PARTS, 2)))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits ``host`` and ``path``, or null.

    A rule is (``host/path``, verdict). It fits the host and all hosts below it if the path starts
    with the rule's. Of rules of one length the first in the list wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(reversed(rules), key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        found = F.when(fits & F.startswith("path", F.lit(slash + path)),
                       F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(url: Column) -> dict[str, Column]:
    chars = F.split(url, "")
    size = F.greatest(F.char_length(url), F.lit(1))
    # characters in order, as runs: each run's share of the length adds to the entropy
    runs = F.regexp_extract_all(F.array_join(F.sort_array(chars), ""), F.lit(r"(?s)((.)\2*)"), 1)
    share = F.transform(runs, lambda r: F.char_length(r) / size)
    return {
        "length": F.char_length(url),
        "host_depth": F.size(F.split("host", r"\.")),
        "path_depth": F.regexp_count("path", F.lit("/")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.aggregate(share, F.lit(0.0), lambda s, p: s - p * F.log2(p)),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")),
        "hyphens": F.regexp_count("host", F.lit("-")),
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id",
               url_column: str = "url", examples: int = 20_000, trees: int = 12, depth: int = 4) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``; verdict is allow or block.

    The trees are fitted on at most ``examples`` addresses that a rule decides, picked by a hash.
    Where no rule fits, and the examples don't have both verdicts, the verdict is allow. A null
    address counts as empty. Repeated rows give repeated results, an empty table an empty one.
    """
    spark = pages.sparkSession
    url = F.coalesce(F.col(url_column), F.lit(""))
    rows = with_parts(pages.select(F.col(id_column).alias("id"), url.alias("url")), "url")
    rows = rows.withColumn("found", matching_rule(rules))
    rows = rows.withColumns({n: c.cast("double") for n, c in _lexical(F.col("url")).items()})
    rows = rows.withColumn("suffix", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)).drop("url")
    rows = write_table(rows, run_path(spark, "url_features"))
    labelled = rows.where("found is not null").withColumn("label", (F.col("found.verdict") == "block").cast("double"))
    suffixes = (labelled.groupBy("suffix")
                .agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked")))
    suffixes = write_table(suffixes, run_path(spark, "url_suffixes"))
    rows = rows.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"])
    sample = (rows.where("found is not null")
              .withColumn("label", (F.col("found.verdict") == "block").cast("double"))
              .orderBy(F.xxhash64("id", "host", "path"), "id").limit(examples).select("label", *FEATURES))
    sample = write_table(sample, run_path(spark, "url_examples"))
    both = sample.agg(F.countDistinct("label")).first()[0] == 2
    out = [F.col("id").alias(id_column), "host", "path", F.col("found.rule").alias("rule")]
    if not both:
        return rows.select(*out, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(vector.transform(sample))
    judged = model.transform(vector.transform(rows))
    learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(*out, F.coalesce("found.verdict", learnt).alias("verdict"))
