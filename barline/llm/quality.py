"""Quality rules for texts, compiled from a table of thresholds into one projection.

Everything is built from Spark's own functions. A rule names a measure and the least and the
greatest value that a good text has; the measures are lengths and ratios of a text's words,
symbols, stop words and lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

WORD = r"([^\x20\x09-\x0D]+)"
SYMBOLS = "[#*$%&|<>]"

#: Common short words of English, German, French and Spanish.
STOP_WORDS = """
the and of to in is it that for on with as was are this from or an be by
der die das und ist in den von zu mit auf für ein eine im dem nicht sich des auch
le la les et de des un une est en du que dans pour qui sur pas par au il
el los las y que del se por con para una su al lo como más o es no
""".split()

#: (measure, least, greatest) of a text worth keeping; None is no limit.
RULES = (
    ("words", 50, None),
    ("mean_word_length", 2.5, 12.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.03, None),
    ("repeated_line_share", None, 0.4),
    ("repeated_word_share", None, 0.5),
)


def _repeated_words(windows: Column, width: int) -> Column:
    """Number of words in windows that are in the array twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # the one-element array keeps the sorted windows at hand instead of sorting for each of them
    twice = F.transform(F.array(placed), lambda s: F.filter(s, lambda x, i: (
        F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))[0]
    covered = F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + width - 1)))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.size(F.array_distinct(covered))).cast("long")


def frequent_words(docs: DataFrame, most: int = 20, lang_column: str = "lang", text_column: str = "text") -> list[str]:
    """The ``most`` words of letters that each labelled language uses most often, in lower case.

    Every labelled text counts. Words used equally often go by code point. Without labels or texts
    there are none. The result has at most ``most`` words for each label.
    """
    words = F.regexp_extract_all(F.lower(text_column), F.lit(r"(?<![^\x20\x09-\x0D])(\p{L}+)(?![^\x20\x09-\x0D])"), 1)
    counts = (docs.where(F.col(lang_column).isNotNull())
              .select(F.col(lang_column).alias("lang"), F.explode(words).alias("word"))
              .groupBy("lang", "word").count())
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("count"), "word"))
    first = counts.withColumn("place", place).where(F.col("place") <= most)
    return sorted(r["word"] for r in first.select("word").distinct().collect())


def text_counts(docs: DataFrame, text_column: str = "text", window_words: int = 3,
                stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``docs`` with a column ``counts``: a struct of whole numbers taken from the whole text.

    n_words; word_chars, the characters in words; n_symbols; n_stop_words; n_lines, the lines with
    a word; n_dup_lines, those equal to an earlier one; n_repeat_words, the words in windows of
    ``window_words`` words found twice or more. ``stop_words`` are in lower case. All are 0 for a null or empty text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"),
                       F.regexp_extract_all(text, F.lit(WORD), 1).alias("words"),
                       F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)).alias("lines"))
    window = F.transform("words", lambda w, i: F.xxhash64(
        w, *[F.get("words", i + k) for k in range(1, window_words)]))
    rows = rows.withColumn("windows", F.slice(
        window, 1, F.greatest(F.size("words") - (window_words - 1), F.lit(0))))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(list(stop_words)))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows"), window_words),
    }
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != "counts"],
                       F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]).alias("counts"))


def measures(counts: str = "counts") -> dict[str, Column]:
    """The measures that rules can name; ratios of an empty text are 0."""
    def share(part: str, of: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{of}")), F.lit(0.0))
    return {
        "words": F.col(f"{counts}.n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def broken_rules(rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> Column:
    """Names of the rules that a row with ``counts`` breaks, in the order of the table."""
    known = measures()
    checks = []
    for name, least, greatest in rules:
        limits = ([known[name] < least] if least is not None else []) + (
            [known[name] > greatest] if greatest is not None else [])
        checks.append(F.when(reduce(Column.__or__, limits, F.lit(False)), F.lit(name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
