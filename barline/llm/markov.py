"""A hidden Markov language model over words, fitted and applied with Spark.

Hidden states emit word classes, and a class emits its words by their smoothed counts:

    P(word | state) = P(class | state) * (count + 1) / (count of the class + its words + 1)

A word's class is a hash of its last four bytes, so unseen words have one too. The table of word
counts grows with the corpus and stays in Spark; the states' tables have a fixed size. Every
Baum-Welch pass reads all training texts, each task adds up expected counts, and Spark sums them
over the tasks. A text's likelihood is exact: the scaled forward recursion runs over the whole
text. In training, texts are cut into windows, so that a very long one doesn't hold up a task;
windows that continue a text have start probabilities of their own.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm import arrow
from barline.llm.words import Words, mix, word_slices
from barline.session import run_path, write_table

CLASSES = 2048
END = CLASSES           # the class of the end of a text
WINDOW = 256
TOGETHER = 2048         # windows worked through side by side
COMMON_PART = 1 << 21  # a word with this part of all tokens is common; there can't be more such words

_COUNTS = pa.schema([("word", pa.int64()), ("class", pa.int32()), ("n", pa.int64())])
_WINDOWS = pa.schema([("first", pa.bool_()), ("classes", pa.list_(pa.int16()))])
_SUMS = pa.schema([("place", pa.int32()), ("value", pa.float64())])


def _classes(words: Words) -> np.ndarray:
    key = np.zeros(len(words.starts), np.uint64)
    for k in range(1, 5):
        at = words.ends - k
        byte = np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0)
        key = (key << np.uint64(8)) + byte.astype(np.uint64)
    return (mix(key + np.uint64(1)) % np.uint64(CLASSES)).astype(np.int16)


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Classes of every row with the end of the text after them, and the row boundaries."""
    bounds = words.row_ends + np.arange(words.n_rows + 1)
    out = np.full(bounds[-1], END, np.int16)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = _classes(words)
    return out, bounds


def _count_words(batches: Iterable[pa.RecordBatch]):
    for b in batches:
        for w in word_slices(b.column(0)):
            word, first, n = np.unique(w.fingerprints(), return_index=True, return_counts=True)
            yield arrow.batch(_COUNTS, word.view(np.int64), _classes(w)[first].astype(np.int32), n)


def _cut_windows(batches: Iterable[pa.RecordBatch]):
    for b in batches:
        for w in word_slices(b.column(0)):
            classes, bounds = _with_ends(w)
            parts = -(-np.diff(bounds) // WINDOW)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(bounds[:-1], parts) + nth * WINDOW
            yield arrow.batch(_WINDOWS, nth == 0, arrow.lists(classes, np.append(starts, len(classes)), pa.int16()))


@dataclass
class States:
    """Tables of the hidden states: two kinds of starts (going on, new), moves, and classes."""

    start: np.ndarray  # 2 x states
    move: np.ndarray   # states x states
    emit: np.ndarray   # classes and the end x states

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray, usual: np.ndarray) -> States:
        """Probabilities from expected counts; ``usual`` is how often each class occurs overall."""
        start, move, emit = start + 0.1, move + 0.1, emit + 10 * usual[:, None]
        return States(start / start.sum(1, keepdims=True), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def expected(self, first: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Expected counts of starts, moves and emissions in windows (forward-backward)."""
        k = len(self.move)
        start, move, emit = np.zeros((2, k)), np.zeros((k, k)), np.zeros((len(self.emit), k))
        order = np.argsort(-np.diff(bounds), kind="stable")
        for lo in range(0, len(order), TOGETHER):
            rows = order[lo:lo + TOGETHER]
            begin, size = bounds[rows], np.diff(bounds)[rows]
            steps = int(size[0])
            active = np.searchsorted(-size, -np.arange(steps), "left")
            seen = [classes[begin[:n] + t] for t, n in enumerate(active)]
            emits = [self.emit[s] for s in seen]
            ahead, scales = [], []
            a = self.start[first[rows].astype(int)] * emits[0]
            for t, n in enumerate(active):
                if t:
                    a = (ahead[-1][:n] @ self.move) * emits[t]
                scales.append(a.sum(1, keepdims=True))
                ahead.append(a / scales[-1])
            back = np.ones((active[-1], k))
            for t in range(steps - 1, -1, -1):
                both = ahead[t] * back
                for s in range(k):
                    emit[:, s] += np.bincount(seen[t], both[:, s], len(emit))
                if t:
                    n = active[t]
                    arriving = emits[t] * back / scales[t]
                    move += self.move * (ahead[t - 1][:n].T @ arriving)
                    back = np.ones((active[t - 1], k))
                    back[:n] = arriving @ self.move.T
            for kind in (0, 1):
                start[kind] += both[first[rows] == kind].sum(0)
        return [start, move, emit]

    def log10_likelihood(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 P(classes) of each whole row, by the scaled forward recursion."""
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        begin, size = bounds[:-1][order], size[order]
        total = np.zeros(len(order))
        a = np.broadcast_to(self.start[1], (len(order), len(self.move)))
        n = len(order)
        for t in range(int(size[0]) if n else 0):
            while size[n - 1] <= t:
                n -= 1
            a = (a[:n] @ self.move if t else a[:n]) * self.emit[classes[begin[:n] + t]]
            scale = a.sum(1)
            a = a / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out


def _pass(windows: DataFrame, states: States) -> list[np.ndarray]:
    """Expected counts over all windows, summed in each task and then over the tasks."""
    shapes = [states.start.shape, states.move.shape, states.emit.shape]

    def count(batches):
        total = np.zeros(sum(a * b for a, b in shapes))
        for b in batches:
            classes, bounds = arrow.flat(b.column(1))
            if len(classes):
                total += np.concatenate([x.ravel() for x in states.expected(
                    b.column(0).to_numpy(zero_copy_only=False), classes, bounds)])
        place = np.flatnonzero(total)
        yield arrow.batch(_SUMS, place.astype(np.int32), total[place])
    sums = (windows.mapInArrow(count, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(sum(a * b for a, b in shapes))
    total[sums["place"]] = sums["value"]
    cuts = np.cumsum([a * b for a, b in shapes])[:-1]
    return [x.reshape(s) for x, s in zip(np.split(total, cuts), shapes)]


@dataclass
class LanguageModel:
    """States, class totals and the table of all word counts (word, class, n)."""

    states: States
    class_room: np.ndarray  # count of each class + its words + 1
    lexicon: DataFrame
    texts: int              # how many were learnt from
    tokens: int             # their words and ends
    distinct: int           # different ones among them


def fit_language_model(texts: DataFrame, text_column: str = "text", n_states: int = 8, passes: int = 3,
                       first_windows: int = 2000, seed: int = 1) -> LanguageModel:
    """Fit the model to all ``texts``; null counts as empty.

    The states begin as those that fit ``first_windows`` windows picked by a hash; the ``passes``
    that follow take in every text. An empty table gives a model that knows no word.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text_column).alias("text"))
    lexicon = write_table(texts.mapInArrow(_count_words, "word long, class int, n long")
                          .groupBy("word", "class").agg(F.sum("n").alias("n")), run_path(spark, "lexicon"))
    totals = lexicon.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    windows = write_table(texts.mapInArrow(_cut_windows, "first boolean, classes array<short>"),
                          run_path(spark, "windows"))
    n_texts = windows.where("first").count()
    count, room = np.zeros(CLASSES + 1), np.ones(CLASSES + 1)
    count[totals["class"]] = totals["n"]
    room[totals["class"]] += totals["n"] + totals["words"]
    count[END] = n_texts
    usual = (count + 1) / (count + 1).sum()

    rng = np.random.default_rng(seed)
    states = States.from_counts(np.ones((2, n_states)), np.ones((n_states, n_states)) + 50 * np.eye(n_states),
                                usual[:, None] * rng.gamma(2.0, size=(CLASSES + 1, n_states)) * 1e4, usual)
    some = windows.orderBy(F.xxhash64("classes"), "first").limit(first_windows).toArrow()
    if len(some):
        classes, bounds = arrow.flat(some.column("classes"))
        first = some.column("first").to_numpy()
        for _ in range(25):
            states = States.from_counts(*states.expected(first, classes, bounds), usual)
        for _ in range(passes):
            states = States.from_counts(*_pass(windows, states), usual)
    return LanguageModel(states, room, lexicon, n_texts, int(totals["n"].sum()) + n_texts,
                         int(totals["words"].sum()) + (n_texts > 0))


def score_texts(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens, n_known, base_score, score`` for the whole text.

    Tokens are the words and one end; n_known counts those seen in training. score is log10 of the
    text's probability under the model, base_score that under the smoothed counts alone. A null or
    empty text has its end as the only token. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    # the counts of common words go to every task, those of the others are joined
    common = model.lexicon.where(F.col("n") * COMMON_PART >= model.tokens).where("n > 1").select("word", "n").toPandas()
    common = common.sort_values("word")
    words, counts = common["word"].to_numpy(), common["n"].to_numpy()
    words, counts = np.append(words, np.iinfo(np.int64).max), np.append(counts, 0)
    states, log_room, end_count = model.states, np.log10(model.class_room), model.texts

    def judge(batches):
        for b in batches:
            for w in word_slices(b.column(1)):
                classes, bounds = _with_ends(w)
                prints = w.fingerprints().view(np.int64)
                at = np.searchsorted(words, prints)
                at[at == len(words)] = 0
                n = np.where(words[at] == prints, counts[at], 0)
                row = np.repeat(np.arange(w.n_rows), w.counts)
                plain = np.bincount(row, np.log10(n + 1.0), w.n_rows) + np.log10(end_count + 1.0)
                known = np.bincount(row, n > 0, w.n_rows).astype(np.int64) + (end_count > 0)
                by_class = states.log10_likelihood(classes, bounds) - np.bincount(
                    row, log_room[classes[classes != END]], w.n_rows)
                by_class -= np.log10(end_count + 1.0)  # the end is the only token of its class
                rare = n == 0
                cuts = np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=w.n_rows))])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(w.first_row, w.n_rows), pa.array(w.counts + 1), pa.array(known),
                     pa.array(plain), pa.array(by_class), arrow.lists(prints[rare], cuts, pa.int64())],
                    names=["doc", "n_tokens", "n_known", "plain", "by_class", "rare"])
    added = ["n_tokens", "n_known", "base_score", "score"]
    keep = [c for c in docs.columns if c not in (*added, text_column)]
    rows = docs.select(F.struct(*keep).alias("doc") if keep else F.struct(F.lit(0).alias("_")).alias("doc"),
                       F.col(text_column).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    judged = write_table(
        rows.mapInArrow(judge, f"doc {kind}, n_tokens long, n_known long, plain double, by_class double, "
                               "rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), run_path(spark, "scores"))
    rare = (judged.select("row", F.explode("rare").alias("word")).join(model.lexicon, "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")))
    plain = F.col("plain") + F.coalesce("more", F.lit(0.0))
    return judged.drop("rare").join(rare, "row", "left").select(
        *[F.col("doc").getField(c).alias(c) for c in keep], "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (plain - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (plain + F.col("by_class")).alias("score"))
