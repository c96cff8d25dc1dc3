"""Language of texts by cross-parsing.

Labelled text of every language is turned into a suffix automaton. A text is parsed against each
language: from left to right, the longest stretch that occurs in the labelled text is one phrase.
The fewer phrases a text needs for its length, the more it is like the language.

Letters are compared in lower case; everything else counts as one space. Random letters need many
phrases too, so a text that needs nearly as many is in no language. The automata walk over
many stretches of text at once, ``STRETCH`` characters each, so one very long text takes no longer
than many short ones of the same size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm import arrow
from barline.llm.words import text_slices

STRETCH = 512
DENSE_CELLS = 1 << 23  # a language whose table would have more cells is looked up by search
NOISE_CHARS = 1 << 14
_SPACE, _OTHER = 0, 1


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


class _SparseTable:
    """The moves of an automaton over a large alphabet: the few that go on, and those from the start."""

    def __init__(self, moves: list[dict[int, int]], start: np.ndarray):
        keys = {state * len(start) + c: 2 * to * len(start) for state, move in enumerate(moves) for c, to in move.items()}
        self.start = start
        self.keys = np.array(sorted(keys))
        self.moves = np.array([keys[k] for k in self.keys.tolist()])

    def __getitem__(self, cells: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, cells), len(self.keys) - 1)
        return np.where(self.keys[at] == cells, self.moves[at], self.start[cells % len(self.start)])


class CrossParser:
    """Automata of all languages as tables: one lookup for each character and language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [text.lower() for _, text in samples]
        letters = sorted({c for t in texts for c in t if c.isalpha()})
        self.code = np.full(0x110000, _OTHER, np.int32)
        self.code[[i for i in range(0x3000) if not unicodedata.category(chr(i)).startswith(("L", "M"))]] = _SPACE
        for k, c in enumerate(letters, 2):
            for form in {c, c.upper()}:
                if len(form) == 1:
                    self.code[ord(form)] = k
        self.tables, self.own, self.scale, self.noise = [], [], [], []
        for text in texts:
            codes, _ = self._codes(text.encode(), np.array([0, len(text.encode())]))
            used = np.setdiff1d(codes, [_SPACE, _OTHER])
            own = np.full(len(letters) + 2, _OTHER)  # the language's codes for the letters that it has
            own[_SPACE], own[used] = _SPACE, np.arange(2, len(used) + 2)
            moves, width = _automaton(own[codes].tolist()), len(used) + 2
            start = np.full(width, 1)     # 2 * next row + 1 if a phrase ends before the character
            for c, to in moves[0].items():
                start[c] = 2 * to * width + 1
            start[_OTHER] = 1
            self.own.append(own)
            self.tables.append(self._dense(moves, start) if len(moves) * width <= DENSE_CELLS else _SparseTable(moves, start))
            self.scale.append(np.log(max(len(codes), 2)))
            random = np.random.default_rng(0).choice([_SPACE, *used], NOISE_CHARS)
            self.noise.append(self._parse(random, np.array([0, NOISE_CHARS]), [len(self.noise)])[0, 0] / NOISE_CHARS)

    @staticmethod
    def _dense(moves: list[dict[int, int]], start: np.ndarray) -> np.ndarray:
        table = np.tile(start.astype(np.int32), (len(moves), 1))
        for state, to in enumerate(moves):
            table[state, list(to)] = np.array(list(to.values()), np.int32) * 2 * len(start)
        table[:, _OTHER] = 1
        return table.ravel()

    def _codes(self, data, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all characters, runs of spaces as one, and the row boundaries in them."""
        raw = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        begun = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        bounds = begun[bounds]
        codes = self.code[points]
        keep = codes != _SPACE
        keep[1:] |= codes[:-1] != _SPACE
        keep[bounds[:-1][bounds[:-1] < len(keep)]] = True
        kept = np.concatenate([[0], np.cumsum(keep)])
        return codes[keep], kept[bounds]

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each row (second axis) in each language (first axis), and characters."""
        codes, bounds = self._codes(data, bounds)
        return self._parse(codes, bounds, range(len(self.tables))), np.diff(bounds)

    def _parse(self, codes: np.ndarray, bounds: np.ndarray, languages: Sequence[int]) -> np.ndarray:
        """Phrases of each row of codes in some languages."""
        size = np.diff(bounds)
        parts = np.maximum(1, -(-size // STRETCH))
        first = np.cumsum(parts) - parts
        nth = np.arange(parts.sum()) - np.repeat(first, parts)
        begin = np.repeat(bounds[:-1], parts) + nth * STRETCH
        length = np.minimum(np.repeat(bounds[1:], parts) - begin, STRETCH)
        longest_first = np.argsort(-length, kind="stable")
        begin, length = begin[longest_first], length[longest_first]
        steps = int(length[0]) if len(length) else 0
        active = np.searchsorted(-length, -np.arange(steps), "left")  # stretches longer than the step
        out = np.zeros((len(languages), len(size)))
        for k, language in enumerate(languages):
            table, own = self.tables[language], self.own[language][codes]
            state, ends = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int32)
            for t in range(steps):
                n = active[t]
                move = table[state[:n] + own[begin[:n] + t]]
                ends[:n] += move & 1
                state[:n] = move >> 1
            by_part = np.empty(len(begin))
            by_part[longest_first] = ends + 1
            out[k] = np.add.reduceat(by_part, first) if len(first) else 0
        return out

    def judge(self, column: pa.Array) -> pa.Array:
        """Best language, score, phrase rate and randomness of every text of a column."""
        best, score, rate, noise = [], [], [], []
        for _, data, bounds in text_slices(column):
            phrases, size = self.phrases(data, bounds)
            cost = phrases * np.array(self.scale)[:, None]
            order = np.argsort(cost, axis=0, kind="stable")
            rows = np.arange(len(size))
            least = cost[order[0], rows]
            second = cost[order[1], rows] if len(cost) > 1 else np.full(len(size), np.inf)
            best += [self.languages[i] for i in order[0]]
            score.append(1 - least / second)
            rate.append(phrases[order[0], rows] / np.maximum(size, 1))
            noise.append(rate[-1] / np.array(self.noise)[order[0]])
        joined = [np.concatenate(x) if x else np.zeros(0) for x in (score, rate, noise)]
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), *map(pa.array, joined)],
                                          names=["lang", "score", "phrase_rate", "randomness"])


def parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser for these samples, kept while a Python worker needs no other model."""
    return arrow.held(CrossParser, samples)


def language_samples(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                     id_column: str = "doc_id", pieces: int = 48,
                     piece_chars: int = 800) -> tuple[tuple[str, str], ...]:
    """(language, text) for every language: at most ``pieces`` pieces of ``piece_chars`` characters.

    The labelled rows are dealt into ``pieces`` groups by a hash, and each group gives the start
    of the row with the smallest hash, of rows that are long enough if there are any. What comes
    to the driver is this sample, some tens of kilobytes for each language.
    """
    draw = F.xxhash64(F.lit(1), id_column)
    rows = (labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
            .select(F.col(lang_column).alias("lang"), F.pmod(F.xxhash64(id_column), F.lit(pieces)).alias("piece"),
                    F.substring(text_column, 1, piece_chars).alias("text"), draw.alias("draw"))
            .withColumn("rank", F.struct(F.length("text") < piece_chars, "draw", "text")))
    found = rows.groupBy("lang", "piece").agg(F.min("rank").alias("rank")).orderBy("lang", "piece").collect()
    texts: dict[str, list[str]] = {}
    for r in found:
        texts.setdefault(r.lang, []).append(r.rank.text)
    return tuple((lang, "\n".join(t)) for lang, t in texts.items())


def _judged(samples: tuple[tuple[str, str], ...], text: Column) -> Column:
    @F.arrow_udf("lang string, score double, phrase_rate double, randomness double")
    def judge(texts: pa.Array) -> pa.Array:
        arrow.trim()
        return parser(samples).judge(texts)
    return judge(text)


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...],
                       text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``language`` (lang, score, phrase_rate, randomness), judged from the whole text.

    score is the share of phrases that the best language saves against the second (0 to 1; 1 if
    there is no second). phrase_rate is phrases for each character, and randomness its ratio to the
    rate of random letters of the language: 1 for those, about a third for text. A null text or one without a letter has lang ``und``,
    score 0 and no rates, as has every text if no language has samples. Of equally good
    languages the first in the order of the samples is taken. A column called ``language`` is
    replaced.
    """
    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(None).cast("double").alias("phrase_rate"), F.lit(None).cast("double").alias("randomness"))
    if not samples:
        return docs.withColumn("language", nothing)
    judged = docs.withColumn("language", _judged(samples, F.col(text_column)))
    return judged.withColumn("language", F.when(F.col(text_column).rlike(r"\p{L}"), F.col("language"))
                             .otherwise(nothing))
