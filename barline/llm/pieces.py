"""Encode texts with a merge-type SentencePiece vocabulary, and decode them.

Every character starts as a symbol. An agenda holds the adjacent pairs whose union is a piece,
best score first and leftmost first among equals; the top pair is merged and the pairs with its
new neighbours join the agenda, until it is empty. Characters outside the vocabulary become
byte pieces.

No piece has a space mark after another character or holds a line feed, so a text falls into
stretches that begin with space marks or a line feed, each encoded by itself and remembered. The stretches that are new
in an Arrow batch are merged side by side, each by the top of its own agenda, and are also encoded
by the sentencepiece library; the job stops if it differs.
"""

from __future__ import annotations

import codecs
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barline.llm import arrow

SPACE = "▁"
REMEMBERED_CHARS = 1 << 20  # of stretches whose ids are kept, each counted with 16 more for its entry
PART_CHARS = 1 << 19
PART_ROWS = 1000
SHORT = 48
_NONE = np.int32(np.iinfo(np.int32).max)

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceVocabulary:
    """A vocabulary file's bytes as tables for merging and joining pieces.

    The file must be of the merge type with byte pieces, a space mark before the text and
    otherwise unchanged characters; others raise ValueError.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = lib.eos_id()
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        self.control = {i for i in range(lib.get_piece_size()) if lib.is_control(i)}
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i):
                self.bytes_of.append(b"" if lib.is_control(i) else lib.decode([i]).encode())
            else:
                self.ids[piece], self.scores[piece] = i, -lib.get_score(i)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        joined = [p for p in self.ids if len(p) > 1]
        if (len(self.byte_ids) < 256 or any(SPACE in p.lstrip(SPACE) for p in joined)
                or any("\n" in p for p in joined) or lib.encode("\n  a")[:1] != lib.encode("\n")[:1]):
            raise ValueError("not a merge-type vocabulary with byte pieces and leading space marks")
        self._stretches = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*").findall
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self._tabulate()

    def _tabulate(self) -> None:
        """Arrays of all pairs of symbols that make a piece: their places in the order, and the piece.

        Symbols are the pieces by id, then all characters by code point.
        """
        self.first_char = len(self.bytes_of)
        symbol = np.arange(0x110000, dtype=np.int32) + self.first_char
        for piece, i in self.ids.items():
            if len(piece) == 1:
                symbol[ord(piece)] = i
        self.symbol_of_char = symbol
        order = {s: k for k, s in enumerate(sorted(set(self.scores.values())))}
        pairs = []
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                a, b = (self.ids.get(x, int(symbol[ord(x)]) if len(x) == 1 else None)
                        for x in (piece[:cut], piece[cut:]))
                if a is not None and b is not None:
                    pairs.append(((a << 32) + b, order[self.scores[piece]], i))
        keys, places, made = zip(*sorted(pairs))
        self.pair_keys = np.array(keys)
        self.pair_places = np.array(places, np.int32)
        self.pair_made = np.array(made, np.int32)

    def _places(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_places[at], _NONE), self.pair_made[at]

    def merge_short(self, stretches: list[str]) -> list[list[int]]:
        """Ids of many short stretches; every round merges the top pair of each."""
        out: list[list[int]] = [[]] * len(stretches)
        size = np.array([len(s) for s in stretches])
        number = np.arange(len(stretches))
        symbols = self.symbol_of_char[np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32)]
        place, made = self._places(symbols, np.roll(symbols, -1))
        place[np.cumsum(size) - 1] = _NONE
        while len(number):
            starts = np.cumsum(size) - size
            top = np.minimum.reduceat(place, starts)
            ended = top == _NONE
            if ended.any():
                for k in np.flatnonzero(ended).tolist():
                    out[number[k]] = symbols[starts[k]:starts[k] + size[k]].tolist()
                stay = np.repeat(~ended, size)
                symbols, place, made = symbols[stay], place[stay], made[stay]
                number, size, top = number[~ended], size[~ended], top[~ended]
                if not len(number):
                    break
            owner = np.repeat(np.arange(len(number)), size)
            at = np.flatnonzero(place == top[owner])
            at = at[np.diff(owner[at], prepend=-1) > 0]     # the leftmost of each stretch
            symbols[at] = made[at]
            place[at] = place[at + 1]                       # none if the right symbol was the last
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, place, made = symbols[stay], place[stay], made[stay]
            at -= np.arange(len(at))
            size -= 1
            last = np.cumsum(size) - 1
            for i in (at[at < last], at[at > last - size + 1] - 1):
                place[i], made[i] = self._places(symbols[i], symbols[i + 1])
            place[last] = _NONE
        for ids in out:
            if max(ids) >= self.first_char:
                ids[:] = [i for s in ids for i in ([s] if s < self.first_char else
                          [self.byte_ids[b] for b in chr(s - self.first_char).encode()])]
        return out

    def merge(self, stretch: str) -> list[int]:
        """Ids of a stretch of any length."""
        symbols, scores = list(stretch), self.scores
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(scores[pair], i, i + 1, len(pair)) for i in range(n - 1)
                  if (pair := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, i, j, size = heappop(agenda)
            left, right = symbols[i], symbols[j]
            if not left or not right or len(left) + len(right) != size:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = left + right, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (pair := symbols[i] + symbols[k]) in scores:
                    heappush(agenda, (scores[pair], i, k, len(pair)))
            h = before[i]
            if h >= 0 and (pair := symbols[h] + symbols[i]) in scores:
                heappush(agenda, (scores[pair], h, i, len(pair)))
        out: list[int] = []
        for s in symbols:
            if s in self.ids:
                out.append(self.ids[s])
            elif s:
                out += [self.byte_ids[b] for b in s.encode()]
        return out

    def cut(self, text: str) -> list[str]:
        """Stretches of a text; one that begins with space marks is written without the first."""
        if text[0] == " " or "  " in text or SPACE in text:
            marked = self._stretches(SPACE + text.replace(" ", SPACE))
            return [s[1:] if s[0] == SPACE else s for s in marked]
        return text.replace("\n", " \n").split(" ")

    def encode_batch(self, texts: list[str | None], end: bool = True) -> list[bytes]:
        """Ids of every text as 32-bit numbers in a row; null counts as empty."""
        out, part, chars = [], [], 0
        for t in texts:
            part.append(t)
            chars += len(t or "")
            if chars > PART_CHARS:
                out += self._encode_part(part, end)
                part, chars = [], 0
        return out + self._encode_part(part, end)

    def _encode_part(self, texts: list[str | None], end: bool) -> list[bytes]:
        if self.known_chars > REMEMBERED_CHARS:
            self.known.clear()
            self.known_chars = 0
        cut = [self.cut(t) if t else [] for t in texts]
        new = {s for stretches in cut for s in stretches if s not in self.known}
        if new:
            self._learn(list(new))
        tail = np.int32(self.end_id).tobytes() if end else b""
        return [b"".join(map(self.known.__getitem__, stretches)) + tail for stretches in cut]

    def _learn(self, new: list[str]) -> None:
        skip = len(self.library.encode("\n"))  # a line feed keeps the space mark off the stretch
        new.sort(key=len)
        marked = [s if s[:1] == "\n" else SPACE + s for s in new]
        short = sum(len(s) <= SHORT for s in marked)
        merged = (self.merge_short(marked[:short]) if short else []) + [self.merge(s) for s in marked[short:]]
        right = self.library.encode(["\n" + s for s in marked], num_threads=1)
        for s, ids, checked in zip(new, merged, right):
            if ids != checked[skip:]:
                raise ValueError(f"the sentencepiece library encodes {s!r} in another way")
            self.known[s] = array("i", ids).tobytes()
            self.known_chars += len(s) + 16

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the space before it; control ids give nothing."""
        runs, run = [], []
        if self.control.isdisjoint(ids):
            runs = [ids]
        else:   # bytes on both sides of a control id don't make one character
            for i in ids:
                if i in self.control:
                    runs.append(run)
                    run = []
                else:
                    run.append(i)
            runs.append(run)
        text = "".join(b"".join(map(self.bytes_of.__getitem__, r)).decode("utf-8", "each_byte") for r in runs)
        first = next((r[0] for r in runs if r), None)
        return text[1:] if first in self.spaced else text


def vocabulary(model: bytes) -> PieceVocabulary:
    """The vocabulary of a file, kept while a Python worker needs no other model."""
    return arrow.held(PieceVocabulary, model)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def _with_columns(docs: DataFrame, new: dict[str, T.DataType], run) -> DataFrame:
    """``docs`` with new columns that ``run`` makes from a record batch, in the order of ``new``."""
    schema = T.StructType([f for f in docs.schema if f.name not in new] + [T.StructField(*c) for c in new.items()])
    keep = [f.name for f in schema][:-len(new)]

    def apply(batches):
        for b in (whole.slice(lo, PART_ROWS) for whole in arrow.one_by_one(batches) for lo in range(0, len(whole), PART_ROWS)):
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + run(b), names=[*keep, *new])
    return docs.mapInArrow(apply, schema)


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids",
                 end: bool = True, decoded_column: str | None = None) -> DataFrame:
    """``docs`` with the ids of the whole text, by default with the end id after them.

    The ids are those of the sentencepiece library. Null and empty texts have the end id only.
    ``decoded_column`` names a column for the text that the ids decode to; it may be the text
    column itself. Columns with the names of new ones are replaced. The file is read on the driver.
    """
    model = _read(model_file)
    new = {ids_column: T.ArrayType(T.IntegerType())}
    if decoded_column:
        new[decoded_column] = T.StringType()

    def run(b: pa.RecordBatch) -> list[pa.Array]:
        pieces = vocabulary(model)
        rows = pieces.encode_batch(b.column(text_column).to_pylist(), end)
        bounds = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), np.int32)))
        if not decoded_column:
            return [ids]
        return [ids, pa.array([pieces.decode(np.frombuffer(r, np.int32).tolist()) for r in rows], pa.string())]
    return _with_columns(docs, new, run)


def decode_ids(docs: DataFrame, model_file: str, ids_column: str = "ids",
               text_column: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids; null ids give null, and bytes that aren't UTF-8 U+FFFD."""
    model = _read(model_file)

    def run(b: pa.RecordBatch) -> list[pa.Array]:
        decode = vocabulary(model).decode
        return [pa.array([None if not ids.is_valid else decode(ids.values.to_numpy().tolist())
                          for ids in b.column(ids_column)], pa.string())]
    return _with_columns(docs, {text_column: T.StringType()}, run)
