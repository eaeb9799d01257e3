"""Exact SentencePiece encoding by backtracking, and decoding.

A merge-type (BPE) vocabulary turns a text into pieces by merging the best pair
again and again. The same pieces come out of a left-to-right search: take the
longest piece that an Aho-Corasick automaton finds at the position, accept it if
it can stand beside the piece before it, else try its next shorter prefix, else
step back and mark the position as failed. Two pieces can stand side by side
exactly when merging their joined text anew gives the same two pieces.

Texts are cut where no piece of the vocabulary reaches across (before white
space, at line breaks, before most punctuation), so each distinct word is
searched once per worker and then looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Searches kept by each worker, about 150 and 100 bytes each.
WORDS_KEPT = 100_000
PAIRS_KEPT = 500_000
# Numbers from here on stand for characters that are no pieces.
CHARACTERS = 1 << 24
ROWS_PER_BATCH = 512


def load_model(path: str) -> bytes:
    """The model file's bytes, which travel to the executors with the job."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder for one merge-type model."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.eos = vocabulary.eos_id()
        self.names = [vocabulary.id_to_piece(i) for i in ids]
        self.control = {i for i in ids if vocabulary.is_control(i)}
        self.unknown = vocabulary.unk_id()
        self.byte_ids = {int(self.names[i][1:-1], 16): i for i in ids if vocabulary.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        special = self.control | set(self.byte_of) | {self.unknown}
        self.ids = {self.names[i]: i for i in ids if i not in special}
        self.scores = {self.names[i]: vocabulary.get_score(i) for i in self.ids.values()}
        self.surface = [
            "" if i in self.control else " ⁇ " if i == self.unknown else name.replace(SPACE, " ")
            for i, name in enumerate(self.names)
        ]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:  # single characters match anyway, and would widen the root
            if piece.strip(SPACE) and len(piece) > 1:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.space = self._number(SPACE)
        self.earlier: dict[str, bytes] = {}
        self.units = re.compile(self._unit_pattern())

    def _unit_pattern(self) -> str:
        """Cuts a text only between characters that no piece holds side by side."""
        inner = {(a, b) for piece in self.ids for a, b in zip(piece, piece[1:])}
        if any(b == SPACE and a != SPACE for a, b in inner) or any("\n" in pair for pair in inner):
            return r"(?s).+"
        marks = {c for c in ".,;:!?)|" if not any(b == c and a.isalnum() for a, b in inner)}
        if not marks:
            return rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        held = re.escape("".join(sorted(marks)))
        return rf"\n|{SPACE}*[^\W_]+(?=[{held}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+"

    def merge(self, text: str) -> list[str]:
        """Pieces by repeated merging of the best pair, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _number(self, piece: str) -> int:
        return self.ids.get(piece, CHARACTERS + ord(piece[0]))

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joined text is merged anew."""
        key = (self._number(left) << 32 | self._number(right)) if left else ~self._number(right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            known = self.pairs[key] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def search(self, text: str) -> list[int]:
        """Pieces of a text, as numbers, by backtracking over longest matches."""
        size, ids, pairs = len(text), self.ids, self.pairs
        longest = [1] * size
        for end, length in self.automaton.iter(text):
            if length > longest[end - length + 1]:
                longest[end - length + 1] = length
        failed = bytearray(size + 1)
        found: list[int] = []
        starts: list[int] = []
        at, length = 0, longest[0]
        while at < size:
            while length:
                if not failed[at + length]:
                    number = ids.get(text[at : at + length])
                    if number is None and length == 1:
                        number = CHARACTERS + ord(text[at])
                    if number is not None:
                        fits = pairs.get(found[-1] << 32 | number if found else ~number)
                        if fits or fits is None and self.compatible(text[starts[-1] : at] if found else "", text[at : at + length]):
                            break
                length -= 1
            if length:
                found.append(number)
                starts.append(at)
                at += length
                length = longest[at] if at < size else 0
            else:
                failed[at] = 1
                found.pop()
                length, at = at - starts[-1] - 1, starts.pop()
        return found

    def _spaces(self, count: int) -> list[int]:
        """A run of spaces: all its merges score alike, so the leftmost goes first."""
        sizes, before, after = [1] * count, list(range(-1, count - 1)), list(range(1, count + 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < count and SPACE * (sizes[left] + sizes[right]) in self.ids:
                heappush(waiting, (left, right, sizes[left] + sizes[right]))

        for left in range(count - 1):
            offer(left, left + 1)
        while waiting:
            left, right, size = heappop(waiting)
            if sizes[left] and sizes[right] and sizes[left] + sizes[right] == size:
                sizes[left], sizes[right], after[left] = size, 0, after[right]
                if after[left] < count:
                    before[after[left]] = left
                offer(before[left], left)
                offer(left, after[left])
        return self._ids([self._number(SPACE * size) for size in sizes if size])

    def _ids(self, numbers: list[int]) -> list[int]:
        """Numbers of a search as ids; a character without a piece becomes its bytes."""
        if max(numbers, default=0) < CHARACTERS:
            return numbers
        found: list[int] = []
        for number in numbers:
            if number < CHARACTERS:
                found.append(number)
            else:
                found += [self.byte_ids.get(b, self.unknown) for b in chr(number - CHARACTERS).encode("utf-8", "replace")]
        return found

    def _unit(self, unit: str) -> list[int]:
        body = unit.lstrip(SPACE)
        spaces = len(unit) - len(body)
        if not body:
            return self._spaces(spaces)
        numbers = self.search(unit[spaces - 1 :] if spaces else unit)
        if spaces and numbers[0] == self.space:
            numbers = numbers[1:]
        elif spaces:
            spaces -= 1
        return self._spaces(spaces) + self._ids(numbers) if spaces else self._ids(numbers)

    def packed(self, text: str | None) -> bytes:
        """Ids of a text as 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.words.get, units))
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    unit = units[at]
                    ids = self.words.get(unit) or self.earlier.get(unit) or array("i", self._unit(unit)).tobytes()
                    found[at] = ids
                    if len(unit) <= 40:
                        self.words[unit] = ids
            if len(self.words) > WORDS_KEPT:  # words in use move on to the new table
                self.earlier, self.words = self.words, {}
        return b"".join(found)

    def forget(self) -> None:
        """Drop kept searches, so that an idle worker does not hold their memory."""
        self.pairs, self.words, self.earlier = {}, {}, {}

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text without control ids."""
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int]) -> str:
        """Text of ids: control ids vanish, byte ids join to characters."""
        first = next((k for k, i in enumerate(ids) if i not in self.control), len(ids))
        strip = first < len(ids) and self.names[ids[first]].startswith(SPACE)
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.surface.__getitem__, ids))
        else:
            parts, run = [], bytearray()
            for i in ids:
                byte = self.byte_of.get(i)
                if byte is not None:
                    run.append(byte)
                    continue
                if run:
                    parts.append(_characters(run))
                    run = bytearray()
                parts.append(self.surface[i])
            text = "".join(parts) + _characters(run)
        return text[1:] if strip else text


def _characters(run: bytearray) -> str:
    """UTF-8 bytes as text; each byte that starts no character gives one U+FFFD."""
    try:
        return run.decode("utf-8")
    except UnicodeDecodeError:
        found, at = [], 0
        while at < len(run):
            for length in (1, 2, 3, 4):
                try:
                    found.append(run[at : at + length].decode("utf-8"))
                    break
                except UnicodeDecodeError:
                    continue
            else:
                found.append("�")
                length = 1
            at += length
        return "".join(found)


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The codec of a model, built once per worker process."""
    return Codec(model)


def encode_texts(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", end_id: bool = True) -> DataFrame:
    """``key`` and ``ids``: the ids of each whole text, closed by the end id if asked for.

    Null and empty texts have the end id alone; repeated rows and null keys stay
    as they are. Other columns, whatever their names, are not carried along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                flat, offsets = array("i"), array("i", [0])
                for value in batch.column(1):
                    flat.frombytes(coder.packed(value.as_py()))
                    if end_id:
                        flat.append(coder.eos)
                    offsets.append(len(flat))
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["key", "ids"])
        coder.forget()

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(df: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and ``decoded``: the text that the ids stand for (null ids: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                lists = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
                flat, ends = lists.flatten().to_numpy().tolist(), lists.value_lengths().to_numpy().cumsum().tolist()
                texts = [coder.decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
                columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])

    rows = df.select(F.col(key).alias("key"), F.col(ids).cast("array<int>").alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string")
    return out.withColumnsRenamed({"key": key, "ids": ids})
