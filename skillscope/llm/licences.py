"""Licence scans: notice phrases and identifier tags in texts.

One Aho-Corasick automaton finds all phrases and tags in a pass over a text's words.
After a tag such as ``SPDX-License-Identifier:`` stands an expression of licence ids
joined by ``and``, ``or`` and ``with``; a shunting-yard parser puts it in order and
evaluates it to the licences it names and how far they restrict reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, and the label of each.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further phrases, which stand in licence texts or name rarer licences.
MORE_NOTICES = {
    "all rights reserved": "proprietary",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# Tags that a licence expression follows after a colon.
TAGS = ("spdx license identifier", "license expression")

# How far each licence restricts reuse, from 0 (not at all) to 1 (no reuse without asking).
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "apache": 0.1, "bsd": 0.1, "bsl": 0.1, "isc": 0.1, "mit": 0.1,
    "cc-by": 0.2,
    "epl": 0.4, "lgpl": 0.4, "mpl": 0.4,
    "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9, "proprietary": 1.0,
}
UNKNOWN = 1.0

COLON = re.compile(r"[ \t\"']*:[ \t\"']*")
BINDING = {"or": 1, "and": 2, "with": 3}
SYMBOLS = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
FOUND = "struct<n_words:bigint,places:array<struct<word:bigint,kind:string,label:string,restriction:double>>>"


def licence_label(name: str) -> str:
    """The label of a licence id: the longest known one that the id is or extends (``gpl-3.0-only``: gpl)."""
    fits = [label for label in RESTRICTION if name == label or name.startswith((label + "-", label + "+"))]
    return max(fits, key=len, default=name)


def _symbols(text: str, at: int) -> Iterator[str]:
    """Brackets and words from a place on, up to the first other character."""
    while match := SYMBOLS.match(text, at):
        yield match[1]
        at = match.end()


def in_postfix(text: str, at: int = 0) -> list[str]:
    """The licence expression at a place, each operator after its operands, by the shunting-yard method.

    Reading ends where the text stops being an expression; what is complete until
    there counts, and unclosed brackets close at the end.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = True
    for symbol in _symbols(text, at):
        if operand and symbol == "(":
            waiting.append(symbol)
        elif operand and symbol not in BINDING and symbol != ")":
            output.append(symbol)
            operand = False
        elif not operand and symbol in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[symbol]:
                output.append(waiting.pop())
            waiting.append(symbol)
            operand = True
        elif not operand and symbol == ")" and "(" in waiting:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand:
        # The last operator has nothing behind it.
        while waiting and waiting.pop() == "(":
            pass
    return output + [symbol for symbol in reversed(waiting) if symbol != "("]


def evaluate(text: str, at: int = 0) -> tuple[frozenset[str], float] | None:
    """Labels that the lower-case expression at a place names and its restriction; None if it names none.

    Of alternatives (``or``) the freest may be chosen, licences joined by ``and`` all
    bind, and an exception (``with``) halves a licence's restriction.
    """
    stack: list[tuple[frozenset[str], float]] = []
    for symbol in in_postfix(text, at):
        if symbol not in BINDING:
            label = licence_label(symbol)
            stack.append((frozenset([label]), RESTRICTION.get(label, UNKNOWN)))
            continue
        right, left = stack.pop(), stack.pop()
        if symbol == "with":
            stack.append((left[0], left[1] / 2))
        else:
            choose = min if symbol == "or" else max
            stack.append((left[0] | right[0], choose(left[1], right[1])))
    return stack[0] if stack else None


class Scanner:
    """Finds the phrases ``notices``, the further phrases and the tags."""

    def __init__(self, notices: dict[str, str]):
        self.finder = ahocorasick.Automaton()
        kinds: dict[str, list[tuple[str, str]]] = {}
        for kind, phrases in (("notice", notices), ("hint", MORE_NOTICES), ("tag", dict.fromkeys(TAGS, ""))):
            for phrase, label in phrases.items():
                kinds.setdefault(phrase, []).append((kind, label))
        for phrase, uses in kinds.items():
            self.finder.add_word(f" {phrase} ", (phrase.count(" ") + 1, uses))
        self.finder.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, str, float]]]:
        """The number of words, and (word, kind, label, restriction) of each place in text order."""
        words = text.translate(PLAIN).split()
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        found, tags, seen, counted = [], [], 0, 0
        for end, (size, uses) in self.finder.iter(line):
            # The space that ends a phrase also ends its last word.
            seen += line.count(" ", counted, end)
            counted = end
            for kind, label in uses:
                if kind == "tag":
                    tags.append((seen - size, seen - 1))
                else:
                    found.append((seen - size, kind, label, RESTRICTION.get(label, UNKNOWN)))
        return len(words), sorted(found + list(_tagged(text, tags))) if tags else found


def _tagged(text: bytes, tags: list[tuple[int, int]]) -> Iterator[tuple[int, str, str, float]]:
    """The licences of the expressions behind tags, given by their first and last word."""
    # One character per byte keeps places alike.
    plain = text.lower().decode("latin-1")
    ends = [word.end() for word in WORD.finditer(plain)]
    for first, last in tags:
        colon = COLON.match(plain, ends[last])
        value = evaluate(plain, colon.end()) if colon else None
        if value:
            yield from ((first, "tag", label, value[1]) for label in sorted(value[0]))


@lru_cache(maxsize=4)
def scanner(notices: tuple[tuple[str, str], ...]) -> Scanner:
    """The scanner of these phrases, built once per worker process."""
    return Scanner(dict(notices))


def scan_licences(df: DataFrame, text: str = "text", out: str = "licences", notices: dict[str, str] | None = None) -> DataFrame:
    """All rows and columns with ``out``: the number of words and the places that name a licence.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A
    place has its first ``word`` (from 0), its ``kind``, a ``label`` and its
    ``restriction``: kind ``notice`` for the phrases ``notices`` (lower-case words with
    single spaces), ``hint`` for further phrases, ``tag`` for each licence of an
    expression. Null and empty texts have no words; an existing column ``out`` is replaced.
    """
    phrases = tuple((NOTICES if notices is None else notices).items())

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        finder = scanner(phrases)
        names = ("word", "kind", "label", "restriction")
        found = [finder.scan(value.as_py() or b"") for value in texts]
        rows = [{"n_words": count, "places": [dict(zip(names, place)) for place in places]} for count, places in found]
        place = pa.struct([("word", pa.int64()), ("kind", pa.string()), ("label", pa.string()), ("restriction", pa.float64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place))]))

    return df.withColumn(out, find(F.col(text).cast("binary")))


def licence_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its words, the places and labels of the notices, all labels, and a score.

    ``score`` is the strongest restriction that any place names, 0 if none does.
    Without notices, ``first_word`` and ``last_word`` are null and labels are empty texts.
    """
    found = scan_licences(df.select(F.col(key).alias("key"), F.col(text).alias("text")))
    places = found.select("key", "licences.n_words", "licences.places")
    notices = F.filter("places", lambda place: place["kind"] == "notice")
    listed = places.withColumn("notices", notices)
    return listed.select(
        F.col("key").alias(key), "n_words", F.size("notices").cast("long").alias("n_base"),
        F.array_min("notices.word").alias("first_word"), F.array_max("notices.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("labels"),
        F.coalesce(F.array_max("places.restriction"), F.lit(0.0)).alias("score"),
    )
