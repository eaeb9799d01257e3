"""Stretches of words that repeat at once: maximal runs, found by their Lyndon roots.

A run is a stretch that keeps one period and that no neighbouring word extends. For
one of two opposite orders of the words, a copy of its repeated part is the longest
Lyndon word at that place (smaller than all its own endings). Grouping suffixes by
their longest Lyndon word, as the first phase of Baier's suffix sorting does, gives
those words' lengths for every place directly, without a suffix array. Each length
proposes a period, and extending it to both sides as far as the words agree gives
the run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOL = np.dtype(np.int32)
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:binary>"


def lyndon_lengths(symbols: list[int], descending: bool = False) -> list[int]:
    """The length of the longest Lyndon word at each place, for ascending or descending symbols.

    Groups hold the places whose Lyndon word is, so far, the same. From the last
    group in order to the first, each place hands its finished word to the nearest
    earlier place still unfinished, whose own word grows by it; places that grow
    alike move to a new group just after their old one.
    """
    places: dict[int, list[int]] = {}
    for at, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(at)
    members = [places[symbol] for symbol in sorted(places, reverse=not descending)]
    group = [0] * len(symbols)
    for number, ats in enumerate(members):
        for at in ats:
            group[at] = number
    length = [1] * len(members)
    following = [*range(1, len(members)), -1]
    leading = [*range(-1, len(members) - 1)]
    # Unfinished places, linked to their unfinished neighbours.
    before = [*range(-1, len(symbols))]
    after = [*range(1, len(symbols) + 1)]
    result = [0] * len(symbols)
    now = 0 if members else -1
    while now >= 0:
        size = length[now]
        grown: dict[int, int] = {}
        for at in members[now]:
            if group[at] == now:
                result[at] = size
                near, far = before[at], after[at]
                before[far] = near
                if near >= 0:
                    after[near] = far
                    grown[near] = grown.get(near, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in grown.items():
            moved.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            for at in members[new]:
                group[at] = new
            length.append(length[old] + times * size)
            following[leading[old]] = new
            leading.append(leading[old])
            following.append(old)
            leading[old] = new
        now = following[now]
    return result


def _agreeing(data: bytes, one: int, other: int, most: int, step: int) -> int:
    """How many symbols agree from two places on, rightwards (step 1) or leftwards (step -1)."""
    total, size, growing = 0, 1, True
    width = SYMBOL.itemsize
    while size and total < most:
        size = min(size, most - total)
        a, b = one + step * total, other + step * total
        if step < 0:
            a, b = a - size + 1, b - size + 1
        if data[a * width : (a + size) * width] == data[b * width : (b + size) * width]:
            total += size
            size = size * 2 if growing else size
        else:
            growing = False
            size //= 2
    return total


def maximal_runs(symbols: np.ndarray, shortest: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of each run that fills its period twice and has ``shortest`` symbols or more."""
    count, data, listed = len(symbols), symbols.astype(SYMBOL).tobytes(), symbols.tolist()
    found = set()
    for descending in (False, True):
        ends: dict[int, int] = {}
        for at, period in enumerate(lyndon_lengths(listed, descending)):
            other = at + period
            # A root inside the last run of its period belongs to that run.
            if ends.get(period, 0) >= other:
                continue
            right = _agreeing(data, at, other, count - other, 1)
            left = _agreeing(data, at - 1, other - 1, at, -1)
            if left + right >= period:
                ends[period] = other + right
                if left + right + period >= shortest:
                    found.add((at - left, left + right + period, period))
    return found


def _repetitive(symbols: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Bounds of the stretches that can hold runs.

    Half of a run or more reappears one period later, so every word of a run lies in
    a sequence of ``shortest / 2`` words that the text holds twice. Equal hashes only
    ever add stretches.
    """
    size = max(1, (shortest + 1) // 2)
    if len(symbols) < max(shortest, 2):
        return []
    marks, value = symbols.astype(np.uint64), np.zeros(len(symbols) - size + 1, np.uint64)
    for shift in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + marks[shift : shift + len(value)] + np.uint64(1)
    order = np.argsort(value, kind="stable")
    same = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    if not len(same):
        return []
    change = np.zeros(len(symbols) + 1, np.int64)
    twice = np.union1d(order[same], order[same + 1])
    change[twice] += 1
    change[twice + size] -= 1
    covered = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    bounds = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    return [(a, b) for a, b in bounds.tolist() if b - a >= shortest]


def word_runs(text: bytes | None, shortest: int) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text's words by start and period, and the words left when each run keeps one period."""
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    runs = []
    for a, b in _repetitive(symbols, shortest):
        runs += [(a + start, length, period) for start, length, period in maximal_runs(symbols[a:b], shortest)]
    runs.sort(key=lambda run: (run[0], run[2]))
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[at] for at in np.flatnonzero(keep)]
    return runs, b" ".join(words)


def find_runs(df: DataFrame, text: str = "text", shortest: int = 12, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """All rows and columns with ``runs`` (start, length, period in words) and ``collapsed``.

    Words lie between ASCII white space. A run has at least ``shortest`` words and
    twice its period. ``collapsed`` has the words joined by one space, of each run
    only the first period. Null and empty texts have no runs and an empty
    ``collapsed``; existing columns of these two names are replaced.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found = [word_runs(value.as_py(), shortest) for value in texts]
        rows = [{"runs": [dict(zip(("start", "length", "period"), run)) for run in each], "collapsed": rest} for each, rest in found]
        part = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.array(rows, pa.struct([("runs", pa.list_(part)), ("collapsed", pa.binary())]))

    out = df.withColumn(runs, find(F.col(text).cast("binary")))
    return out.withColumns({runs: F.col(runs)["runs"], collapsed: F.col(runs)["collapsed"].cast("string")})


def run_digests(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the longest run, and digests of all runs and of the collapsed text.

    Ties for the longest go to the smallest start, then the smallest period; without
    a run its columns are null.
    """
    found = find_runs(df.select(F.col(key).alias("key"), F.col(text).alias("text")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = found.withColumn("best", longest).withColumn("length", -F.col("best.shorter"))
    return best.select(
        F.col("key").alias(key), F.size("runs").cast("long").alias("n_runs"), "best.start", "length", "best.period",
        F.floor(1000 * F.col("length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

