"""Vectorised hashes of substrings, and rows that carry many numbers per bucket.

Shuffling one row per shingle or passage would cost more in row headers than in
data. Instead each task sends, per bucket, one row whose binary columns hold
arrays of numbers; Spark deals the rows out by bucket as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BATCH_BYTES = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number; made anew each time, so that idle workers hold none."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Substrings:
    """Hashes of any substrings of a byte array, each from two running sums."""

    def __init__(self, data: np.ndarray):
        self.inverse = _powers(BASE_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers(BASE, len(data) + 1)[:-1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """The hash of the substring of this length at every position that has one."""
        count = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def text_groups(texts: pd.Series) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``BATCH_BYTES`` at a time; a longer text comes alone."""
    start, size, group = 0, 0, []
    for at, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > BATCH_BYTES:
            yield slice(start, at), group
            start, size, group = at, 0, []
        group.append(data)
        size += len(data)
    if group:
        yield slice(start, len(texts)), group


def pack(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per bucket with the bucket's part of each column as bytes."""
    order = np.argsort(buckets, kind="stable")
    ranked = buckets[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
    ends = np.append(starts[1:], len(ranked))
    out: dict[str, object] = {"bucket": ranked[starts].astype(np.int64)}
    for name, values in columns.items():
        values = values[order]
        out[name] = [values[a:b].tobytes() for a, b in zip(starts, ends)]
    return pd.DataFrame(out)


def pack_named(
    buckets: np.ndarray, number: np.ndarray, columns: dict[str, np.ndarray], names: dict[str, np.ndarray]
) -> pd.DataFrame:
    """Like ``pack``, for entries of numbered texts in order of number.

    A text's entries lie side by side in a bucket, so its ``names`` are sent once
    there, with the ``count`` of entries.
    """
    order = np.argsort(buckets, kind="stable")
    buckets, number = buckets[order], number[order]
    packed = pack(buckets, {name: values[order] for name, values in columns.items()})
    new = np.flatnonzero(np.concatenate([[True], (buckets[1:] != buckets[:-1]) | (number[1:] != number[:-1])]))
    count = np.diff(np.append(new, len(number))).astype(np.int32)
    named = pack(buckets[new], {name: values[number[new]] for name, values in names.items()} | {"count": count})
    return packed.assign(**{name: named[name] for name in [*names, "count"]})


def unpack(column: pd.Series, kind: str) -> np.ndarray:
    """The numbers of a packed column, over all its rows."""
    return np.frombuffer(b"".join(column), dtype=kind)
