"""Removal of repeated passages by longest previous factors.

A byte goes if a string of ``length`` bytes that covers it also starts in an
earlier document. In suffix order over all documents, the nearest entries of
earlier documents give each position its longest earlier match (its longest
previous factor); positions where it reaches ``length`` start a removed passage.

One suffix array of a whole corpus does not fit a machine, so documents are cut
into overlapping segments whose place depends on their content only: a window of
``length`` bytes belongs to the smallest hash among its ``GRAM``-byte substrings.
Equal windows thus meet in one bucket, wherever they occur.

1. Segments meet by that smallest hash. One that is equal to a segment of an
   earlier document goes as a whole; one whose hash no other document has stays.
2. Only the rest, at the edges of copied passages, is compared in detail: the
   segments' suffixes are sorted, and each one's longest previous factor is the
   longer of what it shares with the nearest entry of an earlier document before
   it and after it. Factors count up to ``length`` bytes, as longer ones remove
   no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.llm.hashing import Substrings, pack, pack_named, text_groups, unpack
from skillscope.llm.storage import stored

GRAM = 20
BUCKET_BYTES = 16_000_000
SPANS = "bucket long, doc binary, row binary, start binary, size binary"


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Segments of texts: text number, start, number of windows, meeting hash, hash of the content."""
    gram = min(GRAM, length)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    strings = Substrings(data)
    low = strings.all_of(gram)
    width, reach = length - gram + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    inside = np.ones(len(low), dtype=bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    changed = np.concatenate([[True], (low[1:] != low[:-1]) | ~inside[:-1]])
    starts = np.flatnonzero(changed & inside)
    stops = np.flatnonzero(inside & np.concatenate([changed[1:] | ~inside[1:], [True]])) + 1
    pieces = -(-(stops - starts) // 200)  # long runs of one hash come from periodic text
    first = np.repeat(starts, pieces)
    step = np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = first + 200 * step
    windows = np.minimum(np.repeat(stops, pieces) - first, 200)
    number = np.searchsorted(offsets, first, side="right") - 1
    return number, first - offsets[number], windows, low[first], strings.hashes(first, first + windows + length - 1)


def _cut(length: int, buckets: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """All segments, packed by the bucket of their meeting hash."""
        for batch in batches:
            for part, texts in text_groups(batch["text"]):
                number, start, windows, meeting, content = segments(texts, length)
                if len(number):
                    doc, row = batch["doc"].to_numpy(np.int64)[part], batch["row"].to_numpy(np.int64)[part]
                    columns = {"start": start.astype(np.int32), "windows": windows.astype(np.uint8), "meeting": meeting, "content": content}
                    yield pack_named((meeting % np.uint64(buckets)).astype(np.int64), number, columns, {"doc": doc, "row": row})

    return cut


def _sort_out(length: int, homes: int):
    def sort_out(group: pd.DataFrame) -> pd.DataFrame:
        """Segments to remove (size > 0) and segments to compare in detail (size < 0)."""
        count, start = unpack(group["count"], "i4"), unpack(group["start"], "i4")
        doc, row = np.repeat(unpack(group["doc"], "i8"), count), np.repeat(unpack(group["row"], "i8"), count)
        windows, meeting, content = unpack(group["windows"], "u1"), unpack(group["meeting"], "u8"), unpack(group["content"], "u8")
        order = np.lexsort((doc, content, meeting))
        doc, meeting, content = doc[order], meeting[order], content[order]
        new_meeting = np.concatenate([[True], meeting[1:] != meeting[:-1]])
        new_content = new_meeting | np.concatenate([[True], content[1:] != content[:-1]])
        firsts = np.flatnonzero(new_content)
        copied = doc > doc[firsts][np.cumsum(new_content) - 1]
        groups = np.flatnonzero(new_meeting)
        of = np.cumsum(new_meeting) - 1
        shared = (np.minimum.reduceat(doc, groups) != np.maximum.reduceat(doc, groups)) & (np.add.reduceat(new_content.astype(np.int64), groups) > 1)
        wanted = copied | shared[of]
        owner, kept = doc[wanted], order[wanted]
        size = windows[kept].astype(np.int32) + length - 1
        size = np.where(copied[wanted], size, -size)
        return pack(row[kept] % homes, {"doc": owner, "row": row[kept], "start": start[kept], "size": size.astype(np.int32)})

    return sort_out


def _spans(spans: pd.DataFrame, removed: bool) -> tuple[dict[tuple[int, int], slice], np.ndarray, np.ndarray]:
    """Starts and sizes of the spans to remove, or else to compare, and where those of each (doc, row) are."""
    doc, row = unpack(spans["doc"], "i8"), unpack(spans["row"], "i8")
    start, size = unpack(spans["start"], "i4").astype(np.int64), unpack(spans["size"], "i4").astype(np.int64)
    wanted = np.flatnonzero((size > 0) == removed)
    order = wanted[np.lexsort((doc[wanted], row[wanted]))]
    doc, row = doc[order], row[order]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (row[1:] != row[:-1])])) if len(order) else order
    ends = np.append(first[1:], len(order))
    places = {(d, r): slice(a, b) for d, r, a, b in zip(doc[first].tolist(), row[first].tolist(), first.tolist(), ends.tolist())}
    return places, start[order], np.abs(size[order])


def _fetch(length: int, buckets: int):
    def fetch(docs: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        """The text of the segments to compare, packed by their meeting hash."""
        places, start, size = _spans(spans, removed=False)
        pieces, docs_of, rows_of, starts_of, sizes_of = [], [], [], [], []
        for doc, own, text in zip(docs["doc"], docs["row"], docs["text"]):
            if (doc, own) in places:
                part = places[doc, own]
                data = (text or "").encode("utf-8", "surrogatepass")
                pieces += [data[s : s + n] for s, n in zip(start[part].tolist(), size[part].tolist())]
                docs_of += [doc] * (part.stop - part.start)
                rows_of += [own] * (part.stop - part.start)
                starts_of.append(start[part])
                sizes_of.append(size[part])
        if not pieces:
            return pd.DataFrame({"bucket": [], "doc": [], "row": [], "start": [], "size": [], "bytes": []})
        number, _, _, meeting, _ = segments(pieces, length)
        _, first = np.unique(number, return_index=True)
        bucket = (meeting[first] % np.uint64(buckets)).astype(np.int64)
        sizes = np.concatenate(sizes_of)
        columns = {"doc": np.array(docs_of, np.int64), "row": np.array(rows_of, np.int64), "start": np.concatenate(starts_of).astype(np.int32), "size": sizes.astype(np.int32)}
        out = pack(bucket, columns)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum([len(s) // 4 for s in out["size"]]).tolist()
        out["bytes"] = [b"".join(pieces[i] for i in order[a:b].tolist()) for a, b in zip([0, *ends], ends)]
        return out

    return fetch


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each entry the place of the nearest entry before it with a smaller value, or -1.

    Minima of blocks of 2, 4, 8, ... entries are searched upwards until a block
    before the entry holds a smaller value, then downwards to its last such entry.
    """
    most = np.iinfo(values.dtype).max
    lows = [values]
    while len(lows[-1]) > 1:
        even = np.append(lows[-1], most) if len(lows[-1]) % 2 else lows[-1]
        lows[-1] = even
        lows.append(np.minimum(even[::2], even[1::2]))
    found = np.full(len(values), -1, dtype=np.int64)
    entry = np.arange(len(values))
    block, hits = entry, []
    for low in lows:
        hit = (block % 2 == 1) & (low[block - 1] < values[entry])
        hits.append(entry[hit])
        found[entry[hit]] = block[hit] - 1
        entry, block = entry[~hit], block[~hit] // 2
        entry, block = entry[block > 0], block[block > 0]
    above = np.zeros(0, dtype=np.int64)
    for low, own in zip(lows[-2::-1], hits[:0:-1]):
        above = np.concatenate([above, own])
        last = 2 * found[above] + 1
        found[above] = np.where(low[last] < values[above], last, last - 1)
    return found


def _shared_bytes(keys: list[np.ndarray], offsets: list[int], length: int, others: np.ndarray) -> np.ndarray:
    """How many of its first ``length`` bytes each sorted suffix shares with another one (-1: none)."""
    shared = np.zeros(len(others), dtype=np.int32)
    open_ = np.flatnonzero(others >= 0)
    for key, at in zip(keys, offsets):
        differ = key[open_] ^ key[others[open_]]
        equal = 8 - np.searchsorted(np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64), differ, side="right")
        shared[open_] = at + equal
        open_ = open_[equal == 8]
    return np.minimum(shared, length)


def previous_factors(texts: bytes, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in joined segments and their longest previous factors, counted up to ``length`` bytes.

    A factor is previous if it also starts in a segment of an earlier document.
    Suffixes shorter than ``length`` are left out, as they cannot reach it.
    """
    data = np.frombuffer(texts + b"\0" * 8, dtype=np.uint8)
    ends = np.cumsum(sizes)
    counts = sizes - length + 1
    place = np.repeat(ends - sizes, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    offsets = [*range(0, length - 7, 8), length - 8]
    keys = [np.ascontiguousarray(words[place + at]).view(">u8")[:, 0].astype(np.uint64) for at in offsets]
    order = np.lexsort(keys[::-1])
    place, doc = place[order], np.repeat(docs, counts)[order]
    for at, key in enumerate(keys):
        keys[at] = key[order]
    before = _shared_bytes(keys, offsets, length, previous_smaller(doc))
    behind = previous_smaller(doc[::-1])[::-1]
    after = _shared_bytes(keys, offsets, length, np.where(behind >= 0, len(doc) - 1 - behind, -1))
    return place, np.maximum(before, after)


def _compare(length: int, homes: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Passages of the segments that earlier documents hold."""
        doc, row, start, size = unpack(group["doc"], "i8"), unpack(group["row"], "i8"), unpack(group["start"], "i4"), unpack(group["size"], "i4")
        place, factor = previous_factors(b"".join(group["bytes"]), size.astype(np.int64), doc, length)
        found = np.sort(place[factor >= length])
        ends = np.cumsum(size)
        of = np.searchsorted(ends, found, side="right")
        at = found - (ends - size)[of] + start[of]
        new = np.concatenate([[True], (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1)]) if len(at) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        return pack(row[of[first]] % homes, {"doc": doc[of[first]], "row": row[of[first]], "start": at[first].astype(np.int32), "size": (at[last] - at[first] + length).astype(np.int32)})

    return compare


def _remove(docs: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """The documents without the spans' bytes, each once."""
    docs = docs.drop_duplicates(["doc", "row"])
    places, start, size = _spans(spans, removed=True)
    out: dict[str, list] = {"doc": docs["doc"].tolist(), "row": docs["row"].tolist(), "kept": [], "n_bytes": [], "removed": []}
    for doc, own, text in zip(docs["doc"], docs["row"], docs["text"]):
        data = (text or "").encode("utf-8", "surrogatepass")
        part = places.get((doc, own), slice(0, 0))
        edges = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(edges, start[part], 1)
        np.add.at(edges, start[part] + size[part], -1)
        gone = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
        starts, ends = np.flatnonzero(~gone[:-1] & gone[1:]), np.flatnonzero(gone[:-1] & ~gone[1:])
        out["kept"].append(np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes())
        out["n_bytes"].append(len(data))
        out["removed"].append([{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)])
    return pd.DataFrame(out)


def remove_repeats(df: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``row``, ``kept`` (bytes), ``n_bytes`` and ``removed`` (spans of bytes) per document.

    ``row`` is ``row_number_of`` the input row; key and row together name it.

    Documents come in order of an integer key; the first to hold a passage keeps it.
    Passages within one document, or shared by rows with one key, are not repeats.
    Rows repeated in full appear once. Null texts are empty. Rows without a key are
    left as they are and count as no document's source.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    docs = df.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("row", row_number_of("doc", "text"))
    named = docs.where("doc is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Segments take about as many bytes as the text they come from.
    buckets = max(1, ceil(total / BUCKET_BYTES))
    cut = named.mapInPandas(_cut(length, buckets), "bucket long, start binary, windows binary, meeting binary, content binary, doc binary, row binary, count binary")
    sorted_out = stored(cut.groupBy("bucket").applyInPandas(_sort_out(length, buckets), SPANS), "repeat-segments")
    homes = named.withColumn("home", F.col("row") % buckets)
    fetched = homes.groupBy("home").cogroup(sorted_out.groupBy("bucket")).applyInPandas(
        _fetch(length, buckets), "bucket long, doc binary, row binary, start binary, size binary, bytes binary"
    )
    edges = fetched.groupBy("bucket").applyInPandas(_compare(length, buckets), SPANS)
    spans = sorted_out.union(edges)
    cleaned = homes.groupBy("home").cogroup(spans.groupBy("bucket")).applyInPandas(
        _remove, "doc long, row long, kept binary, n_bytes long, removed array<struct<start:long,end:long>>"
    )
    nameless = docs.where("doc is null").dropDuplicates(["row"]).select(
        "doc", "row", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start:long,end:long>>").alias("removed"),
    )
    return cleaned.union(nameless).withColumnRenamed("doc", key)


def row_number_of(key: str, text: str) -> Column:
    """A number that rows of equal key and text share, and no other row of that key."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("long"), F.col(text).cast("string")), 1)


def without_repeats(df: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Distinct rows of ``df`` with repeated passages taken out of ``text``; wholly repeated texts go.

    Bytes of a character that a passage's edge cuts through are left out.
    """

    @F.pandas_udf("string")
    def read(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))

    done = remove_repeats(df, length, key, text).where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    rest = done.select(F.col(key).alias("_doc"), F.col("row").alias("_of"), read("kept").alias("_kept"))
    rows = df.dropDuplicates().withColumn("_row", row_number_of(key, text))
    rows = rows.join(rest, (F.col("_row") == F.col("_of")) & rows[key].cast("long").eqNullSafe(F.col("_doc")))
    return rows.select(*[F.col("_kept").alias(c) if c == text else rows[c] for c in df.columns])
