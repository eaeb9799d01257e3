"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets is at least
``percent`` / 100. Documents with equal sets form a class and are handled once.

A linked pair shares most of both sets, so a shingle that only one class has
cannot help, and a class with too few shared shingles links with nothing. Of the
others, the shared shingles are put in order from rare to common, and a size-aware
join finds candidates:

* small sets enumerate fixed-size subsets (pairs) of their rarest shingles; linked
  small sets have such a pair in common;
* large sets are looked up in inverted lists of single rare shingles.

The boundary between small and large is where the two costs, counted over all
sets, add up to the least. Candidates are first compared with one set of their
list, the hub; only lists that still hold several components after that are
compared in full across components, so a large group of copies needs about one
comparison per member. There the hub also serves as a pivot, which rules out most
pairs from what each of the two shares with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.llm.components import connected_components
from skillscope.llm.hashing import Substrings, mix, pack, pack_named, text_groups, unpack
from skillscope.llm.storage import stored

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BUCKET_SHINGLES = 2_000_000
LARGEST_SMALL = 64
HUB_ROUNDS = 1


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text number, hash), in that order.

    ``A-Z`` count as ``a-z`` and words end at ASCII white space. A text with fewer
    words than a shingle has its whole sequence as one.
    """
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    blank = SPACE[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1
    hashes = Substrings(data).hashes(starts, ends)
    number = np.searchsorted(offsets, starts, side="right") - 1
    weights = [np.uint64(0xD6E8FEB86659FD93 * (2 * i + 3) % 2**64 | 1) for i in range(words)]
    count = max(0, len(hashes) - words + 1)
    joined = sum((hashes[i : i + count] * weights[i] for i in range(words)), np.zeros(count, np.uint64))
    whole = number[:count] == number[words - 1 :][:count]
    found_number, found = [number[:count][whole]], [mix(joined[whole])]
    counts = np.bincount(number, minlength=len(texts))
    first = np.cumsum(counts) - counts
    for text in np.flatnonzero((counts > 0) & (counts < words)):
        own = hashes[first[text] : first[text] + counts[text]]
        total = (own * np.array(weights[: len(own)])).sum(keepdims=True) + np.uint64(len(own))
        found_number.append(np.array([text]))
        found.append(mix(total))
    number, shingle = np.concatenate(found_number), np.concatenate(found)
    order = np.argsort(shingle, kind="stable")
    order = order[np.argsort(number[order].astype(np.uint16 if len(texts) < 65536 else np.int64), kind="stable")]
    number, shingle = number[order], shingle[order]
    new = np.concatenate([[True], (number[1:] != number[:-1]) | (shingle[1:] != shingle[:-1])]) if len(number) else np.zeros(0, bool)
    return number[new], shingle[new]


def _marks(number: np.ndarray, shingle: np.ndarray, texts: int) -> dict[str, np.ndarray]:
    """The size of each text's set and a 128-bit mark that equal sets share."""
    size = np.bincount(number, minlength=texts)
    starts = np.cumsum(size) - size
    found = {"n": size}
    for name, salt in (("mark", 0), ("mark2", 0x5851F42D4C957F2D)):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle ^ np.uint64(salt)))])
        found[name] = (sums[starts + size] - sums[starts]).astype(np.int64)
    return found


def _describe(words: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in text_groups(batch["text"]):
                yield pd.DataFrame({"row": batch["row"].to_numpy()[part], "doc": batch["doc"].to_numpy()[part], **_marks(*shingle_sets(texts, words), len(texts))})

    return describe


def _deal(words: int, buckets: int):
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """All shingles of the texts, packed by the shingle's bucket; of equal sets a task sends one."""
        sent: set[tuple[int, int]] = set()
        for batch in batches:
            for _, texts in text_groups(batch["text"]):
                number, shingle = shingle_sets(texts, words)
                marks = _marks(number, shingle, len(texts))
                new = np.zeros(len(texts), bool)
                for at, pair in enumerate(zip(marks["mark"].tolist(), marks["mark2"].tolist())):
                    new[at] = pair not in sent
                    sent.add(pair)
                number, shingle = number[new[number]], shingle[new[number]]
                if len(number):
                    names = {name: marks[name] for name in ("mark", "mark2")}
                    yield pack_named((shingle % np.uint64(buckets)).astype(np.int64), number, {"shingle": shingle}, names)

    return deal


def _shared(homes: int):
    def shared(group: pd.DataFrame) -> pd.DataFrame:
        """Shingles that several classes have, with their number of classes."""
        count, shingle = unpack(group["count"], "i4"), unpack(group["shingle"], "u8")
        mark, mark2 = (np.repeat(unpack(group[name], "i8"), count) for name in ("mark", "mark2"))
        order = np.lexsort((mark2, mark, shingle))
        mark, mark2, shingle = mark[order], mark2[order], shingle[order]
        # Several tasks may have sent one class.
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (mark[1:] != mark[:-1]) | (mark2[1:] != mark2[:-1])])
        mark, mark2, shingle = mark[new], mark2[new], shingle[new]
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        counts = np.diff(np.append(starts, len(shingle)))
        times = np.repeat(counts, counts)
        kept = times > 1
        mark = mark[kept]
        return pack(mark % homes, {"mark": mark, "mark2": mark2[kept], "shingle": shingle[kept], "times": times[kept].astype(np.int32)})

    return shared


def _gather(group: pd.DataFrame) -> pd.DataFrame:
    """Per class its shared shingles from rare to common, and in how many classes each is."""
    mark, mark2, shingle = (unpack(group[name], "i8") for name in ("mark", "mark2", "shingle"))
    times = unpack(group["times"], "i4").astype(np.int64)
    order = np.lexsort((shingle, times, mark2, mark))
    mark, mark2, shingle, times = mark[order], mark2[order], shingle[order], times[order]
    new = np.concatenate([[True], (mark[1:] != mark[:-1]) | (mark2[1:] != mark2[:-1])]) if len(mark) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    split = lambda values: np.split(values, starts[1:]) if len(values) else []
    return pd.DataFrame({"mark": mark[starts], "mark2": mark2[starts], "shingles": split(shingle), "times": split(times)})


def small_boundary(costs: list[tuple[int, float, float]]) -> int:
    """The largest size to count as small, from (size, cost of subsets, cost of lists) per size."""
    best, boundary = sum(lists for _, _, lists in costs), 0
    total = best
    for size, subsets, lists in sorted(costs):
        total += subsets - lists
        if size <= LARGEST_SMALL and total < best:
            best, boundary = total, size
    return boundary


def _keys(sets: DataFrame, needed: Column) -> DataFrame:
    """``key``, ``id``, ``n``, ``common``, ``small`` and ``centre``: what candidate sets have in common.

    ``common`` counts the set's shingles that others have too, which bounds what it
    shares with any one of them. ``centre`` is how many sets have a shingle of the
    set, on average; of a group of near copies, their original has the highest.
    """
    prefix = F.size("shingles") - needed + 1
    centre = (F.aggregate("times", F.lit(0).cast("long"), lambda s, t: s + t) / F.col("n")).alias("centre")
    pairs, common = F.col("times"), F.size("shingles").alias("common")
    # Of a linked pair's common shingles, two are within one more place than one is.
    subsets = (prefix + 1) * prefix / 2
    lists = F.aggregate(F.slice(pairs, 1, prefix), F.lit(0).cast("long"), lambda s, t: s + t)
    costs = sets.groupBy(F.least("n", F.lit(LARGEST_SMALL + 1)).alias("size")).agg(F.sum(subsets), F.sum(lists).cast("double"))
    boundary = small_boundary([tuple(r) for r in costs.collect()])
    rare = F.slice("shingles", 1, F.least(prefix + 1, F.size("shingles")))
    both = F.flatten(F.transform(rare, lambda a, i: F.transform(F.slice(rare, i + 2, F.size(rare)), lambda b: F.xxhash64(a, b))))
    small = sets.where(F.col("n") <= boundary).select(F.explode(both).alias("key"), "id", "n", common, F.lit(True).alias("small"), centre)
    near = F.col("n") * 10 > boundary * 5  # smaller sets link with no large one
    large = sets.where(near).select(F.explode(F.slice("shingles", 1, prefix)).alias("key"), "id", "n", common, F.lit(False).alias("small"), centre)
    return small.union(large)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their sets and how many shingles they share."""
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    shared = F.size(F.array_intersect("s_a", "s_b")).alias("shared")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough."""
    enough = F.col("shared") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    return _compared(pairs, sets).where(enough).select("a", "b")


def _across_parts(placed: DataFrame, spread: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets from different parts of one list, without those that cannot link.

    Every set is compared with the list's hub. What two sets share lies either in
    the hub, where the one with less in it sets the limit, or outside, likewise.
    """
    lists = ["key", "small"]
    enough = lambda n_a, n_b, shared: shared * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent
    # A set whose shared shingles are too few even for the smallest set of a list has no link there.
    able = placed.join(spread.select(*lists, "least", F.col("hub.id").alias("b")), lists).where(enough("n", "least", F.col("common")))
    able = stored(able.select(*lists, "part", "n", "common", F.col("id").alias("a"), "b"), "open-lists")
    shared = _compared(able.select("a", "b").distinct(), sets).select("a", "b", F.col("shared").alias("inside"))
    able = stored(able.join(shared, ["a", "b"]).withColumn("outside", F.col("common") - F.col("inside")).drop("b", "common"), "open-sets")
    limit = F.least("inside", "inside_b") + F.least("outside", "outside_b")
    there = lambda df: df.select(*lists, *[F.col(c).alias(f"{c}_b") for c in df.columns if c not in lists])
    heads = able.groupBy(*lists, "part").agg(F.min("n").alias("n"), F.max("inside").alias("inside"), F.max("outside").alias("outside"))
    across = heads.join(there(heads), lists).where((F.col("part") < F.col("part_b")) & enough("n", "n_b", limit))
    pairs = across.select(*lists, "part", "part_b").join(able, [*lists, "part"]).join(there(able), [*lists, "part_b"])
    return pairs.where(enough("n", "n_b", limit)).select(F.least("a", "a_b").alias("a"), F.greatest("a", "a_b").alias("b")).distinct()


def _link(sets: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of all sets that link with another one.

    The first hub of a list is its most central set, which most near copies link
    with. Sets that are still apart are then compared in full, unless their shared
    shingles are too few for a link.
    """
    can_link = lambda n_a, n_b, a, b: F.least(a, b) * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent
    parts = None
    for turn in range(HUB_ROUNDS + 1):
        if parts is None:
            placed = keys.withColumn("part", F.col("id"))
        else:
            placed = keys.join(parts.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
            placed = placed.withColumn("part", F.coalesce("component", "id")).drop("member", "component")
        lists = ["key", "small"]
        spread = placed.groupBy(*lists).agg(
            F.min("part").alias("low"), F.max("part").alias("high"), F.min("n").alias("least"),
            F.min(F.struct(-F.col("centre"), F.xxhash64("id"), F.struct("n", "common", "part", "id").alias("hub")))["hub"].alias("hub"),
        ).where("low < high")
        spread = stored(spread, "mixed-lists")
        if spread.isEmpty():
            break
        if turn < HUB_ROUNDS:
            pairs = placed.join(spread, lists).where((F.col("part") != F.col("hub.part")) & can_link("n", "hub.n", "common", "hub.common"))
            pairs = pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        else:
            pairs = _across_parts(placed, spread, sets, percent)
        found = stored(_verified(pairs, sets, percent), "links")
        if not found.isEmpty():
            known = found if parts is None else found.union(parts)
            parts = stored(connected_components(known), "components")
    return parts if parts is not None else sets.limit(0).select("id", F.col("id").alias("component"))


def similar_documents(
    df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest integer key reachable by links, the document's
    own included. Null texts and texts without words have an empty set and link with
    nothing. Rows repeated in full appear once. Rows without a key keep a null component.
    ``percent`` must be above 50.
    """
    docs = df.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("row", F.shiftrightunsigned(F.xxhash64("doc", "text"), 1))
    # Ids pass through Python as text, since a column with nulls would turn into floating-point numbers.
    described = docs.select("row", F.col("doc").cast("string").alias("doc"), "text").mapInPandas(
        _describe(words), "row long, doc string, n long, mark long, mark2 long"
    )
    marks = stored(described.dropDuplicates(["row", "doc"]).withColumn("doc", F.col("doc").cast("long")), "shingle-counts")
    linkable = marks.where("n > 0 and doc is not null")
    classes = stored(
        linkable.groupBy("mark", "mark2", "n").agg(F.min("doc").alias("doc")),
        "shingle-classes",
    )
    total = classes.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, ceil(total / BUCKET_SHINGLES))
    dealt = docs.where("doc is not null").select("text").mapInPandas(_deal(words, buckets), "bucket long, shingle binary, mark binary, mark2 binary, count binary")
    shared = dealt.groupBy("bucket").applyInPandas(_shared(buckets), "bucket long, mark binary, mark2 binary, shingle binary, times binary")
    gathered = shared.groupBy("bucket").applyInPandas(_gather, "mark long, mark2 long, shingles array<long>, times array<long>")
    needed = F.ceil(F.col("n") * percent / 100).cast("int")
    sets = gathered.join(classes.select("mark", "mark2", "n", F.col("doc").alias("id")), ["mark", "mark2"]).where(F.size("shingles") >= needed)
    sets = stored(sets.select("id", "n", "shingles", "times"), "shingle-sets")
    keys = stored(_keys(sets, needed), "shingle-keys")
    parts = _link(sets, keys, percent)
    named = classes.join(parts, F.col("doc") == F.col("id"), "left").select(
        "mark", "mark2", F.col("n").alias("size"), F.coalesce("component", "doc").alias("component")
    )
    same = (marks["mark"] == named["mark"]) & (marks["mark2"] == named["mark2"]) & (marks["n"] == named["size"])
    component = F.when(F.col("n") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc"))
    return marks.join(named, same, "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("doc").isNotNull(), component).alias("component_id")
    )
