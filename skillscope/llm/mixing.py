"""Mixing sources to target weights by Sainte-Laguë apportionment.

Sources share a total of words by weight, none above a number of passes over
itself. A source whose target is that many passes is taken whole as often. The
total of the others is dealt out in equal blocks of words: each block goes to the
source with the highest quotient target / (2 * blocks won + 1). The same rule
deals a source's blocks to its shards, whose number follows the source's own
words. A shard puts its documents in seeded order, cuts this stream of words into
blocks, and takes its quota of blocks from a seeded start on, around the end of
the stream if need be.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Blocks in the smallest target at least, so that half a block is 1% of it or less.
LEAST_BLOCKS = 50


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, passes: float = 2.0
) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``source_no`` from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn. What would
    exceed ``passes`` times a source's size is shared anew by weight. In order of
    size per weight the capped sources come first, and the level of the others is
    the highest that any prefix of capped sources leaves.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("source_no", F.row_number().over(order) - 1).withColumn("weight", weight)
    ranked = ranked.withColumn("cap", F.col("source_size") * passes)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * share
    left = total - F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("cap")
    levels = ranked.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def apportion(df: DataFrame, group: Column, amount: str, seats: Column, name: str, order: str) -> DataFrame:
    """Adds ``name``: the row's seats when ``seats`` of its group go by highest quotients amount / (2k + 1).

    Rounding the exact shares gives the seats above one common quotient; the few
    seats that are then missing or over are settled by comparing the next
    quotients, of which a row can need no more than its part of the difference.
    Of equal quotients the row with the smaller ``order`` wins.
    """
    rows = df.withColumn("_group", group)
    whole = Window.partitionBy("_group")
    rows = rows.withColumns({"_sum": F.sum(amount).over(whole), "_n": F.count("*").over(whole), "_seats": seats})
    part = F.when(F.col("_sum") > 0, F.col(amount) / F.col("_sum")).otherwise(F.lit(0.0))
    rows = rows.withColumn("_part", part).withColumn("_won", F.floor(F.col("_part") * F.col("_seats") + 0.5))
    rows = rows.withColumn("_more", F.when(F.col("_sum") > 0, F.col("_seats") - F.sum("_won").over(whole)).otherwise(F.lit(0)))
    reach = F.ceil(F.col("_part") * (F.abs("_more") + F.col("_n"))) + 1
    tries = F.when(F.col("_more") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), reach.cast("long")))
    tried = rows.withColumn("_try", F.explode(tries))
    # Try 0 only keeps the row; try j is its j-th next seat, or its j-th last one.
    seat = F.when(F.col("_more") > 0, F.col("_won") + F.col("_try") - 1).otherwise(F.col("_won") - F.col("_try"))
    real = (F.col("_try") > 0) & (seat >= 0) & (F.col(amount) > 0)
    quotient = F.when(real, F.col(amount) / (2 * seat + 1))
    direction = F.when(F.col("_more") > 0, -quotient).otherwise(quotient)
    first = F.when(F.col("_more") > 0, F.col(order)).otherwise(-F.col(order))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy(F.col("_worth").asc_nulls_last(), first, "_try"))
    tried = tried.withColumn("_worth", direction).withColumn("_rank", rank)
    change = F.when(F.col("_worth").isNotNull() & (F.col("_rank") <= F.abs("_more")), F.signum("_more")).otherwise(F.lit(0.0))
    return tried.groupBy(*df.columns).agg((F.max("_won") + F.sum(change)).cast("long").alias(name))


def mix_sources(
    df: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    passes: int = 2,
    block_words: int = 64,
    shard_words: int = 1_000_000,
    seed: int = 20,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``size`` counts words (null text: 0), ``taken`` the words that the mix takes,
    repeats counted: at most ``passes`` times the size, and exactly that where a
    source's target is ``passes`` times its size. The taken words of other sources
    differ from their targets by about half a block; where a target is small,
    blocks have fewer than ``block_words`` words. Repeated rows are documents of
    their own. The same rows give the same mix, whatever their order or partitions.
    """
    count = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    sizes = stored(df.select(F.col(key).alias("doc"), F.col(source).alias("source"), count.alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, passes)
    dealt_out = F.when(F.col("target") < F.col("source_size") * passes, F.col("target"))
    least = F.min(dealt_out).over(Window.partitionBy(F.lit(0)))
    block = F.greatest(F.least(F.lit(block_words), F.floor(least / LEAST_BLOCKS)), F.lit(1))
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    targets = targets.withColumns({
        "whole_source": dealt_out.isNull(), "dealt_out": F.coalesce(dealt_out, F.lit(0.0)), "block": block, "shards": shards,
    })
    quotas = apportion(targets, F.lit(0), "dealt_out", F.round(F.col("_sum") / F.col("block")), "blocks", "source_no")
    quotas = stored(quotas.withColumnRenamed("source", "named"), "quotas")

    turn = F.xxhash64(F.lit(seed), F.col("doc"))
    dealt = sizes.join(quotas, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    dealt = dealt.withColumns({"turn": turn, "shard": F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc")), F.col("shards"))})
    cells = dealt.groupBy("source_no", "shard", "whole_source", "block", "blocks").agg(F.sum("size").alias("cell_size"))
    cells = apportion(cells, F.col("source_no"), "cell_size", F.col("blocks"), "quota", "shard")
    most = F.col("cell_size") * passes
    length = F.when(F.col("whole_source"), most).otherwise(F.least(F.col("quota") * F.col("block"), most))
    blocks = F.greatest(F.floor(F.col("cell_size") / F.col("block")), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed + 2), F.col("source_no"), F.col("shard")), blocks) * F.col("block")
    cells = cells.select("source_no", "shard", "cell_size", length.alias("length"), start.alias("start"))

    stream = Window.partitionBy("source_no", "shard").orderBy("turn", "doc", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("end", F.sum("size").over(stream))
    whole = F.when(F.col("cell_size") > 0, F.floor(F.col("length") / F.col("cell_size"))).otherwise(F.lit(0))
    rest = F.col("length") - whole * F.col("cell_size")
    around = F.greatest(F.col("start") + rest - F.col("cell_size"), F.lit(0))

    def taken_before(place: Column) -> Column:
        first = F.greatest(F.least(place - F.col("start"), rest - around), F.lit(0))
        return whole * place + first + F.least(place, around)

    taken = taken_before(F.col("end")) - taken_before(F.col("end") - F.col("size"))
    return placed.join(cells, ["source_no", "shard"]).select(
        F.col("doc").alias(key), F.col("source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(df: DataFrame, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The documents of the mix as whole rows, each as often as the mix takes it.

    A document that the mix cuts at a block's edge counts to the nearest whole, so
    rows of the input appear 0 to ``passes`` times, with all their columns. Rows
    repeated in the input count as one. Documents without words stay once.
    """
    mix = mix_sources(df, key=key, source=source, **options)
    times = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    chosen = mix.select(F.col(key).alias("_key"), F.col(source).alias("_source"), times.alias("_times"))
    chosen = chosen.groupBy("_key", "_source").agg(F.max("_times").alias("_times")).where("_times > 0")
    same = df[key].eqNullSafe(chosen["_key"]) & df[source].eqNullSafe(chosen["_source"])
    rows = df.dropDuplicates().join(chosen, same)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[rows[c] for c in df.columns])
