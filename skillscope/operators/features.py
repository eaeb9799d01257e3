"""From the long star table to the offer market that models and profiles use.

Every step is keyed by the offer id: tokens are melted and grouped per offer,
bounds are one aggregate per seniority level (nine rows at most, broadcast
back), and splits hash the id, so no step needs a global sort or a driver
round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.text import seniority_level


def salary_tokens(long: DataFrame) -> DataFrame:
    """One row per (offer, kind, token) with the highest unrounded salary midpoint.

    An offer id can stand under two links with two salaries; the higher one counts.

    The kind keeps a skill named like a category (TESTING) apart from it.
    """
    mid = ((F.col("salary_low") + F.col("salary_high")) / 2).alias("salary_mean")
    tokens = long.select(
        "job_id",
        mid,
        F.array(
            F.struct(F.lit("skill").alias("kind"), F.upper("skill_agr").alias("token")),
            F.struct(F.lit("seniority").alias("kind"), F.upper("seniority_label").alias("token")),
            F.struct(F.lit("category").alias("kind"), F.upper("job_category").alias("token")),
        ).alias("_t"),
    ).select("job_id", "salary_mean", F.inline("_t"))
    return tokens.groupBy("job_id", "kind", "token").agg(F.max("salary_mean").alias("salary_mean"))


def token_penetration(tokens: DataFrame, cutoff: float = 0.0) -> DataFrame:
    """Share of offers carrying each token, kept when the share reaches ``cutoff``.

    The denominator is the number of distinct offers before any filtering.
    """
    n_offers = tokens.agg(F.count_distinct("job_id").alias("n")).first()["n"]
    counts = tokens.groupBy("kind", "token").agg(F.count(F.lit(1)).alias("offers"))
    out = counts.withColumn("share", F.col("offers") / F.lit(float(n_offers or 1)))
    out = out.where(F.col("share") >= cutoff)
    from skillscope.operators.ranking import ranked
    return ranked(out, [F.col("offers").desc(), F.col("kind").asc(), F.col("token").asc()]).select(
        "kind", "token", "offers", "share", "rank"
    )


def offer_features(tokens: DataFrame, segment_map: DataFrame) -> DataFrame:
    """One modelling row per offer: skill set, level, category, segment, salary.

    One aggregation per offer id; the 26-row segment map is broadcast.
    """
    per_offer = tokens.groupBy("job_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "skill", F.col("token")))).alias("skills"),
        F.max(F.when(F.col("kind") == "seniority", F.col("token"))).alias("_sen"),
        F.max(F.when(F.col("kind") == "category", F.col("token"))).alias("category"),
        F.max("salary_mean").alias("salary_mean"),
    )
    segments = F.broadcast(segment_map.select("category", "segment").dropDuplicates(["category"]))
    return per_offer.join(segments, "category", "left").select(
        "job_id", "skills", seniority_level("_sen").alias("seniority"), "category", "segment", "salary_mean"
    )


def salary_range_trim(features: DataFrame, lower: float = 2000.0, upper: float = 50000.0) -> DataFrame:
    """Offers whose salary midpoint lies within the inclusive bounds."""
    return features.where(F.col("salary_mean").between(lower, upper))


def salary_bounds(df: DataFrame, by: str = "seniority", sigmas: float = 3.0) -> DataFrame:
    """Mean plus and minus ``sigmas`` sample deviations per level; one-row levels drop."""
    stats = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("offers"),
        F.avg("salary_mean").alias("mean"),
        F.stddev_samp("salary_mean").alias("sd"),
    ).where(F.col("offers") >= 2)
    return stats.select(
        by, "offers", "mean", "sd",
        (F.col("mean") - sigmas * F.col("sd")).alias("lower"),
        (F.col("mean") + sigmas * F.col("sd")).alias("upper"),
    )


def trim_by_bounds(df: DataFrame, bounds: DataFrame, by: str = "seniority") -> DataFrame:
    """Rows within their level's bounds, both ends included; levels without bounds drop.

    The bounds table has one row per level, so it is broadcast.
    """
    b = F.broadcast(bounds.select(by, F.col("lower").alias("_lo"), F.col("upper").alias("_hi")))
    return df.join(b, by, "inner").where(F.col("salary_mean").between(F.col("_lo"), F.col("_hi"))).select(
        *df.columns
    )


def market(features: DataFrame) -> DataFrame:
    """The offer market: range trim, then three-sigma trim per seniority level."""
    trimmed = salary_range_trim(features)
    return trim_by_bounds(trimmed, salary_bounds(trimmed))


def hash_unit(key: str, seed: int) -> F.Column:
    """A uniform number in [0, 1) from the md5 of ``seed:key``.

    It depends only on the key and the seed, never on partitioning or order,
    and DuckDB computes the same md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))


def group_split(df: DataFrame, key: str = "job_id", test: float = 0.2, val: float = 0.2,
                seed: int = 88) -> DataFrame:
    """Train, validation and test labels, about 64/16/20, each key on one side."""
    u = hash_unit(key, seed)
    train_share = (1 - test) * (1 - val)
    label = F.when(u < train_share, "train").when(u < 1 - test, "validation").otherwise("test")
    return df.select(key).distinct().select(key, label.alias("split"))


def holdout_split(df: DataFrame, key: str = "job_id", size: float = 0.2, seed: int = 99) -> DataFrame:
    """Analysis and holdout parts, about 80/20, by the same hash with another seed."""
    label = F.when(hash_unit(key, seed) < 1 - size, "analysis").otherwise("holdout")
    return df.select(key).distinct().select(key, label.alias("part"))


def apply_split(features: DataFrame, split_ids: DataFrame, key: str = "job_id") -> DataFrame:
    """Cut a table by the ids of an earlier split."""
    return features.join(split_ids.select(key), key, "left_semi")


def merge_splits(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns a side lacks read NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def category_segments(offers: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Segment of each clean offer by its trimmed, upper-cased category."""
    segments = F.broadcast(segment_map.select(F.col("category").alias("_cat"), "segment")
                           .dropDuplicates(["_cat"]))
    with_cat = offers.select("job_id", F.upper(F.trim("job_category")).alias("category"))
    return with_cat.join(segments, with_cat["category"] == segments["_cat"], "left").select(
        "job_id", "category", "segment", F.when(F.col("segment").isNotNull(), 1).otherwise(0).alias(
            "in_segment_count")
    )


def one_hot(tokens: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Wide 0/1 view: one row per offer, one column per token present.

    Columns are named ``<kind>:<token>`` so skills and categories with one
    name stay apart. The pivot values are passed in, or read once as the
    bounded set of distinct tokens, so Spark does not sample them itself.
    """
    salary = F.max("salary_mean").over(Window.partitionBy("job_id")).alias("salary_mean")
    named = tokens.select("job_id", salary, F.concat_ws(":", "kind", "token").alias("_col"))
    if vocabulary is None:
        vocabulary = [r["_col"] for r in named.select("_col").distinct().orderBy("_col").collect()]
    wide = named.groupBy("job_id", "salary_mean").pivot("_col", list(vocabulary)).agg(F.lit(1))
    quoted = {v: "`" + v.replace("`", "``") + "`" for v in vocabulary}
    return wide.select(
        "job_id", "salary_mean",
        *[F.coalesce(F.col(quoted[v]), F.lit(0)).cast("tinyint").alias(v) for v in vocabulary],
    )
