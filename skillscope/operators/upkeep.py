"""Freshly parsed offers and tags laid into the cleaned tables, by the keys they touch.

Each function gives what a rebuild over stored and new rows together would hold for the
touched keys, and reads of the stored rows only those that can matter to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators import warehouse as wh


def winning_offers(job_offers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Clean rows of the links whose best row is a new one; a new row wins ties."""
    fresh = parsed.where(F.col("salary_low") > 0).select(*job_offers.columns).withColumn("fresh", F.lit(True))
    stored = job_offers.join(fresh.select("job_link").distinct(), "job_link", "left_semi").withColumn("fresh", F.lit(False))
    chosen = wh.clean_offers(stored.unionByName(fresh), prefer=[F.col("fresh").desc()], keep=["fresh"])
    return chosen.where("fresh").drop("fresh")


def numbered_tags(offer_skills: DataFrame, parsed_tags: DataFrame) -> DataFrame:
    """New tags with ids above the stored ones, in order of link and position.

    Tags are dealt out in ranges and sorted there; a range starts where the ranges
    before it end, so no task sees all tags.
    """
    last = offer_skills.agg(F.coalesce(F.max("skill_id"), F.lit(0))).first()[0]
    dealt = parsed_tags.repartitionByRange("job_link").sortWithinPartitions("job_link", "position", "skills", "job_id")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = dealt.withColumns({"part": F.spark_partition_id(), "place": place}).checkpoint()
    starts, total = {}, last + 1
    for row in dealt.groupBy("part").count().orderBy("part").collect():
        starts[row["part"]] = total
        total += row["count"]
    if not starts:
        return dealt.select(F.lit(0).cast("long").alias("skill_id"), "job_id", "job_link", "skills")
    start = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in starts.items() for x in pair]), F.col("part").cast("long"))
    return dealt.select((start + F.col("place")).alias("skill_id"), "job_id", "job_link", "skills")


def touched_facts(links: DataFrame, offers: DataFrame, offer_skills: DataFrame, new_tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The skill facts of some links over stored and new tags, described by the offers as they are now.

    Tags repeat by offer id, which other links may share, so all tags of the links'
    offer ids are compared.
    """
    tags = offer_skills.unionByName(new_tags)
    ids = tags.join(links, "job_link", "left_semi").select("job_id").distinct()
    own = wh.skill_dedupe(tags.join(ids, "job_id", "left_semi")).join(links, "job_link", "left_semi").checkpoint()
    described = wh.described_skills(own, offers.join(links, "job_link", "left_semi"))
    return wh.skill_facts(described, wh.canonical_skills(own, dictionary))
