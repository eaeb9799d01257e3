"""New offers that fit candidate profiles, kept up while offer pages arrive.

Each batch matches its own offers with the profiles once and stores what fits, marked
by the shape (segment, level and skills) of the offer, since equal shapes fit the same
profiles. A later fetch of the same offer takes the earlier one's matches back: reading
keeps only those of each offer's latest good fetch, in the batch that brought it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.functions.text import seniority_label, seniority_level, tag_key, trim_ws
from skillscope.operators import extract as ex
from skillscope.operators import warehouse as wh
from skillscope.operators.recommend import OfferIndex, string_array
from skillscope.streaming.ingest import KeyedSink, file_stream, run_available, written

FETCH = ["job_link", "fetched_at", "mark", "url"]
OFFER = T.StructType([
    T.StructField("job_link", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("mark", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("titled", T.BooleanType()),
])


@dataclass(frozen=True)
class Candidates:
    """What offers are matched with: valid profiles, the skills that count, and the lookups."""

    profiles: DataFrame
    vocabulary: Sequence[str]
    dictionary: DataFrame
    segment_map: DataFrame


def offers_to_match(parsed: DataFrame, candidates: Candidates) -> DataFrame:
    """Parsed pages as (fetch, segment, seniority, features); those without a level or known skills are left out."""
    rows = ex.offer_rows(parsed, keep=("fetched_at", "mark", "url"))
    category = F.upper(trim_ws(F.col("job_category").substr(F.lit(11), F.lit(1 << 30))))
    rows = rows.select(*FETCH, category.alias("category"), seniority_level(seniority_label("job_seniority")).alias("seniority"))
    # Both lookups have one row per key of a table that offers do not add to.
    lookup = F.broadcast(wh.dictionary_lookup(candidates.dictionary))
    tags = ex.skill_rows(parsed).select("job_link", tag_key("skills").alias("tag_key")).join(lookup, "tag_key")
    skills = tags.groupBy("job_link").agg(F.array_intersect(string_array(sorted(candidates.vocabulary)), F.collect_set("skill_agr")).alias("features"))
    segments = F.broadcast(candidates.segment_map.select("category", "segment"))
    return rows.where("seniority is not null").join(skills.where(F.size("features") > 0), "job_link").join(segments, "category", "left")


def fitting_profiles(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """(profile_id, pattern_id, asked, held) of each shape of offers and profile that holds most of its skills."""
    return OfferIndex(offers).pairs(profiles, -1).select("profile_id", "pattern_id", F.col("n").alias("asked"), F.col("m").cast("int").alias("held"))


def offer_alerts(spark: SparkSession, data_dir: str, root: str, candidates: Candidates) -> DataFrame:
    """(profile_id, job_link, asked, held) of all offers that fit, after the pages that have arrived.

    Late and repeated pages change nothing but what their fetch time decides, a replayed
    batch rewrites its own matches, and rejected fetches are kept per batch.
    """
    latest = KeyedSink(spark, f"{root}/offers", OFFER, "job_link", [F.col("fetched_at").desc(), F.col("mark"), F.col("url"), F.col("_batch")])
    profiles = candidates.profiles.distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.select("url", "fetched_at", "status", "html").checkpoint()
        ex.page_rejects(fetches).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        parsed = ex.parsed_offer_pages(fetches, untitled=True).checkpoint()
        latest.add(parsed, batch_id)
        # One page per link, so that its tags are its own.
        own = parsed.withColumn("_batch", F.lit(batch_id)).transform(latest.winners).where("titled").drop("_batch")
        offers = offers_to_match(own, candidates).checkpoint()
        shapes = offers.select(*FETCH, F.xxhash64("segment", "seniority", "features").alias("pattern_id")).distinct()
        shapes.write.mode("overwrite").parquet(f"{root}/shapes/batch={batch_id}")
        fitting_profiles(offers, profiles).write.mode("overwrite").parquet(f"{root}/fits/batch={batch_id}")

    run_available(file_stream(spark, data_dir, "offer_pages"), handle, f"{root}/_checkpoint")
    kind = profiles.schema["profile_id"].dataType.simpleString()
    columns = {"shapes": "job_link string, fetched_at timestamp_ntz, mark long, url string, pattern_id long",
               "fits": f"profile_id {kind}, pattern_id long, asked int, held int"}
    if not written(spark, f"{root}/fits"):
        return spark.createDataFrame([], f"profile_id {kind}, job_link string, asked int, held int")
    shapes, fits = (spark.read.schema(f"{fields}, batch long").parquet(f"{root}/{name}") for name, fields in columns.items())
    kept = latest.read().where("titled").select(*FETCH, F.col("_batch").alias("batch")).join(shapes, [*FETCH, "batch"])
    return fits.join(kept, ["batch", "pattern_id"]).select("profile_id", "job_link", "asked", "held")
