"""Recommendation jobs for all candidate profiles over a folder of collector tables.

The market and the scoring vocabulary are derived from the offers in the same
run; the vocabulary (at most k + 8 names) and the segment list (the segment
map) are the only values brought to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import recommend as rc
from skillscope.plans import market as mp
from skillscope.sources.store import TableStore
from skillscope.sources.tables import read_table


class Market:
    """The market offers of one folder, with vocabulary and segments resolved once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # One row per market offer, read by every later step of a job: kept
        # in memory (spilling to disk) so the cleaning plan runs once per job.
        self.offers = mp.market_table(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
        self.vocabulary = mp.vocabulary(spark, data_dir, self.offers)
        seg_rows = read_table(spark, data_dir, "segment_map", ["segment"]).distinct().collect()
        self.segments = sorted(r["segment"] for r in seg_rows if r["segment"] is not None)
        self.vectors = rc.feature_vectors(self.offers, self.vocabulary)

    def profiles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "profiles")

    def valid_profiles(self) -> DataFrame:
        return rc.valid_profiles(self.profiles(), self.vocabulary, self.segments)

    def rejected_profiles(self) -> DataFrame:
        return rc.profile_validation(self.profiles(), self.vocabulary, self.segments)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Market(spark, data_dir).vectors.drop("segment")


def profile_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected profiles with their reason, stored as table ``rejected_profiles``."""
    rejected = Market(spark, data_dir).rejected_profiles()
    return TableStore.for_source(spark, data_dir).replace("rejected_profiles", rejected)


def market_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return rc.market_scope(m.valid_profiles(), m.vectors)


def profile_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return rc.reach(m.valid_profiles(), m.vectors)


def next_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return rc.next_skill(m.valid_profiles(), m.vectors)


def career_path(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return rc.career_path(spark, m.valid_profiles(), m.vectors, m.vocabulary)
