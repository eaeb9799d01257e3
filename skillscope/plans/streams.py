"""Streaming jobs over a folder of collector tables, with their state in the output store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscope.plans.recommend import Market
from skillscope.sources.store import TableStore
from skillscope.sources.tables import read_table
from skillscope.streaming import alerts, ingest


def link_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link table into a keyed link table; reruns add nothing."""
    root = TableStore.for_source(spark, data_dir).location("streams/links")
    return ingest.link_stream_dedupe(spark, data_dir, root)


def offer_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream offer pages into an upserted offer table; restarts resume from the checkpoint."""
    root = TableStore.for_source(spark, data_dir).location("streams/offers")
    return ingest.offer_stream_ingest(spark, data_dir, root)


def offer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream offer pages and tell each valid profile which offers fit it."""
    market = Market(spark, data_dir)
    candidates = alerts.Candidates(
        market.valid_profiles().checkpoint(), market.vocabulary,
        read_table(spark, data_dir, "skill_dictionary"), read_table(spark, data_dir, "segment_map"),
    )
    return alerts.offer_alerts(spark, data_dir, TableStore.for_source(spark, data_dir).location("streams/alerts-by-shape"), candidates)
