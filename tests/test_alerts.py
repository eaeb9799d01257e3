"""Alerts against a comparison of every profile with every offer, in any order of arrival."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from skillscope.operators.warehouse import canonical_skills, seniority_dimension
from skillscope.plans.recommend import Market
from skillscope.streaming.alerts import Candidates, fitting_profiles, offer_alerts


@pytest.fixture(scope="module")
def market(spark, sf_dir):
    return Market(spark, sf_dir)


def test_offers_of_one_shape_are_matched_once(spark):
    fetches = [(f"/pl/job/{i}", None, i, f"https://example.com/pl/job/{i}", "s1", 3, ["A", "B"]) for i in range(50)]
    offers = spark.createDataFrame(fetches, "job_link string, fetched_at timestamp_ntz, mark long, url string, segment string, seniority int, features array<string>")
    profiles = spark.createDataFrame([(1, 5, ["A", "B"], None), (2, 5, ["A"], None)], "profile_id long, level int, skills array<string>, segs array<string>")
    assert [(r["profile_id"], r["asked"], r["held"]) for r in fitting_profiles(offers, profiles).collect()] == [(1, 2, 2)]
