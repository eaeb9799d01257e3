"""Streaming jobs give the batch answer, and a rerun changes nothing."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skillscope.plans import streams
from skillscope.sources.tables import SCHEMAS
from skillscope.streaming import ingest
from tests.conftest import data_root


def _dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_link_stream_keeps_first_row_per_id(spark):
    data_dir = _dir()
    got = streams.link_stream_dedupe(spark, data_dir).toPandas()
    again = streams.link_stream_dedupe(spark, data_dir).toPandas()
    links = pd.read_parquet(os.path.join(data_dir, "job_links.parquet"))
    want = links[links["job_id"].notna()].drop_duplicates("job_id", keep="first")
    key = ["job_id"]
    for frame in (got, again):
        merged = frame.sort_values(key).reset_index(drop=True)
        expected = want[frame.columns].sort_values(key).reset_index(drop=True)
        pd.testing.assert_frame_equal(merged, expected, check_dtype=False)


def ingest_all(spark, folder):
    data = str(folder / "in")
    links = ingest.link_stream_dedupe(spark, data, str(folder / "links"))
    return links, ingest.offer_stream_ingest(spark, data, str(folder / "offers"))


def test_later_page_without_title_takes_the_offer_away(spark, tmp_path):
    """Made-up pages: the offer goes whichever of its two fetches arrives first."""
    from datetime import datetime

    titled = "<h1>Data engineer</h1>"
    for name, order in (("early", (1, 2)), ("late", (2, 1))):
        folder = tmp_path / name / "offer_pages.parquet"
        folder.mkdir(parents=True)
        for at, hour in enumerate(order):
            page = titled if hour == 1 else "<p>gone</p>"
            rows = [("https://jobs.example.net/pl/job/a-abcdefgh", datetime(2026, 1, 5, hour), 200, page),
                    ("https://jobs.example.net/pl/job/b-abcdefgi", datetime(2026, 1, 5, hour), 200, titled)]
            frame = pd.DataFrame(rows, columns=["url", "fetched_at", "status", "html"])
            table = pa.Table.from_pandas(frame, schema=to_arrow_schema(SCHEMAS["offer_pages"]), preserve_index=False)
            pq.write_table(table, folder / f"part-{at}.parquet")
            got = ingest.offer_stream_ingest(spark, str(tmp_path / name), str(tmp_path / name / "out"))
        assert [row["job_link"] for row in got.collect()] == ["/pl/job/b-abcdefgi"]
