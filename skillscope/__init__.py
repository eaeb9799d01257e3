"""skillscope: job-market analytics on Spark.

Turns fetched job-offer pages and the collector's raw tables into clean offer
and skill tables, profiles salary and skill demand, models salary with MLlib,
and scores many candidate profiles at once: how much of the market each can
reach, which skill to learn next and which bundles pay best.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
