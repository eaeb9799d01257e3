"""Ranked reports and top-k per group with a unique tie-breaker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` from 1 in the given order over the whole (small) report.

    Used on aggregated reports whose row count is bounded by a domain (tokens,
    categories, features), never on raw rows.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None,
          by: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked within each ``by`` group (or overall), kept up to ``k``.

    Per-group ranking is a window partitioned on the group, so each group is
    ranked on its own executor; Spark pushes the limit into the window sort.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= k) if k is not None else out
