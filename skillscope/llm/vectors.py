"""Shared preparation of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    return np.array(column.tolist(), dtype=np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps extreme values finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def plain_rows(df: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """``id``, ``vector`` in double precision and the other columns, without repeated rows."""
    return df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), *others).dropDuplicates()
