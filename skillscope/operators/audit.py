"""Audits standing in for database constraints, and a profile of stored tables.

Primary keys become a count of NULL or repeated values, foreign keys an
anti-join of child keys against parent keys. Each audit is one aggregate or
one anti-join per key, unioned into one report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_violations(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    return (
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
        .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "n_rows")
    )


def orphan_rows(child_name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child key values that no parent row holds, with their row counts.

    Child keys are counted first (partial aggregation), so only one row per
    distinct value meets the parent keys in the anti-join.
    """
    counts = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(F.col(parent_key).cast("string").alias("key_value")).where(
        F.col("key_value").isNotNull()
    )
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(child_name).alias("child_table"), F.lit(child_key).alias("child_column"), "key_value", "n_rows"
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column names and types of each table with its row count.

    Names and types come from the schemas; the row counts are one count per
    table, which Parquet answers from file footers.
    """
    parts = []
    for name, df in tables.items():
        cols = [(name, f.name, f.dataType.simpleString()) for f in df.schema.fields]
        meta = spark.createDataFrame(cols, "table_name string, column_name string, data_type string")
        count = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        parts.append(meta.join(count, "table_name"))
    return union_all(parts).select("table_name", "column_name", "data_type", "row_count")
