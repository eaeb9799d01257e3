"""Reading input tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skillscope.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder; only Spark opens the path."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at a table that outlives a lost executor, and lets
    several later steps share one computation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
