"""Declared schemas of the collector's tables and a projected Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()
_ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "listing_pages": _schema(
        ("crawl_id", _L), ("category", _S), ("page", _I), ("url", _S), ("fetched_at", _TS), ("html", _S)
    ),
    "offer_pages": _schema(("url", _S), ("fetched_at", _TS), ("status", _I), ("html", _S)),
    "job_links": _schema(
        ("category", _S), ("pagination", _I), ("current_search_page", _S),
        ("job_position_counter", _L), ("job_link", _S), ("job_id", _S),
    ),
    "job_offers": _schema(
        ("job_id", _S), ("job_link", _S), ("collect_date", T.DateType()), ("job_title", _S),
        ("company_name", _S), ("job_category", _S), ("job_seniority", _S), ("salary_low", _D),
        ("salary_high", _D), ("salary_details", _S), ("additional_info", _S), ("job_methodology", _S),
        ("job_requirements", _S), ("job_description", _S), ("job_tasks", _S), ("job_details", _S),
        ("job_extras", _S), ("job_benefits", _S), ("job_location", _S),
    ),
    "offer_skills": _schema(("skill_id", _L), ("job_id", _S), ("job_link", _S), ("skills", _S)),
    "offer_equipment": _schema(("job_id", _S), ("job_link", _S), ("equipment", _S)),
    "skill_dictionary": _schema(("arm", _I), ("tag", _S), ("skill", _S)),
    "segment_map": _schema(("category", _S), ("segment", _S)),
    "profiles": _schema(
        ("profile_id", _L), ("seniority", _I), ("skills", _ARR), ("segments", _ARR), ("created_at", _TS)
    ),
}

# The nine tables of one collection, in the order reports list them.
INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan one stored table with its declared schema, whole or projected.

    The schema is declared rather than inferred, so a scan never samples the
    files, and a projection reaches the Parquet reader as its ReadSchema.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
