"""Declared schemas of the five star tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()

STAR_SCHEMAS: dict[str, T.StructType] = {
    "fact_skills": T.StructType([T.StructField("job_id", _S), T.StructField("fk_dim_skills", _L)]),
    "dim_skills": T.StructType([T.StructField("id", _L), T.StructField("skill_agr", _S)]),
    "master_dim_job": T.StructType([
        T.StructField("job_id", _S), T.StructField("salary_low", _D), T.StructField("salary_high", _D),
        T.StructField("fk_dim_job_seniority", _L), T.StructField("fk_dim_categories", _L),
    ]),
    "dim_job_seniority": T.StructType([
        T.StructField("id", _L), T.StructField("job_seniority", _S), T.StructField("seniority_label", _S),
    ]),
    "dim_categories": T.StructType([T.StructField("id", _L), T.StructField("job_category_agr", _S)]),
}
