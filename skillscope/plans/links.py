"""Link reports, audits and the table profile over a folder of collector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions.text import tag_key
from skillscope.operators import audit
from skillscope.operators import links as lk
from skillscope.sources.store import TableStore
from skillscope.sources.tables import INPUT_TABLES, read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_links")


def links_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.links_per_category(_links(spark, data_dir))


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.duplicate_links(_links(spark, data_dir))


def duplicate_link_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.duplicate_link_details(_links(spark, data_dir))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.distinct_links(_links(spark, data_dir))


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links still to collect, written as the pending-link table and read back."""
    offers = read_table(spark, data_dir, "job_offers", ["job_link", "job_title"])
    return TableStore.for_source(spark, data_dir).replace("pending_links", lk.pending_links(_links(spark, data_dir), offers))


# Intended primary keys of the stored tables.
PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("job_offers", "job_link"),
    ("offer_skills", "skill_id"),
    ("job_links", "job_id"),
    ("skill_dictionary", "tag"),
    ("segment_map", "category"),
    ("profiles", "profile_id"),
)

# Intended foreign keys: child table and column, parent table and column.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("offer_skills", "job_link", "job_offers", "job_link"),
    ("offer_equipment", "job_link", "job_offers", "job_link"),
    ("job_offers", "job_id", "job_links", "job_id"),
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [audit.key_violations(t, read_table(spark, data_dir, t, [k]), k) for t, k in PRIMARY_KEYS]
    return audit.union_all(parts)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        audit.orphan_rows(c, read_table(spark, data_dir, c, [ck]), ck, read_table(spark, data_dir, p, [pk]), pk)
        for c, ck, p, pk in FOREIGN_KEYS
    ]
    return audit.union_all(parts)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_profile(spark, {name: read_table(spark, data_dir, name) for name in INPUT_TABLES})


def approx_distinct_tags(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tag keys per offer category (HyperLogLog++ sketches).

    Sketches merge map-side, so a category held by a third of all offers
    costs one small sketch per task, not a list of its tags. With a relative
    standard deviation of 1%, estimates stay well within 5%.
    """
    tags = read_table(spark, data_dir, "offer_skills", ["job_link", "skills"]).where(
        F.col("skills").isNotNull()
    ).select("job_link", tag_key("skills").alias("k")).where(F.col("k") != "")
    cat = F.upper(F.trim(F.col("job_category").substr(F.lit(11), F.lit(1 << 30))))
    offers = read_table(spark, data_dir, "job_offers", ["job_link", "job_category"]).select(
        "job_link", F.when(cat != "", cat).alias("category")
    ).where(F.col("category").isNotNull()).distinct()
    return tags.join(offers, "job_link").groupBy("category").agg(
        F.approx_count_distinct("k", rsd).cast("double").alias("distinct_tags")
    )


# Reference SQL (DuckDB, over the stored tables registered as views).

KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS
)

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{ck}' AS child_column, CAST({ck} AS VARCHAR) AS key_value, count(*) AS n_rows "
    f"FROM {c} WHERE {ck} IS NOT NULL AND CAST({ck} AS VARCHAR) NOT IN "
    f"(SELECT CAST({pk} AS VARCHAR) FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {ck}"
    for c, ck, p, pk in FOREIGN_KEYS
)
