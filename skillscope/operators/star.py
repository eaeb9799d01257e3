"""The five-table star that salary modelling reads, and the join back.

The dimensions (skills, seniorities, categories) hold one row per distinct
value of a small domain: the dictionary's targets, the raw seniority strings
and the offer categories. Their surrogate keys are numbered by one ordered
window over that distinct set, which stays small however many offers there
are, and they are broadcast into the joins. The fact and offer tables are
never numbered or broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.text import category_name, seniority_label
from skillscope.operators.warehouse import latest_offer_rows

# Canonical skills that are buckets rather than skills, left out of modelling;
# so is any skill whose name starts with LANG (language levels).
BUCKET_SKILLS: tuple[str, ...] = ("SPEC", "OTHER", "NONE", "FRENCH")
BUCKET_PREFIXES: tuple[str, ...] = ("LANG",)


def _numbered(values: DataFrame, value_col: str) -> DataFrame:
    """Surrogate key ``id`` from 1 in ascending order of a small distinct set."""
    w = Window.orderBy(F.col(value_col).asc())
    return values.withColumn("id", F.row_number().over(w).cast("bigint"))


def offer_dimension(job_offers: DataFrame) -> DataFrame:
    """One row per clean offer with the stored (unrepaired) salaries.

    Built from the same chosen row per link as the clean offer table, with
    the raw seniority, its label and the cleaned category.
    """
    return latest_offer_rows(job_offers).select(
        "job_id", "salary_low", "salary_high", "job_seniority",
        seniority_label("job_seniority").alias("seniority_label"),
        category_name("job_category").alias("job_category"),
    )


def star_export(job_offers: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """The five star tables: fact, skills, jobs, seniorities and categories."""
    jobs = offer_dimension(job_offers)
    skills = _numbered(facts.select(F.col("skill_agr")).where(F.col("skill_agr").isNotNull()).distinct(),
                       "skill_agr")
    seniorities = _numbered(
        jobs.select("job_seniority", "seniority_label").where(F.col("job_seniority").isNotNull()).distinct(),
        "job_seniority",
    )
    categories = _numbered(
        jobs.select(F.col("job_category").alias("job_category_agr"))
        .where(F.col("job_category_agr").isNotNull()).distinct(),
        "job_category_agr",
    )
    fact = facts.join(F.broadcast(skills.select(F.col("skill_agr"), F.col("id").alias("fk_dim_skills"))),
                      "skill_agr", "left").select("job_id", "fk_dim_skills")
    master = (
        jobs.join(F.broadcast(seniorities.select("job_seniority", F.col("id").alias("fk_dim_job_seniority"))),
                  "job_seniority", "left")
        .join(F.broadcast(categories.select(F.col("job_category_agr").alias("job_category"),
                                            F.col("id").alias("fk_dim_categories"))),
              "job_category", "left")
        .select("job_id", "salary_low", "salary_high", "fk_dim_job_seniority", "fk_dim_categories")
    )
    return {
        "fact_skills": fact,
        "dim_skills": skills.select("id", "skill_agr"),
        "master_dim_job": master,
        "dim_job_seniority": seniorities.select("id", "job_seniority", "seniority_label"),
        "dim_categories": categories.select("id", "job_category_agr"),
        "offers": jobs,
    }


def star_join(fact: DataFrame, skills: DataFrame, jobs: DataFrame, seniorities: DataFrame,
              categories: DataFrame) -> DataFrame:
    """Join the star back into one long table; drop incomplete rows and buckets.

    The three dimensions are small and broadcast; the fact meets the offer
    table in one shuffle on job_id.
    """
    offers = (
        jobs.join(F.broadcast(seniorities.select(F.col("id").alias("fk_dim_job_seniority"), "seniority_label")),
                  "fk_dim_job_seniority", "left")
        .join(F.broadcast(categories.select(F.col("id").alias("fk_dim_categories"),
                                            F.col("job_category_agr").alias("job_category"))),
              "fk_dim_categories", "left")
        .select("job_id", "salary_low", "salary_high", "seniority_label", "job_category")
    )
    facts = fact.join(F.broadcast(skills.select(F.col("id").alias("fk_dim_skills"), "skill_agr")),
                      "fk_dim_skills", "left")
    return long_join(facts.select("job_id", "skill_agr"), offers)


def long_join(facts: DataFrame, offers: DataFrame) -> DataFrame:
    """Facts (job_id, skill_agr) with their offer; incomplete rows and buckets drop."""
    long = facts.join(offers, "job_id", "left").select(
        "job_id", "skill_agr", "salary_low", "salary_high", "seniority_label", "job_category"
    )
    not_bucket = ~F.col("skill_agr").isin(*BUCKET_SKILLS)
    for prefix in BUCKET_PREFIXES:
        not_bucket = not_bucket & ~F.col("skill_agr").startswith(prefix)
    return long.dropna().where((F.col("salary_low") <= F.col("salary_high")) & not_bucket)
