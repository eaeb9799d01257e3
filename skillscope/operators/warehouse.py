"""The cleaning phase: raw offers, tags and dictionary to the BI tables.

One lazy plan per table. Offers are reduced to one row per link, tags to one
row per offer and tag key, and the dictionary to one skill per key; the joins
between them run on the link, which both large sides are shuffled on once.
The dictionary side is reduced to one row per key before any join, so its size
is bounded by the number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.text import (
    category_name,
    employment_type,
    seniority_label,
    seniority_level,
    strip_prefix_chars,
    tag_key,
    trim_ws,
)


def seniority_dimension(job_offers: DataFrame) -> DataFrame:
    """One row per distinct raw seniority value with its ordered label and level."""
    return (
        job_offers.select("job_seniority")
        .where(F.col("job_seniority").isNotNull())
        .distinct()
        .withColumn("seniority_label", seniority_label("job_seniority"))
        .withColumn("seniority", seniority_level("seniority_label"))
    )


def latest_offer_rows(job_offers: DataFrame, prefer: Sequence[Column] = ()) -> DataFrame:
    """Rows of offers with a positive salary, the latest collection per link.

    Ties on the date go to the greater low salary, then the greater high one, then
    by ``prefer``; the remaining columns only make the choice deterministic.
    """
    order = [
        F.col("collect_date").desc(), F.col("salary_low").desc(), F.col("salary_high").desc_nulls_last(), *prefer,
        F.col("job_id").asc_nulls_last(), F.col("job_title").asc_nulls_last(),
        F.col("company_name").asc_nulls_last(), F.col("job_category").asc_nulls_last(),
        F.col("job_seniority").asc_nulls_last(), F.col("salary_details").asc_nulls_last(),
    ]
    w = Window.partitionBy("job_link").orderBy(*order)
    return (
        job_offers.where(F.col("salary_low") > 0)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def clean_offers(job_offers: DataFrame, prefer: Sequence[Column] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The BI offer table: one offer per link with a positive salary.

    ``prefer`` breaks ties between rows; ``keep`` names extra columns to carry along.
    """
    high_adj = F.when(F.col("salary_high") < F.col("salary_low"), F.col("salary_low")).otherwise(
        F.col("salary_high")
    )
    return (
        latest_offer_rows(job_offers, prefer)
        .withColumn("salary_high_adj", high_adj)
        .select(
            "job_link",
            "job_id",
            "collect_date",
            "job_title",
            "salary_low",
            seniority_label("job_seniority").alias("seniority_label"),
            "salary_high_adj",
            F.when(F.col("job_title").isNotNull(),
                   strip_prefix_chars("company_name", F.length("job_title") + 1)).alias("company_name"),
            category_name("job_category").alias("job_category"),
            employment_type("salary_details").alias("employment_type"),
            F.round((F.col("salary_low") + F.col("salary_high_adj")) / 2, 0).alias("salary_mean"),
            *keep,
        )
    )


def skill_dedupe(offer_skills: DataFrame) -> DataFrame:
    """One row per offer and tag key; the row with the smallest skill_id wins."""
    keyed = offer_skills.withColumn("_key", tag_key("skills")).where(
        F.col("skills").isNotNull() & (F.col("_key") != "")
    )
    w = Window.partitionBy("job_id", "_key").orderBy(F.col("skill_id").asc())
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("skill_id", "job_id", "job_link", "skills")
    )


def described_skills(deduped: DataFrame, offers: DataFrame) -> DataFrame:
    """Each de-duplicated tag with its clean offer's category, salary and level."""
    side = offers.select("job_link", "job_category", "salary_low", "salary_high_adj", "salary_mean",
                         "seniority_label")
    return deduped.join(side, "job_link", "inner").select(
        "skill_id", "job_id", "job_link", "skills", "job_category", "salary_low", "salary_high_adj",
        "salary_mean", "seniority_label",
    )


def dictionary_targets(skill_dictionary: DataFrame) -> DataFrame:
    """Dictionary arms keyed for lookup, with their cleaned target."""
    return skill_dictionary.select(
        "arm", "tag", tag_key("tag").alias("tag_key"), F.upper(trim_ws("skill")).alias("target")
    )


def dictionary_lookup(skill_dictionary: DataFrame) -> DataFrame:
    """One canonical skill per lookup key: the arm with the smallest number wins."""
    return (
        dictionary_targets(skill_dictionary)
        .groupBy("tag_key")
        .agg(F.min_by("target", "arm").alias("skill_agr"))
    )


def canonical_skills(offer_skills: DataFrame, skill_dictionary: DataFrame) -> DataFrame:
    """Every distinct raw tag with its upper-case canonical skill, or OTHER.

    The lookup side has one row per dictionary key, a size fixed by the
    dictionary rather than by the offers, so the join is broadcast.
    """
    tags = (
        offer_skills.select("skills")
        .where(F.col("skills").isNotNull())
        .distinct()
        .withColumn("tag_key", tag_key("skills"))
        .where(F.col("tag_key") != "")
    )
    lookup = F.broadcast(dictionary_lookup(skill_dictionary))
    return tags.join(lookup, "tag_key", "left").select(
        "skills", "tag_key", F.coalesce("skill_agr", F.lit("OTHER")).alias("skill_agr")
    )


def skill_facts(described: DataFrame, canonical: DataFrame) -> DataFrame:
    """The BI skill fact table with a per-link numbered key.

    Tags map to skills through a small per-tag table; numbering is a window
    over the link, the key both inputs are already partitioned on.
    """
    with_skill = described.join(canonical.select("skills", "skill_agr"), "skills", "left")
    w = Window.partitionBy("job_link").orderBy(F.col("skill_agr").asc_nulls_first(), F.col("skill_id").asc())
    return with_skill.withColumn(
        "job_id_skill_num", F.concat_ws("_", F.col("job_id"), F.row_number().over(w).cast("string"))
    ).select(
        "skill_id", "job_id", "job_link", "job_category", "salary_low", "salary_high_adj", "salary_mean",
        "skills", "seniority_label", "skill_agr", "job_id_skill_num",
    )


def skill_category_counts(described: DataFrame) -> DataFrame:
    """Described tag rows per raw tag and offer category."""
    return described.groupBy("skills", "job_category").agg(F.count(F.lit(1)).alias("n_rows"))


def tag_main_category(counts: DataFrame) -> DataFrame:
    """For each raw tag, its commonest category; ties go to the smallest name."""
    w = Window.partitionBy("skills").orderBy(F.col("n_rows").desc(), F.col("job_category").asc_nulls_last())
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("skills", tag_key("skills").alias("tag_key"), "job_category", "n_rows")
    )


def dictionary_conflicts(skill_dictionary: DataFrame) -> DataFrame:
    """Lookup keys whose arms name more than one canonical skill, with the winner."""
    return (
        dictionary_targets(skill_dictionary)
        .groupBy("tag_key")
        .agg(
            F.sort_array(F.collect_set("target")).alias("targets"),
            F.min_by("target", "arm").alias("winner"),
            F.count(F.lit(1)).alias("arms"),
        )
        .where(F.size("targets") >= 2)
    )


def weekly_skill_demand(facts: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct offers asking for each canonical skill, per collection week."""
    dated = facts.select("job_link", "skill_agr").join(offers.select("job_link", "collect_date"), "job_link")
    return (
        dated.withColumn("week", F.date_trunc("week", F.col("collect_date")).cast("date"))
        .groupBy("skill_agr", "week")
        .agg(F.count_distinct("job_link").alias("offers"))
    )


def salary_quantiles(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of the midpoint per level.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error within
    1 / 10,000 of the group, well inside a 1% guarantee, and merges partial
    sketches instead of sorting the groups.
    """
    qs = F.percentile_approx("salary_mean", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        offers.where(F.col("seniority_label").isNotNull() & F.col("salary_mean").isNotNull())
        .groupBy("seniority_label")
        .agg(F.count(F.lit(1)).alias("offers"), qs.alias("_q"))
        .select(
            "seniority_label", "offers",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"), F.col("_q")[3].alias("q90"),
        )
    )


# Reference SQL (DuckDB, over the raw tables registered as views under their
# own names) stating what each table of the cleaning phase holds.

_TRIM_WS_SQL = "regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"
_TAG_KEY_SQL = "lower(replace(" + _TRIM_WS_SQL + ", ';', '//'))"
SENIORITY_LABEL_SQL = (
    "CASE lower(trim({c})) WHEN 'trainee' THEN '1. Trainee' WHEN 'trainee//junior' THEN '2. Trainee-Junior'"
    " WHEN 'junior' THEN '3. Junior' WHEN 'junior//mid' THEN '4. Junior-Mid' WHEN 'mid' THEN '5. Mid'"
    " WHEN 'mid//senior' THEN '6. Mid-Senior' WHEN 'senior' THEN '7. Senior'"
    " WHEN 'senior//expert' THEN '8. Senior-Expert' WHEN 'expert' THEN '9. Expert' END"
)


def tag_key_sql(column: str) -> str:
    return _TAG_KEY_SQL.format(c=column)


def trim_ws_sql(column: str) -> str:
    return _TRIM_WS_SQL.format(c=column)


WAREHOUSE_CTES = f"""
WITH offers_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY collect_date DESC, salary_low DESC,
      salary_high DESC NULLS LAST, job_id ASC NULLS LAST, job_title ASC NULLS LAST,
      company_name ASC NULLS LAST, job_category ASC NULLS LAST, job_seniority ASC NULLS LAST,
      salary_details ASC NULLS LAST) AS rn
  FROM job_offers WHERE salary_low > 0
), chosen_offers AS (
  SELECT * EXCLUDE (rn) FROM offers_ranked WHERE rn = 1
), clean_offers AS (
  SELECT job_link, job_id, collect_date, job_title, salary_low,
    {SENIORITY_LABEL_SQL.format(c='job_seniority')} AS seniority_label,
    CASE WHEN salary_high < salary_low THEN salary_low ELSE salary_high END AS salary_high_adj,
    CASE WHEN job_title IS NOT NULL THEN ltrim(substring(company_name, length(job_title) + 2)) END AS company_name,
    ltrim(substring(job_category, 11)) AS job_category,
    CASE WHEN contains(lower(salary_details), 'uop') THEN 'Employment Contract'
         WHEN contains(lower(salary_details), 'na rękę') OR contains(lower(salary_details), 'b2b') THEN 'B2B'
         ELSE 'OTHER' END AS employment_type,
    round((salary_low + CASE WHEN salary_high < salary_low THEN salary_low ELSE salary_high END) / 2, 0)
      AS salary_mean
  FROM chosen_offers
), skill_keys AS (
  SELECT *, {tag_key_sql('skills')} AS k FROM offer_skills WHERE skills IS NOT NULL
), skill_dedupe AS (
  SELECT skill_id, job_id, job_link, skills FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, k ORDER BY skill_id) AS rn
    FROM skill_keys WHERE k <> '') WHERE rn = 1
), described_skills AS (
  SELECT d.skill_id, d.job_id, d.job_link, d.skills, o.job_category, o.salary_low, o.salary_high_adj,
         o.salary_mean, o.seniority_label
  FROM skill_dedupe d JOIN clean_offers o ON d.job_link = o.job_link
), dict_targets AS (
  SELECT arm, tag, {tag_key_sql('tag')} AS tag_key, upper({trim_ws_sql('skill')}) AS target
  FROM skill_dictionary
), dict_lookup AS (
  SELECT tag_key, arg_min(target, arm) AS skill_agr FROM dict_targets GROUP BY tag_key
), canonical_skills AS (
  SELECT t.skills, t.tag_key, coalesce(l.skill_agr, 'OTHER') AS skill_agr
  FROM (SELECT DISTINCT skills, {tag_key_sql('skills')} AS tag_key FROM offer_skills WHERE skills IS NOT NULL) t
  LEFT JOIN dict_lookup l ON t.tag_key = l.tag_key
  WHERE t.tag_key <> ''
), skill_facts AS (
  SELECT d.skill_id, d.job_id, d.job_link, d.job_category, d.salary_low, d.salary_high_adj, d.salary_mean,
         d.skills, d.seniority_label, c.skill_agr,
         concat_ws('_', d.job_id, CAST(row_number() OVER (PARTITION BY d.job_link
             ORDER BY c.skill_agr ASC NULLS FIRST, d.skill_id ASC) AS VARCHAR)) AS job_id_skill_num
  FROM described_skills d LEFT JOIN canonical_skills c ON d.skills = c.skills
)
"""

SENIORITY_DIMENSION_SQL = f"""
SELECT job_seniority, seniority_label,
       TRY_CAST(regexp_extract(seniority_label, '^(\\d+)\\.', 1) AS INTEGER) AS seniority
FROM (SELECT DISTINCT job_seniority, {SENIORITY_LABEL_SQL.format(c='job_seniority')} AS seniority_label
      FROM job_offers WHERE job_seniority IS NOT NULL)
"""

CLEAN_OFFERS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_offers"
SKILL_DEDUPE_SQL = WAREHOUSE_CTES + "SELECT * FROM skill_dedupe"
DESCRIBED_SKILLS_SQL = WAREHOUSE_CTES + "SELECT * FROM described_skills"
CANONICAL_SKILLS_SQL = WAREHOUSE_CTES + "SELECT * FROM canonical_skills"
SKILL_FACTS_SQL = WAREHOUSE_CTES + "SELECT * FROM skill_facts"
SKILL_CATEGORY_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT skills, job_category, count(*) AS n_rows FROM described_skills GROUP BY skills, job_category
"""
TAG_MAIN_CATEGORY_SQL = WAREHOUSE_CTES + f"""
SELECT skills, {tag_key_sql('skills')} AS tag_key, job_category, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY skills ORDER BY n_rows DESC, job_category ASC NULLS LAST) AS rn
  FROM (SELECT skills, job_category, count(*) AS n_rows FROM described_skills GROUP BY skills, job_category))
WHERE rn = 1
"""
DICTIONARY_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT tag_key, list_sort(list(DISTINCT target)) AS targets, arg_min(target, arm) AS winner,
       count(*) AS arms
FROM dict_targets GROUP BY tag_key HAVING count(DISTINCT target) >= 2
"""
WEEKLY_SKILL_DEMAND_SQL = WAREHOUSE_CTES + """
SELECT f.skill_agr, CAST(date_trunc('week', o.collect_date) AS DATE) AS week,
       count(DISTINCT f.job_link) AS offers
FROM skill_facts f JOIN clean_offers o ON f.job_link = o.job_link
GROUP BY 1, 2
"""
