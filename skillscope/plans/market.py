"""The offer market and its statistics, built from a folder of collector tables.

The market is the chain star -> tokens -> one row per offer -> salary range
trim -> three-sigma trim per level. Every job below rebuilds it as one lazy
plan from the raw tables, so Catalyst prunes the columns each job needs and
pushes the salary filter into the offer scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import explore as ex
from skillscope.operators import features as fe
from skillscope.operators import stacks
from skillscope.operators.warehouse import SENIORITY_LABEL_SQL, WAREHOUSE_CTES
from skillscope.plans import warehouse as wp
from skillscope.sources.store import TableStore
from skillscope.sources.tables import read_table


def tokens_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.salary_tokens(wp.long_table(spark, data_dir))


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.offer_features(tokens_table(spark, data_dir), read_table(spark, data_dir, "segment_map"))


def trimmed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.salary_range_trim(features_table(spark, data_dir))


def market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.market(features_table(spark, data_dir))


def selected_features(spark: SparkSession, data_dir: str, market: DataFrame | None = None) -> DataFrame:
    return ex.select_k_best(market if market is not None else market_table(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str, market: DataFrame | None = None) -> list[str]:
    """The sorted skill vocabulary of scoring: the selected features less the level.

    It has at most k + 8 entries whatever the data size, so it is the one
    result brought to the driver, to build the feature vectoriser from.
    """
    rows = selected_features(spark, data_dir, market).where(F.col("feature") != ex.SENIORITY_FEATURE)
    return sorted(r["feature"] for r in rows.select("feature").collect())


# -- jobs ------------------------------------------------------------------------

def salary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens_table(spark, data_dir)


def token_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.token_penetration(tokens_table(spark, data_dir))


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling rows, stored as table ``offer_features``."""
    return TableStore.for_source(spark, data_dir).replace("offer_features", features_table(spark, data_dir))


def salary_range_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_table(spark, data_dir)


def salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary bounds per level, stored as table ``salary_bounds`` for scoring later offers."""
    return TableStore.for_source(spark, data_dir).replace("salary_bounds", fe.salary_bounds(trimmed_table(spark, data_dir)))


def seniority_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_table(spark, data_dir)


def market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market offers per segment and level; NULL segment is a group of its own."""
    return market_table(spark, data_dir).groupBy("segment", "seniority").agg(F.count(F.lit(1)).alias("offers"))


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.group_split(features_table(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train = fe.group_split(features_table(spark, data_dir)).where(F.col("split") == "train")
    return fe.holdout_split(train)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.ranked_correlation(market_table(spark, data_dir))


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected features, stored as table ``selected_features`` for scoring later offers."""
    return TableStore.for_source(spark, data_dir).replace("selected_features", selected_features(spark, data_dir))


def frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.frequent_skills(market_table(spark, data_dir))


def skill_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of skills that one in twenty market offers asks for together, with their pay."""
    return stacks.skill_stacks(market_table(spark, data_dir).select("skills", "salary_mean").checkpoint())


def feature_support(spark: SparkSession, data_dir: str) -> DataFrame:
    market = market_table(spark, data_dir)
    return ex.feature_support(market, ex.select_k_best(market))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.salary_histogram(market_table(spark, data_dir))


def salary_histogram_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.salary_histogram_by_seniority(trimmed_table(spark, data_dir))


# Reference SQL (DuckDB, over the collector tables registered as views under
# their own names) stating what each market table holds. It extends the
# cleaning-phase CTEs with the offer dimension, the long star rows, tokens,
# features, trims and the statistics over the market.

MARKET_CTES = WAREHOUSE_CTES + f"""
, offer_dim AS (
  SELECT job_id, salary_low, salary_high, job_seniority,
         {SENIORITY_LABEL_SQL.format(c='job_seniority')} AS seniority_label,
         ltrim(substring(job_category, 11)) AS job_category
  FROM chosen_offers
), long_rows AS (
  SELECT f.job_id, f.skill_agr, o.salary_low, o.salary_high, o.seniority_label, o.job_category
  FROM skill_facts f LEFT JOIN offer_dim o ON f.job_id = o.job_id
  WHERE f.job_id IS NOT NULL AND f.skill_agr IS NOT NULL AND o.salary_low IS NOT NULL
    AND o.salary_high IS NOT NULL AND o.seniority_label IS NOT NULL AND o.job_category IS NOT NULL
    AND o.salary_low <= o.salary_high AND f.skill_agr NOT IN ('SPEC', 'OTHER', 'NONE', 'FRENCH')
    AND NOT starts_with(f.skill_agr, 'LANG')
), tokens AS (
  SELECT job_id, kind, token, max(salary_mean) AS salary_mean FROM (
    SELECT job_id, 'skill' AS kind, upper(skill_agr) AS token, (salary_low + salary_high) / 2 AS salary_mean
    FROM long_rows
    UNION ALL SELECT job_id, 'seniority', upper(seniority_label), (salary_low + salary_high) / 2 FROM long_rows
    UNION ALL SELECT job_id, 'category', upper(job_category), (salary_low + salary_high) / 2 FROM long_rows)
  GROUP BY job_id, kind, token
), features AS (
  SELECT t.job_id, t.skills, t.seniority, t.category, s.segment, t.salary_mean FROM (
    SELECT job_id, list_sort(list(DISTINCT token) FILTER (WHERE kind = 'skill')) AS skills,
           TRY_CAST(regexp_extract(max(token) FILTER (WHERE kind = 'seniority'), '^(\\d+)\\.', 1) AS INTEGER)
             AS seniority,
           max(token) FILTER (WHERE kind = 'category') AS category, max(salary_mean) AS salary_mean
    FROM tokens GROUP BY job_id) t
  LEFT JOIN segment_map s ON t.category = s.category
), trimmed AS (
  SELECT * FROM features WHERE salary_mean BETWEEN 2000 AND 50000
), bounds AS (
  SELECT seniority, count(*) AS offers, avg(salary_mean) AS mean, stddev_samp(salary_mean) AS sd,
         avg(salary_mean) - 3 * stddev_samp(salary_mean) AS lower,
         avg(salary_mean) + 3 * stddev_samp(salary_mean) AS upper
  FROM trimmed GROUP BY seniority HAVING count(*) >= 2
), market AS (
  SELECT t.* FROM trimmed t JOIN bounds b ON t.seniority = b.seniority
  WHERE t.salary_mean BETWEEN b.lower AND b.upper
), totals AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, sum(salary_mean) AS sy, sum(salary_mean * salary_mean) AS syy,
         sum(CAST(seniority AS DOUBLE)) AS ss, sum(CAST(seniority AS DOUBLE) * CAST(seniority AS DOUBLE)) AS sss,
         sum(CAST(seniority AS DOUBLE) * salary_mean) AS ssy
  FROM market
), skill_counts AS (
  SELECT skill, count(*) AS offers, sum(salary_mean) AS sxy
  FROM (SELECT unnest(skills) AS skill, salary_mean FROM market) GROUP BY skill
), correlation AS (
  SELECT c.skill AS feature, t.n,
    CASE WHEN (t.n * c.offers - c.offers * c.offers) > 0 AND (t.n * t.syy - t.sy * t.sy) > 0
      THEN (t.n * c.sxy - c.offers * t.sy)
           / sqrt((t.n * c.offers - CAST(c.offers AS DOUBLE) * c.offers) * (t.n * t.syy - t.sy * t.sy)) END AS r
  FROM skill_counts c, totals t
  UNION ALL
  SELECT 'seniority', n,
    CASE WHEN (n * sss - ss * ss) > 0 AND (n * syy - sy * sy) > 0
      THEN (n * ssy - ss * sy) / sqrt((n * sss - ss * ss) * (n * syy - sy * sy)) END
  FROM totals
), scores AS (
  SELECT feature, (r * r) / (1.0 - r * r) * (n - 2.0) AS f_score FROM correlation
), chosen AS (
  SELECT feature, f_score,
    CASE WHEN f_score IS NOT NULL AND pos <= 105 THEN 'score' ELSE 'forced' END AS how
  FROM (SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature ASC) AS pos FROM scores)
  WHERE (f_score IS NOT NULL AND pos <= 105)
     OR feature IN ('JIRA', 'HTML', 'CSS', 'POSTGRESQL', 'MYSQL', 'PHP', 'CONFLUENCE', 'ANA', 'seniority')
)
"""

SALARY_TOKENS_SQL = MARKET_CTES + "SELECT * FROM tokens"
TOKEN_PENETRATION_SQL = MARKET_CTES + """
SELECT kind, token, count(*) AS offers, count(*) / (SELECT CAST(count(DISTINCT job_id) AS DOUBLE) FROM tokens)
         AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, kind ASC, token ASC) AS INTEGER) AS rank
FROM tokens GROUP BY kind, token
"""
OFFER_FEATURES_SQL = MARKET_CTES + "SELECT * FROM features"
SALARY_RANGE_TRIM_SQL = MARKET_CTES + "SELECT * FROM trimmed"
SALARY_BOUNDS_SQL = MARKET_CTES + "SELECT * FROM bounds"
SENIORITY_OUTLIER_TRIM_SQL = MARKET_CTES + "SELECT * FROM market"
MARKET_COUNTS_SQL = MARKET_CTES + "SELECT segment, seniority, count(*) AS offers FROM market GROUP BY 1, 2"
TARGET_CORRELATION_SQL = MARKET_CTES + """
SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature ASC) AS INTEGER) AS rank
FROM correlation
"""
SELECT_K_BEST_SQL = MARKET_CTES + "SELECT * FROM chosen"
FREQUENT_SKILLS_SQL = MARKET_CTES + """
SELECT skill, offers, offers / (SELECT n FROM totals) AS share FROM skill_counts
WHERE offers / (SELECT n FROM totals) >= 0.05
"""
FEATURE_SUPPORT_SQL = MARKET_CTES + """
SELECT c.skill AS feature, c.offers, true AS selected FROM skill_counts c
WHERE c.skill IN (SELECT feature FROM chosen)
UNION ALL
SELECT feature, offers, false FROM (
  SELECT c.skill AS feature, c.offers, row_number() OVER (ORDER BY c.offers DESC, c.skill ASC) AS pos
  FROM skill_counts c WHERE c.skill NOT IN (SELECT feature FROM chosen))
WHERE pos <= 50
"""
SALARY_HISTOGRAM_SQL = MARKET_CTES + """
, rng AS (SELECT min(salary_mean) AS lo, max(salary_mean) AS hi, count(*) AS n,
                 (max(salary_mean) - min(salary_mean)) / 40.0 AS w FROM market)
, counted AS (
  SELECT least(coalesce(CASE WHEN w > 0 THEN CAST(floor((salary_mean - lo) / w) AS INTEGER) + 1 END, 1), 40) AS bin,
         count(*) AS n_rows
  FROM market, rng GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.n_rows, 0) AS n_rows, CASE WHEN w > 0 THEN coalesce(c.n_rows, 0) / (n * w) END AS density
FROM rng, (SELECT unnest(range(1, 41)) AS bin) g LEFT JOIN counted c ON g.bin = c.bin
"""
SALARY_HISTOGRAM_BY_SENIORITY_SQL = MARKET_CTES + """
, rng AS (SELECT seniority, min(salary_mean) AS lo, max(salary_mean) AS hi,
                 (max(salary_mean) - min(salary_mean)) / 20.0 AS w FROM trimmed GROUP BY seniority)
, counted AS (
  SELECT t.seniority,
         least(coalesce(CASE WHEN w > 0 THEN CAST(floor((salary_mean - lo) / w) AS INTEGER) + 1 END, 1), 20) AS bin,
         count(*) AS n_rows
  FROM trimmed t JOIN rng r ON t.seniority IS NOT DISTINCT FROM r.seniority GROUP BY 1, 2)
SELECT r.seniority, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.n_rows, 0) AS n_rows
FROM rng r CROSS JOIN (SELECT unnest(range(1, 21)) AS bin) g
LEFT JOIN counted c ON r.seniority IS NOT DISTINCT FROM c.seniority AND g.bin = c.bin
"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.category_profile(market_table(spark, data_dir))


def profile_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.profile_zscores(ex.category_profile(market_table(spark, data_dir)))


def profile_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.profile_distances(ex.category_profile(market_table(spark, data_dir)))


def skill_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.skill_correlation(market_table(spark, data_dir))


def top_skills_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.top_skills_by_category(market_table(spark, data_dir))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.salary_by_skill(market_table(spark, data_dir))


def one_hot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide 0/1 view of every offer's tokens, one column per token."""
    return fe.one_hot(tokens_table(spark, data_dir))


_PROFILE_CTES = """
, cat_sizes AS (
  SELECT category, count(*) AS n, avg(salary_mean) AS salary_mean, avg(CAST(seniority AS DOUBLE)) AS seniority
  FROM market GROUP BY category
), cat_shares AS (
  SELECT m.category, m.feature, m.k / s.n AS value FROM (
    SELECT category, feature, count(*) AS k FROM (SELECT category, unnest(skills) AS feature FROM market)
    GROUP BY 1, 2) m JOIN cat_sizes s ON m.category IS NOT DISTINCT FROM s.category
), kept AS (
  SELECT feature FROM cat_shares GROUP BY feature HAVING max(value) >= 0.1
), profile AS (
  SELECT category, 'salary_mean' AS feature, salary_mean AS value FROM cat_sizes
  UNION ALL SELECT category, 'seniority', seniority FROM cat_sizes
  UNION ALL
  SELECT c.category, k.feature, coalesce(s.value, 0.0) FROM cat_sizes c CROSS JOIN kept k
  LEFT JOIN cat_shares s ON c.category IS NOT DISTINCT FROM s.category AND k.feature = s.feature
)
"""

CATEGORY_PROFILE_SQL = MARKET_CTES + _PROFILE_CTES + "SELECT * FROM profile"
PROFILE_ZSCORES_SQL = MARKET_CTES + _PROFILE_CTES + """
SELECT p.category, p.feature, p.value,
       CASE WHEN s.sd > 0 THEN (p.value - s.m) / s.sd END AS z
FROM profile p JOIN (SELECT feature, avg(value) AS m, stddev_samp(value) AS sd FROM profile GROUP BY feature) s
  ON p.feature = s.feature
"""
PROFILE_DISTANCES_SQL = MARKET_CTES + _PROFILE_CTES + """
, std AS (
  SELECT p.category, p.feature, (p.value - s.m) / s.sd AS z
  FROM profile p JOIN (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM profile GROUP BY feature) s
    ON p.feature = s.feature WHERE s.sd > 0)
SELECT a.category AS category_a, b.category AS category_b, sqrt(sum((a.z - b.z) * (a.z - b.z))) AS distance
FROM std a JOIN std b ON a.feature = b.feature AND a.category < b.category GROUP BY 1, 2
"""
SKILL_CORRELATION_SQL = MARKET_CTES + """
, freq AS (SELECT skill, offers FROM skill_counts WHERE offers / (SELECT n FROM totals) >= 0.05)
, held AS (
  SELECT m.job_id, m.skill FROM (SELECT job_id, unnest(skills) AS skill FROM market) m
  WHERE m.skill IN (SELECT skill FROM freq))
, co AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS c FROM held a JOIN held b ON a.job_id = b.job_id
         GROUP BY 1, 2)
SELECT fa.skill AS skill_a, fb.skill AS skill_b,
  CASE WHEN CAST(fa.offers AS DOUBLE) * (t.n - fa.offers) * fb.offers * (t.n - fb.offers) > 0 THEN
    (t.n * CAST(coalesce(co.c, 0) AS DOUBLE) - CAST(fa.offers AS DOUBLE) * fb.offers)
    / sqrt(CAST(fa.offers AS DOUBLE) * (t.n - fa.offers) * fb.offers * (t.n - fb.offers)) END AS r
FROM freq fa CROSS JOIN freq fb CROSS JOIN totals t
LEFT JOIN co ON co.skill_a = fa.skill AND co.skill_b = fb.skill
"""
TOP_SKILLS_BY_CATEGORY_SQL = MARKET_CTES + """
SELECT category, CAST(rank AS INTEGER) AS rank, skill, offers, offers / n AS share FROM (
  SELECT h.category, h.skill, h.offers, s.n,
         row_number() OVER (PARTITION BY h.category ORDER BY h.offers DESC, h.skill ASC) AS rank
  FROM (SELECT category, skill, count(*) AS offers FROM (SELECT category, unnest(skills) AS skill FROM market)
        GROUP BY 1, 2) h
  JOIN (SELECT category, CAST(count(*) AS DOUBLE) AS n FROM market GROUP BY 1) s
    ON h.category IS NOT DISTINCT FROM s.category)
WHERE rank <= 10
"""
SALARY_BY_SKILL_SQL = MARKET_CTES + """
SELECT skill, count(*) AS offers, avg(salary_mean) AS mean_salary, median(salary_mean) AS median_salary,
       min(salary_mean) AS min_salary, max(salary_mean) AS max_salary
FROM (SELECT unnest(skills) AS skill, salary_mean FROM market) GROUP BY skill
"""
