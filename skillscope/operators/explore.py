"""Statistics of the offer market: correlations, feature choice, histograms.

The market holds one row per offer with its sorted skill array, level and
salary midpoint. Every statistic here is a grouped aggregate over the skills
exploded from that array, so its partial sums are combined map-side and only
one small row per skill crosses the shuffle. Results are bounded by the number
of distinct skills, never by the number of offers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillscope.operators.ranking import ranked

# Skills always kept as model features when they are candidates.
FORCED_FEATURES: tuple[str, ...] = ("JIRA", "HTML", "CSS", "POSTGRESQL", "MYSQL", "PHP", "CONFLUENCE", "ANA")
SENIORITY_FEATURE = "seniority"


def _pearson(n: Column, sx: Column, sxx: Column, sy: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r from sums; NULL when either side is constant.

    Written as one expression so every engine evaluating it from the same
    sums returns the same bits.
    """
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one row is broadcast and met on a constant key, so each task reads
    it once and no rows move.
    """
    return df.withColumn("_one", F.lit(0)).join(F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one").drop("_one")


def market_totals(market: DataFrame) -> DataFrame:
    """One row: offer count and salary sums of the whole market."""
    y = F.col("salary_mean")
    s = F.col("seniority").cast("double")
    return market.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum(s).alias("ss"),
        F.sum(s * s).alias("sss"),
        F.sum(s * y).alias("ssy"),
    )


def skill_counts(market: DataFrame) -> DataFrame:
    """Per skill: offers holding it and the salary sum over them."""
    return (
        market.select(F.explode("skills").alias("skill"), "salary_mean")
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("offers"), F.sum("salary_mean").alias("sxy"))
    )


def target_correlation(market: DataFrame) -> DataFrame:
    """Pearson r of the level and of every skill indicator with the salary.

    An indicator's sums are its count (sum of x and of x squared) and the
    salary sum over its offers. The one-row totals join every skill row; the
    join is a broadcast of one row.
    """
    skills = with_one_row(skill_counts(market), market_totals(market)).select(
        F.col("skill").alias("feature"),
        _pearson(F.col("n"), F.col("offers").cast("double"), F.col("offers").cast("double"), F.col("sy"),
                 F.col("syy"), F.col("sxy")).alias("r"),
        "n",
    )
    level = market_totals(market).select(
        F.lit(SENIORITY_FEATURE).alias("feature"),
        _pearson(F.col("n"), F.col("ss"), F.col("sss"), F.col("sy"), F.col("syy"), F.col("ssy")).alias("r"),
        "n",
    )
    return skills.unionByName(level)


def ranked_correlation(market: DataFrame) -> DataFrame:
    """Features by r descending, NULLs last, ties by name, with rank."""
    return ranked(
        target_correlation(market).select("feature", "r"),
        [F.col("r").desc_nulls_last(), F.col("feature").asc()],
    )


def f_scores(market: DataFrame) -> DataFrame:
    """Univariate F-score of each feature against salary: r^2 / (1 - r^2) x (n - 2)."""
    r2 = F.col("r") * F.col("r")
    return target_correlation(market).select(
        "feature", (F.try_divide(r2, F.lit(1.0) - r2) * (F.col("n") - F.lit(2.0))).alias("f_score")
    )


def select_k_best(market: DataFrame, k: int = 105, forced: Sequence[str] = FORCED_FEATURES) -> DataFrame:
    """The k highest F-scores (ties by name), plus forced candidates and the level.

    The ranking runs over one row per feature, a set bounded by the skill
    vocabulary of the market.
    """
    scores = f_scores(market)
    w = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("feature").asc())
    numbered = scores.withColumn("_pos", F.row_number().over(w))
    top = F.col("f_score").isNotNull() & (F.col("_pos") <= k)
    chosen = numbered.where(
        top | F.col("feature").isin(*forced) | (F.col("feature") == SENIORITY_FEATURE)
    )
    return chosen.select("feature", "f_score", F.when(top, "score").otherwise("forced").alias("how"))


def frequent_skills(market: DataFrame, cutoff: float = 0.05) -> DataFrame:
    """Skills held by at least ``cutoff`` of the market's offers."""
    totals = market.agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = skill_counts(market).select("skill", "offers")
    return (
        with_one_row(counts, totals)
        .select("skill", "offers", (F.col("offers") / F.col("n")).alias("share"))
        .where(F.col("share") >= cutoff)
    )


def feature_support(market: DataFrame, selected: DataFrame, omitted: int = 50) -> DataFrame:
    """Offer counts of the selected skills and of the commonest skills left out."""
    counts = skill_counts(market).select(F.col("skill").alias("feature"), "offers")
    chosen = F.broadcast(selected.select("feature").where(F.col("feature") != SENIORITY_FEATURE))
    picked = counts.join(chosen, "feature", "left_semi").withColumn("selected", F.lit(True))
    rest = counts.join(chosen, "feature", "left_anti")
    w = Window.orderBy(F.col("offers").desc(), F.col("feature").asc())
    left_out = (
        rest.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= omitted)
        .select("feature", "offers", F.lit(False).alias("selected"))
    )
    return picked.unionByName(left_out)


def salary_histogram(market: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins from the minimum to the maximum salary; last bin closed.

    density = n_rows / (n x width), so the bars integrate to one; empty bins
    are listed with zero rows.
    """
    return _histogram(market, bins, [], density=True)


def salary_histogram_by_seniority(trimmed: DataFrame, bins: int = 20) -> DataFrame:
    """A histogram per level, each over that level's own salary range."""
    return _histogram(trimmed, bins, ["seniority"], density=False)


def _histogram(rows: DataFrame, bins: int, by: list[str], density: bool) -> DataFrame:
    """Counts per bin; the range and the bin grid are one small row per group.

    Rows are bucketed against their group's range (broadcast: one row per
    group) and counted; the grid of empty bins comes from exploding a
    sequence per group, so no cross product is formed.
    """
    if not by:
        rows, by = rows.withColumn("_all", F.lit(0)), ["_all"]
    ranges = rows.groupBy(*by).agg(
        F.min("salary_mean").alias("lo"), F.max("salary_mean").alias("hi"), F.count(F.lit(1)).alias("n")
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    joined = rows.join(F.broadcast(ranges), by)
    raw = F.when(F.col("w") > 0, F.floor((F.col("salary_mean") - F.col("lo")) / F.col("w")).cast("int") + 1)
    bucket = F.least(F.coalesce(raw, F.lit(1)), F.lit(bins))
    counts = joined.groupBy(*by, bucket.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = ranges.select(*by, "lo", "w", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "n",
        "w",
    )
    if density:
        out = out.withColumn("density", F.when(F.col("w") > 0, F.col("n_rows") / (F.col("n") * F.col("w"))))
    return out.drop("n", "w", "_all")


def _grid(rows: DataFrame, key: str, values: DataFrame, value: str) -> DataFrame:
    """Every ``key`` row paired with every ``value`` of a small domain.

    The values are gathered into one array (bounded by the skill vocabulary)
    and met on a constant key, then exploded, so the grid is enumerated
    without a join on data.
    """
    bag = values.agg(F.collect_set(value).alias("_vals"))
    return with_one_row(rows.select(key).distinct(), bag).select(key, F.explode("_vals").alias(value))


def category_profile(market: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Per category: mean salary, mean level and the share of offers holding each skill.

    A skill is kept when its largest share over categories reaches
    ``min_share``; kept skills are listed for every category, zeros included.
    """
    sizes = market.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("salary_mean").alias("salary_mean"),
        F.avg(F.col("seniority").cast("double")).alias("seniority"),
    )
    held = market.select("category", F.explode("skills").alias("feature")).groupBy("category", "feature").agg(
        F.count(F.lit(1)).alias("k")
    )
    shares = held.join(F.broadcast(sizes.select("category", "n")), "category").select(
        "category", "feature", (F.col("k") / F.col("n")).alias("value")
    )
    kept = shares.groupBy("feature").agg(F.max("value").alias("top")).where(F.col("top") >= min_share)
    grid = _grid(sizes, "category", kept, "feature")
    skills = grid.join(shares, ["category", "feature"], "left").select(
        "category", "feature", F.coalesce("value", F.lit(0.0)).alias("value")
    )
    level = sizes.select("category", F.lit("salary_mean").alias("feature"), F.col("salary_mean").alias("value"))
    sen = sizes.select("category", F.lit("seniority").alias("feature"), F.col("seniority").alias("value"))
    return level.unionByName(sen).unionByName(skills)


def profile_zscores(profile: DataFrame) -> DataFrame:
    """z of each feature across categories with the sample deviation; NULL when it is 0."""
    stats = profile.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    return profile.join(F.broadcast(stats), "feature").select(
        "category", "feature", "value",
        F.when(F.col("_s") > 0, (F.col("value") - F.col("_m")) / F.col("_s")).alias("z"),
    )


def profile_distances(profile: DataFrame) -> DataFrame:
    """Euclidean distances between categories' standardised profiles (population deviation).

    The self-join on the feature pairs categories, a domain bounded by the
    category list, never by the offers.
    """
    stats = profile.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    std = profile.join(F.broadcast(stats.where(F.col("_s") > 0)), "feature").select(
        "category", "feature", ((F.col("value") - F.col("_m")) / F.col("_s")).alias("z")
    )
    a = std.select(F.col("category").alias("category_a"), "feature", F.col("z").alias("za"))
    b = std.select(F.col("category").alias("category_b"), "feature", F.col("z").alias("zb"))
    pairs = a.join(b, "feature").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(
        F.sqrt(F.sum((F.col("za") - F.col("zb")) * (F.col("za") - F.col("zb")))).alias("distance")
    )


def skill_correlation(market: DataFrame, cutoff: float = 0.05) -> DataFrame:
    """Pearson r between the indicators of frequent skills, every ordered pair.

    Co-occurrence counts come from pairing the frequent skills within each
    offer (bounded by the offer's own skills); the full grid of frequent
    skills is enumerated from their bounded list, so pairs that never meet
    read r from c = 0.
    """
    freq = frequent_skills(market, cutoff).select("skill", "offers")
    n = market.agg(F.count(F.lit(1)).cast("double").alias("n"))
    names = freq.agg(F.collect_set("skill").alias("_f"))
    held = with_one_row(market.select("job_id", "skills"), names).select(
        "job_id", F.array_intersect("skills", "_f").alias("fs")
    )
    co = held.select("job_id", F.explode("fs").alias("skill_a"), "fs").select(
        "skill_a", F.explode("fs").alias("skill_b")
    ).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("c"))
    grid = with_one_row(freq.select(F.col("skill").alias("skill_a"), F.col("offers").alias("a")), names).select(
        "skill_a", "a", F.explode("_f").alias("skill_b")
    ).join(freq.select(F.col("skill").alias("skill_b"), F.col("offers").alias("b")), "skill_b")
    rows = with_one_row(grid.join(co, ["skill_a", "skill_b"], "left"), n)
    a, b, c, nn = (F.col("a").cast("double"), F.col("b").cast("double"),
                   F.coalesce(F.col("c"), F.lit(0)).cast("double"), F.col("n"))
    den = a * (nn - a) * b * (nn - b)
    return rows.select("skill_a", "skill_b", F.when(den > 0, (nn * c - a * b) / F.sqrt(den)).alias("r"))


def top_skills_by_category(market: DataFrame, k: int = 10) -> DataFrame:
    """The k skills held by most offers of each category, with their share."""
    from skillscope.operators.ranking import top_k

    sizes = market.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    held = market.select("category", F.explode("skills").alias("skill")).groupBy("category", "skill").agg(
        F.count(F.lit(1)).alias("offers")
    )
    ranked_rows = top_k(held, [F.col("offers").desc(), F.col("skill").asc()], k, by=["category"])
    return ranked_rows.join(F.broadcast(sizes), "category").select(
        "category", F.col("rank").cast("int").alias("rank"), "skill", "offers",
        (F.col("offers") / F.col("n")).alias("share"),
    )


def salary_by_skill(market: DataFrame) -> DataFrame:
    """Count, mean, exact median, minimum and maximum salary of the offers holding each skill.

    The exact median is read from a frequency table of (skill, salary)
    counts: salaries take a bounded set of values, so the table never grows
    with the number of offers, and a skill held by a third of all offers is
    combined map-side instead of being gathered into one task.
    """
    rows = market.select(F.explode("skills").alias("skill"), "salary_mean")
    summary = rows.groupBy("skill").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("salary_mean").alias("mean_salary"),
        F.min("salary_mean").alias("min_salary"), F.max("salary_mean").alias("max_salary"),
    )
    freq = rows.groupBy("skill", "salary_mean").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("skill").orderBy("salary_mean").rowsBetween(Window.unboundedPreceding, 0)
    cum = freq.withColumn("hi", F.sum("k").over(w)).withColumn("lo", F.col("hi") - F.col("k"))
    cum = cum.join(summary.select("skill", "offers"), "skill")
    lower_pos = F.floor((F.col("offers") + 1) / 2)
    upper_pos = F.floor(F.col("offers") / 2) + 1
    picks = cum.groupBy("skill").agg(
        F.max(F.when((F.col("lo") < lower_pos) & (lower_pos <= F.col("hi")), F.col("salary_mean"))).alias("_l"),
        F.max(F.when((F.col("lo") < upper_pos) & (upper_pos <= F.col("hi")), F.col("salary_mean"))).alias("_u"),
    )
    return summary.join(picks, "skill").select(
        "skill", "offers", "mean_salary", ((F.col("_l") + F.col("_u")) / 2).alias("median_salary"),
        "min_salary", "max_salary",
    )
