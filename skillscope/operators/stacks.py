"""Sets of skills that many offers ask for together, and what those offers pay.

Frequent-pattern growth finds the sets with exact counts. Their salaries come from one
join on a pair of skills: each set is filed under its two rarest skills, offers that ask
for the same frequent skills are summed first, and a row is checked against the sets of
its pairs only.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.recommend import string_array


def skill_stacks(offers: DataFrame, one_in: int = 20) -> DataFrame:
    """(skills, offers, share, mean_salary) of each set of two or more skills that one in ``one_in`` offers holds.

    ``offers`` has ``skills`` without repeats and ``salary_mean``. Sets are sorted; an
    offer counts whatever else it asks for. Offers without skills count in the share only.
    """
    spark = offers.sparkSession
    total = offers.count()
    least = max(1, -(-total // one_in))
    counts = offers.select(F.explode("skills").alias("skill")).groupBy("skill").count().where(F.col("count") >= least)
    # At most one_in times the skills of a mean offer, rarest first.
    common = [row["skill"] for row in counts.orderBy("count", "skill").collect()]
    known = offers.select(F.array_intersect(string_array(common), "skills").alias("skills"), "salary_mean").where(F.size("skills") > 1)
    alike = known.groupBy("skills").agg(F.count("*").alias("n"), F.sum("salary_mean").alias("salary"))
    if alike.isEmpty():
        return spark.createDataFrame([], "skills array<string>, offers long, share double, mean_salary double")
    # Half an offer below the count, so that rounding cannot move the limit.
    growth = FPGrowth(itemsCol="skills", minSupport=min(1.0, (least - 0.5) / known.count()), minConfidence=1.0)
    sets = growth.fit(known).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
    sets = sets.select(F.array_intersect(string_array(common), "items").alias("items"), "freq")
    filed = sets.select("items", "freq", F.get("items", 0).alias("a"), F.get("items", 1).alias("b"))
    pairs = alike.select("skills", "n", "salary", F.posexplode("skills").alias("at", "a"))
    pairs = pairs.select("skills", "n", "salary", "a", F.explode(F.slice("skills", F.col("at") + 2, F.size("skills"))).alias("b"))
    held = filed.join(pairs, ["a", "b"]).where(F.size(F.array_except("items", "skills")) == 0)
    paid = held.groupBy("items", "freq").agg(F.sum("salary").alias("salary"))
    return paid.select(
        F.array_sort("items").alias("skills"), F.col("freq").alias("offers"), (F.col("freq") / total).alias("share"),
        (F.col("salary") / F.col("freq")).alias("mean_salary"),
    )
