"""Nearest strings by edit distance, found through an index of their parts.

If r edits turn one string into another, then of r + 1 parts of the first at least one
stands unchanged in the second, at most r places from where it was. Words therefore meet
on (length, number of the part, part) instead of in all pairs. The distance asked for
grows from round to round, and words that have found their nearest leave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.functions.text import tag_key
from skillscope.operators.warehouse import dictionary_targets

# Beyond this distance parts are so short that lengths alone select as well.
PARTS_UP_TO = 3


def _part(length: Column, number: Column, distance: int) -> tuple[Column, Column]:
    """First place (from 0) and size of one of the ``distance`` + 1 parts of a string of this length."""
    first = F.floor(number * length / (distance + 1)).cast("int")
    return first, F.floor((number + 1) * length / (distance + 1)).cast("int") - first


def _own_parts(text: str, distance: int) -> Column:
    length = F.length(text)

    def part(number: Column) -> Column:
        first, size = _part(length, number, distance)
        return F.struct(length.alias("length"), number.alias("number"), F.col(text).substr(first + 1, size).alias("part"))

    return F.transform(F.sequence(F.lit(0), F.lit(distance)), part)


def _possible_parts(text: str, distance: int) -> Column:
    """What the parts of any string within the distance may be."""
    own = F.length(text)

    def shifted(length: Column, number: Column) -> Column:
        first, size = _part(length, number, distance)
        starts = F.sequence(F.greatest(F.lit(0), first - distance), F.greatest(F.lit(0), first + distance))
        return F.transform(starts, lambda start: F.struct(length.alias("length"), number.alias("number"), F.col(text).substr(start + 1, size).alias("part")))

    lengths = F.sequence(F.greatest(F.lit(1), own - distance), own + distance)
    numbers = F.sequence(F.lit(0), F.lit(distance))
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(numbers, lambda number: shifted(length, number))))))


def _near_pairs(words: DataFrame, known: DataFrame, distance: int) -> DataFrame:
    """Every (word, key, rank, distance) within the distance."""
    if distance <= PARTS_UP_TO:
        left = words.select("word", F.inline(_possible_parts("word", distance)))
        right = known.select("key", "rank", F.inline(_own_parts("key", distance)))
        pairs = left.join(right, ["length", "number", "part"]).select("word", "key", "rank").distinct()
    else:
        lengths = F.sequence(F.greatest(F.lit(1), F.length("word") - distance), F.length("word") + distance)
        left = words.select("word", F.explode(lengths).alias("length"))
        pairs = left.join(known.withColumn("length", F.length("key")), "length").select("word", "key", "rank")
    return pairs.withColumn("distance", F.levenshtein("word", "key", distance)).where("distance >= 0")


def nearest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """(word, key, distance): for each ``word`` the ``key`` that the fewest edits of one character reach.

    Ties go to the smallest ``rank`` of ``known``. Every word gets a row unless
    ``known`` is empty; nulls and empty strings are left out on both sides.
    """
    known = known.where("key <> ''").checkpoint()
    left = words.where("word <> ''").select("word").distinct().checkpoint()
    result = left.sparkSession.createDataFrame([], "word string, key string, distance int")
    distance = 1
    while not (known.isEmpty() or left.isEmpty()):
        best = F.min_by(F.struct("key", "distance"), F.struct("distance", "rank")).alias("best")
        found = _near_pairs(left, known, distance).groupBy("word").agg(best).select("word", "best.*").checkpoint()
        result = result.unionByName(found)
        left = left.join(found, "word", "left_anti").checkpoint()
        distance = distance + 1 if distance < PARTS_UP_TO else distance * 2
    return result


def dictionary_suggestions(offer_skills: DataFrame, skill_dictionary: DataFrame) -> DataFrame:
    """For each tag key that no dictionary arm has, the skill of the most similarly spelled arm.

    ``offers`` counts the offers that use the key. Of equally close keys the one whose
    first arm has the smallest number is taken.
    """
    arms = dictionary_targets(skill_dictionary).where("tag_key <> ''").groupBy("tag_key")
    known = arms.agg(F.min("arm").alias("rank"), F.min_by("target", "arm").alias("suggestion"))
    tags = offer_skills.select("job_id", tag_key("skills").alias("tag_key")).where("tag_key <> ''")
    unknown = tags.join(known, "tag_key", "left_anti").groupBy("tag_key").agg(F.count_distinct("job_id").alias("offers")).checkpoint()
    near = nearest_words(unknown.select(F.col("tag_key").alias("word")), known.select(F.col("tag_key").alias("key"), "rank"))
    near = near.join(known.select(F.col("tag_key").alias("key"), "suggestion"), "key")
    return unknown.join(near, F.col("tag_key") == F.col("word")).select("tag_key", "offers", F.col("key").alias("closest_key"), "suggestion", "distance")
