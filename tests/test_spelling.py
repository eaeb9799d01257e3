"""Nearest dictionary tags against edit distances to every tag."""

import random

import numpy as np

from skillscope.operators.spelling import nearest_words
from skillscope.plans.warehouse import dictionary_suggestions
from skillscope.sources.tables import read_table


def edit_distances(word, keys):
    """Distances from a word to all keys, one row of the usual table for all keys at a time."""
    width = max(map(len, keys))
    codes = np.array([[ord(c) for c in key] + [0] * (width - len(key)) for key in keys])
    last = np.tile(np.arange(width + 1), (len(keys), 1))
    for row, char in enumerate(word, 1):
        now = np.empty_like(last)
        now[:, 0] = row
        for at in range(width):
            now[:, at + 1] = np.minimum(np.minimum(last[:, at + 1], now[:, at]) + 1, last[:, at] + (codes[:, at] != ord(char)))
        last = now
    return last[np.arange(len(keys)), [len(key) for key in keys]]


def test_equals_full_comparison(spark):
    rng = random.Random(11)
    make = lambda most: "".join(rng.choice("abcé𝄞я") for _ in range(rng.randint(1, most)))
    keys = sorted({make(9) for _ in range(80)} | {"x" * 30})
    rng.shuffle(keys)
    words = sorted({make(12) for _ in range(150)} | {"y" * 40, "z", "x" * 28} - set(keys))
    known = spark.createDataFrame([(key, rank) for rank, key in enumerate(keys)] + [("", 0), (None, 0)], "key string, rank int")
    found = nearest_words(spark.createDataFrame([(w,) for w in [*words, *words[:3], "", None]], "word string"), known)
    got = {row["word"]: (row["key"], row["distance"]) for row in found.collect()}
    assert got.keys() == set(words)
    for word in words:
        distances = edit_distances(word, keys)
        best = int(distances.argmin())
        assert got[word] == (keys[best], distances[best]), word


def test_no_known_words(spark):
    words = spark.createDataFrame([("a",)], "word string")
    assert nearest_words(words, spark.createDataFrame([], "key string, rank int")).collect() == []


def plain_key(tag):
    return tag.strip(" \t\n\r\f\v ").replace(";", "//").lower()


def test_tags_of_collected_offers(spark, odd_dir):
    arms = {}
    for row in read_table(spark, odd_dir, "skill_dictionary").orderBy("arm").collect():
        arms.setdefault(plain_key(row["tag"]), row["skill"].strip(" \t\n\r\f\v ").upper())
    arms.pop("", None)
    users = {}
    for row in read_table(spark, odd_dir, "offer_skills").where("skills is not null").collect():
        users.setdefault(plain_key(row["skills"]), set()).add(row["job_id"])
    keys, want = list(arms), set()
    for tag in users.keys() - arms.keys() - {""}:
        distances = edit_distances(tag, keys)
        best = int(distances.argmin())
        want.add((tag, len(users[tag] - {None}), keys[best], arms[keys[best]], int(distances[best])))
    assert {tuple(row) for row in dictionary_suggestions(spark, odd_dir).collect()} == want
