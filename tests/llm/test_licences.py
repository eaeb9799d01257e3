"""Licence notices against a plain word search, and expressions against worked examples."""

import random
import re

import pytest

from skillscope.llm.licences import NOTICES, evaluate, in_postfix, licence_report, scan_licences


@pytest.mark.parametrize("text, postfix, labels, restriction", [
    ("mit", "mit", "mit", 0.1),
    ("mit or gpl-2.0 and bsd-3-clause", "mit gpl-2.0 bsd-3-clause and or", "bsd gpl mit", 0.1),
    ("(mit or gpl-2.0) and mpl-2.0", "mit gpl-2.0 or mpl-2.0 and", "gpl mit mpl", 0.4),
    ("gpl-2.0-only with classpath-exception-2.0", "gpl-2.0-only classpath-exception-2.0 with", "gpl", 0.35),
    ("cc-by-nc-4.0 and lgpl-2.1+", "cc-by-nc-4.0 lgpl-2.1+ and", "cc-by-nc lgpl", 0.9),
    ("own-terms", "own-terms", "own-terms", 1.0),
    ("mit and (", "mit", "mit", 0.1),
    ("(mit or apache-2.0", "mit apache-2.0 or", "apache mit", 0.1),
    ("mit) and gpl", "mit", "mit", 0.1),
    ("mit see the file", "mit", "mit", 0.1),
])
def test_expressions(text, postfix, labels, restriction):
    assert " ".join(in_postfix(text)) == postfix
    found, value = evaluate(text)
    assert " ".join(sorted(found)) == labels and value == pytest.approx(restriction)


def test_no_expression():
    assert evaluate("") is None and evaluate("and mit") is None and evaluate("*/") is None


def plain_notices(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (at, label) for phrase, label in NOTICES.items() for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


def test_notices_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["GNU", "General", "public", "LICENSE", "license", "apache", "cc", "by", "mit", "é", "Ä", "ſ", " ", "\x00", "-", "4.0", "x"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "", "--"]) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "MIT License" * 2, "mit license " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licence_report(df).collect():
        count, places = plain_notices(texts[row.doc_id])
        ats = [at for at, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (count, len(places), min(ats, default=None), max(ats, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_tags_and_extra_columns(spark):
    text = "# SPDX-License-Identifier: (MIT OR Apache-2.0)\n'License-Expression' : BSD-3-Clause AND gpl-3.0\nspdx license identifier"
    df = spark.createDataFrame([(None, text, 1), (2, "free text", 2)], "doc_id long, text string, n_words int")
    rows = {r.n_words: r.licences for r in scan_licences(df).collect()}
    assert [(p.word, p.kind, p.label, p.restriction) for p in rows[1].places] == [
        (0, "tag", "apache", 0.1), (0, "tag", "mit", 0.1), (8, "tag", "bsd", 0.7), (8, "tag", "gpl", 0.7)]
    assert rows[2].places == []
    assert licence_report(df.limit(0)).collect() == []
