"""The rule ensemble: held-out accuracy, rule extraction and odd rows."""

from math import exp

from pyspark.sql import functions as F

from skillscope.llm.quality import fit_rules, score_quality, text_statistics, tree_rules

PLAIN = "The committee met on Monday, and it agreed to build a bridge over the river near number {}. "


def _text(i):
    plain = PLAIN.format(i) * (1 + i % 5)
    return plain if i % 2 else (plain.upper().replace(" ", "!! ") if i % 4 else f"word{i % 7} " * (20 + i % 60))


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame([(i, _text(i), i % 2) for i in range(400)], "doc_id long, text string, label int")
    model = fit_rules(docs.where("doc_id % 5 != 0"))
    assert model.rules
    scored = score_quality(docs.where("doc_id % 5 = 0"), model)
    assert scored.where((F.col("quality_score") >= 0.5).cast("int") != F.col("label")).count() <= 2


def test_line_breaks_count_as_spaces(spark):
    docs = spark.createDataFrame([(i, _text(i), i % 2) for i in range(400)], "doc_id long, text string, label int")
    model = fit_rules(docs)
    broken = docs.withColumn("text", F.translate("text", " ", "\n"))
    scores = lambda df: {r.doc_id: r.quality_score for r in score_quality(df, model).collect()}
    assert scores(docs) == scores(broken)


def test_compiled_rules_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, _text(i), i % 2) for i in range(400)], "doc_id long, text string, label int")
    model = fit_rules(docs)
    columns = [value.alias(name) for name, value in text_statistics(F.col("text")).items()]
    for row in score_quality(docs, model).select("quality_score", *columns).collect():
        held = [all((row[name] > limit) == above for name, above, limit in rule) for rule, _ in model.rules]
        total = model.bias + sum(weight for fits, (_, weight) in zip(held, model.rules) if fits)
        assert abs(row.quality_score - 1 / (1 + exp(-total))) < 1e-9


def test_odd_rows_and_missing_classes(spark):
    rows = [(None, None, 1, 0.5), (1, "", None, 0.1), (1, "", 1, 0.1), (2, "x" * 100_000, 1, 0.2), (2, "\x00 \n", 1, 0.2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, quality_score double")
    scored = score_quality(docs, fit_rules(docs))
    assert scored.columns == docs.columns and scored.count() == 5
    assert scored.where("quality_score > 0.5 and quality_score < 1").count() == 5
    assert score_quality(docs.limit(0), fit_rules(docs.limit(0))).count() == 0


def test_paths_become_rules():
    description = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     If (feature 0 <= 0.2)\n      Predict: 0.0\n     Else (feature 0 > 0.2)\n      Predict: 1.0\n    Else (feature 0 > 0.5)\n     Predict: 1.0\n"
    assert tree_rules(description, ["a"]) == {(("a", False, 0.5),), (("a", False, 0.2),), (("a", False, 0.5), ("a", True, 0.2)), (("a", True, 0.5),)}
