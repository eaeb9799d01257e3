"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root to a node
becomes a conjunctive rule, and a logistic regression with an L1 penalty keeps
the few rules that matter. The rules and weights compile to one column
expression, so scoring a corpus is a plain projection without Python or joins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscope.llm.storage import stored

BLANK = " \t\n\x0b\f\r"
Rule = tuple[tuple[str, bool, float], ...]  # (statistic, is above, threshold), all of which must hold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; a null text counts as empty.

    Shares do not depend on the length of a text, so long and short documents of
    one kind look alike. Words end at any white space, so line breaks count as spaces do.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.split(F.btrim(whole, F.lit(BLANK)), f"[{BLANK}]+")
    count, chars = F.size(words).cast("double"), F.length(whole).cast("double")
    share = lambda pattern: F.length(F.regexp_replace(whole, pattern, "")) / F.greatest(chars, F.lit(1.0))
    return {
        "letters": share(r"\P{L}+"),
        "capitals": share(r"[^\p{Lu}]+"),
        "digits": share(r"\P{N}+"),
        "symbols": share(r"[\p{L}\p{N}\s.,;:'\"()?-]+"),
        "word_length": chars / count,
        "repetition": F.log1p(count) / F.log1p(F.size(F.array_distinct(words)).cast("double")),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over ``text_statistics``; ``score`` compiles them."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        terms = [F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        return 1.0 / (1.0 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.bias))))


def holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    """Whether all conditions of a rule hold."""
    tests = [statistics[name] > limit if above else statistics[name] <= limit for name, above, limit in rule]
    return reduce(lambda a, b: a & b, tests)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path of the described trees as a rule, with one limit per statistic and side."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, (names[int(found[2])], found[3] == ">", float(found[4]))))
        tightest: dict[tuple[str, bool], float] = {}
        for _, (name, above, limit) in path:
            known = tightest.get((name, above), limit)
            tightest[name, above] = max(known, limit) if above else min(known, limit)
        rules.add(tuple(sorted((name, above, limit) for (name, above), limit in tightest.items())))
    return rules


def fit_rules(
    labelled: DataFrame,
    text: str = "text",
    label: str = "label",
    max_rows: int = 8_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 7,
) -> RuleModel:
    """Fits a model on rows of text and label (0 or 1).

    At most about ``max_rows`` rows are used, drawn by a hash of the text. Rows
    without a label are left out. With one class only, or no rows, the model
    gives the (smoothed) share of label 1 and has no rules.
    """
    rows = labelled.where(F.col(label).isNotNull())
    count = rows.count()
    share = min(1.0, max_rows / max(count, 1))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(text)), F.lit(1_000_000)) < int(share * 1_000_000)
    names = list(text_statistics(F.col(text)))
    columns = [value.alias(name) for name, value in text_statistics(F.col(text)).items()]
    sample = stored(rows.where(drawn).select(F.col(label).cast("double").alias("_label"), *columns), "quality-sample")
    total, good = sample.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if not 0 < good < total:
        mean = (good + 1) / (total + 2)
        return RuleModel(log(mean / (1 - mean)), ())

    vectors = VectorAssembler(inputCols=names, outputCol="_x").transform(sample)
    forest = RandomForestClassifier(
        featuresCol="_x", labelCol="_label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    ).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    statistics = {name: F.col(name) for name in names}
    flags = F.array(*[holds(rule, statistics).cast("double") for rule in rules])
    matrix = sample.select("_label", array_to_vector(flags).alias("_x"))
    lasso = LogisticRegression(
        featuresCol="_x", labelCol="_label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    ).fit(matrix)
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((rule, float(w)) for rule, w in zip(rules, weights) if w))


def score_quality(df: DataFrame, model: RuleModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """All rows and columns with ``score``, between 0 and 1, in place of any column of that name."""
    names = [f"_stat_{name}" for name in text_statistics(F.col(text))]
    values = text_statistics(F.col(text)).values()
    wide = df.select("*", *[value.alias(name) for name, value in zip(names, values)])
    return wide.withColumn(score, model.score({name.removeprefix("_stat_"): F.col(name) for name in names})).drop(*names)
