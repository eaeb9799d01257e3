"""Toxicity: cumulative-link ordinal regression over sparse text features.

A document's severity grade is ordered (0 clean, then 1, 2, ...). One weight per
term is shared by all thresholds: P(grade >= k) = sigmoid(weights . x - threshold_k).
The expected severity is the sum of these probabilities over k.

Terms are the lower-case words of a text and their first letters, so stems carry
over to words never seen in training. Only terms that tell the grades apart in
the training rows enter the model, which keeps it small and its reasons readable.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]{3,}")
STEMS = (4, 5)


def terms(text: str | None) -> Counter:
    """Counts of the words of a whole text and of their stems (marked ``*``)."""
    words = Counter(WORDS.findall((text or "").lower()))
    for word, count in list(words.items()):
        for length in STEMS:
            if len(word) >= length:
                words[word[:length] + "*"] += count
    return words


@dataclass(frozen=True)
class OrdinalModel:
    """Term weights, shared by the increasing thresholds of grades 1, 2, ..."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, text: str | None) -> np.ndarray:
        """The probability of each grade from 1 on, or a worse one."""
        score = sum(self.weights[t] * np.log1p(n) for t, n in terms(text).items() if t in self.weights)
        return _sigmoid(score - np.array(self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_thresholds(x: np.ndarray, grades: np.ndarray, penalty: float, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient ascent (Adam) on the penalised likelihood of the grades."""
    levels = int(grades.max())
    weights, gaps = np.zeros(x.shape[1]), np.zeros(levels)
    values = np.concatenate([weights, gaps])
    first, second = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        weights, gaps = values[: x.shape[1]], values[x.shape[1] :]
        rises = np.concatenate([gaps[:1], np.exp(gaps[1:])])
        above = _sigmoid((x @ weights)[:, None] - np.cumsum(rises))
        edges = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        mass = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        slope = edges * (1 - edges)
        by_score = (slope[rows, grades] - slope[rows, grades + 1]) / mass
        by_edge = np.zeros_like(edges)
        by_edge[rows, grades] -= slope[rows, grades] / mass
        by_edge[rows, grades + 1] += slope[rows, grades + 1] / mass
        by_threshold = by_edge[:, 1:-1].mean(axis=0)
        by_rise = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], rises[1:]])
        gradient = np.concatenate([x.T @ by_score / len(x) - penalty * weights, by_rise])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values = values + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = values[x.shape[1] :]
    return values[: x.shape[1]], np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def fit_severity(
    labelled: DataFrame,
    text: str = "text",
    grade: str = "grade",
    max_rows: int = 8_000,
    max_terms: int = 1_000,
    penalty: float = 1e-4,
    seed: int = 17,
) -> OrdinalModel:
    """Fits a model on rows of text and grade (0, 1, ...; null grades are left out).

    About ``max_rows`` rows at most are used, drawn by a hash of the text. If all
    rows are marked 0 or 1 only, marked rows are graded 1 to 3 by how often they use
    the telling terms, in equal thirds. Without two grades every text scores 0.
    """
    rows = labelled.where(F.col(grade).isNotNull()).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(grade).cast("int").alias("grade"))
    share = min(1.0, max_rows / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, grade in zip(batch["text"], batch["grade"]):
                found = terms(text)
                yield pd.DataFrame({"grade": [grade], "terms": [list(found)], "counts": [list(found.values())]})

    bags = drawn.mapInPandas(count, "grade int, terms array<string>, counts array<int>").persist()
    marked = F.sum((F.col("grade") > 0).cast("int"))
    by_term = bags.select("grade", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), marked.alias("marked"))
    total, toxic = bags.agg(F.count("*"), F.coalesce(marked, F.lit(0))).first()
    if not 0 < toxic < total:
        bags.unpersist()
        return OrdinalModel({}, (40.0,))
    # Terms that at least five marked rows use, far more often than the others do.
    lift = (F.col("marked") / toxic) / ((F.col("n") - F.col("marked") + 0.5) / (total - toxic))
    telling = by_term.where("marked >= 5").withColumn("lift", lift).where("lift >= 5")
    chosen = [r.term for r in telling.orderBy(F.desc(F.col("marked") * F.log("lift")), "term").limit(max_terms).collect()]
    place = {term: at for at, term in enumerate(chosen)}
    kept = F.filter(F.arrays_zip("terms", "counts"), lambda t: t["terms"].isin(chosen)) if chosen else F.array()
    sample = bags.select("grade", kept.alias("kept")).collect()
    bags.unpersist()
    x = np.zeros((len(sample), len(chosen)))
    for row, bag in enumerate(sample):
        for term, times in bag.kept:
            x[row, place[term]] = np.log1p(times)
    grades = np.array([max(bag.grade, 0) for bag in sample])
    if grades.max() == 1:
        used = x.sum(axis=1)
        thirds = np.quantile(used[grades == 1], [1 / 3, 2 / 3])
        grades = np.where(grades == 1, 1 + np.searchsorted(thirds, used, "left"), 0)
    weights, thresholds = fit_thresholds(x, grades, penalty)
    return OrdinalModel(dict(zip(chosen, weights.tolist())), tuple(thresholds.tolist()))


def score_severity(df: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``severity`` (expected grade), ``toxic_score`` (chance of grade 1 or worse) and ``toxic``.

    One row per input row; null and empty texts use no terms and count as clean.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = [model.at_least(text) for text in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "severity": [c.sum() for c in chances], "toxic_score": [c[0] for c in chances]})

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInPandas(score, f"key {kind}, severity double, toxic_score double")
    return scored.select(F.col("key").alias(key), "severity", "toxic_score", (F.col("toxic_score") >= 0.5).cast("int").alias("toxic"))
