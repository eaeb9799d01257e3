"""Corpus pipeline: raw documents in, token ids for training out.

Each stage takes the session, the documents its predecessor kept, and the folder
with the other input tables. ``run`` writes every stage's result to the shared
folder and hands it on, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import mixing, quality, repeats, sentencepieces, shingle_join
from skillscope.llm.queries import piece_model, quality_model
from skillscope.llm.storage import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality_model(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model, score="_score")
    return scored.where("_score >= 0.3").drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, and all that have none.

    Rows count by id and text together, since one id may stand on several texts.
    """
    rows = docs.withColumn("_row", repeats.row_number_of("doc_id", "text"))
    groups = shingle_join.similar_documents(rows, key="_row").join(rows.select("_row", "doc_id").distinct(), "_row")
    first = groups.groupBy("component_id").agg(F.min_by("_row", F.struct("doc_id", "_row")).alias("_row"))
    kept = rows.join(first, "_row", "left_semi")
    # The row number stands for the text, so repeated rows go without another shuffle.
    return kept.dropDuplicates([name for name in kept.columns if name != "text"]).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, closed by the end id."""
    return sentencepieces.encode_texts(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_repeats),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
