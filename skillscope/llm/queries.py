"""Jobs over a data folder: each applies one operator to a whole table.

Every job takes a session and the folder that holds the tables and returns a
DataFrame with one row per input document, page, vector or conversation, unless
its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import (
    licences, main_text, mixing, quality, repeats, sentencepieces, shingle_join, toxicity, vector_clusters, vector_dedup, vector_search,
)
from skillscope.llm.storage import read_table


def piece_model() -> bytes:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return sentencepieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    model = piece_model()
    docs = read_table(spark, folder, "documents")
    coded = sentencepieces.decode_ids(sentencepieces.encode_texts(docs, model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    """A model fitted on labelled documents that are not held out; of several labels the mean counts."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    rows = docs.select("doc_id", "text").where(~held_out("doc_id")).join(marks, "doc_id")
    return quality.fit_rules(rows)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; documents scoring 0.3 or more are predicted good."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where("doc_id is not null")
    marks = labels.groupBy("doc_id").agg((F.avg("toxic") >= 0.5).cast("int").alias("grade"))
    return toxicity.score_severity(docs, toxicity.fit_severity(docs.select("doc_id", "text").join(marks, "doc_id")))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings of one label."""
    return vector_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return vector_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"), out="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document earlier documents hold, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return licences.licence_report(read_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings."""
    return vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
