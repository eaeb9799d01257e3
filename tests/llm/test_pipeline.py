"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_unique_text_stays_beside_a_copy_with_its_id(spark):
    words = [f"word{i}" for i in range(200)]
    first, copy, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(f"other{i}" for i in range(200))
    rows = [(1, first), (2, copy), (2, other), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, first), (2, other), (3, ""), (4, None)}
