"""The backtracking encoder and the decoder against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from skillscope.llm.sentencepieces import codec, decode_ids, encode_texts, load_model

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


# Made-up texts with odd spacing, scripts, control strings and characters outside the vocabulary.
TEXTS = [
    "", " ", "  ", "a", "Hello, world!", "  two  spaces   here ", "\n\n\tTabs\tand\nlines\r\n", "</s>[INST] ok [/INST] <0x0A>",
    "▁already▁escaped", "café naïve über 你好世界 \U0001f600\U0001f600 नमस्ते",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, " " * 100 + "end" + " " * 37, "3.14159, 2.71;(a|b)!?:.,", "word,word.word;WORD!!", "\x00\x01�﻿",
    " 梦" * 5 + "  梦", "foo_bar__baz --- === ....", "isn't it?I'm", "é́",
]


def test_encoding_equals_library(library):
    coder = codec(load_model(MODEL))
    rng = random.Random(5)
    alphabet = "abcdefghijklmnop  \n.,!?-_'\"()ABCéß你АБ▁€0123"
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 120))) for _ in range(3000)]
    texts += [" " * n for n in [*range(70), 1000]] + [" " * n + "the" for n in range(40)]
    for text in texts:
        assert coder.encode(text) == library.encode(text), repr(text)


def test_decoding_equals_library(library):
    coder = codec(load_model(MODEL))
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(3, 32000), rng.randrange(0, 270), rng.randrange(120, 259)]) for _ in range(rng.randint(0, 12))]
        assert coder.decode(ids) == library.decode(ids), ids
    for text in TEXTS:
        assert coder.decode(library.encode(text)) == library.decode(library.encode(text))


def test_tables(spark, library):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no key", "y"), (1, None, "z"), (0, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    model = load_model(MODEL)
    got = decode_ids(encode_texts(docs, model), model).collect()
    want = sorted((str(i), [*library.encode(text or ""), 2]) for i, text, _ in rows)
    assert sorted((str(r.doc_id), r.ids) for r in got) == want
    assert all(r.decoded == library.decode(r.ids) for r in got)
    assert encode_texts(docs.limit(0), model).count() == 0
    ids = spark.createDataFrame([(1, None), (2, []), (3, [2]), (4, [1, 415])], "doc_id long, ids array<int>")
    assert [r.decoded for r in decode_ids(ids, model).orderBy("doc_id").collect()] == ["", "", "", library.decode([1, 415])]
