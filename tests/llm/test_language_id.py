"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import language_id


@pytest.fixture(scope="module")
def learned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    usable = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    return docs, usable, language_id.learn_prototypes(docs, usable)


def test_held_out_accuracy(learned):
    docs, usable, prototypes = learned
    assert set(prototypes) == {"de", "en", "es", "fr"}
    found = language_id.predict_languages(docs.where(~usable), prototypes)
    right, total = found.join(docs, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                                                  F.count(F.lit(1))).first()
    assert right / total > 0.97


def test_odd_texts(spark, learned):
    prototypes = learned[2]
    rows = [(1, None, 1), (2, "", 1), (3, "123 !?", 1), (4, "the and of", 1), (4, "the and of", 1), (None, "x", 1),
            (5, "the " * 50000, 1), (6, "\U0001f600 中文", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    got = language_id.predict_languages(df, prototypes).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3}
    assert all(0 <= r.score <= 1 for r in got)
    kept = language_id.keep_identified(df, prototypes)
    assert kept.columns == df.columns
    assert kept.count() == 5
    assert {r.lang_pred for r in language_id.predict_languages(df, {}).collect()} == {"und"}
    assert language_id.predict_languages(df.limit(0), prototypes).count() == 0


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    assert language_id.learn_prototypes(df, F.lit(True)) == {}


@pytest.mark.parametrize("text", ["a", "The cat, the dog!", "\u00e9t\u00e9 123 \u4e2d\u6587x", "word " * 3000])
def test_profile_matches_a_plain_loop(text):
    letters, codes = language_id._letter_vectors().astype(float), [0]
    for c in text.lower():
        symbol = 0 if not c.isalpha() else ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 37
        if symbol or codes[-1]:
            codes.append(symbol)
    codes += [0]
    want = np.zeros(language_id.DIMENSIONS)
    for i in range(len(codes) - language_id.GRAM + 1):
        gram = np.ones(language_id.DIMENSIONS)
        for place in range(language_id.GRAM):
            gram *= np.roll(letters[codes[i + place]], place)
        want += gram
    assert language_id.Profiler().profile(text) == pytest.approx(want / np.linalg.norm(want), abs=1e-5)
