"""Encoding and decoding against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripstar.llm import bpe, token_files
from tripstar.llm.batches import slices

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def odd_texts() -> list[str]:
    """Invented texts that visit special tokens, separators and many scripts."""
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​", "'s", "'T", "don't", "aaaa", "a", "b",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "ΟΔΟΣ", "Σ", "İ", "ß", "é", "́", "né", "½", "²", "123", "中文",
             "\U0001f600", "###", "!!", "_", "กำ", "\x00", "ǅ", "ﬁ", "thanedble", "x" * 40]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(3000)]


def test_matches_the_library(vocabulary, library):
    encoder = bpe.PairEncoder(vocabulary)
    texts = ["", " ", "a" * 5001, "ab" * 3000, *odd_texts()]
    for text, (ids, decoded), want in zip(texts, encoder.encode(texts),
                                          library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, repr(text)
        assert decoded == library.decode(want.ids, skip_special_tokens=False), repr(text)


def test_every_character_is_encoded_as_by_the_library(vocabulary, library):
    words, files = bpe.PairEncoder(vocabulary), token_files.WordEncoder(vocabulary, 4)
    # All characters of the planes in use, and one in 64 of the others.
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x40000 or c % 64 == 0)]
    for at in range(0, len(codes), 50_000):
        texts = [f"a{chr(c)}b" for c in codes[at:at + 50_000]]
        want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        assert [ids for ids, _ in words.encode(texts)] == want
        assert files.encode(texts) == want


def test_documents(spark, vocabulary, library):
    rows = [(i, t, "x") for i, t in enumerate([None, "", "Hello  wörld", "hello", "hello"] + odd_texts()[:50])]
    rows.append((None, "no id", "x"))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = {r.doc_id: r for r in bpe.encode_documents(df, vocabulary).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(df.limit(0), vocabulary).count() == 0


def test_a_task_encodes_about_a_megabyte_at_once():
    texts = pa.record_batch([pa.array(["word " * 20_000] * 40)], names=["text"])
    parts = list(slices([texts], 0, bpe.TEXT_BYTES))
    assert max(sum(map(len, part.column(0).to_pylist())) for part in parts) <= 1 << 20
    assert sum(part.num_rows for part in parts) == 40
