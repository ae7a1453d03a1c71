"""Packing: every token id lies in one place, and neighbours on the curve are neighbours in space."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripstar.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary() -> str:
    with open(PATH, encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ids_are_the_librarys_for_every_character():
    library, encoder = Tokenizer.from_file(PATH), packing.ByteEncoder(vocabulary())
    texts = [f"a{chr(c)}b {chr(c)}1" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 7 == 0)]
    texts += ["", "  two  blanks \n\n end ", "<|endoftext|> written out", "it's we'll 12a", "x" * 5000]
    for text, want in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text).tolist() == want.ids, repr(text)


def test_every_id_is_packed_once(spark):
    library = Tokenizer.from_file(PATH)
    texts = [None, "", " ", "word " * 9000, *["same text"] * 50, *[f"text number {i} " * (i % 40) for i in range(400)]]
    rows = [(i - 5, t, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, "no id", 0)], "doc_id bigint, text string, start int").repartition(5)
    pieces = packing.pack_documents(df, vocabulary(), end_id=0).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    assert len(docs) == len(rows) + 1
    for doc_id, text, _ in rows:
        found = sorted(docs[doc_id], key=lambda p: p["start"])
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p["ids"] for p in found), "<u4").tolist() == want
        assert [p["start"] for p in found] == np.cumsum([0, *(p["length"] for p in found)])[:-1].tolist()
        assert {p["doc_tokens"] for p in found} == {len(want)}
    for members in sequences.values():
        members.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in members] == np.cumsum([0, *(p["length"] for p in members)])[:-1].tolist()
        size = sum(p["length"] for p in members)
        assert size <= packing.SEQUENCE and size & (size - 1) == 0


def test_similar_documents_are_near_each_other():
    rng = np.random.default_rng(1)
    topics = rng.random((8, packing.BUCKETS)) ** 8
    topic = np.arange(400) % 8
    places = packing.curve_places(rng.poisson(topics[topic] * 20))
    changes = np.count_nonzero(np.diff(topic[np.argsort(places)]))
    assert changes < 100


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(df, vocabulary(), end_id=0).count() == 0


def test_ids_of_laid_pieces_are_bytes_that_arrow_frees():
    ids = memoryview(np.arange(3, dtype="<u4").tobytes())
    rows, left = packing.lay([(7, 0, ids, 3)], [2], 0)
    assert [type(row[2]) for row in rows] == [bytes]
    assert rows[0][2] == ids[:8]
    assert left == [(7, 2, ids[8:], 3)]
