"""Token files: what is read back equals what the library encodes."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_bpe import PATH, odd_texts
from tripstar.llm import token_files


@pytest.mark.parametrize("lengths", [[1], [1] * 700, [5, 1, 1, 100000, 1, 3], [7] * 1000 + [1] * 300])
def test_boundaries_are_found_one_by_one_and_all_at_once(lengths):
    ids = np.arange(sum(lengths)) % 60000
    file = token_files.TokenFile(token_files.pack(ids.astype("<u2").tobytes(), np.array(lengths), 2))
    ends = np.cumsum(lengths)
    assert file.ends().tolist() == ends.tolist()
    assert [file.end(i) for i in range(len(lengths))] == ends.tolist()
    assert file.ids(len(lengths) - 1).tolist() == ids[ends[-1] - lengths[-1]:].tolist()


def test_boundaries_take_little_space():
    data = token_files.pack(b"", np.full(100_000, 500), 2)
    assert len(data) < 100_000 * 11.5 / 8


def test_round_trip(spark, scratch):
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    texts = [None, "", "  ", "same", "same", "long " * 20000, *odd_texts()[:300]]
    rows = [((i * 37) % 1009 - 20, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, part int")
    with open(os.path.join(PATH), encoding="utf-8") as file:
        token_files.write_token_files(df, f"{scratch}/tokens", file.read(), 2, file_ids=1000)
    got = token_files.read_token_files(spark, f"{scratch}/tokens").collect()
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    with open(PATH, encoding="utf-8") as file:
        token_files.write_token_files(df, f"{scratch}/tokens", file.read(), 2)
    assert token_files.read_token_files(spark, f"{scratch}/tokens").count() == 0
