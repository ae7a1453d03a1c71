"""Source audit: pointers sorted over buffers give the same figures as plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa

from tripstar.llm import source_audit

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_audit(rows, least_docs, top):
    """The whole report from dictionaries of counts."""
    rows = [(lang or "", source or "", words(text)) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs, counts, whole = Counter(), defaultdict(Counter), Counter()
        for _, source, found in (r for r in rows if r[0] == lang):
            docs.update(set(found))
            counts[source].update(found)
        kept = [t for t in docs if docs[t] >= least_docs]
        for c in counts.values():
            whole.update(c)

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, p = shares(whole), {s: shares(c) for s, c in counts.items()}
        for source in counts:
            pair = [(-sum((p[source][t] - p[o][t]) ** 2 // (p[source][t] + p[o][t]) for t in kept), o.encode(), o)
                    for o in counts if o != source]
            term = [(-((p[source][t] - q[t]) ** 2 // (p[source][t] + q[t])), t.encode(), t)
                    for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def made_up_rows(n: int):
    rng = random.Random(4)
    vocabulary = ["Internationalisation", "internationalisations", "internat", "Äpfel", "äpfel", "naïve", "é", "日本語",
                  *("".join(rng.choices("abcAB", k=rng.randint(1, 20))) for _ in range(60))]
    rows = [(rng.choice(["en", "de", None, "xx"]), rng.choice(["a", "b", "c", None]),
             rng.choice([" ", "-", "1"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for _ in range(n)]
    return [*rows, ("en", "only numbers", "12 34"), ("zz", "a", None), ("zz", "b", ""), ("en", "a", "common " * 40_000)]


def test_report_equals_plain_counting(spark):
    rows = made_up_rows(400)
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(5)
    got = source_audit.audit_sources(df)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, 10, 10)


def test_sorted_pointers_and_runs():
    texts = [r[2] or "" for r in made_up_rows(50)] + ["end", "end", ""]
    array = pa.array(["before", *texts])[1:]
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    starts, lengths = source_audit.find_words(data, offsets)
    found = [data[a:a + n].tobytes() for a, n in zip(starts, lengths)]
    assert found == [w.encode() for t in texts for w in WORD.findall(t)]
    order, new = source_audit.sort_words(np.r_[data, np.zeros(8, np.uint8)], starts, lengths)
    assert [found[i] for i in order] == sorted(found)
    assert np.flatnonzero(new).tolist() == np.cumsum([0, *(len(list(g)) for _, g in groupby(sorted(found)))])[:-1].tolist()
    _, terms, times, in_texts = source_audit.count_words(array, np.zeros(len(texts), np.int64))
    assert dict(zip(terms.to_pylist(), times)) == Counter(w for t in texts for w in words(t))
    assert dict(zip(terms.to_pylist(), in_texts)) == Counter(w for t in texts for w in set(words(t)))


def test_empty_table(spark):
    df = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(df).count() == 0
