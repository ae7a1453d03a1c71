"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds those of
its letters: each is rotated by its place and they are multiplied. A text's
profile is the sum over all its n-grams, and a language's prototype the sum of
the profiles of its sample texts, each scaled to length one. A text gets the
language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package, slices

UNKNOWN = "und"
GRAM = 3
DIMENSIONS = 512
# Symbols: 0 for everything between words, 1-26 for a-z, and 37 shared by all
# other letters by their code point, which keeps those of one script apart.
SYMBOLS = 64
# Vectors a task remembers, and n-grams of a text summed up at once.
REMEMBERED, PART = 1 << 16, 1 << 13
# Texts from which a language's prototype is made; it hardly changes beyond.
SAMPLE_TEXTS = 1000


@lru_cache(1)
def _symbol_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    letters = [c for c in range(len(table)) if chr(c).isalpha()]
    table[letters] = [c - 96 if 97 <= c <= 122 else 27 + c % 37 for c in letters]
    return table


@lru_cache(1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


class Profiler:
    """Computes profiles and remembers the vectors of n-grams it has met."""

    def __init__(self) -> None:
        self.rows = np.full(SYMBOLS ** GRAM, -1, np.int32)
        self.vectors = np.empty((REMEMBERED, DIMENSIONS), np.float32)
        self.known = 0

    def _vectors_of(self, grams: np.ndarray) -> np.ndarray:
        new = grams[self.rows[grams] < 0]
        if self.known + len(new) > REMEMBERED:
            self.rows[:], self.known, new = -1, 0, grams
        if len(new):
            letters, bound = _letter_vectors(), np.ones((len(new), DIMENSIONS), np.int8)
            for place in range(GRAM):
                bound *= np.roll(letters, place, axis=1)[new // SYMBOLS ** place % SYMBOLS]
            self.rows[new] = np.arange(self.known, self.known + len(new))
            self.vectors[self.known:self.known + len(new)] = bound
            self.known += len(new)
        return self.vectors[self.rows[grams]]

    def profile(self, text: str) -> np.ndarray | None:
        """The profile of a whole text, of length one; None if it has no letter."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
        symbols = _symbol_table()[codes]
        symbols = np.concatenate([[0], symbols[(symbols > 0) | (np.r_[0, symbols[:-1]] > 0)], [0]]).astype(np.int32)
        if not symbols.any():
            return None
        grams = sum(symbols[i:len(symbols) - GRAM + 1 + i] * SYMBOLS ** i for i in range(GRAM))
        grams, counts = np.unique(grams, return_counts=True)
        bundle = sum(counts[i:i + PART].astype(np.float32) @ self._vectors_of(grams[i:i + PART])
                     for i in range(0, len(grams), PART))
        return bundle / max(np.linalg.norm(bundle), 1e-9)


def learn_prototypes(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """Prototype of each language from about ``sample_texts`` of its texts, or all if there are fewer.

    Only documents for which ``usable`` holds and whose language isn't NULL are
    looked at. The sample is the documents with the smallest hashes of their
    ids, so it doesn't depend on their order. What reaches the driver is one
    vector per language.
    """
    share_package(docs.sparkSession)
    labelled = (docs.where(usable & F.col(lang_col).isNotNull())
                .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                        (F.shiftrightunsigned(F.xxhash64(id_col), 11) / F.lit(2.0 ** 53)).alias("draw")))
    # One row per language.
    chances = labelled.groupBy("lang").agg((F.lit(sample_texts) / F.count(F.lit(1))).alias("chance"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(), {}
        for batch in slices(batches, 1):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = profiler.profile(text or "")
                if found is not None:
                    sums[lang] = sums.get(lang, 0) + found.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                                             ["lang", "vector"])

    texts = (labelled.join(F.broadcast(chances), "lang").where("draw < chance")
             .select("lang", "text").repartition("lang"))
    sums: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(run, "lang string, vector array<double>").collect():
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.vector)
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(sums.items())}


def _predictor(prototypes: dict[str, np.ndarray]):
    names = list(prototypes)
    matrix = np.array(list(prototypes.values()), np.float32).reshape(len(names), DIMENSIONS)

    def predict(profiler: Profiler, text: str | None) -> tuple[str, float]:
        found = profiler.profile(text or "") if names else None
        if found is None:
            return UNKNOWN, 0.0
        cosines = matrix @ found
        best = int(cosines.argmax())
        return names[best], float(min(1.0, max(0.0, cosines[best])))

    return predict


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of each document.

    Whole texts are read, whatever their length. A text that is NULL or has no
    letter is ``und`` with score 0, as is every text if no language was learned.
    """
    share_package(docs.sparkSession)
    predict = _predictor(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in slices(batches, 1):
            found = [predict(profiler, t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, lang_pred string, score double"))


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], min_score: float = 0.0,
                    text_col: str = "text") -> DataFrame:
    """The documents whose language is identified with at least ``min_score``.

    Texts of a few words score low although their language is right, so the default
    only rejects texts without letters. Columns are returned as they came. Without any learned language, no document could stay,
    so that is an error.
    """
    if not prototypes:
        raise ValueError("no language was learned: no usable document has both a text and a language")
    share_package(docs.sparkSession)
    predict, at = _predictor(prototypes), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in slices(batches, at):
            found = [predict(profiler, t) for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array([name != UNKNOWN and score >= min_score for name, score in found]))

    return docs.mapInArrow(run, docs.schema)
