"""How far the sources of a language differ in the words they use.

Words are found and counted without making a string of each: over the Arrow buffer
of many texts, a pointer marks every word's start, and the pointers are sorted by
what they point at, eight bytes at a time, so that equal words lie next to
each other. A run of equal pointers gives a word's occurrences, and how many
documents of each source have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package, slices
from tripstar.operators import fits_broadcast, lookup
from tripstar.session import run_dir

# Text sorted at once by a task.
TEXT_BYTES = 12 << 20
# A group's share of a word, in parts of a billion: two occurrences are added to every word, so
# that unseen ones have a share too. Decimals keep it exact for any count.
SHARE = "1 + cast(1000000000 AS decimal(10, 0)) * ({n} + 2) div ({total} + 2 * n_terms)"
# How far two shares of a word lie apart.
APART = "({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word in texts that lie one after the other.

    A word is a run of letters: A to Z in either case and everything beyond ASCII.
    ``offsets`` are the texts' ends, from 0; no word crosses one.
    """
    upper = data & 0xDF
    letter = np.r_[(upper >= 65) & (upper <= 90) | (data >= 128), False]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(letter & (first | ~np.r_[False, letter[:-1]]))
    ends = np.flatnonzero(letter[:-1] & (first[1:] | ~letter[1:])) + 1
    return starts, ends - starts


def sort_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pointers by word, equal ones in their order; and where a new word begins among them.

    Each step sorts by the next eight bytes, within runs that were equal so far and
    have not come to their words' end. ``data`` has eight spare bytes at its end.
    """
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)
    open_ = order.copy()
    depth = 0
    while len(open_):
        pointers = order[open_]
        left = np.clip(lengths[pointers] - depth, 0, 8)
        at = np.where(left > 0, starts[pointers] + depth, 0)
        keys = windows[at].view(">u8")[:, 0].astype(np.uint64)
        unused = (64 - 8 * left).astype(np.uint64)
        keys = np.where(left > 0, keys >> np.minimum(unused, 63) << np.minimum(unused, 63), 0)
        runs = np.cumsum(new[open_])
        by = np.lexsort((keys, runs)) if depth else np.argsort(keys, kind="stable")
        order[open_], keys = pointers[by], keys[by]
        new[open_[1:]] |= keys[1:] != keys[:-1]
        depth += 8
        # Runs of several pointers go on while one of their words does.
        begins = np.flatnonzero(new[open_])
        longest = np.maximum.reduceat(lengths[order[open_]], begins)
        sizes = np.diff(np.r_[begins, len(open_)])
        open_ = open_[np.repeat((longest > depth) & (sizes > 1), sizes)]
    return order, new


def count_words(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For each group and word: the group, the word, its occurrences and the texts that have it.

    ``groups`` numbers each text's group and must ascend.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    starts, lengths = find_words(data, offsets)
    data = np.r_[data, np.zeros(8, np.uint8)]
    data[(data >= 65) & (data <= 90)] += 32
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, new = sort_words(data, starts, lengths)
    text = np.searchsorted(offsets, starts[order], "right") - 1
    group = groups[text]
    cell = new | np.r_[True, group[1:] != group[:-1]]
    begins = np.flatnonzero(cell)
    in_texts = np.add.reduceat((cell | np.r_[True, text[1:] != text[:-1]]).astype(np.int64), begins)
    chosen = order[begins]
    size = lengths[chosen]
    ends = np.cumsum(size)
    letters = data[np.arange(ends[-1]) + np.repeat(starts[chosen] - ends + size, size)]
    words = pa.Array.from_buffers(pa.string(), len(size), [
        None, pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes())])
    return group[begins], words, np.diff(np.r_[begins, len(order)]), in_texts


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each word by ``lang`` and ``source``, from ``text``."""
    share_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, TEXT_BYTES):
            rows = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")])
            lang, source, texts = (c.combine_chunks() for c in rows.columns)
            names = np.array([c.dictionary_encode().indices.to_numpy() for c in (lang, source)])
            first = np.r_[True, (names[:, 1:] != names[:, :-1]).any(axis=0)]
            group, words, times, in_texts = count_words(texts, np.cumsum(first) - 1)
            row = pa.array(np.flatnonzero(first)[group])
            yield pa.RecordBatch.from_arrays([lang.take(row), source.take(row), words, pa.array(times), pa.array(in_texts)],
                                             ["lang", "source", "term", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _compare(shares: DataFrame) -> DataFrame:
    """Sum over all words of how far the shares of two sources ``i`` and ``j`` of a language lie apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                found = batch.column(1).filter(pa.array(langs == lang))
                p = found.flatten().to_numpy().reshape(len(found), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for i, own in enumerate(p.T):
                    apart = own[:, None] - p[:, :i]
                    total[i, :i] += (apart * apart // (own[:, None] + p[:, :i])).sum(axis=0)
        for lang, total in sums.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i)), pa.array(i), pa.array(j),
                                              pa.array((total + total.T).ravel())], ["lang", "i", "j", "value"])

    return shares.mapInArrow(run, "lang string, i bigint, j bigint, value bigint")


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the words of each source with those of the other sources of its language.

    ``docs`` has ``lang``, ``source`` and ``text``; NULL counts as empty, and an empty
    language or source is one like any other. Only words in at least ``least_docs``
    documents of their language count. Returns, for each ``lang`` and ``source``:

    * ``part`` 'pair': every other source (``item``) by how far its words lie apart
      (``value``), the farthest first (``rank``);
    * ``part`` 'term': the ``top`` words (``item``) that the source uses more than its
      language does.

    Equal values are ranked by ``item``. Repeated rows count as often as they come, other
    columns are not read, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stored = run_dir(spark, "words")
    (word_counts(text).groupBy("lang", "term")
     .agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("n").alias("n"),
          F.sum("docs").alias("docs"))
     .where(F.col("docs") >= least_docs).write.parquet(stored))
    terms = spark.read.parquet(stored)

    # One row per language, with the size of each of its sources.
    sizes = (terms.select("lang", F.explode("counts").alias("source", "n"))
             .unionByName(text.select("lang", "source", F.lit(0).alias("n")))
             .groupBy("lang", "source").agg(F.sum("n").alias("total")))
    languages = (sizes.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"),
                                           F.sum("total").alias("total"))
                 .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left")
                 .select(F.col("lang").alias("of"), "sources", "total", F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
                 .checkpoint())
    known = lookup(terms, languages, terms["lang"] == languages["of"], "inner", fits_broadcast(languages))

    share = SHARE.format(n="coalesce(counts[s.source], 0)", total="s.total")
    apart = _compare(known.select("lang", F.expr(f"transform(sources, s -> cast({share} AS bigint)) AS shares")))
    named = lookup(apart, languages, apart["lang"] == languages["of"], "inner", fits_broadcast(languages)).select(
        "lang", F.expr("sources[int(i)].source").alias("source"), F.expr("sources[int(j)].source").alias("item"), "value")
    none = (languages.where("n_terms = 0").select(F.col("of").alias("lang"), "sources", F.explode("sources.source").alias("source"))
            .select("lang", "source", F.explode("sources.source").alias("item"), F.lit(0).cast("bigint").alias("value")))
    pairs = (named.union(none).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    own = (known.select("lang", "term", "n_terms", F.expr(SHARE.format(n="n", total="total")).alias("q"), "counts",
                        F.explode("sources").alias("s"))
           .withColumn("n", F.expr("counts[s.source]")).where("n > 0")
           .withColumn("p", F.expr(SHARE.format(n="n", total="s.total"))).where("p > q"))
    own = own.select("lang", "s.source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr(APART.format(p="p", q="q")).cast("bigint").alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", place).union(own.select("*", place).where(F.col("rank") <= top))
