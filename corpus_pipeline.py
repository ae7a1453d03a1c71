"""Prepare a corpus for training: five stages from raw documents to token ids.

1. Documents without an identifiable language go.
2. Of documents with the same text, one stays.
3. Of groups of near copies, one document stays.
4. Sources are mixed to their target weights; documents of sources that are to
   weigh more are taken repeatedly, and the result is in training order.
5. Texts are encoded.

Each stage takes the session, the documents that the stage before kept and the
data folder, and returns documents with their columns as they came; the last
returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import bpe, exact_dedup, language_id, mixing, queries, simhash
from tripstar.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language can be told; profiles are learned from the labelled ones."""
    return language_id.keep_identified(docs, language_id.learn_prototypes(docs, F.lit(True)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each text once."""
    return exact_dedup.keep_one(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints that differ in three bits or fewer."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix in training order, a row for every time a document is taken."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return bpe.encode_documents(docs, queries.word_vocabulary())


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over a data folder's ``documents``, each stored before the next begins."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
