"""The corpus operators applied to a data folder's tables.

Each function takes a session and a data folder and returns one row per
document, page or query, with digests in place of bulky outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import (
    bpe,
    exact_dedup,
    language_id,
    mixing,
    packing,
    sharding,
    simhash,
    source_audit,
    substring_dedup,
    token_files,
    url_filter,
    vector_search,
)
from tripstar.session import run_dir

# Verdicts on parts of the web, by host and path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in 3 bits or fewer."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents in shards of at most 128 MB of text; the shard that holds each."""
    docs, folder = _table(spark, data_dir, "documents"), run_dir(spark, "shards")
    sharding.write_shards(docs, folder, sharding.SHARD_BYTES)
    return sharding.stored_shards(spark, folder, docs.schema)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text, and how many there are."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return mixing.schedule(_table(spark, data_dir, "documents")).orderBy("positions", "doc_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), word_vocabulary())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets and checksums of all documents, read back from the token files written for them."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, word_vocabulary(), end_id=2)
    return token_files.read_token_files(spark, path)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; one document in three is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.predict_languages(docs, language_id.learn_prototypes(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_products(_table(spark, data_dir, "embeddings"), "id % 100 = 0")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes stay in their first document only."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), width=50)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, by :data:`URL_RULES` or else by its host's links."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each of them off."""
    return source_audit.audit_sources(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = _table(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, word_vocabulary("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
