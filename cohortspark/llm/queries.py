"""Runnable corpus jobs: each takes ``(spark, tables_dir)`` and returns one row per document or vector.

Jobs that need a tokenizer read its file from the folder that the environment
variable TOKENIZER_DIR names, on the driver and on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (
    improbable_digest,
    language_id,
    mixing,
    repeated_text,
    sentencepiece_bpe,
    sharding,
    similar_vectors,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
    whitening,
)
from cohortspark.llm.common import read_table, text_or_empty, word_count
from cohortspark.sources.sinks import new_run_id, output_root


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained without the held-out fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 40 shards of equal row counts."""
    text = text_or_empty()
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentencepiece_bpe.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, word_count(text), ["doc_id", text])
    return mixed.select("doc_id", word_count(text).alias("size"), "source_size", "target", "copies").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and whether it is kept, for every embedding, at a cosine of 0.9 or more."""
    found = similar_vectors.similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_counts_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    counted = token_counts.with_token_count(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file and report what it holds for each."""
    path = f"{output_root(spark)}/token_files/run={new_run_id()}"
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_checksums(spark, path).withColumnRenamed("key", "doc_id")


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return improbable_digest.compare_with_next(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes or more from earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_text.remove_spans(F.col("text"), F.col("spans"))
    return (
        repeated_text.with_repeated_spans(docs)
        .select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), cut.alias("cut"))
        .select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-part code for every embedding, and how far it is from what the code stands for."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.train(embeddings)
    coded = vector_codes.with_codes(embeddings, books).select("vec_id", "label", "code", "error").checkpoint()
    return vector_codes.total_per_group(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model trained without the held-out quarter of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return language_id.with_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
