"""Cleans a text corpus and turns it into token digests, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before it kept. :func:`run` applies the stages to the table ``documents``
and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import mixing, repeated_text, sentencepiece_bpe, simhash, toxicity
from cohortspark.llm.common import read_table, word_count
from cohortspark.llm.queries import tokenizer_file
from cohortspark.sources.sinks import new_run_id, output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, model, column="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repetitions(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return repeated_text.without_repetitions(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """The documents in the wanted proportions of sources; some occur twice, some not at all."""
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), ["doc_id", "text"])
    return mixing.repeat_rows(mixed).select(*docs.columns)


def encode(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of the mix."""
    encoded = sentencepiece_bpe.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repetitions),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; each result is written to the shared output folder and read back."""
    root = f"{output_root(spark)}/corpus/run={new_run_id()}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
