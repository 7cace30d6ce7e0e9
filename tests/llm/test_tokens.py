"""Token counts and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.llm import token_counts, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, key string, ids string, n_tokens int"


def odd_texts(n=1500, seed=3):
    rng = random.Random(seed)
    signs = "aAbetion  \n\t\r.,''''sretvlmd  'éßİΣ日本🙂\x00ａ<>0123²Ⅷ  \x1c\x85́ºª"
    return [None, "", " ", "a" * 3000, "日本" * 2000, " " * 2000, "ab c'" * 2000, "it's we'll they'd I'm 's 'st ''s",
            "x<|endoftext|>  <|endoftext|>'s", "<|endoftext|>"] + [
        "".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", -1) for i, t in enumerate(texts)], SCHEMA)


def test_counts_equal_the_library(spark):
    library, texts = Tokenizer.from_file(BYTES), odd_texts()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = token_counts.with_token_count(_documents(spark, texts), BYTES).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == want
    assert token_counts.with_token_count(_documents(spark, []), BYTES).count() == 0


def test_counts_survive_forgetting_states(monkeypatch):
    monkeypatch.setattr(token_counts, "STATES", 50)
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 200)
    library, texts = Tokenizer.from_file(BYTES), odd_texts(200)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert token_counts.CountingTransducer(BYTES).count(texts).tolist() == want


@pytest.mark.parametrize("ids", [[], [7], [5] * 999, list(range(200)) * 40, [1, 2, 1, 2, 3] * 100 + [9]])
def test_grammar_round_trip(ids):
    ids = np.array(ids, "<u4")
    symbols, rules, sizes = token_files.compress(ids, 1000)
    assert (token_files.expand(symbols, rules, 1000) == ids).all()
    for a in range(0, len(ids), 97):
        b = min(len(ids), a + 50)
        assert (token_files.ids_between(symbols, rules, sizes, 1000, a, b) == ids[a:b]).all()
    if len(ids) > 100:
        assert len(symbols) + rules.size < len(ids) / 2


def test_no_frequent_pair_is_left():
    ids = np.arange(10_000, 20_000, dtype="<u4")
    ids[::250], ids[1::250] = 1, 2  # 40 times in a long block: frequent, but little of the whole
    symbols, rules, _ = token_files.compress(ids, 50_000)
    assert rules.tolist() == [[1, 2]] and len(symbols) == len(ids) - 40
    assert (token_files.expand(symbols, rules, 50_000) == ids).all()


def test_each_word_is_given_to_the_tokenizer_once():
    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder, given = token_files.WordEncoder(WORDS), []
    library, encoder.tokenizer = encoder.tokenizer, Recorder()
    texts = ["one two, one. two", "", "two\none, three.", "x<|endoftext|> one"]
    for _ in range(2):
        ids, lengths = encoder.encode(texts)
        want = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(w) for w in want]
    assert sorted(" ".join(given).split()) == [",", ".", "one", "three", "two", "x<|endoftext|>"]


def test_token_file_holds_every_document(spark, scratch_dir):
    library, texts = Tokenizer.from_file(WORDS), odd_texts(300)
    docs = _documents(spark, texts).repartition(4)
    token_files.write_token_files(docs, scratch_dir + "/ids", WORDS, end_id=1, block_ids=500)
    want = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    got = token_files.read_token_ids(spark, scratch_dir + "/ids").orderBy("key").collect()
    assert [r["ids"] for r in got] == want
    assert [r["start"] for r in got] == np.cumsum([0] + [len(w) for w in want[:-1]]).tolist()
    sums = token_files.read_token_checksums(spark, scratch_dir + "/ids").orderBy("key").collect()
    assert [r["ids_crc32"] for r in sums] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]
    token_files.write_token_files(docs.limit(0), scratch_dir + "/none", WORDS, end_id=1)
    assert token_files.read_token_ids(spark, scratch_dir + "/none").count() == 0


def test_single_documents_are_read_without_the_others(spark, scratch_dir):
    texts = odd_texts(60)
    docs = _documents(spark, texts).withColumn("doc_id", F.expr("if(doc_id = 7, null, doc_id)")).repartition(4)
    token_files.write_token_files(docs, scratch_dir + "/ids", WORDS, end_id=1, block_ids=500)
    every = {r["key"]: r for r in token_files.read_token_ids(spark, scratch_dir + "/ids").collect()}
    for keys in ([3, 4, 40, 999], [None, 5], [None], []):
        got = token_files.read_token_ids(spark, scratch_dir + "/ids", keys).collect()
        assert {r["key"]: r for r in got} == {k: every[k] for k in keys if k in every} and len(got) == len(set(keys) & set(every))
