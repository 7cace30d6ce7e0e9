"""Language identification: path sums against enumeration, and accuracy on held-out texts."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from cohortspark.llm import language_id, queries

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _segmentations(word, pieces, other):
    """All ways to cut a word into pieces, by recursion."""
    if not word:
        return [[]]
    out = []
    for n in range(1, len(word) + 1):
        piece = pieces.get(word[:n], other if n == 1 else None)
        if piece is not None:
            out += [[piece, *rest] for rest in _segmentations(word[n:], pieces, other)]
    return out


def test_words_sum_over_all_segmentations():
    vocabulary = language_id.vocabulary(MODEL)
    pieces = {p: v >> 8 for p, v in vocabulary.matcher.items()}
    rng = np.random.default_rng(1)
    chances = rng.random((vocabulary.size, 2)) / 1000
    words = ["the", "straße", "a", "łąka", "漢字", "nation"]
    lattice = vocabulary.lattice(words)
    got = lattice.log_probability(chances)
    language, copies = np.array([0, 1, 0, 1, 0, 1]), np.array([1, 2, 3, 4, 5, 6])
    counts = np.zeros_like(chances)
    for i, word in enumerate(words):
        paths = _segmentations("▁" + word, pieces, vocabulary.size - 1)
        for c in (0, 1):
            weights = [math.prod(chances[p, c] for p in path) for path in paths]
            assert math.isclose(got[i, c], math.log(sum(weights)), rel_tol=1e-9), word
            if c == language[i]:
                for path, weight in zip(paths, weights):
                    for p in path:
                        counts[p, c] += copies[i] * weight / sum(weights)
    np.testing.assert_allclose(lattice.expected_counts(chances, language, copies).reshape(-1, 2), counts, atol=1e-9)


def test_odd_texts_and_columns(spark):
    # Made-up texts; the columns score, name and key must not disturb.
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score", "2 as name")
    model = language_id.train(docs, MODEL)
    assert model.languages == ["de", "en"]
    texts = ["THE DOG!", "die Katze", None, "", "123 -- ²½", "the dog " * 60_000, "q" * 100_000, "漢字" * 500, "the dog", "the dog"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as score", "2 as name")
    found = language_id.with_language(asked, model)
    assert found.columns == ["doc_id", "text", "name", "lang_pred", "score"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert [got[i][0] for i in (0, 1, 5, 8, 9)] == ["en", "de", "en", "en", "en"] and got[8] == got[9]
    assert [got[i] for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert all(0 <= s <= 1 for _, s in got.values()) and {got[6][0], got[7][0]} <= {"en", "de"}
    untrained = language_id.train(docs.limit(0), MODEL)
    assert {r["lang_pred"] for r in language_id.with_language(asked, untrained).collect()} == {"und"}
    assert language_id.with_language(asked.limit(0), model).count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = queries.predicted_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    assert found.filter(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 4 == 2)).count() == 0
    rows = found.filter("held_out").join(truth, "doc_id").select("lang", "lang_pred").collect()
    assert len(rows) > 150 and sum(a == b for a, b in rows) > 0.97 * len(rows)
