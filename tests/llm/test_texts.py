"""Passage removal and similarity digests against direct computations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import improbable_digest, repeated_text

SCHEMA = "doc_id long, text string, key long, hash string, spans int"


def _documents(spark, rows):
    return spark.createDataFrame([(k, t, 1, "x", 2) for k, t in rows], SCHEMA)


def _kept(rows, length=50):
    """Bytes that stay, and the number of removed runs, by looking up every window."""
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            w = data[i:i + length]
            first[w] = min(key, first.get(w, key))
    out = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < key:
                gone[i:i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(data) else 0
        out[key] = (bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), runs)
    return out


def _passages(seed=1, n=80):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 8)))
    shared = [" ".join(word() for _ in range(m)) for m in (4, 9, 10, 11, 12, 30, 80)] + ["ab" * 60, "x" * 90]
    rows = []
    for i in range(n):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), " ".join(word() for _ in range(rng.randint(0, 8)))]
        rows.append((1000 - 7 * i, rng.choice(["", " "]).join(parts)))
    return rows + [(2000 + i, rows[i][1]) for i in range(9)] + [(3000, None), (3001, ""), (3002, "x" * 49), (3003, "x" * 50)]


@pytest.mark.parametrize("most_rows", [repeated_text.MOST_ROWS, 3, 1])
def test_repeated_passages_go(spark, most_rows):
    rows = _passages()
    docs = _documents(spark, rows).repartition(5)
    ranges = repeated_text.repeated_spans(docs, most_rows=most_rows)
    cut = repeated_text.remove_spans(F.col("text"), F.col("ranges.spans"))
    got = docs.alias("docs").join(ranges.alias("ranges"), "doc_id", "left").select("doc_id", cut.alias("c")).select("doc_id", "c.*")
    assert {r[0]: (bytes(r[1]), r[2], r[3]) for r in got.collect()} == _kept(rows)


def test_a_common_anchor_keeps_all_its_different_surroundings():
    rng = np.random.default_rng(7)
    letters = lambda n, size: rng.integers(97, 123, (n, size)).astype(np.uint8)
    # Made-up texts: one phrase, each time between other letters, so that no 50 bytes occur twice.
    phrases = letters(100_000, repeated_text.ANCHOR)
    hashes = repeated_text._gram_hashes(phrases.ravel(), repeated_text.ANCHOR)[::repeated_text.ANCHOR]
    phrase = phrases[[hashes.argmin()] * 40_000]  # the smallest hash makes it the anchor of all windows that hold it
    texts = [t.tobytes().decode() for t in np.hstack([letters(40_000, 34), phrase, letters(40_000, 34)])]
    docs = pd.DataFrame({"key": range(len(texts)), "content": 0, "text": texts})
    for size in (40_000, 4_000):
        batches = [docs.iloc[a:a + size] for a in range(0, len(docs), size)]
        found = pd.concat([p for b in batches for p in repeated_text._find_anchors(iter([b]))], ignore_index=True)
        assert not (found["hash"] == repeated_text.KNOWN).any()
        found = found.sort_values([c for c in found.columns if c != "place"])
        shared = pd.concat(repeated_text._shared(iter([found[:9_000], found[9_000:]]), repeated_text.MOST_ROWS))
        assert len(shared) >= 40_000 and not (shared["hash"] == repeated_text.KNOWN).any()


def test_windows_unlike_all_others_are_not_sorted(monkeypatch):
    sizes, sort = [], repeated_text.repeated_windows
    monkeypatch.setattr(repeated_text, "repeated_windows", lambda w, keys: sizes.append(len(keys)) or sort(w, keys))
    pieces = [random.Random(i).randbytes(80) for i in range(1_000)]
    pieces[-1] = pieces[-1][:7] + pieces[0][20:75] + pieces[-1][62:]
    rows = pd.DataFrame({"hash": 1, "key": range(1_000), "content": 0, "start": 100, "end": 0, "bytes": pieces})
    found = pd.concat(repeated_text._compare(iter([rows])))
    assert found[["key", "start", "end"]].to_numpy().tolist() == [[999, 107, 162]]
    assert sum(sizes) < 31_000 / 10


@pytest.mark.parametrize("windows", [1 << 18, 300])
def test_rows_are_compared_in_batches(monkeypatch, windows):
    monkeypatch.setattr(repeated_text, "WINDOWS", windows)
    rows = pd.DataFrame([(h, k, 0, 7, 0, bytes([65 + h]) * 60 + b"z" * (k % 3)) for h in range(9) for k in range(8)],
                        columns=["hash", "key", "content", "start", "end", "bytes"])
    found = pd.concat(repeated_text._compare(rows.iloc[a:a + 10] for a in range(0, len(rows), 10)))
    # All bytes but the tails repeat: every run of 60 equal bytes that a smaller key has too.
    assert len(found) == 9 * 7 and set(found["start"]) == {7} and found["end"].min() == 67


def test_cleaned_documents_keep_rows_and_columns(spark):
    rows = _passages(2, 30)
    docs = _documents(spark, rows)
    cleaned = repeated_text.without_repetitions(docs)
    assert cleaned.columns == docs.columns
    want = {k: b.decode("utf-8", "ignore") for k, (b, _, _) in _kept(rows).items()} | {3000: None}
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == want
    assert repeated_text.without_repetitions(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_cut_one_by_one(spark):
    # Made-up texts: ids 0 to 9 occur several times, with equal, different and very long texts.
    rows = [(abs(k) % 10, t) for k, t in _passages(3, 40)] + [(4, None), (4, ""), (7, "many words " * 20_000)]
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(key, first.get(data[i:i + 50], key))
    want = []
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < key:
                gone[i:i + 50] = True
        want.append((key, len(data), int(gone.sum())))
    cut = repeated_text.remove_spans(F.col("text"), F.col("spans"))
    got = repeated_text.with_repeated_spans(_documents(spark, rows).repartition(3)).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("size"), cut["n_removed"].alias("gone"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_split_character_goes(spark):
    passage = "a passage that is long enough to be found in two documents "
    docs = _documents(spark, [(1, passage + "é"), (2, passage + "è and more")])
    assert {r["text"] for r in repeated_text.without_repetitions(docs).collect()} == {passage + "é", " and more"}


def test_deep_shallow_sort_orders_all_strings():
    rng = np.random.default_rng(3)
    strings = np.repeat(rng.integers(97, 99, (40, 50)), 12, axis=0).astype(np.uint8)
    strings[np.arange(480), rng.integers(0, 50, 480)] = rng.integers(97, 101, 480)
    order, begins = repeated_text.deep_shallow_sort(strings)
    got = [strings[i].tobytes() for i in order]
    assert got == sorted(s.tobytes() for s in strings)
    assert begins.tolist() == [i == 0 or got[i] != got[i - 1] for i in range(len(got))]


def test_texts_are_compared_with_edited_and_next_ones(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 400))) for _ in range(60)]
    rows = [(i * 3, t) for i, t in enumerate(texts + texts[:5] + [None, "", "a", "éé🙂"])] + [(None, "no key")]
    docs = _documents(spark, rows)
    got = improbable_digest.compare_with_next(docs, parts=4).collect()
    again = improbable_digest.compare_with_next(docs.repartition(3), parts=7).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    by_key, prints = {r["doc_id"]: r for r in got}, {}
    assert len(got) == len(rows)
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", by_key[key]
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert r["near_edited"] == 1 if text == edited else 0 <= r["near_edited"] <= 1
        if len(text) > 300 and len(after) > 300:
            assert r["near_edited"] > 0.4 > r["near_next"]
    assert improbable_digest.compare_with_next(docs.limit(1)).first()["near_next"] == 1
    assert improbable_digest.compare_with_next(docs.limit(0)).count() == 0
