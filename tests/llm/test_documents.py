"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from cohortspark.llm import mixing, sentencepiece_bpe, sharding, simhash, toxicity
from cohortspark.llm.common import word_count

SCHEMA = "doc_id long, text string, lang string, source string, piece int, row string, _key long"
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def documents(spark, texts, sources=("a",)):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, None, sources[i % len(sources)], 1, "x", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    out = [None, "", " ", "\n\t", "a", "a b", "long " * 30_000]
    out += [" ".join(rng.choice(words) for _ in range(rng.randint(3, 120))) for _ in range(n)]
    return out + out[7:12] + [t.replace(" a", " b", 1) for t in out[12:30]]


# Near duplicates -----------------------------------------------------------------


def _fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    """Component of every index by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [t and t[:2000] for t in _texts(60)]
    got = {r[0]: (r[1] % 2**64, r[2]) for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, _groups(prints, 3)))}


@pytest.mark.parametrize("block", [1024, 7])
@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_no_link_is_lost_at_anchors(spark, distance, block):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = base + [b ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, distance + 2))}) for b in base * 4]
    prints = sorted(set(prints))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.similar_fingerprints(spark.createDataFrame(signed, "p long"), "p", distance, block).collect()
    index = {s[0]: i for i, s in enumerate(signed)}
    labels = np.arange(len(prints))
    if links:
        labels = simhash.unite(labels, *np.array([[index[a], index[b]] for a, b in links]).T)
    assert labels.tolist() == _groups(prints, distance)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["one two three four five"] * 3 + ["six seven eight nine ten"])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


# Sharding --------------------------------------------------------------------------


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one_and_invertible(n):
    rows = np.arange(n)
    placed = sharding.permute(rows, n, seed=9)
    assert sorted(placed) == list(rows)
    assert (sharding.permute(placed, n, seed=9, inverse=True) == rows).all()


def test_shards_are_even_gapless_and_independent_of_partitioning(spark):
    docs = documents(spark, _texts(300)).select("doc_id", "row")
    got = sharding.shuffle_into_shards(docs, ["doc_id"], 7, seed=3).collect()
    again = sharding.shuffle_into_shards(docs.repartition(5), ["doc_id"], 7, seed=3).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["row"] == r["doc_id"] == sharding.row_at(r["shard"], r["slot"], 7, len(got), seed=3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), ["doc_id"], 7).count() == 0


# Mixing ------------------------------------------------------------------------------


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Fill up source by source until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        unit = (left - sum(full.values())) / max(1e-9, sum(weight[s] for s in rest))
        over = [s for s in rest if weight[s] * unit > most * sizes[s] + 1e-9]
        if not over:
            return full | {s: weight[s] * unit for s in rest}
        full |= {s: most * sizes[s] for s in over}


def test_mix_meets_every_target(spark):
    texts = [t and t[:300] for t in _texts(600)]
    docs = documents(spark, texts, ["b", "a", "a", "a", "é", None, "c", "a"])
    got = mixing.mix_sources(docs, word_count(F.col("text")), ["doc_id", "text"])
    assert got.columns == docs.columns + ["copies", "source_size", "target"]
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len((r["text"] or "").split())
        sizes[r["source"]] += n
        taken[r["source"]] += n * r["copies"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], n)
        assert 0 <= r["copies"] <= 2
    assert {r["source"]: r["source_size"] for r in rows} == dict(sizes)
    assert target == pytest.approx(_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    again = mixing.mix_sources(docs.repartition(3), word_count(F.col("text")), ["doc_id", "text"])
    assert sorted((r["doc_id"], r["copies"]) for r in again.collect()) == sorted((r["doc_id"], r["copies"]) for r in rows)
    assert mixing.repeat_rows(got).count() == sum(r["copies"] for r in rows)


def test_mix_of_nothing(spark):
    for texts in ([], [None, "", " "]):
        docs = documents(spark, texts)
        assert mixing.mix_sources(docs, word_count(F.col("text")), ["doc_id"]).filter("copies > 2").count() == 0


# Toxicity ----------------------------------------------------------------------------


def test_unseen_misspellings_are_found():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    # Made-up insults, and spellings of them that the training texts lack.
    bad, misspelt = ["grobnik", "zwackel"], ["grobnick", "zwackell", "grobniks"]

    def text(extra):
        out = [rng.choice(words) for _ in range(rng.randint(10, 60))]
        for w in extra:
            out.insert(rng.randrange(len(out)), w)
        return " ".join(out)

    clean, toxic = [text([]) for _ in range(900)], [text([rng.choice(bad)] * 2) for _ in range(300)]
    model = toxicity.fit(clean + toxic, [0] * 900 + [1] * 300)
    assert np.mean(model.score([text([rng.choice(misspelt)] * 2) for _ in range(100)]) >= 0.5) > 0.8
    assert np.mean(model.score([text([]) for _ in range(100)]) < 0.5) > 0.9


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, [None, "", " ", "foul " * 50_000, "fine words here", "foul words here"] * 3)
    labels = spark.createDataFrame([(i, int(i % 6 in (3, 5))) for i in range(18)] + [(1, None), (99, 1)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels))
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.with_toxicity(docs, empty).filter("score >= 0.5").count() == 0


# SentencePiece -----------------------------------------------------------------------


def test_pieces_equal_the_library(spark):
    library, own = sentencepiece.SentencePieceProcessor(model_file=PIECES), sentencepiece_bpe.encoder(PIECES)
    rng = random.Random(2)
    texts = _texts(100) + ["x" * 5000, " " * 700, "日本語🙂 \x00ａ▁b"] + [
        "".join(rng.choice("aabetion  \n\t▁.,'éß日🙂\x00ａ<>01") for _ in range(rng.randrange(40))) for _ in range(2000)
    ]
    for t in texts:
        ids = library.encode(t or "")
        assert own.encode(t or "") == ids
        assert own.decode(ids) == library.decode(ids)
    docs = documents(spark, texts[:150])
    rows = sentencepiece_bpe.encode_texts(sentencepiece_bpe.encode_and_decode(docs, PIECES), PIECES).collect()
    for r in rows:
        ids = library.encode(r["text"] or "")
        assert (r["n_tokens"], r["piece_ids"]) == (len(ids), ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
