"""Vector operators against direct computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from cohortspark.llm import vector_codes, whitening
from cohortspark.llm.similar_vectors import similar_vectors


def _brute_force(rows, threshold):
    usable = {}
    for key, v in rows:
        if v and None not in v and np.isfinite(v).all() and np.any(v):
            usable[key] = np.asarray(v, np.float64) / np.linalg.norm(np.asarray(v, np.float64))
    links = {k: [j for j in usable if j != k and len(usable[j]) == len(usable[k]) and usable[j] @ usable[k] >= threshold]
             for k in usable}
    out = {}
    for key, _ in rows:
        seen, todo = {key}, [key]
        while todo:
            for j in links.get(todo.pop(), []):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[key] = (len(links.get(key, [])), min(seen))
    return out


@pytest.mark.parametrize("block", [4096, 16])
def test_links_and_components_match_brute_force(spark, block):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    vectors = [centres[i % 12] + rng.normal(size=8) * 0.25 * (i % 3) for i in range(260)]
    rows = [(1000 - 3 * i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000 + i, rows[i % 4][1]) for i in range(40)]                       # many equal vectors
    rows += [(6000, None), (6001, []), (6002, [0.0] * 8), (6003, [0.0] * 8), (6004, [1.0, None] + [0.0] * 6)]
    rows += [(6005, [float("nan")] + [1.0] * 7), (6006, [float("inf")] * 8), (6007, [1.0, 2.0]), (6008, [2.0, 4.0])]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, key string")
    got = {r[0]: (r[1], r[2]) for r in similar_vectors(table, threshold=0.9, block=block).collect()}
    assert got == _brute_force(rows, 0.9)


def test_rows_that_share_an_id_keep_their_own_links(spark):
    # Made-up vectors: id 5 stands for three different ones, and one of them occurs twice.
    a, near_a, b, near_b, c = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 1.0, 0.1], [0.0, 0.0, 1.0]
    rows = [(5, a), (9, near_a), (8, near_a), (5, b), (7, near_b), (5, c), (5, c), (3, [-1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, similar_vectors(table).collect()))
    assert got == [(3, 0, 3), (5, 1, 5), (5, 1, 5), (5, 1, 5), (5, 2, 5), (7, 1, 5), (8, 2, 5), (9, 2, 5)]


def test_nothing_to_link(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, similar_vectors(table).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert similar_vectors(table.limit(0)).count() == 0


def _odd_vectors(n=150, size=12):
    """Made-up vectors with copies, ties, unusable ones and extra columns."""
    rng = np.random.default_rng(3)
    rows = [(3 * i, [float(np.float32(x)) for x in rng.normal(size=size) * 0.3], i % 4 or None) for i in range(n)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(60)] + [(0, rows[5][1], 2)]
    bad = [None, [], [None] + [0.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [0.5]]
    return rows, [(2000 + i, v, 1) for i, v in enumerate(bad)]


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_a_direct_computation(spark, count_copies):
    good, bad = _odd_vectors()
    table = spark.createDataFrame(good + bad, VECTORS).selectExpr("*", "1 as copies", "'x' as vector", "2L as key")
    got = whitening.whiten(table, components=5, count_copies=count_copies).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in good])).astype(np.int64) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, basis = values[::-1][:5], basis[:, ::-1][:, :5]
    expected = (x - sums / n) @ basis / np.sqrt(values)
    assert len(got) == 5 * len(good) and (got["n"] == n).all()
    # Rows with equal keys are compared as a set; a component may point either way.
    for c in range(5):
        mine = got[got["component"] == c + 1].copy()
        theirs = pd.DataFrame({"key": [k for k, _, _ in good], "d": [int(d) for d in ((n * x - sums) ** 2).sum(1)],
                               "w": expected[:, c]})
        mine["deviation"] = mine["deviation"].astype("int64")
        mine = mine.sort_values(["vec_id", "deviation"])
        theirs = theirs.sort_values(["key", "d"])
        assert mine["vec_id"].tolist() == theirs["key"].tolist()
        assert mine["deviation"].tolist() == theirs["d"].tolist()
        sign = np.sign(mine["whitened"].to_numpy() @ theirs["w"].to_numpy())
        np.testing.assert_allclose(mine["whitened"] * sign, theirs["w"], atol=1e-8)
        np.testing.assert_allclose(mine["explained"], values[c] / np.cov(fit.T, bias=True).trace(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-8


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25], 0), (2, [0.5, 0.25], 0), (3, None, 0)], VECTORS)
    got = sorted(map(tuple, whitening.whiten(table).collect()))
    assert got == [(k, c, 1, 0, None, 0.0, 0.0) for k in (1, 2) for c in (1, 2)]
    assert whitening.whiten(table.limit(0)).count() == 0


def test_whitening_deviation_is_exact_when_large(spark):
    big = 2.0**39
    table = spark.createDataFrame([(1, [big], 0), (2, [0.0], 0), (3, [1.0], 0)], VECTORS)
    x = [int(64 * v) + 1_000_000 for v in (big, 0.0, 1.0)]
    got = {r["vec_id"]: int(r["deviation"]) for r in whitening.whiten(table).collect()}
    assert got == {i + 1: (3 * v - sum(x)) ** 2 for i, v in enumerate(x)}


def _codes_by_brute_force(rows, parts, entries, rounds):
    x = {i: [int(np.floor(4096 * c)) for c in v] for i, (_, v, _) in enumerate(rows)}
    first = sorted(x, key=lambda i: (rows[i][0], rows[i][1]))[:entries]
    width = len(x[0]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in x.items()}
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(nearest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(members[j]) for c in zip(*members[j])] if j in members else e
                        for j, e in enumerate(books[p])]
    flat = ",".join(str(c) for book in books for e in book for c in e)
    found = [[nearest(p, cut[i][p]) for p in range(parts)] for i in cut]
    return ([(k, "".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for (k, _, _), f in zip(rows, found)],
            hashlib.sha256(flat.encode()).hexdigest())


def test_vector_codes_match_brute_force(spark):
    good, bad = _odd_vectors()
    good += [(5000, [0.0] * 12, 3), (5001, [-7.5] * 12, 3), (5002, [30_000.0] * 12, 3)]
    table = spark.createDataFrame(good + bad, VECTORS).selectExpr("*", "'x' as code", "3 as vector", "4 as key")
    books = vector_codes.train(table, parts=4, entries=7, rounds=3)
    got = vector_codes.with_codes(table, books).select("vec_id", "code", "error")
    expected, digest = _codes_by_brute_force(good, 4, 7, 3)
    assert books.sha256() == digest
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_vector_codes_of_few_vectors(spark):
    table = spark.createDataFrame([(2, [0.5, 0.25], 0), (1, [0.5, 0.25], 0), (3, None, 0)], VECTORS)
    books = vector_codes.train(table)
    assert [e.tolist() for e in books.entries] == [[[2048], [2048]], [[1024], [1024]]]
    assert sorted(map(tuple, vector_codes.with_codes(table, books).select("vec_id", "code", "error").collect())) == [
        (1, "0000", 0), (2, "0000", 0)]
    none = vector_codes.train(table.limit(0))
    assert none.entries == [] and vector_codes.with_codes(table, none).count() == 0


def test_totals_of_groups(spark):
    rows = spark.createDataFrame([(1, None, 2), (2, None, 3), (3, 7, 5)] + [(i, 8, 1) for i in range(10, 500)],
                                 "id long, label int, error long")
    got = {r["id"]: r["all"] for r in vector_codes.total_per_group(rows, "label", "error", "all").collect()}
    assert got == {1: 5, 2: 5, 3: 5, **{i: 490 for i in range(10, 500)}}
