"""Toxicity scores from subword embeddings.

A text is the bag of its words and of the character n-grams inside them, each
hashed to a row of an embedding table. The rows are averaged and a linear
softmax separates toxic from clean; embeddings and softmax are trained jointly
with numpy on a bounded sample of labelled texts. An unseen spelling shares
most n-grams with known words, so it lands near them.

With two classes, only the difference of the two softmax rows matters. Once
trained, each bucket's embedding is therefore worth a single number, and
scoring a text means looking up and averaging numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import spans

NGRAMS = (3, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
CHUNK_BYTES = 1 << 20
LEAST_TEXTS = 5

_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def subwords(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all subwords of some texts, and each bucket's text number.

    Words are runs without ASCII white space, lower-cased. N-grams are taken
    over UTF-8 bytes, with the white space around a word as part of it.
    """
    parts = [b" " + (t or "").lower().encode("utf-8", "replace").translate(_SPACES) + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    space = data == 32
    shift = np.uint32(32 - BUCKET_BITS)
    found, owners = [], []
    value = data.astype(np.uint32) + np.uint32(1)
    gram, across = value, np.zeros(len(data), bool)
    for n in range(2, max(NGRAMS) + 1):
        if len(data) < n:
            break
        gram = gram[:-1] * np.uint32(0x01000193) + value[n - 1:]
        # A byte that has become an inner one must not be white space.
        across = across[:-1] | space[n - 2:-1] if n > 2 else across[:-1]
        if n in NGRAMS:
            at = np.flatnonzero(~across)
            found.append(((gram[at] ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> shift)
            owners.append(owner[at])
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        word = np.cumsum(space)  # a word's bytes share the number of spaces before them
        inside = np.flatnonzero(~space)
        first = np.zeros(int(word[-1]) + 1, np.int64)
        first[word[starts]] = starts
        place = (inside - first[word[inside]]).astype(np.uint32)
        spread = (value[inside] + place * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
        spread ^= spread >> np.uint32(15)
        spread *= np.uint32(0x27D4EB2F)
        ends = np.flatnonzero(np.diff(word[inside], prepend=-1))
        whole = np.add.reduceat(spread, ends, dtype=np.uint32)
        found.append((whole * np.uint32(0x9E3779B1)) >> shift)
        owners.append(owner[starts])
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    return np.concatenate(found), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """What each bucket adds to a text's log-odds of being toxic, and the odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic; texts without words get the base rate."""
        out = np.zeros(len(texts))
        for a, b in spans([len(t or "") + 2 for t in texts], CHUNK_BYTES):
            bucket, owner = subwords(texts[a:b])
            total = np.bincount(owner, self.weights[bucket], b - a)
            out[a:b] = total / np.maximum(np.bincount(owner, minlength=b - a), 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def fit(
    texts: Sequence[str | None], toxic: Sequence[int], base_rate: float | None = None,
    steps: int = 80, rate: float = 0.7, seed: int = 0,
) -> ToxicityModel:
    """Train embeddings and softmax together by full-batch Adam.

    The classes count equally while training; ``base_rate``, the share of toxic
    texts where the model will be used, then sets the bias (default: the share
    among ``texts``). With one class only, the model returns the base rate.
    """
    y = np.asarray(toxic, dtype=np.float64)
    prior = float(np.clip(y.mean() if base_rate is None and len(y) else base_rate or 0.0, 1e-4, 1 - 1e-4))
    start = float(np.log(prior / (1 - prior)))
    size = 1 << BUCKET_BITS
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(np.zeros(size), start)
    keys, shares = [], []
    for a, b in spans([len(t or "") + 2 for t in texts], CHUNK_BYTES):
        bucket, owner = subwords(texts[a:b])
        pair, count = np.unique(owner.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
        keys.append(pair + (a << BUCKET_BITS))
        shares.append((count / np.bincount(owner, minlength=b - a)[pair >> BUCKET_BITS]).astype(np.float32))
    key, share = np.concatenate(keys), np.concatenate(shares)
    bucket, owner = (key & (size - 1)).astype(np.int32), (key >> BUCKET_BITS).astype(np.int32)
    del keys, shares, key
    # Subwords of few texts say nothing about others; without them less is learned by heart.
    common = np.bincount(bucket, minlength=size) >= LEAST_TEXTS
    use = common[bucket]
    bucket, owner, share = (np.cumsum(common) - 1)[bucket[use]], owner[use].astype(np.int64), share[use]
    importance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))

    rng = np.random.default_rng(seed)
    # Start near the log-odds of each subword's classes, scaled so that the classes' mean logits are 6 apart.
    in_toxic = np.bincount(bucket[y[owner] == 1], minlength=int(common.sum()))
    in_clean = np.bincount(bucket, minlength=len(in_toxic)) - in_toxic
    odds = np.log((in_toxic + 5) / (y.sum() + 10)) - np.log((in_clean + 5) / (len(y) - y.sum() + 10))
    means = np.bincount(owner, odds[bucket] * share, len(y))
    gap = max(float(means[y == 1].mean() - means[y == 0].mean()), 1e-6)
    middle = float(means[y == 1].mean() + means[y == 0].mean()) / 2
    softmax = rng.normal(0, 1, DIMENSIONS)
    embedding = rng.normal(0, 0.1, (len(odds), DIMENSIONS)) + np.outer(odds * 6 / gap, softmax / (softmax @ softmax))
    params = [embedding, softmax, np.array([-middle * 6 / gap])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        embedding, softmax, bias = params
        logit = np.bincount(owner, (embedding @ softmax)[bucket] * share, len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * importance
        pull = np.bincount(bucket, error[owner] * share, len(embedding))
        gradients = [np.outer(pull, softmax), embedding.T @ pull, np.array([error.sum()])]
        pace = rate * (1 - step / (steps + 1))
        for p, g, m, v in zip(params, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    embedding, softmax, bias = params
    weights = np.zeros(size)
    weights[common] = embedding @ softmax
    return ToxicityModel(weights, float(bias[0]) + start)


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    per_class: int = 1500, most_chars: int = 20_000, seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a bounded sample: ``per_class`` labelled texts of each class, none over ``most_chars``.

    Rows without a label, key or text are passed over. The sample depends only
    on keys and seed. The share of toxic rows among all labels sets the base rate.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).filter(
        F.col("_key").isNotNull() & F.col("_label").isin(0, 1)
    )
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if not counts:
        return fit([], [], base_rate=0.0)
    short = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    lengths = short.filter(F.length("_text") <= most_chars).select("_key")
    usable = known.join(lengths, "_key", "left_semi").withColumn("_order", F.xxhash64(F.lit(seed), "_key"))
    sample = None
    for value in (0, 1):
        part = usable.filter(F.col("_label") == value).orderBy("_order", "_key").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    # At most 2 * per_class short rows: safe to broadcast, and their texts fit the driver.
    chosen = short.filter(F.length("_text") <= most_chars).join(F.broadcast(sample.drop("_order")), "_key")
    rows = chosen.select("_key", "_label", "_text").toPandas().drop_duplicates("_key").sort_values("_key")
    return fit(rows["_text"].tolist(), rows["_label"].tolist(), counts.get(1, 0) / sum(counts.values()))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; an existing column of that name is replaced.

    NULL and empty texts get the base rate, which is below one half unless most labels are toxic.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return docs.withColumn(column, score(F.col(text)))
