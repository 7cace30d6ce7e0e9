"""Language identification by unigrams over a fixed vocabulary of word pieces.

Each language has a probability for every piece of a public vocabulary. A word can be cut into
pieces in many ways; its probability is the sum over all of them, which a forward pass
over the word adds up. The probabilities are fitted with the matching forward-backward
pass: each round counts how often each piece is expected in the training texts. A text's
language is the one that gives its words the highest probability.

Only letters count, in lower case. Words are remembered, and new ones worked out together for a
whole batch.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import spans, summed_arrays, unused

SPACE = "▁"                 # starts every word
WORD = re.compile(r"[^\W\d_]+")
LONGEST = 40                # letters; longer runs are scored in parts, which keeps their probabilities in range
SCALE = 16.0                # each letter's weight is raised by this, for the same reason
CHUNK_CHARS = 1 << 21
REMEMBERED = 500_000        # tokens that a worker remembers
LATTICE = 20_000            # words worked out at once
UNDETERMINED = "und"


class Vocabulary:
    """The pieces of a SentencePiece model that are made of letters, and one for any other letter."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i)}
        pieces = sorted(p for p in texts if p == SPACE or (p[p.startswith(SPACE):].isalpha() and p == p.lower()))
        self.size = len(pieces) + 1
        self.matcher = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.matcher.add_word(piece, i << 8 | len(piece))
        self.matcher.make_automaton()

    def lattice(self, words: Sequence[str]) -> "Lattice":
        """All ways to cut some words into pieces."""
        return Lattice(self, words)


class Lattice:
    """States between the letters of some words, and the pieces that lead from one to another."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[str]):
        joined = SPACE + SPACE.join(words)
        self.length = np.array([len(w) + 1 for w in words], np.int64)
        found = np.fromiter(vocabulary.matcher.iter(joined), [("last", np.int64), ("piece", np.int64)])
        stop, self.piece, self.size = found["last"] + 1, found["piece"] >> 8, found["piece"] & 255
        alone = np.zeros(len(joined), bool)
        alone[stop[self.size == 1] - 1] = True
        if not alone.all():
            other = np.flatnonzero(~alone)
            place = np.searchsorted(stop, other + 1)
            stop = np.insert(stop, place, other + 1)
            self.piece = np.insert(self.piece, place, vocabulary.size - 1)
            self.size = np.insert(self.size, place, 1)
        # Each word has one state more than letters, so states of word w lie w places further on.
        self.word = np.repeat(np.arange(len(words)), self.length)[stop - 1]
        self.first = np.cumsum(self.length + 1) - self.length - 1
        self.stop = stop + self.word
        self.start = self.stop - self.size

    def _walk(
        self, weights: np.ndarray, ends: np.ndarray, sources: np.ndarray, targets: np.ndarray, steps: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of all paths from ``ends`` to each state.

        ``targets`` are in order, and ``steps`` tells how far each is from its word's end; near ones come first.
        """
        total = np.zeros((int((self.length + 1).sum()), weights.shape[1]))
        total[ends] = 1
        steps = steps.astype(np.int16)
        order = np.argsort(steps, kind="stable")
        sources, targets, weights = sources[order], targets[order], weights[order]
        limits = np.cumsum(np.bincount(steps)).tolist()
        for a, b in zip(limits, limits[1:]):
            here = targets[a:b]
            begins = np.flatnonzero(np.diff(here, prepend=-1))
            total[here[begins]] = np.add.reduceat(total[sources[a:b]] * weights[a:b], begins)
        return total

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """For each state, the summed weight of all ways to reach it from the word's beginning."""
        return self._walk(weights, self.first, self.start, self.stop, self.stop - self.first[self.word])

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """For each state, the summed weight of all ways from it to the word's end."""
        last, order = self.first + self.length, np.argsort(self.start, kind="stable")
        start, stop = self.start[order], self.stop[order]
        return self._walk(weights[order], last, stop, start, last[self.word[order]] - start)

    def log_probability(self, chances: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, from the pieces' ``chances`` (piece, language)."""
        last = self.forward(chances[self.piece] * (SCALE ** self.size)[:, None])[self.first + self.length]
        return np.log(np.maximum(last, 1e-300)) - self.length[:, None] * np.log(SCALE)

    def expected_counts(self, chances: np.ndarray, language: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language, if each word occurs ``copies`` times in its ``language``."""
        own = language[self.word]
        weights = (chances[self.piece, own] * SCALE ** self.size)[:, None]
        ahead, behind = self.forward(weights), self.backward(weights)
        whole = np.maximum(ahead[self.first + self.length], 1e-300)
        share = (ahead[self.start] * weights * behind[self.stop] / whole[self.word])[:, 0] * copies[self.word]
        return np.bincount(self.piece * chances.shape[1] + own, share, chances.size)


@cache
def vocabulary(model_file: str) -> Vocabulary:
    """One vocabulary for each model and Python worker."""
    return Vocabulary(model_file)


def words_of(text: str) -> list[str]:
    """Runs of letters of a text in lower case."""
    return WORD.findall(text.lower())


def _letters(word: str) -> list[str]:
    """A word without the few number signs that WORD lets pass, cut into parts that can be scored."""
    word = "".join(filter(str.isalpha, word))
    return [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]


@dataclass
class LanguageModel:
    """Piece probabilities (piece, language) over the vocabulary in ``model_file``."""

    model_file: str
    languages: list[str]
    chances: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def train(
    docs: DataFrame, model_file: str, text: str = "text", language: str = "lang", key: str = "doc_id",
    texts_per_language: int | None = 2000, rounds: int = 4,
) -> LanguageModel:
    """Fit piece probabilities for every language in ``docs``.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of key and text; all of them
    if it is None. Rows without a text or language are not used. ``model_file`` must exist on
    every machine. There should be few languages: the driver holds one number for each piece and language.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    texts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(texts)
    place = {name: i for i, name in enumerate(languages)}
    shape = (vocabulary(model_file).size, len(languages))
    chances = np.full(shape, 1 / shape[0])
    if not languages:
        return LanguageModel(model_file, languages, chances)
    if texts_per_language:
        chance = F.create_map(*[F.lit(x) for n, c in texts.items() for x in (n, texts_per_language / c)])[F.col("lang")]
        labelled = labelled.filter(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) < chance * (1 << 20))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for a, b in spans(rows["text"].str.len().tolist(), CHUNK_CHARS):
                for name, group in rows.iloc[a:b].groupby("lang"):
                    found = Counter(part for t in group["text"] for w in words_of(t) for part in _letters(w))
                    yield pd.DataFrame({"lang": place[name], "word": list(found), "n": list(found.values())})

    counted = labelled.select("lang", "text").mapInPandas(count_words, "lang int, word string, n long").groupBy(
        "lang", "word"
    ).agg(F.sum("n").alias("n")).checkpoint()
    for _ in range(rounds):
        def expected(rows: pd.DataFrame, chances=chances) -> np.ndarray:
            words = vocabulary(model_file).lattice(rows["word"].tolist())
            return words.expected_counts(chances, rows["lang"].to_numpy(), rows["n"].to_numpy())

        # A little is added to all pieces, so that none rules out a language.
        counts = summed_arrays(counted, expected, chances.size).reshape(shape) + 0.1
        chances = counts / counts.sum(axis=0)
    return LanguageModel(model_file, languages, chances)


class _TokenScores:
    """Log-probabilities, in each language, of what stands between spaces, remembered between batches."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget(0)

    def _forget(self, needed: int) -> None:
        self.tokens: dict[str, int] = {}
        self.words: dict[str, int] = {}
        # The last column counts a token's parts that have letters.
        self.token_scores = np.zeros((max(REMEMBERED, needed), len(self.model.languages) + 1))
        self.word_scores = np.zeros((0, len(self.model.languages) + 1))

    def learn(self, tokens: set[str]) -> None:
        """Work out all tokens that are not known yet."""
        new = tokens.difference(self.tokens)
        if len(self.tokens) + len(new) > len(self.token_scores):
            new = tokens
            self._forget(len(tokens))
        if not new:
            return
        parts = [[p for w in words_of(t) for p in _letters(w)] for t in new]
        flat = [p for ps in parts for p in ps]
        unseen = list(set(flat).difference(self.words))
        if unseen:
            known = [
                vocabulary(self.model.model_file).lattice(unseen[i:i + LATTICE]).log_probability(self.model.chances)
                for i in range(0, len(unseen), LATTICE)
            ]
            self.words.update(zip(unseen, range(len(self.words), len(self.words) + len(unseen))))
            known = np.concatenate(known)
            self.word_scores = np.concatenate([self.word_scores, np.hstack([known, np.ones((len(known), 1))])])
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts]) + len(self.tokens)
        np.add.at(self.token_scores, owner, self.word_scores[[self.words[p] for p in flat]])
        self.tokens.update(zip(new, range(len(self.tokens), len(self.tokens) + len(new))))

    def of_text(self, tokens: list[str]) -> np.ndarray:
        """The summed scores of a text's tokens."""
        return self.token_scores[np.fromiter(map(self.tokens.__getitem__, tokens), np.int64, len(tokens))].sum(axis=0)


_remembered: dict[str, _TokenScores] = {}


def _token_scores(model: LanguageModel) -> _TokenScores:
    """What this Python worker knows of a model; other models are forgotten."""
    if model.name not in _remembered:
        _remembered.clear()
        _remembered[model.name] = _TokenScores(model)
    return _remembered[model.name]


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", column: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add each whole text's language and its probability among the model's languages.

    Texts that are NULL or have no letter get ``und`` and a score of 0, as do all texts if the model
    knows no language. Existing columns of these names are replaced.
    """

    @F.pandas_udf("name string, chance double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _token_scores(model)
        for texts in batches:
            texts = texts.fillna("")
            out = []
            for a, b in spans(texts.str.len().tolist(), CHUNK_CHARS):
                found = [t.split() for t in texts.iloc[a:b]]
                known.learn(set().union(*found))
                for tokens in found:
                    *logs, letters = known.of_text(tokens)
                    if not letters or not logs:
                        out.append((UNDETERMINED, 0.0))
                        continue
                    best = int(np.argmax(logs))
                    out.append((model.languages[best], float(1 / np.exp(np.array(logs) - logs[best]).sum())))
            yield pd.DataFrame(out, columns=["name", "chance"])

    docs = docs.drop(column, score)
    both = unused(docs, "_language")
    return docs.withColumn(both, predict(F.col(text))).select(
        "*", F.col(f"{both}.name").alias(column), F.col(f"{both}.chance").alias(score)
    ).drop(both)
