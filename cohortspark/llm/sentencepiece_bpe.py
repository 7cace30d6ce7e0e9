"""Exact SentencePiece BPE encoding by backtracking, and decoding.

BPE joins pairs in order of their scores, but its result can be built from left
to right: take the longest piece that starts here, and check that it may follow
the piece before it, which holds if encoding the two together gives the same
two pieces. If no piece fits, go back one piece and try a shorter one. Positions
from which the text cannot be completed are marked and never tried again, so the
work stays linear. An Aho-Corasick automaton finds the pieces at every position.

No piece has a space inside a word, so a text is encoded word by word, and
words are remembered.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import unused

SPACE = "▁"
REMEMBERED = 400_000  # words, and pairs of pieces, that a worker remembers


class PieceEncoder:
    """Encodes and decodes like a SentencePiece BPE model with identity normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("  ﬁ a ") != SPACE * 3 + "ﬁ" + SPACE + "a" + SPACE:
            raise ValueError("only models that keep texts as they are and add a leading space are supported")
        self.pieces, self.scores, self.raw, self.bytes = {}, {}, [], {}
        self.unknown = model.unk_id()
        matcher = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.raw.append(b" \xe2\x81\x87 " if model.is_unknown(i) else b"")
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} has a space inside a word")
                self.pieces[piece], self.scores[piece] = i, model.get_score(i)
                self.raw.append(piece.replace(SPACE, " ").encode())
                matcher.add_word(piece, (len(piece) - 1, i))
        matcher.make_automaton()
        self.matcher = matcher
        self.text = {i: p for p, i in self.pieces.items()}
        self.size = [len(self.text.get(i, "")) for i in range(len(self.raw))]
        self.fits: dict[int, bool] = {}
        self.words: dict[str, tuple[str, bytes]] = {}

    def merge(self, text: str) -> list[str]:
        """BPE as defined: join the adjacent pair with the best score, the leftmost first, until none is left."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(parts) and (joined := parts[i] + parts[j]) in self.scores:
                heapq.heappush(queue, (-self.scores[joined], i, j, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, j, joined = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p is not None]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether two pieces stay as they are when their joined text is encoded."""
        pair = first << 32 | second
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            a, b = self.text.get(first), self.text[second]  # bytes of unknown characters have no text
            known = self.fits[pair] = a is None or self.merge(a + b) == [a, b]
        return known

    def _backtrack(self, found: list[list[int]], start: int, end: int) -> list[int]:
        """Ids of the characters from start to end; ``found`` has the pieces at each, shortest first."""
        failed = bytearray(end + 1)
        size, fits = self.size, self.fits
        chosen: list[int] = []
        tries: list[int] = []   # for each chosen piece, how many shorter ones are left to try
        at, here = start, found[start]
        left, before = len(here), -1
        while at < end:
            while left:
                left -= 1
                piece = here[left]
                stop = at + size[piece]
                if not failed[stop] and (
                    before < 0 or fits.get(before << 32 | piece) or self.may_follow(before, piece)
                ):
                    chosen.append(piece)
                    tries.append(left)
                    at, before = stop, piece
                    if at < end:
                        here = found[at]
                        left = len(here)
                    break
            else:
                failed[at] = 1
                at -= size[chosen.pop()]
                here, left = found[at], tries.pop()
                before = chosen[-1] if chosen else -1
        return chosen

    def encode_word(self, word: str) -> list[int]:
        """Ids of a run of spaces (as U+2581) with the characters up to the next space."""
        found: list[list[int]] = [[] for _ in word]
        for last, (before, piece) in self.matcher.iter(word):
            found[last - before].append(piece)
        if not word.startswith(SPACE * 2) and all(found):
            return self._backtrack(found, 0, len(word))
        ids: list[int] = []
        start = 0
        for i in range(len(word) + 1):
            if i < len(word) and found[i]:
                continue
            if i > start and word[start] == SPACE:
                # Pieces made of spaces alone can have equal scores, which only merging itself resolves.
                ids += [self.pieces[p] for p in self.merge(word[start:i])]
            elif i > start:
                ids += self._backtrack(found, start, i)
            if i < len(word):   # a character without a piece: its bytes, which join with nothing
                ids += [self.bytes.get(b, self.unknown) for b in word[i].encode("utf-8", "replace")]
            start = i + 1
        return ids

    def parts(self, text: str) -> list[tuple[str, bytes]]:
        """For each word of a text, its ids in decimal, joined by commas, and the bytes they decode to."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        known = self.words
        if "" not in words:
            return [known.get(w) or self._remember_spaced(w) for w in words]
        out, spaces = [], 0
        for w in words:
            spaces += 1
            if w:
                out.append((known.get(w) if spaces == 1 else None) or self._remember_spaced(w, spaces))
                spaces = 0
        return out + [self._remember_spaced("", spaces)] if spaces else out

    def _remember_spaced(self, word: str, spaces: int = 1) -> tuple[str, bytes]:
        """Encode a word after some spaces; words after one space are remembered without it."""
        stem = self.words.get(word[:-1]) if spaces == 1 else None
        mark = self.pieces.get(word[-1:])
        if stem and mark is not None and self.may_follow(int(stem[0].rpartition(",")[2]), mark):
            # A known word and one more character, often a full stop, that joins with nothing.
            known = (f"{stem[0]},{mark}", stem[1] + self.raw[mark])
        else:
            ids = self.encode_word(SPACE * spaces + word)
            known = (",".join(map(str, ids)), b"".join([self.raw[i] for i in ids]))
        if spaces == 1 and len(word) <= 64:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = known
        return known

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return [int(i) for ids, _ in self.parts(text) for i in ids.split(",")]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids, without the space that encoding put in front."""
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for each model and Python worker."""
    return PieceEncoder(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add digests of each text's encoding: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Every whole text is encoded and decoded again from its ids. The digests
    are of the decimal ids joined by commas and of the decoded text in UTF-8.
    NULL texts count as empty. Existing columns of these names are replaced.
    ``model_file`` must exist on every executor.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model_file)
        for texts in batches:
            rows = []
            for t in texts:
                parts = pieces.parts(t or "")
                ids = ",".join([p[0] for p in parts])
                back = b"".join([p[1] for p in parts])[1:]
                rows.append((ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(back).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    added = ("n_tokens", "ids_sha256", "decoded_sha256")
    docs = docs.drop(*added)
    both = unused(docs, "_digest")
    return docs.withColumn(both, digest(F.col(text))).select("*", f"{both}.*").drop(both)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", column: str = "piece_ids") -> DataFrame:
    """Add each whole text's ids as an array; NULL and empty texts get an empty array."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = encoder(model_file)
        for texts in batches:
            yield pd.Series([pieces.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn(column, ids(F.col(text)))
