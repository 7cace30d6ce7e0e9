"""Token counts of byte-level BPE tokenizers by finite-state transduction.

The tokenizer is compiled into a deterministic transducer over bytes. After each
byte, the state knows the longest ending that may still grow into a token, and
which token ended at each position inside it. That decides which token ends at
the next byte, and so by how much the next byte changes the count; this change
is annotated on the transition, and a text's token count is their sum. States
are compiled when a text first reaches them.

A worker runs the transducer over many chunks of its texts at once. What a chunk
does to the state depends on the state it starts in only up to the first place
where the tokenizer's split pattern cuts the text. So all chunks start as if at a
cut, then the end state of each is handed to the next, and only those chunks
are run again, up to their first cut, whose start was different.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import spans

BATCH_CHARS = 1 << 20
CHUNK_BYTES = 256
STATES = 400_000        # compiled states a worker keeps before it starts afresh
OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Class of every code point in the split pattern: letter, number, white space or other."""
    everything = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, everything):
            classes[m.start():m.end()] = kind
    return classes


def cuts(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the split pattern starts a new part of the text.

    The pattern takes, in this order: the endings 's 't 're 've 'm 'll 'd; runs of
    letters, of numbers or of other characters, each with one space before; and
    white space, whose last character goes to what follows. ``begins`` marks
    the first characters of texts.
    """
    n = len(codes)
    kind = character_classes()[codes]
    before = np.concatenate([[OTHER], kind[:-1]])
    blank_before = np.concatenate([[False], codes[:-1] == 32]) & ~begins
    ends = np.concatenate([begins[1:], [True]])[:n]
    last_blank = (kind == SPACE) & ~ends & np.concatenate([kind[1:] != SPACE, [True]])[:n]
    start = begins | np.where(kind == SPACE, (before != SPACE) | last_blank, (kind != before) & ~blank_before)

    quote = np.flatnonzero((codes == ord("'")) & start)
    if len(quote):
        text = np.concatenate([codes, [0, 0, 0]])
        new = np.concatenate([begins, [True] * 3])
        one, two = text[quote + 1], text[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~new[quote + 1]
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b)) & ~new[quote + 1] & ~new[quote + 2]
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        start[after[after < n]] = True
    return start


class CountingTransducer:
    """Counts the tokens that a byte-level BPE tokenizer file gives a text."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        plain = {"normalizer": None, "type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        found = {"normalizer": spec["normalizer"]} | {k: (spec["pre_tokenizer"] or {}).get(k) for k in list(plain)[1:]}
        if found != plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only byte-level BPE with its standard split pattern is supported")
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.tokens = {bytes(byte[c] for c in t) for t in spec["model"]["vocab"] if t not in special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank = {tuple(bytes(byte[c] for c in part) for part in m): i for i, m in enumerate(merges)}
        self.growing = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        root = (b"", ((None, 0),))
        self.states, self.numbers = [root], {root: 0}
        # Transitions by state and column; each byte gets a column when it first occurs.
        # An entry is the next state's number times 256, plus the change of the count plus 128.
        self.column = np.full(256, -1, np.int16)
        self.byte: list[int] = []
        self.table = np.full((1024, 128), -1, np.int32)

    def merge(self, text: bytes) -> list[bytes]:
        """BPE as defined: join the adjacent pair of the earliest merge rule until none applies."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, first: bytes, second: bytes) -> bool:
        known = self.fits.get((first, second))
        if known is None:
            known = self.fits[first, second] = self.merge(first + second) == [first, second]
        return known

    def _columns(self, data: np.ndarray) -> np.ndarray:
        """The column of every byte."""
        for b in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0)):
            self.column[b] = len(self.byte)
            self.byte.append(int(b))
        if len(self.byte) > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
        return self.column[data]

    def compile(self, state: int, column: int) -> None:
        """Add one transition, and the state it leads to.

        A state is the ending that may grow into a token, and for every position
        in it at which such a token would start, the token that ended there and
        the count at that time, relative to now.
        """
        ending, history = self.states[state]
        byte = self.byte[column]
        ending += bytes([byte])
        for i in range(len(ending)):
            token = ending[i:]
            if token not in self.tokens:
                continue
            before, count = history[-len(token)]  # known, as the token has grown from there
            if before is None or self.may_follow(before, token):
                break
        else:
            raise ValueError(f"no token ends with byte {byte}")
        change = count + 1
        while ending and ending not in self.growing:
            ending = ending[1:]
        kept = history[len(history) - len(ending):]
        reached = (ending, tuple(
            (h[0], h[1] - change) if ending[i:] in self.growing else None for i, h in enumerate(kept)
        ) + ((token, 0),))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, column] = number << 8 | change + 128

    def _step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more byte each, and how it changes the counts."""
        reached = self.table[state, column]
        if len(missing := np.flatnonzero(reached < 0)):
            for s, c in set(zip(state[missing].tolist(), column[missing].tolist())):
                self.compile(s, c)
            reached = self.table[state, column]
        return reached >> 8, (reached & 255) - 128

    def changes(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How each byte changes the token count; ``start`` marks where the split pattern cuts."""
        if len(self.states) > STATES:
            self._reset()
        width = -(-len(data) // CHUNK_BYTES)
        size = width * CHUNK_BYTES
        byte, cut = np.zeros(size, np.int16), np.ones(size, bool)
        byte[:len(data)], cut[:len(data)] = self._columns(data), start
        byte, cut = (np.ascontiguousarray(x.reshape(width, CHUNK_BYTES).T) for x in (byte, cut))
        change = np.zeros((CHUNK_BYTES, width), np.int16)
        state = np.zeros(width, np.int32)
        for i in range(CHUNK_BYTES):
            state, change[i] = self._step(np.where(cut[i], 0, state), byte[i])
        first_cut = np.where(cut.any(0), cut.argmax(0), CHUNK_BYTES)
        began = np.zeros(width, np.int32)
        while True:
            given = np.concatenate([[0], state[:-1]])
            again = np.flatnonzero((given != began) & (first_cut > 0))
            if not len(again):
                return change.T.reshape(-1)[:len(data)]
            began[again] = current = given[again]
            for i in range(CHUNK_BYTES):
                on = first_cut[again] > i
                if not on.all():
                    again, current = again[on], current[on]
                if not len(again):
                    break
                current, change[i, again] = self._step(current, byte[i, again])
            state[again] = current  # those without any cut

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Token count of each text. Special tokens written out in a text count as one token."""
        counts = np.zeros(len(texts), np.int64)
        pieces, owner = [], []
        for i, text in enumerate(texts):
            parts = [text or ""]
            if self.special and self.special.search(parts[0]):
                counts[i] += len(self.special.findall(parts[0]))
                parts = self.special.split(parts[0])
            pieces += [p for p in parts if p]
            owner += [i for p in parts if p]
        owner = np.array(owner, np.int64)
        for a, b in spans([len(p) for p in pieces], BATCH_CHARS):
            text = "".join(pieces[a:b])
            codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
            begins = np.zeros(len(codes), bool)
            firsts = np.cumsum([0] + [len(p) for p in pieces[a:b - 1]])
            begins[firsts] = True
            width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)
            offset = np.cumsum(width) - width
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            start = np.zeros(len(data), bool)
            start[offset[cuts(codes, begins)]] = True
            change = self.changes(data, start)
            counts += np.bincount(owner[a:b], np.add.reduceat(change, offset[firsts], dtype=np.int64), len(counts)).astype(np.int64)
        return counts


@cache
def transducer(tokenizer_file: str) -> CountingTransducer:
    """One transducer for each tokenizer and Python worker, which keeps the states it has compiled."""
    return CountingTransducer(tokenizer_file)


def with_token_count(
    docs: DataFrame, tokenizer_file: str, text: str = "text", column: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each whole text; NULL and empty texts have none.

    An existing column of that name is replaced. ``tokenizer_file`` must exist on every executor.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(transducer(tokenizer_file).count(texts.tolist()))

    return docs.withColumn(column, count(F.col(text)))
