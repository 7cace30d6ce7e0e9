"""Token-id files compressed with grammar rules, for random access.

A token file is a Parquet dataset. Documents are stored in key order; each row is
a block of whole documents:

* ``shard``, ``offset``: the writing task, in key order, and the ids it wrote before this block;
* ``keys``, ``lengths``: the documents' keys and their numbers of ids;
* ``symbols``: the block's ids as little-endian unsigned 32-bit numbers, in which
  frequent pairs are replaced by new symbols (Re-Pair);
* ``rules``: the pair behind each new symbol, the first one having number ``first_rule``;
* ``expansions``: how many ids each new symbol stands for.

The expansion lengths tell where any id lies among the symbols, so a document can
be decoded without the ones before it.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from tokenizers import Tokenizer

from cohortspark.llm.common import spans

BLOCK_IDS = 1 << 20
REMEMBERED = 600_000     # words whose ids a worker remembers
TOGETHER = 100           # words given to the tokenizer as one text
BATCH_CHARS = 1 << 23    # characters encoded at once
LEAST_COUNT = 32         # a pair that occurs less often in a block gets no symbol
HASH_BITS = 18

BLOCK_COLUMNS = "shard int, offset long, lengths array<long>, first_rule long, symbols binary, rules binary, expansions binary"


# Grammar compression ---------------------------------------------------------------


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of symbols by new ones, again and again.

    Returns the remaining symbols, the pair for each new symbol, and the number of
    ids it expands to. Each pass replaces all frequent pairs at once; where
    two occurrences overlap, the left one is replaced. It ends when no pair is frequent.
    """
    symbols = ids.astype(np.uint64)
    rules, sizes = [np.zeros((0, 2), np.uint64)], np.ones(0, np.int64)
    newest, following = 0, first_rule
    while len(symbols) > 1:
        # No pair of older symbols is frequent after a pass, so only those with one of its new symbols are counted.
        is_new = symbols >= newest
        places = np.flatnonzero(is_new[:-1] | is_new[1:])
        pairs = symbols[places] << np.uint64(32) | symbols[places + 1]
        # Counting hashes first leaves few pairs to be sorted; a rare pair never has a rare hash only.
        hashed = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        often = np.flatnonzero((np.bincount(hashed, minlength=1 << HASH_BITS) >= LEAST_COUNT)[hashed])
        which, found = pd.factorize(pairs[often], sort=True)
        frequent = np.bincount(which, minlength=len(found)) >= LEAST_COUNT
        if not frequent.any():
            break
        number = np.cumsum(frequent) - 1 + following
        at, new = places[often[frequent[which]]], number[which[frequent[which]]]
        # In a run of overlapping pairs, take every other one.
        begins = np.concatenate([[True], np.diff(at) > 1])
        odd = (at - at[np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))]) % 2
        at, new = at[odd == 0], new[odd == 0]
        symbols[at] = new
        symbols = np.delete(symbols, at + 1)
        pair = np.stack([found[frequent] >> np.uint64(32), found[frequent] & np.uint64(0xFFFFFFFF)], axis=1)
        known = np.concatenate([[1], sizes])
        sizes = np.concatenate([sizes, known[np.maximum(pair.astype(np.int64) - first_rule + 1, 0)].sum(1)])
        rules.append(pair)
        newest, following = following, following + int(frequent.sum())
    return symbols.astype("<u4"), np.concatenate(rules).astype("<u4"), sizes.astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind some symbols."""
    rules = rules.reshape(-1, 2)
    while len(new := np.flatnonzero(symbols >= first_rule)):
        copies = np.ones(len(symbols), np.int64)
        copies[new] = 2
        place = (np.cumsum(copies) - copies)[new]
        pair = rules[symbols[new] - first_rule]
        symbols = np.repeat(symbols, copies)
        symbols[place], symbols[place + 1] = pair[:, 0], pair[:, 1]
    return symbols


def ids_between(
    symbols: np.ndarray, rules: np.ndarray, expansions: np.ndarray, first_rule: int, start: int, end: int
) -> np.ndarray:
    """The ids from ``start`` to ``end`` of a block, expanding only the symbols that hold them."""
    sizes = np.concatenate([[1], expansions]).astype(np.int64)[np.maximum(symbols.astype(np.int64) - first_rule + 1, 0)]
    until = np.cumsum(sizes)
    a, b = np.searchsorted(until, start, side="right"), np.searchsorted(until, end, side="left") + 1
    skipped = int(until[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first_rule)[start - skipped:end - skipped]


# Encoding ---------------------------------------------------------------------------


def _is_one_of(chars: Iterable[str]) -> np.ndarray:
    """For each value of a byte, whether it is one of some ASCII characters."""
    return np.isin(np.arange(256), [ord(c) for c in chars])


SPACE, LETTER = _is_one_of(" \n"), _is_one_of(string.ascii_letters)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words.

    Words end at white space, and where the tokenizer cuts after a letter. Since they are
    encoded on their own, each is given to the tokenizer once and remembered.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids("ab cd\nef  gh.").tolist() != np.concatenate([self._ids(w) for w in ("ab", "cd", "ef", "gh.")]).tolist():
            raise ValueError("the tokenizer joins words or keeps white space")
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Added tokens are found before a text is cut, so none may be cut here.
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: [(text, None)]
        self.cuts = _is_one_of([c for c in string.punctuation + string.digits if c not in added and cut(f"ab{c}")[0][0] == "ab"])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.size, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab(False).items() if suffix and token.endswith(suffix)]] = True
        # If even a character that no vocabulary has is spelt out, every word has an id that ends it.
        self.always_ends = bool(self.last[self._ids("\U0010fffd")[-1:]].any())
        self._forget()

    def _forget(self) -> None:
        """Start without any word. Each new one gets the next number, under which ``first`` and ``length`` tell its place in ``ids``."""
        self.words: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.first, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Words of letters go to the tokenizer many at a time. If as many ids end a word as there are
        words, each has one such id; otherwise some word was cut, and they are encoded one by one.
        """
        of_letters = [self.always_ends and w.isalpha() for w in words]
        alone = [i for i, yes in enumerate(of_letters) if not yes]
        together = [i for i, yes in enumerate(of_letters) if yes]
        order, ids, lengths = [], [], np.zeros(len(words), np.int64)
        for a in range(0, len(together), TOGETHER):
            group = together[a:a + TOGETHER]
            found = self._ids(" ".join([words[i] for i in group]))
            ends = np.flatnonzero(self.last[found])
            if len(ends) == len(group):
                ids.append(found)
                order += group
                lengths[group] = np.diff(ends, prepend=-1)
            else:
                alone += group
        for i in alone:
            ids.append(self._ids(words[i]))
            lengths[i] = len(ids[-1])
        order = np.array(order + alone, np.int64)
        first = np.zeros(len(words), np.int64)
        first[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate([self.ids, *ids])
        self.first, self.length = np.concatenate([self.first, first]), np.concatenate([self.length, lengths])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each text has."""
        # Words are cut out of the UTF-8 bytes of all texts at once: each begins where ``begins`` is set.
        encoded = [t.encode() for t in texts]
        data, ends = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([len(e) for e in encoded])
        solid = ~SPACE[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1] | (self.cuts[data[1:]] & LETTER[data[:-1]])
        starts = np.concatenate([[0], ends[:-1]])
        starts = starts[starts < len(data)]
        begins[starts] = solid[starts]
        places = np.append(np.flatnonzero(begins[solid]), np.count_nonzero(solid)).astype(np.int32)
        found = pa.Array.from_buffers(
            pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data[solid])]
        ).dictionary_encode()

        if len(self.words) > REMEMBERED:
            self._forget()
        known, words = len(self.words), found.dictionary.to_pylist()
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if len(self.words) > known:
            self._learn([words[i] for i in np.flatnonzero(numbers >= known)])
        numbers = numbers[found.indices.to_numpy()]
        first, length = self.first[numbers], self.length[numbers]
        until = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - until[:-1], length) + np.arange(until[-1])]
        return ids, np.diff(until[np.searchsorted(np.flatnonzero(begins), ends)], prepend=0)


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker."""
    return WordEncoder(tokenizer_file)


# Files --------------------------------------------------------------------------------


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every whole text, append ``end_id``, and write a token file to the new folder ``path``.

    NULL texts count as empty. Rows with equal keys follow each other in the order
    of their texts, and NULL keys come first. ``path`` must be in a folder that all
    executors share.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        shard, offset, keys, held, total = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            symbols, rules, sizes = compress(np.concatenate(held), encoder.size)
            return pd.DataFrame({
                "shard": [shard], "offset": [offset], "lengths": [[len(h) for h in held]],
                "first_rule": [encoder.size], "symbols": [symbols.tobytes()], "rules": [rules.tobytes()],
                "expansions": [sizes.tobytes()], "keys": [keys],
            })

        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for a, b in spans([len(t) for t in texts], BATCH_CHARS):
                ids, lengths = encoder.encode(texts[a:b])
                until = np.cumsum(lengths)
                documents = np.split(np.insert(ids, until, end_id), until[:-1] + np.arange(1, b - a))
                for k, document in zip(rows["key"].iloc[a:b].astype(object), documents):
                    keys.append(None if pd.isna(k) else k)
                    held.append(document)
                    total += len(document)
                    if total >= block_ids:
                        yield block()
                        offset, keys, held, total = offset + total, [], [], 0
        if held:
            yield block()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType(StructType.fromDDL(BLOCK_COLUMNS).fields + [StructField("keys", ArrayType(rows.schema["key"].dataType))])
    rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInPandas(blocks, schema).write.parquet(path)


def _documents(blocks: DataFrame, columns: str, make, wanted: Sequence | None = None) -> DataFrame:
    """Decode blocks into one row per document, with ``start`` counted over all documents.

    Given the keys that are ``wanted``, only blocks that have any are decoded, and in them only the symbols
    of these documents.
    """
    key = blocks.schema["keys"].dataType.elementType
    schema = StructType([StructField("key", key)] + StructType.fromDDL(f"shard int, start long, n_tokens long, {columns}").fields)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for b in rows.itertuples():
                symbols, rules = np.frombuffer(b.symbols, "<u4"), np.frombuffer(b.rules, "<u4")
                lengths = np.asarray(b.lengths, np.int64)
                until = np.cumsum(lengths)
                if wanted is None:
                    ids = expand(symbols, rules, b.first_rule)
                    found = [ids[e - n:e] for e, n in zip(until, lengths)]
                else:
                    lengths, until = lengths[b.places], until[b.places]
                    sizes = np.frombuffer(b.expansions, "<u4")
                    found = [ids_between(symbols, rules, sizes, b.first_rule, e - n, e) for e, n in zip(until, lengths)]
                yield pd.DataFrame({
                    "key": list(b.keys), "shard": b.shard, "start": b.offset + until - lengths, "n_tokens": lengths,
                    columns.split()[0]: [make(ids) for ids in found],
                })

    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if wanted is None:
        blocks = blocks.drop("expansions")
    else:
        some = [k for k in wanted if k is not None]
        is_wanted = lambda k: F.when(k.isNull(), F.lit(len(some) < len(wanted))).otherwise(k.isin(some))
        places = F.filter(F.transform("keys", lambda k, i: F.when(is_wanted(k), i)), lambda i: i.isNotNull())
        blocks = blocks.withColumn("places", places).filter(F.size("places") > 0).withColumn("keys", F.filter("keys", is_wanted))
    # One row for each writing task, so always small.
    return blocks.mapInPandas(decode, schema).join(F.broadcast(before), "shard").withColumn(
        "start", F.col("start") + F.col("before")
    ).drop("shard", "before")


def read_token_ids(spark: SparkSession, path: str, keys: Sequence | None = None) -> DataFrame:
    """``(key, start, n_tokens, ids)`` of every document in a token file; ``start`` is its place among all ids.

    With ``keys``, only the documents that have one of them are returned, and no others are decoded.
    """
    return _documents(spark.read.parquet(path), "ids array<long>", lambda ids: ids.astype(np.int64), keys)


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)``: as :func:`read_token_ids`, with the CRC-32 of the stored ids."""
    return _documents(spark.read.parquet(path), "ids_crc32 long", lambda ids: zlib.crc32(np.ascontiguousarray(ids, "<u4")))
