"""Removal of passages that an earlier document already has, by suffix sorting.

A byte goes if it lies in a string of LENGTH bytes that also occurs in a document
with a smaller key. To find these strings without sorting every suffix of the
corpus, each window of LENGTH bytes is represented by its anchor, the short byte
sequence in it with the smallest hash. Equal windows have equal anchors, so only
suffixes at anchors that several documents share can repeat.

Most repetitions are found there already: when an earlier document has the same anchor
in the same surroundings, all windows of the anchor repeat. Where surroundings differ,
the suffixes are sorted group by group with a deep-shallow sort: a multikey sort
to a shallow depth on eight bytes at a time, then blind tries for the few groups
that agree so far and differ later. Equal strings end up side by side, and the
smallest key among them tells which of them are repetitions.

No task gathers all rows of a very common anchor. Rows that repeat one of the same
batch are settled before any shuffle, and an anchor with very many different
surroundings is split up into its windows, which are dealt out by their own content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import spans, stored, unused

LENGTH = 50             # bytes of the shortest repeated passage
ANCHOR = 16             # bytes of an anchor
SHALLOW = 32            # depth of the multikey sort
CHUNK_BYTES = 1 << 20
ANCHOR_BITS = 44        # kept of an anchor's hash; anchors that share them are only compared in vain
COUNT_BITS = 9          # of a place, for the number of windows in a row
KNOWN, SPLIT = -1, -2     # in place of an anchor: known to repeat; compare window by window
MOST_ROWS = 1 << 16     # of one anchor that are compared together
BATCH_ANCHORS = 1 << 20  # settled together before they are shuffled
BUCKET_BITS = 21        # of the hash that finds windows without an equal
WINDOWS = 1 << 18       # suffixes sorted at once, unless one anchor has more
PLACES = ["hash", "key", "content", "place"]


# Anchors ------------------------------------------------------------------------------


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every position on."""
    power, step = data.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD) + np.uint64(0x632BE5AB), 1
    out, done, left = None, 0, size
    factor = 0x9E3779B97F4A7C15
    while left:
        if left & 1:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - done)
                out = out[:n] * np.uint64(pow(factor, step, 1 << 64)) + power[done:done + n]
            done += step
        left >>= 1
        if left:
            power = power[:-step] * np.uint64(pow(factor, step, 1 << 64)) + power[step:]
            step *= 2
    out = out[:len(data) - size + 1]
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)


def anchors(texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """For every anchor of some texts: its hash, the hash of all windows it represents, its
    text's number, the first of these windows, and how many there are in a row."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return *(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 3
    hashes = _gram_hashes(data, ANCHOR)
    # Smallest hash in each window, the leftmost if equal: the place fills the low bits.
    best = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(best)]
    inside = np.flatnonzero(np.arange(len(best)) + LENGTH <= ends[owner])
    place = (best[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(owner[inside], prepend=-1))
    count = np.diff(begins, append=len(inside))
    first = inside[begins]
    # The first and the last window hold all bytes of those between, and the number tells how far apart they are.
    whole = _gram_hashes(data, LENGTH)
    around = (whole[first] * np.uint64(0xD6E8FEB86659FD93) ^ whole[first + count - 1]) + count.astype(np.uint64)
    around = (around ^ (around >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes[place[begins]], around, owner[first], first - (ends - sizes)[owner[first]], count


# Sorting ------------------------------------------------------------------------------


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order of strings of equal length, by inserting them in a trie that knows only
    where its branches differ.

    A search follows the branching bytes alone, compares the string once with the
    leaf it reaches, and branches where the two first differ.
    """
    root: list = [None, None, [0]]                       # depth, branches by byte, leaves
    for i, s in enumerate(strings[1:], 1):
        node = root
        while node[1] is not None:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[2][0]]
        if s == other:
            node[2].append(i)
            continue
        depth = next(d for d, (a, b) in enumerate(zip(s, other)) if a != b)
        node = root
        while node[1] is not None and node[0] < depth:
            node = node[1][s[node[0]]]
        leaf = [None, None, [i]]
        if node[1] is not None and node[0] == depth:
            node[1][s[depth]] = leaf
        else:
            node[:] = [depth, {other[depth]: node[:], s[depth]: leaf}, None]
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if node[1] is None:
            out += node[2]
        else:
            todo += [node[1][b] for b in sorted(node[1], reverse=True)]
    return out


def deep_shallow_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix; returns their order and, in it, where a new string begins."""
    n, length = strings.shape
    words = np.zeros((n, -(-length // 8) * 8), np.uint8)
    words[:, :length] = strings
    words = words.view(">u8").astype(np.uint64)
    shallow = min(SHALLOW // 8, words.shape[1])
    order = np.lexsort(words[:, :shallow].T[::-1])
    words = words[order]
    tied = np.concatenate([[False], (words[1:, :shallow] == words[:-1, :shallow]).all(1)])
    equal = tied.copy()
    equal[1:] &= (words[1:, shallow:] == words[:-1, shallow:]).all(1)
    # Groups that agree to the shallow depth, but not all the way down, are left to blind tries.
    group = np.cumsum(~tied) - 1
    begins = np.flatnonzero(~tied)
    ends = np.append(begins[1:], n)
    for g in np.unique(group[tied & ~equal]):
        a, b = begins[g], ends[g]
        rest = [r.tobytes() for r in strings[order[a:b], shallow * 8:]]
        sorted_rows = _blind_trie_order(rest)
        order[a:b] = order[a:b][sorted_rows]
        equal[a + 1:b] = [rest[i] == rest[j] for i, j in zip(sorted_rows, sorted_rows[1:])]
    return order, ~equal


def _perhaps_equal(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows of some bytes may equal another one: all but those with a hash of their own.

    Most windows differ from all others, and need not be cut out and sorted. The hash covers eight bytes at each of four places.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    mixed = np.zeros(len(starts), np.uint64)
    for offset in (0, 14, 28, LENGTH - 8):
        mixed = (mixed ^ words[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    bucket = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return np.flatnonzero(np.bincount(bucket)[bucket] > 1)


def repeated_windows(strings: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which rows of a byte matrix also occur with a smaller key."""
    if not len(keys):
        return np.zeros(0, bool)
    order, begins = deep_shallow_sort(strings)
    smallest = np.minimum.reduceat(keys[order], np.flatnonzero(begins))
    out = np.empty(len(keys), bool)
    out[order] = smallest[np.cumsum(begins) - 1] < keys[order]
    return out


# Tables -------------------------------------------------------------------------------


def _settled(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one batch, in which those that repeat another one's surroundings are KNOWN, and joined if adjacent."""
    if not len(rows):
        return rows
    keys, place, content = rows["key"].to_numpy(), rows["place"].to_numpy(), rows["content"].to_numpy()
    known = keys > rows.groupby(["hash", "around"], sort=False)["key"].transform("min").to_numpy()
    first, count = place >> COUNT_BITS, (place & ((1 << COUNT_BITS) - 1)) + 1
    goes_on = known[1:] & known[:-1] & (keys[1:] == keys[:-1]) & (first[1:] == first[:-1] + count[:-1])
    goes_on &= content[1:] == content[:-1]
    # Joined ranges end at multiples of 256 bytes or soon after, so that their lengths fit into COUNT_BITS.
    goes_on &= first[1:] >> (COUNT_BITS - 1) == first[:-1] >> (COUNT_BITS - 1)
    begins = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    return pd.DataFrame({
        "key": keys[begins],
        "content": content[begins],
        "hash": np.where(known, KNOWN, rows["hash"])[begins],
        "around": np.where(known, 0, rows["around"])[begins],
        "place": first[begins] << COUNT_BITS | (np.add.reduceat(count, begins) - 1),
    })


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, content, hash, around, place) of all anchors; in this order, zero bytes and equal keys meet and compress well.

    ``around`` is a 64-bit hash of the surroundings: a common anchor has very many, and none may pass for another.
    The place holds the first window and, in its low bits, the number of windows less one.
    """
    for rows in batches:
        rows = rows[rows["key"].notna() & rows["text"].notna()]
        keys, texts = rows["key"].to_numpy(np.int64), [t.encode("utf-8", "replace") for t in rows["text"]]
        content = rows["content"].to_numpy(np.int64)
        found, size = [], 0
        for a, b in spans([len(t) for t in texts], CHUNK_BYTES):
            hashes, around, owner, first, count = anchors(texts[a:b])
            low = np.uint64(64 - ANCHOR_BITS)
            found.append(pd.DataFrame({
                "key": keys[a:b][owner],
                "content": content[a:b][owner],
                "hash": (hashes >> low << low).view(np.int64),
                "around": around.view(np.int64),
                "place": first << COUNT_BITS | (count - 1),
            }))
            size += len(first)
            if size >= BATCH_ANCHORS:
                yield _settled(pd.concat(found, ignore_index=True))
                found, size = [], 0
        if found:
            yield _settled(pd.concat(found, ignore_index=True))


def _begins(rows: pd.DataFrame) -> np.ndarray:
    """Which of some sorted rows have another anchor or other surroundings than the row before."""
    hashes, around = rows["hash"].to_numpy(), rows["around"].to_numpy()
    return np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (around[1:] != around[:-1])])


def _to_compare(rows: pd.DataFrame, most_rows: int) -> pd.DataFrame:
    """Of whole anchors' rows, those of anchors with different surroundings."""
    anchor = rows["hash"].to_numpy()
    begins = np.flatnonzero(np.diff(anchor, prepend=KNOWN))
    sizes = np.diff(begins, append=len(rows))
    kinds = np.add.reduceat(_begins(rows).astype(np.int64), begins)
    rows = rows.assign(hash=np.where(np.repeat(sizes, sizes) > most_rows, SPLIT, anchor))
    return rows.loc[np.repeat(kinds, sizes) > 1, PLACES]


def _shared(batches: Iterator[pd.DataFrame], most_rows: int) -> Iterator[pd.DataFrame]:
    """Resolve rows sorted by anchor, surroundings and key, as they stream through.

    A row whose surroundings a smaller key has is known to repeat; its hash becomes KNOWN.
    Of the others, only those of anchors with different surroundings need to be compared.
    Up to ``most_rows`` rows of an anchor are held back to see that; more are split up.
    """
    start = split = None  # the last row's surroundings with their smallest key; the anchor being split up
    held = pd.DataFrame({c: [] for c in ("hash", "around", "key", "content", "place")}, dtype=np.int64)
    for rows in batches:
        settled = rows["hash"] == KNOWN
        yield rows.loc[settled, PLACES]
        rows = rows[~settled]
        if not len(rows):
            continue
        keys, new = rows["key"].to_numpy(), _begins(rows)
        smallest = keys[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        own = rows[["hash", "around"]].to_numpy()
        if start is not None and start[0] == tuple(own[0]):
            smallest[:np.argmax(new[1:]) + 1 if new[1:].any() else len(rows)] = start[1]
        start = (tuple(own[-1]), smallest[-1])
        known = keys > smallest
        yield rows.loc[known, PLACES].assign(hash=KNOWN)

        rows = rows[~known]
        goes_on = rows["hash"].to_numpy() == split
        yield rows.loc[goes_on, PLACES].assign(hash=SPLIT)
        held = pd.concat([held, rows[~goes_on]], ignore_index=True)
        if not len(held):
            continue
        anchor = held["hash"].to_numpy()
        last = len(held) - int((anchor == anchor[-1]).sum())  # this anchor's rows may go on
        if last:
            yield _to_compare(held.iloc[:last], most_rows)
            held = held.iloc[last:]
        if len(held) > most_rows:
            yield held[PLACES].assign(hash=SPLIT)
            held, split = held.iloc[:0], anchor[-1]
    if len(held):
        yield _to_compare(held, most_rows)


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch, joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The range of all windows that each anchor represents, with its bytes unless it is known to repeat.

    Anchors to be split up give one range for each window, under the window's hash.
    """
    for rows in batches:
        hashes, keys, contents, starts, ends, pieces = [], [], [], [], [], []
        windows = []
        for key, content, t, own, places in rows[["key", "content", "text", "hashes", "places"]].itertuples(index=False):
            if places is None or t is None:
                continue
            text, places, own = t.encode("utf-8", "replace"), np.asarray(places, np.int64), np.asarray(own, np.int64)
            known = own == KNOWN
            start = places >> COUNT_BITS
            end = start + (places & ((1 << COUNT_BITS) - 1)) + LENGTH
            certain = _merged(zip(start[known].tolist(), end[known].tolist()))
            split = own == SPLIT
            if split.any():
                count = (end - start)[split] - LENGTH + 1
                at = np.repeat(start[split] - np.cumsum(count) + count, count) + np.arange(count.sum())
                whole = _gram_hashes(np.frombuffer(text, np.uint8), LENGTH)[at].view(np.int64)
                windows.append(pd.DataFrame({
                    "hash": whole, "key": int(key), "content": int(content), "start": at, "end": 0,
                    "bytes": [text[a:a + LENGTH] for a in at.tolist()],
                }))
            own, start, end = own[~known & ~split], start[~known & ~split], end[~known & ~split]
            # Known ranges can go to any task; the key spreads them.
            hashes += [np.full(len(certain), int(key)), own]
            keys.append(np.full(len(certain) + len(start), int(key)))
            contents.append(np.full(len(certain) + len(start), int(content)))
            starts += [np.array([a for a, _ in certain], np.int64), start]
            ends += [np.array([b for _, b in certain], np.int64), np.zeros_like(end)]  # the bytes tell these ends
            pieces += [None] * len(certain) + [text[a:b] for a, b in zip(start.tolist(), end.tolist())]
        if pieces:
            yield pd.DataFrame({
                "hash": np.concatenate(hashes), "key": np.concatenate(keys), "content": np.concatenate(contents),
                "start": np.concatenate(starts), "end": np.concatenate(ends), "bytes": pieces,
            })
        if windows:
            yield _settled_windows(pd.concat(windows, ignore_index=True))


def _settled_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of one batch; those that repeat another one of it need no comparison, nor their bytes."""
    again = rows["key"] > rows.groupby("hash", sort=False)["key"].transform("min")
    return rows.assign(
        hash=rows["hash"].where(~again, rows["key"]), end=np.where(again, rows["start"] + LENGTH, 0),
        bytes=rows["bytes"].where(~again, None),
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated byte ranges (key, content, start, end) among rows sorted by hash."""

    def ranges(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = rows["bytes"].tolist()
        sizes = np.array([len(p) for p in pieces], np.int64)
        count = sizes - LENGTH + 1
        data = np.frombuffer(b"".join(pieces), np.uint8)
        owner = np.repeat(np.arange(len(pieces)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = (np.cumsum(sizes) - sizes)[owner] + within
        some = _perhaps_equal(data, at)
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[some]]
        keys = rows["key"].to_numpy()[owner]
        again = some[repeated_windows(windows, keys[some])]
        breaks = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(owner[again], prepend=-1) != 0))
        lasts = np.append(breaks[1:], len(again))[:len(breaks)] - 1
        a, b = again[breaks], again[lasts]
        first = rows["start"].to_numpy()[owner[a]]
        return pd.DataFrame({
            "key": keys[a], "content": rows["content"].to_numpy()[owner[a]],
            "start": first + within[a], "end": first + within[b] + LENGTH,
        })

    held: list[pd.DataFrame] = []
    size = 0
    for rows in batches:
        known = rows["bytes"].isna()
        yield rows.loc[known, ["key", "content", "start", "end"]]
        rows = rows[~known]
        if not len(rows):
            continue
        held.append(rows)
        size += int(rows["bytes"].str.len().sum()) - (LENGTH - 1) * len(rows)
        if size < WINDOWS:
            continue
        rows = pd.concat(held, ignore_index=True)
        hashes = rows["hash"].to_numpy()
        full = int(np.searchsorted(hashes, hashes[-1]))  # the last anchor's rows may go on
        if full:
            for a, b in _whole_groups(hashes[:full], rows["bytes"].str.len().to_numpy()[:full] - LENGTH + 1):
                yield ranges(rows.iloc[a:b])
        held = [rows.iloc[full:]]
        size = 0
    if held and sum(map(len, held)):
        yield ranges(pd.concat(held, ignore_index=True))


def _whole_groups(hashes: np.ndarray, windows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows with about WINDOWS windows that keep the rows of a hash together."""
    begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    limits = np.append(begins, len(hashes))
    for a, b in spans(np.add.reduceat(windows, begins).tolist(), WINDOWS):
        yield int(limits[a]), int(limits[b])


def _with_content(docs: DataFrame, key: str, text: str, column: str) -> DataFrame:
    """Add what tells texts with equal keys apart: a hash of the text if any key occurs twice, else 0."""
    unique = docs.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").isEmpty()
    return docs.withColumn(column, F.lit(0).cast("long") if unique else F.xxhash64(F.col(text)))


def repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", most_rows: int = MOST_ROWS
) -> DataFrame:
    """``(key, content, spans)``: the byte ranges to remove from each text that has any, which may overlap.

    Keys must be whole numbers. Texts with equal keys, or NULL ones, never count as repetitions of each other.
    ``content`` is 0 if no key occurs twice, else the ``xxhash64`` of the text that the ranges belong to.
    An anchor with more than ``most_rows`` different surroundings is split up; the result is the same.
    """
    texts = _with_content(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text", "content")
    return _spans(texts, most_rows).withColumnRenamed("key", key)


def _spans(texts: DataFrame, most_rows: int) -> DataFrame:
    """The ranges to remove from texts that have the columns key, content and text."""
    found = texts.mapInPandas(_find_anchors, "key long, content long, hash long, around long, place long")
    # Settled rows only pass through: their keys and places spread them.
    settled = F.when(F.col("hash") == KNOWN, F.xxhash64("key", "place")).otherwise(F.col("hash"))
    # Few anchors are left here. They are stored so that all others leave the disk before the texts are shuffled.
    shared = stored(found.repartition(settled).sortWithinPartitions("hash", "around", "key").mapInPandas(
        partial(_shared, most_rows=most_rows), "hash long, key long, content long, place long"
    ))
    of_text = shared.repartition("key", "content").groupBy("key", "content").agg(
        F.collect_list("hash").alias("hashes"), F.collect_list("place").alias("places")
    )
    pieces = texts.join(of_text, ["key", "content"]).mapInPandas(
        _cut, "hash long, key long, content long, start long, end long, bytes binary"
    )
    ranges = pieces.repartition("hash").sortWithinPartitions("hash").mapInPandas(
        _compare, "key long, content long, start long, end long"
    )
    return stored(ranges.groupBy("key", "content").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_spans(text: Column, ranges: Column, as_text: bool = False) -> Column:
    """What is left of a text without some byte ranges: ``kept`` bytes, ``n_removed`` and ``n_spans``.

    With ``as_text``, ``kept`` is a string; if a cut splits a character, its other bytes go too.
    Ranges may overlap or touch; such ranges count as one. NULL texts count as
    empty, and NULL ranges as none.
    """

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, removed in batches:
            rows = []
            for t, r in zip(texts, removed):
                data = (t or "").encode("utf-8", "replace")
                gone = _merged((x["start"], x["end"]) for x in r) if r is not None else []
                edges = [0, *(x for pair in gone for x in pair), len(data)]
                kept = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
                left = kept.decode("utf-8", "ignore") if as_text else kept
                rows.append((left, len(data) - len(kept), len(gone)))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut(text, ranges)


def with_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", column: str = "spans") -> DataFrame:
    """Add the byte ranges of each row's text that an earlier one has, see :func:`repeated_spans`; NULL if none."""
    rows = docs.drop(column)
    content, own_key, own_content, found = (unused(rows, c) for c in ("_content", "_key", "_content_of", "_found"))
    known = _with_content(rows, key, text, content)
    texts = known.select(F.col(key).alias("key"), F.col(content).alias("content"), F.col(text).alias("text"))
    ranges = _spans(texts, MOST_ROWS).toDF(own_key, own_content, found)
    return known.join(
        ranges, (F.col(key) == F.col(own_key)) & (F.col(content) == F.col(own_content)), "left"
    ).select(*[F.col(f"`{c}`") for c in rows.columns], F.col(found).alias(column))


def without_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts.

    All rows stay, with all their columns. If a cut splits a character, the rest of it goes too.
    NULL texts stay NULL. Rows that share a key are cut one by one, and never because of each other.
    """
    spans_ = unused(docs, "_repeated")
    kept = remove_spans(F.col(text), F.col(spans_), as_text=True)["kept"]
    return with_repeated_spans(docs, key, text, spans_).withColumn(
        text, F.when(F.col(spans_).isNull(), F.col(text)).otherwise(kept)
    ).drop(spans_)
