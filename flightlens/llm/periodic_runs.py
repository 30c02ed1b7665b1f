"""Find stretches of a text that repeat the same few words over and over, and cut them down.

Positions of a text whose following words agree form classes: the longer the common
words, the finer the classes.  Joining classes from the longest agreement down, two
positions that become neighbours within a class, no farther apart than the words they
share, start with the same words twice in a row.  That is where a run shows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.words import SPACE, flat_texts, hash_runs, hash_windows, mix, separators, split_runs

TIMES = 4  # a run holds its period so often at least
SHORTEST = 6  # and so many words
IS_SPACE = separators(SPACE)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def heads(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values, the place of the first one equal to it."""
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return np.repeat(new, np.diff(np.append(new, len(values))))


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions with those that share most next to each other, and how many symbols each shares with the next.

    Each round doubles the number of symbols by which positions are told apart.
    Some last symbol of every text must occur nowhere else.
    """
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    rank[order] = heads(symbols[order])
    ranks, length, open_ = [rank], 1, order
    while True:
        of = rank[open_]
        open_ = open_[np.bincount(of, minlength=len(rank))[of] > 1]
        if not len(open_):
            break
        key = rank[open_] * len(rank) + rank[open_ + length]
        by = np.argsort(key, kind="stable")
        open_, key = open_[by], key[by]
        old = rank[open_]
        rank = rank.copy()
        rank[open_] = old + heads(key) - heads(old)
        ranks.append(rank)
        length *= 2
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    left = np.flatnonzero(ranks[0][a] == ranks[0][b])  # the others share nothing
    a, b, common = a[left], b[left], np.zeros(len(left), np.int64)
    for i in reversed(range(len(ranks))):
        common += (ranks[i][a + common] == ranks[i][b + common]).astype(np.int64) << i
    shared[left] = common
    return order, shared


def close_pairs(order: np.ndarray, shared: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (a, b, common): neighbours within a class whose ``common`` symbols hold their distance ``times`` - 1 times.

    Classes are joined in the order of falling ``shared``, down to ``least``.  Each keeps
    its positions in a sorted list, and the smaller list goes into the larger one.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    nodes = np.unique(np.concatenate([edges, edges + 1]))
    lists = [[p] for p in order[nodes].tolist()]
    parent = list(range(len(nodes)))
    found = []

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for node, common in zip(np.searchsorted(nodes, edges).tolist(), shared[edges].tolist()):
        into, other = root(node), root(node + 1)
        if len(lists[into]) < len(lists[other]):
            into, other = other, into
        parent[other] = into
        large, small, reach, last = lists[into], lists[other], common // (times - 1), -1
        for i, place in enumerate(small):
            at = bisect_left(large, place)
            if at and large[at - 1] != last and place - large[at - 1] <= reach:
                found.append((large[at - 1], place, common))
            if at < len(large) and large[at] - place <= reach and (i + 1 == len(small) or small[i + 1] > large[at]):
                found.append((place, large[at], common))
            large.insert(at, place)
            last = place
        lists[other] = None
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = SHORTEST, times: int = TIMES
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, in order, of texts given as word hashes.

    ``first`` holds the number of each text's first word and the number of all words.
    """
    none = np.zeros(0, np.int64)
    # The first words of a run come again one period later, with at least so many equal words.
    least = min(max(shortest, times * period) - period for period in range(1, shortest + 1))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < least:
        return none, none, none
    own = mix(text.astype(np.uint64) + np.uint64(1))  # words of different texts never agree
    inside = np.flatnonzero(text[least - 1:] == text[:len(text) - least + 1])
    windows = hash_windows(words, least)[inside] ^ own[inside]
    by = np.argsort(windows)
    again = np.flatnonzero(windows[by][1:] == windows[by][:-1])
    if not len(again):
        return none, none, none
    # Only texts with such a repetition go on; each gets a last symbol of its own.
    chosen = np.unique(text[inside[by[again]]])
    kept = np.flatnonzero(np.isin(text, chosen))
    ends = np.flatnonzero(np.diff(text[kept], append=-1)) + 1
    symbols = np.insert(np.unique(words[kept] ^ own[kept], return_inverse=True)[1] + len(ends), ends, np.arange(len(ends)))
    number = np.insert(kept, ends, -1)
    pairs = close_pairs(*suffix_order(symbols), least, times)
    a, b, common = pairs.T
    starts = (a == 0) | (symbols[a - 1] != symbols[b - 1])  # a run starts where its period cannot begin earlier
    a, period, common = a[starts], (b - a)[starts], common[starts]
    enough = common + period >= np.maximum(shortest, times * period)
    start, period, length = number[a[enough]], period[enough], (common + period)[enough]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, keep: np.ndarray
           ) -> pa.Array:
    """The kept words of each text, with one space between them."""
    starts, ends, text = starts[keep], ends[keep], text[keep]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] = 1
    edge[ends] -= 1
    taken = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    gaps = ends[:-1][text[1:] == text[:-1]]
    data = data.copy()
    data[gaps] = ord(" ")
    taken[gaps] = True
    size = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())


def collapse_runs(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """Runs of repeated words in each document's ``text``, and the text with one period left of each.

    A run is as long as it can be, has ``shortest`` words or more, and holds its
    smallest period ``times`` times at least (3 or more).  Returns the columns ``keep`` with
    ``n_words``, ``runs`` (array of start, length and period in words, by start and
    period) and ``collapsed``: the words outside runs and the first period of each run,
    joined by single spaces; a word that any run drops is gone.  Words are what white
    space separates and compare exactly.  Null, empty and blank texts have no words and
    an empty ``collapsed``.  Each row stands alone, so repeated rows and ids do no harm.
    """
    names = list(keep)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in flat_texts(batch.column(len(names))):
                starts, ends, first = split_runs(data, offsets, IS_SPACE)
                start, length, period = find_runs(hash_runs(data, starts, ends), first, shortest, times)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                covered = np.zeros(len(starts) + 1, np.int64)
                np.add.at(covered, start + period, 1)
                np.add.at(covered, start + length, -1)
                kept = np.cumsum(covered[:-1]) == 0
                runs = pa.StructArray.from_arrays([start - first[:-1][text[start]], length, period], fields=list(RUN))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), runs)
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(names)], pa.array(np.diff(first)), runs, joined(data, offsets, starts, ends, text, kept)],
                    [*names, "n_words", "runs", "collapsed"])

    # The text travels last, so that it may be kept as well.
    columns = documents.select(*(F.col(f"`{c}`") for c in names), F.col("text").alias("text to search"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in columns.schema[:-1])
    return columns.mapInArrow(
        find, f"{fields}n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
