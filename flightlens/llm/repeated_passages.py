"""Remove passages that an earlier document already holds, word for word.

Each document is parsed relative to the earlier ones, as in relative Lempel-Ziv
coding.  The reference index holds blocks of 26 words that the texts themselves
select: of all blocks within a window of 50 words, the one with the smallest hash.
Equal windows select equal blocks, wherever they stand.  A document's blocks that
follow each other in one earlier document as well make up a factor, and each factor
of 50 words or more is a repeated passage.  Where factors begin and end, a passage
may go on for some words or continue in another document, so the windows there
that hold an indexed block are compared by their own hashes.  The insides of factors
need no comparison: some earlier document has the same windows and stands in for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.membership import split_by_keys
from flightlens.llm.passages import without_spans
from flightlens.llm.stages import staged
from flightlens.llm.words import SPACE, flat_texts, hash_runs, hash_windows, separators, split_runs

WINDOW = 50
BLOCK = 26  # more than half a window, so that the blocks of neighbouring windows leave no gap
CHOICE = WINDOW - BLOCK + 1  # blocks in a window
IS_SPACE = separators(SPACE)
WORD = r"[^\x20\x09-\x0D]+"
DOC = "doc struct<doc_id: bigint, copy: bigint>"


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values is, the first of equal ones."""
    place, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        done += step
    return place


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first place of each run with equal ``columns``."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def windows_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """All windows: row of the text, first word, hash, selected block's hash and first word.

    Windows in a row that select equal blocks share the place of the first one's.
    In periodic texts, where that may go on for long, a new place is taken after
    each ``CHOICE`` windows.
    """
    for row, data, offsets in flat_texts(texts):
        starts, ends, first = split_runs(data, offsets, IS_SPACE)
        words = hash_runs(data, starts, ends)
        if len(words) < WINDOW:
            continue
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        whole = np.flatnonzero(text[:-WINDOW + 1] == text[WINDOW - 1:])
        if not len(whole):
            continue
        blocks, text = hash_windows(words, BLOCK), text[whole]
        place = first_least(blocks, CHOICE)[whole]
        run = run_starts(text, blocks[place])
        since = np.arange(len(whole)) - np.repeat(run, np.diff(np.append(run, len(whole))))
        place = place[np.arange(len(whole)) - since % CHOICE]
        yield row + text, whole - first[text], hash_windows(words, WINDOW)[whole], blocks[place], place - first[text]


def selected_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and first word of the blocks that each document selects."""
    for batch in batches:
        for row, _, _, block, at in windows_of(batch["text"]):
            new = run_starts(row, at)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(row[new])), pa.array(block[new].view(np.int64)), pa.array(at[new], pa.int32())],
                ["doc", "block", "at"])


def known_blocks(blocks: DataFrame) -> DataFrame:
    """For each document, its blocks that other documents have too, in the order of the text.

    ``source`` is the first document with the block, null where that is the document
    itself, and ``shift`` how many words further on the block stands here.
    """
    # Written first, so that Spark may split the rows of a very common block over several tasks of the join.
    index = staged(blocks.groupBy("block").agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc.doc_id").alias("last"))
                   .where("first.doc.doc_id < last").select("block", "first"), "passage-index")
    source = F.when(F.col("first.doc.doc_id") < F.col("doc.doc_id"), F.xxhash64("first.doc"))
    return (blocks.join(index, "block")
            .select("doc", F.struct("at", source.alias("source"), (F.col("at") - F.col("first.at")).alias("shift")).alias("known"))
            .groupBy("doc").agg(F.array_sort(F.collect_set("known")).alias("known")))


def factors(known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of the factors of ``WINDOW`` words or more."""
    row, items = pc.list_parent_indices(known).to_numpy(), known.flatten()
    at, shift = (items.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "shift"))
    source = items.field("source")
    earlier = source.is_valid().to_numpy(zero_copy_only=False)
    gaps = np.cumsum(np.diff(at, prepend=at[:1]) > BLOCK)
    first = run_starts(row, source.fill_null(0).to_numpy(zero_copy_only=False), earlier, shift, gaps)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    start, end = at[first], at[last] + BLOCK
    long = earlier[first] & (end - start >= WINDOW)
    return row[first][long], start[long], end[long]


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of each text, and the hashes of the windows that must be compared at their boundaries."""
    def rows(doc: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray, window: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([doc.take(pa.array(row)), pa.array(start, pa.int32()), pa.array(end, pa.int32()), window],
                                          ["doc", "start", "end", "window"])

    for batch in batches:
        doc, known = batch["doc"], batch["known"]
        row, start, end = factors(known)
        yield rows(doc, row, start, end, pa.nulls(len(row), pa.int64()))
        begin = row << 32 | start
        places = pc.list_parent_indices(known).to_numpy() << 32 | known.flatten().field("at").to_numpy().astype(np.int64)
        for text, first, window, _, at in windows_of(batch["text"]):
            open_ = np.isin(text << 32 | at, places)
            if len(begin):
                # Factors of a text end in the order in which they start.
                factor = np.searchsorted(begin, text << 32 | first, "right") - 1
                open_ &= (factor < 0) | (row[factor] != text) | (end[factor] < first + WINDOW)
            yield rows(doc, text[open_], first[open_], first[open_] + WINDOW, pa.array(window[open_].view(np.int64)))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """For each ``doc``, the spans of words that a document with a smaller id has too."""
    texts = texts.where("doc is not null")
    blocks = staged(texts.mapInArrow(selected_blocks, f"{DOC}, block long, at int"), "passage-blocks")
    known = staged(known_blocks(blocks), "known-blocks")
    candidates, _ = split_by_keys(texts, known, "doc")
    parsed = staged(candidates.join(known, "doc").select("doc", "text", "known")
                    .mapInArrow(parse, f"{DOC}, start int, end int, window long"), "factors")
    windows = parsed.where("window is not null")
    firsts = staged(windows.groupBy("window").agg(F.min("doc.doc_id").alias("first"), F.max("doc.doc_id").alias("last"))
                    .where("first < last").select("window", "first"), "first-windows")
    later = windows.join(firsts, "window").where("doc.doc_id > first")
    return (parsed.where("window is null").select("doc", "start", "end").unionByName(later.select("doc", "start", "end"))
            .groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Words of each document without those in 50-word passages of documents with a smaller ``doc_id``.

    Words are runs without ASCII white space and compared exactly.  A passage
    counts wherever it starts in an earlier document, whatever is removed there.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces.  Null and blank texts have no words.  Rows without
    ``doc_id`` lose nothing.  Rows that repeat one lose nothing to each other; each of
    their texts is parsed by itself.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "doc", F.when(F.col("doc_id").isNotNull() & F.col("text").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("copy"))))
    spans = staged(repeated_spans(texts), "repeated-passages")
    changed, same = split_by_keys(texts, spans, "doc")
    words = F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    return (changed.join(spans, "doc", "left").unionByName(same, allowMissingColumns=True)
            .select("doc_id", words.alias("words"), "spans")
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    without_spans(F.col("words"), F.col("spans.start"), F.col("spans.end")).alias("kept"))
            .select("doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"),
                    F.array_join("kept", " ").alias("kept")))
