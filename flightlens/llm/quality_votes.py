"""Judge the quality of texts by the labels of the most similar labelled ones.

Texts are described by their words and by the shapes of these: which kinds of
characters follow each other, which shapes stand side by side, and which words repeat
the one before.  A truncated singular value decomposition of the term counts gives a
latent space, where texts that use the same terms lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from flightlens.llm.words import SPACE, flat_texts, hash_runs, hash_windows, separators, split_runs

SHAPES = 1024
WORDS = 2048
TERMS = SHAPES + WORDS
SAMPLE = 4000
DIMENSIONS = 24
WORD_SHARE = 0.3  # of the similarity; shapes tell more, and in few texts
NEIGHBOURS = 15
IS_SPACE = separators(SPACE)

# In shapes, letters are told apart by case only; bytes beyond ASCII count as small letters.
KINDS = np.arange(256, dtype=np.uint8)
KINDS[ord("a"):ord("z") + 1] = KINDS[128:] = ord("a")
KINDS[ord("A"):ord("Z") + 1] = ord("A")
KINDS[ord("0"):ord("9") + 1] = ord("0")


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a run of texts at a time, their hashes and a matrix of hashed term counts with one row for each."""
    for _, data, offsets in flat_texts(column):
        starts, ends, first = split_runs(data, offsets, IS_SPACE)
        rows = len(offsets) - 1
        row = np.repeat(np.arange(rows), np.diff(first))
        words = hash_runs(data, starts, ends, lower=True)
        kinds = KINDS[data]
        kept = np.ones(len(data), bool)
        kept[1:] = kinds[1:] != kinds[:-1]
        kept[starts] = True
        place = np.concatenate([[0], np.cumsum(kept)])
        shapes = hash_runs(kinds[kept], place[starts], place[ends])
        same = row[1:] == row[:-1]
        pairs = hash_windows(shapes, 2)[same] if len(shapes) > 1 else shapes[:0]
        repeats = np.flatnonzero(same & (words[1:] == words[:-1])) + 1
        terms = np.concatenate([shapes % np.uint64(SHAPES - 1), pairs % np.uint64(SHAPES - 1),
                                np.full(len(repeats), SHAPES - 1, np.uint64), words % np.uint64(WORDS) + np.uint64(SHAPES)])
        owner = np.concatenate([row, row[1:][same] if len(row) else row, row[repeats], row])
        counts = np.bincount(owner * TERMS + terms.astype(np.int64), minlength=rows * TERMS)
        yield hash_runs(data, offsets[:-1], offsets[1:]), counts.reshape(rows, TERMS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Relative frequencies of terms, with rare terms and small shares raised, for shapes and for words."""
    shapes, words = (unit(np.sqrt(part) * weight) for part, weight in zip(
        np.split(counts, [SHAPES], axis=1), np.split(rarity, [SHAPES])))
    return np.hstack([shapes * np.float32(np.sqrt(1 - WORD_SHARE)), words * np.float32(np.sqrt(WORD_SHARE))])


def main_axes(terms: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """The ``count`` directions along which the rows of ``terms`` vary most, found by subspace iteration."""
    axes = np.random.default_rng(1).normal(size=(terms.shape[1], count)).astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(terms.T @ (terms @ axes))[0]
    return axes


def quality_scores(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Append ``score`` to ``documents``: from 0 to 1, higher where label 1 is likelier.

    ``labels`` has ``text`` and ``label`` (0 or 1).  At most ``sample`` of its rows,
    chosen by a hash of the text, are kept as voters.  A text's score is the mean
    label of its ``neighbours`` most similar voters, weighted by cosine similarity;
    a voter with the same text has no vote, so no label decides on its own text.
    Texts that resemble no voter, such as empty and null ones, get the voters' mean
    label, and every text gets 0.5 if there are no voters.  A column already called
    ``score`` is replaced.
    """
    spark = documents.sparkSession
    chosen = (labels.where("text is not null and label in (0, 1)").select("text", F.col("label").cast("double"))
              .orderBy(F.xxhash64("text"), "label").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, rows = [], []
            for texts, counts in term_counts(batch["text"]):
                prints += texts.view(np.int64).tolist()
                rows += [row.tobytes() for row in np.minimum(counts, 65535).astype(np.uint16)]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(prints, pa.int64()), pa.array(rows, pa.binary())], ["label", "print", "counts"])

    voters = chosen.mapInArrow(describe, "label double, print long, counts binary").collect()
    votes = np.array([v.label for v in voters])
    prints = np.array([v.print for v in voters], np.int64).view(np.uint64)
    counts = np.array([np.frombuffer(v.counts, np.uint16) for v in voters], np.float32).reshape(-1, TERMS)
    rarity = (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))).astype(np.float32)
    terms = weighted(counts, rarity)
    axes = main_axes(terms, DIMENSIONS)
    # The number of voters is bounded by ``sample``.
    shared = spark.sparkContext.broadcast((rarity, axes, unit(terms @ axes), votes, prints))
    names = [c for c in documents.columns if c != "score"]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, axes, latent, votes, prints = shared.value
        prior, near = votes.mean() if len(votes) else 0.5, min(neighbours, len(votes))
        for batch in batches:
            scores = [np.zeros(0)]
            for texts, counts in term_counts(batch["text"]):
                if not near:
                    scores.append(np.full(len(counts), prior))
                    continue
                cosine = unit(weighted(counts, rarity) @ axes) @ latent.T
                cosine[texts[:, None] == prints] = 0
                best = np.argpartition(cosine, -near, axis=1)[:, -near:]
                weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 0).astype(np.float64)
                total = weight.sum(axis=1)
                scores.append(np.where(total > 0, (weight * votes[best]).sum(axis=1) / np.where(total > 0, total, 1), prior))
            yield pa.RecordBatch.from_arrays(
                [batch[n] for n in names] + [pa.array(np.clip(np.concatenate(scores), 0, 1))], [*names, "score"])

    documents = documents.select(*(F.col(f"`{n}`") for n in names))
    return documents.mapInArrow(vote, T.StructType([*documents.schema, T.StructField("score", T.DoubleType())]))


def labelled_texts(documents: DataFrame, labels: DataFrame, where: str, sample: int = SAMPLE) -> DataFrame:
    """The texts of at most ``sample`` rows of ``labels`` (doc_id, quality) for which ``where`` holds."""
    ids = (labels.where("doc_id is not null and quality in (0, 1)").where(where)
           .select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label")).distinct()
           .orderBy(F.xxhash64("labelled"), "label").limit(sample))
    # Bounded by ``sample``, so the documents need not move.
    return (documents.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("labelled"))
            .select("text", "label"))
