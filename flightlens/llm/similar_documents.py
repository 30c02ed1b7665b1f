"""Find documents whose sets of five-word shingles are alike, and the groups they form.

Texts are reduced to their distinct shingles, and equal sets to one of them.
Each set then emits partition signatures (see ``shingles``): the hash domain is
cut into more ranges than two similar sets can differ in, so such sets agree on
the content of some range.  All sets that share a signature meet at the smallest
of them, their hub.  Most meet over one common phrase only: small bitmaps of the
sets bound how much two of them can share, and only texts that may still have a
partner at their hub travel there, where every pair is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.shingles import shingle_sets, signatures
from flightlens.llm.stages import connected, staged
from flightlens.llm.words import mix

# Sets of one hub that are compared in one task; more are dealt out in blocks.
BLOCK = 2048
# Shingles whose signatures one bucket takes.
SHINGLES = 1 << 24
# Bits of a set's bitmap; each holds whether an odd number of its elements fall there.
BITS = 1024


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bitmap that differs between two sets in no more bits than the sets do in elements."""
    places = (shingles & np.uint64(BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=BITS) & 1).astype(np.uint8)).tobytes()


def set_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), fingerprint(s), parity_bits(s)) if len(s) else (0, None, None)
                for s in shingle_sets(batch["text"])]
        sizes, prints, bits = zip(*sets) if sets else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "print", "bits"])


def deal_signatures(buckets: int):
    """Pack a batch's signatures into one row for each of ``buckets`` slices of their range."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owned = {fingerprint(s): signatures(s) for s in shingle_sets(batch["text"]) if len(s)}
            if not owned:
                continue
            owners = np.repeat(np.fromiter(owned, np.int64, len(owned)), [len(s) for s in owned.values()])
            found = np.concatenate(list(owned.values()))
            bucket = (found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            found, owners = found[order].astype(np.uint32), owners[order]
            runs = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in runs], pa.int32()),
                 pa.array([found[a:b].tobytes() for _, a, b in runs], pa.binary()),
                 pa.array([owners[a:b].tobytes() for _, a, b in runs], pa.binary())],
                ["bucket", "signatures", "owners"])
    return deal


def meet(bucket: pa.Table) -> pa.Table:
    """Send every set that shares a signature in this bucket to the smallest set that has it."""
    found = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in bucket["signatures"]])
    owners = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in bucket["owners"]])
    order = np.lexsort((owners, found))
    found, owners = found[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    size = np.diff(np.concatenate([first, [len(found)]]))
    shared = np.repeat(owners[first] != owners[first + size - 1], size)
    pairs = np.stack([np.repeat(owners[first], size)[shared], owners[shared]], axis=1)
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
    return pa.table({"hub": pa.array(pairs[:, 0]), "print": pa.array(pairs[:, 1])})


def possible_partners(percent: int):
    """Keep the sets that can be similar to another one of their block, judged by sizes and bitmaps."""
    def keep(block: pa.Table) -> pa.Table:
        sizes = block["n_shingles"].to_numpy()
        bits = np.frombuffer(b"".join(block["bits"].to_pylist()), np.uint8).reshape(len(block), -1)
        signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
        both = sizes[:, None] + sizes[None, :]
        differ = np.maximum((BITS - signs @ signs.T) / 2, np.abs(sizes[:, None] - sizes[None, :]))
        possible = (100 + percent) * differ <= (100 - percent) * both
        np.fill_diagonal(possible, False)
        return block.select(["doc_id", "hub", "x", "y"]).filter(pa.array(possible.any(axis=1)))
    return keep


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common, as a square matrix."""
    size = len(sets)
    owners = np.repeat(np.arange(size), [len(s) for s in sets])
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(element, kind="stable")
    owners, held = owners[order], held[element[order]]
    # Elements that many sets hold are multiplied as a matrix, the others are counted pair by pair.
    many = held > 16
    column = np.cumsum(np.concatenate([[0], np.diff(element[order][many]) != 0])) if many.any() else []
    counts = np.zeros((size, size), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        here = (column >= start) & (column < start + 4096)
        block = np.zeros((size, 4096), np.float32)
        block[owners[many][here], column[here] - start] = 1
        counts += block @ block.T
    for k in range(2, 17):
        groups = owners[held == k].reshape(-1, k)
        for i in range(k):
            for j in range(k):
                if i != j and len(groups):
                    np.add.at(counts, (groups[:, i], groups[:, j]), 1)
    return counts


def similar_pairs(percent: int):
    """Compare all texts that met at a hub; link each to the first of its group there."""
    def compare(block: pa.Table) -> pa.Table:
        sets = list(shingle_sets(block["text"]))
        sizes = np.array([len(s) for s in sets])
        common = common_counts(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        ids, a, b = block["doc_id"].to_numpy(), [], []
        open_ = np.ones(len(sets), bool)
        for first in range(len(sets)):
            if not open_[first]:
                continue
            open_[first], reached = False, np.array([first])
            while len(reached):
                reached = np.flatnonzero(linked[reached].any(axis=0) & open_)
                open_[reached] = False
                a.append(ids[reached])
                b.append(np.full(len(reached), ids[first]))
        return pa.table({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})
    return compare


def needed_hubs(met: DataFrame) -> DataFrame:
    """Drop hubs whose sets all meet at one smaller hub as well, which compares them anyway."""
    smaller = (met.where("hub < print").groupBy(F.col("print").alias("hub")).agg(F.min("hub").alias("smaller")))
    there = met.select(F.col("hub").alias("smaller"), "print", F.lit(True).alias("there"))
    covered = (met.join(smaller, "hub").join(there, ["smaller", "print"], "left")
               .groupBy("hub").agg(F.count("there").alias("known"), F.count("*").alias("all")).where("known = all"))
    return met.join(covered.select("hub"), "hub", "left_anti")


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns, for each
    document, ``doc_id``, ``n_shingles`` (its number of distinct shingles) and
    ``component_id``, the smallest ``doc_id`` that it reaches over links.  A null
    or blank text has no shingles and stands alone.  A row without ``doc_id`` is
    left out.  An empty table gives no rows.
    """
    if percent != 80:
        raise ValueError("signatures are made for a similarity of 80 percent")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    prints = staged(texts.mapInArrow(set_prints, "doc_id long, n_shingles long, print long, bits binary"), "prints")
    distinct = prints.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"))

    # Buckets grow in number, not in size, with the corpus.
    shingles = prints.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // SHINGLES)
    dealt = texts.mapInArrow(deal_signatures(buckets), "bucket int, signatures binary, owners binary")
    met = staged(dealt.groupBy("bucket").applyInArrow(meet, "hub long, print long").distinct(), "meetings")

    met = staged(needed_hubs(met), "hubs")
    blocks = met.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    members = (met.join(blocks, "hub").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .join(distinct, "print")
               .select("doc_id", "hub", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    likely = (members.join(prints.select("doc_id", "n_shingles", "bits"), "doc_id").groupBy("hub", "x", "y")
              .applyInArrow(possible_partners(percent), "doc_id long, hub long, x int, y int"))
    links = (likely.join(texts, "doc_id").groupBy("hub", "x", "y")
             .applyInArrow(similar_pairs(percent), "a long, b long"))
    groups = connected(links)

    return (prints.join(distinct.select("print", F.col("doc_id").alias("node")), "print", "left")
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))
