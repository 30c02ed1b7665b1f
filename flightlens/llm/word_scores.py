"""Score texts with a language model that spells words from the pieces of a public vocabulary.

The model gives a word its discounted share of the training tokens, and hands the
rest to a spelling model: the summed probability of all ways to put the word
together from vocabulary pieces.  Piece probabilities start from the vocabulary's
own scores and are fitted to the distinct training words.  Words that a text has
used already become likelier in it.  There is one such model for each large group
of training texts, such as a language, and a text's probability is that of the
mixture of all groups; to which of them the text itself belongs is not used.

Words travel as packed lists, one for each part of the documents and slice of their
hash range, so that every distinct word of a slice is counted and spelled once.  The
tokens stay with their part and get the words' scores there, so no task's load
follows how often a word is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.lattice import SPACE, Lattice, Pieces
from flightlens.llm.stages import staged
from flightlens.llm.words import byte_slices, hash_runs

SPELLED = 20_000  # words in one lattice
TEXTS = 20_000  # documents for each slice of the words
CHARACTERS = 0x110000
HABIT = 1000.0  # a word's earlier uses in a text weigh like so many tokens of the corpus share


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, A-Z in lower case, and each token's word and text number."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null("")))
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    coded = split.flatten().dictionary_encode()
    words, token = coded.dictionary, coded.indices.to_numpy()
    if (blank := pc.index(words, pa.scalar("", words.type)).as_py()) >= 0:  # before or after white space
        words = words.filter(pc.not_equal(words, ""))
        row, token = row[token != blank], token[token != blank]
        token = token - (token > blank)
    return words, token, row


def slices(words: pa.Array, count: int) -> np.ndarray:
    """The slice, of ``count``, that each word belongs to."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    return ((hash_runs(data, offsets[:-1], offsets[1:]) >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def split_list(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The words of space-joined lists in one array, and their number by list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lists = pc.split_pattern(column, " ")
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(column, "").to_numpy(zero_copy_only=False)
    words = lists.flatten()
    return words.filter(pc.not_equal(words, "")), np.where(empty, 0, sizes)


PACKED = "slice int, part long, words string, counts binary, tokens binary, sizes binary, ids binary"


def deal_words(count: int, kinds: int):
    """Pack each part of the documents: by slice, its distinct words and their training counts by group.

    One more row, of slice -1, has the part's tokens as places in those words, slice
    after slice, and how many each text has.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_number = 0
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 23):
                words, token, row = lower_words(part["text"])
                place = slices(words, count)
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(count + 1))
                rank = np.empty(len(words), np.int32)
                rank[order] = np.arange(len(words))
                words, token = words.take(pa.array(order)), rank[token]
                learned = part["kind"].to_numpy()[row]
                counts = np.array([np.bincount(token[learned == k], minlength=len(words)) for k in range(kinds)], np.int64)
                sizes = np.bincount(row, minlength=len(part)).astype(np.int32)
                runs = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                name, none = (TaskContext.get().partitionId() << 32) + part_number, [b""] * len(runs)
                part_number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1, *(i for i, _, _ in runs)], pa.int32()), pa.array([name] * (len(runs) + 1), pa.int64()),
                     pa.array(["", *(" ".join(words[a:b].to_pylist()) for _, a, b in runs)], pa.string()),
                     pa.array([b"", *(counts[:, a:b].tobytes() for _, a, b in runs)], pa.binary()),
                     *(pa.array([x.tobytes(), *none], pa.binary()) for x in (token, sizes, part["doc_id"].to_numpy()))],
                    ["slice", "part", "words", "counts", "tokens", "sizes", "ids"])
    return deal


def deal_counts(count: int):
    """Pack the words of training texts and their counts, by slice and group."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 23):
                for kind in pc.unique(part["kind"]).to_pylist():
                    words, token, _ = lower_words(part.filter(pc.equal(part["kind"], kind))["text"])
                    n = np.bincount(token, minlength=len(words))
                    place = slices(words, count)
                    order = np.argsort(place, kind="stable")
                    cuts = np.searchsorted(place[order], np.arange(count + 1))
                    words, n = words.take(pa.array(order)), n[order]
                    runs = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i for i, _, _ in runs], pa.int32()), pa.array([kind] * len(runs), pa.int32()),
                         pa.array([" ".join(words[a:b].to_pylist()) for _, a, b in runs], pa.string()),
                         pa.array([n[a:b].tobytes() for _, a, b in runs], pa.binary())], ["slice", "kind", "words", "counts"])
    return deal


def add_counts(group: pa.Table) -> pa.Table:
    """Each group's distinct words of a slice, with the sums that the model needs of them."""
    words, sizes = split_list(group["words"])
    coded = words.dictionary_encode()
    word, n = coded.indices.to_numpy(), np.frombuffer(b"".join(group["counts"].to_pylist()), np.int64)
    kind = np.repeat(group["kind"].to_numpy(), sizes)
    rows = []
    for k in np.unique(kind).tolist():
        held = np.bincount(word[kind == k], n[kind == k], minlength=len(coded.dictionary))
        own = coded.dictionary.filter(pa.array(held > 0))
        rows.append({"kind": k, "words": " ".join(own.to_pylist()), "tokens": int(held.sum()), "types": len(own),
                     "once": int((held == 1).sum()), "twice": int((held == 2).sum()),
                     "distinct": 0 if rows else len(coded.dictionary)})
    return pa.Table.from_pylist(rows, schema=LISTS)


LISTS = pa.schema([("kind", pa.int32()), ("words", pa.string()), ("tokens", pa.int64()), ("types", pa.int64()),
                   ("once", pa.int64()), ("twice", pa.int64()), ("distinct", pa.int64())])


class Speller:
    """Probability of a word as the sum over all its segmentations.

    The first piece is drawn from those with a word start, each later one from the
    others, from all single characters, or is the word's end.
    """

    def __init__(self, opens: np.ndarray, weights: np.ndarray, unknown: float, end: float):
        later = weights[~opens].sum() + unknown + end
        pieces = np.log(np.where(opens, weights / weights[opens].sum(), weights / later))
        self.edges, self.end = np.append(pieces, np.log(unknown / later / CHARACTERS)), np.log(end / later)

    def logs(self, lattice: Lattice) -> np.ndarray:
        return lattice.forward(self.edges[lattice.piece])[lattice.last] + self.end

    def expected(self, lattice: Lattice) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability; unknown characters last."""
        weight = self.edges[lattice.piece]
        to = lattice.forward(weight)
        share = np.exp(to[lattice.start] + weight - to[lattice.end])
        mass = np.zeros(lattice.size + 1)
        mass[lattice.last] = 1
        for a, b in zip(lattice.steps[-2::-1], lattice.steps[:0:-1]):
            share[a:b] *= mass[lattice.end[a:b]]
            np.add.at(mass, lattice.start[a:b], share[a:b])
        return np.bincount(lattice.piece % len(self.edges), share, minlength=len(self.edges))


def lattices(pieces: Pieces, words: pa.Array) -> Iterator[Lattice]:
    for i in range(0, len(words), SPELLED):
        yield pieces.lattice([SPACE + w for w in words[i:i + SPELLED].to_pylist()])


def occurrence(token: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each token's word came before it in the same text."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(text * (int(token.max(initial=0)) + 1) + token, kind="stable")
    new = (np.diff(token[order], prepend=-1) != 0) | (np.diff(text[order], prepend=-1) != 0)
    first = np.flatnonzero(new)
    before = np.empty(len(token), np.int64)
    before[order] = np.arange(len(token)) - np.repeat(first, np.diff(np.append(first, len(token))))
    return before


def corpus_scores(documents: DataFrame, learned: str, texts: list[str], scores: list[float],
                  group: str = "cast(null as string)", groups: int = 6) -> DataFrame:
    """Log10 probability of each whole text under a model of the rows where ``learned`` holds.

    ``texts`` and ``scores`` are a vocabulary's pieces and their places in its list,
    counted down from 0.  ``group`` splits the training rows; its ``groups - 1`` most
    frequent values get a model each and all others share one.  Tokens are runs
    without ASCII white space, A-Z in lower case, and one end for each text; a null
    or blank text is its end alone.  Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that the training rows have), ``train_tokens``, ``score``, and
    ``base_score``, that of single words with half a count added.  Rows without
    ``doc_id`` are left out.
    """
    spark = documents.sparkSession
    # Slices grow in number, not in size, with the corpus.
    count = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")), documents.count() // TEXTS)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.expr(learned).alias("learned"),
                            F.expr(group).cast("string").alias("group")).where("doc_id is not null")
    frequent = [r["group"] for r in rows.where("learned and group is not null").groupBy("group").count()
                .orderBy(F.desc("count"), "group").limit(groups - 1).collect()]
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, frequent)).cast("array<string>"), F.col("group")), F.lit(0)).cast("int")
    rows = rows.select("doc_id", "text", F.when(F.col("learned"), kind).otherwise(-1).alias("kind"))
    kinds = len(frequent) + 1
    training = rows.where("kind >= 0")
    lists = staged(training.select("text", "kind").mapInArrow(deal_counts(count), "slice int, kind int, words string, counts binary")
                   .groupBy("slice").applyInArrow(add_counts, "kind int, words string, tokens long, types long, once long, twice long, distinct long"),
                   "training-words")
    ends, tokens, types, once, twice, distinct = np.zeros((6, kinds), np.int64)
    for r in training.groupBy("kind").count().collect():
        ends[r["kind"]] = r["count"]
    for r in lists.groupBy("kind").agg(*(F.sum(c).alias(c) for c in ("tokens", "types", "once", "twice", "distinct"))).collect():
        for name, column in (("tokens", tokens), ("types", types), ("once", once), ("twice", twice), ("distinct", distinct)):
            column[r["kind"]] = r[name]
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.05, 0.95)

    # What is sent to the tasks follows the vocabulary and the number of groups, not the corpus.
    start = 1 / (100 - np.array(scores))
    opens = np.array([t.startswith(SPACE) for t in texts])
    first = spark.sparkContext.broadcast((texts, Speller(opens, start, start.mean(), start.sum() / 2)))

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, speller = first.value
        pieces, used = Pieces(names), {}
        for batch in batches:
            for k, words in zip(batch["kind"].to_pylist(), batch["words"]):
                for lattice in lattices(pieces, split_list(pa.array([words.as_py()]))[0]):
                    used[k] = used.get(k, 0) + speller.expected(lattice)
        for k, n in used.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), k, np.int32)), pa.array(np.arange(len(n))), pa.array(n)], ["kind", "piece", "used"])

    used = np.full((kinds, len(texts) + 1), 0.01)
    for r in (lists.select("kind", "words").mapInArrow(use, "kind int, piece long, used double")
              .groupBy("kind", "piece").agg(F.sum("used").alias("used")).collect()):
        used[r["kind"], r["piece"]] += r["used"]
    spellers = [Speller(opens, u[:-1], u[-1], t + 0.01) for u, t in zip(used, types)]
    fitted = spark.sparkContext.broadcast((texts, spellers))
    total, vocabulary = int(tokens.sum() + ends.sum()), int(distinct.sum()) + bool(ends.sum())
    own_total = np.maximum(tokens + ends, 1)
    rest = np.where(ends > 0, discount * (types + 1) / own_total, 1.0)
    end_share = 1 / (types + 2)
    # A group without training texts takes no part, unless there are none at all.
    prior = np.log(np.maximum(ends, 1e-300) / ends.sum()) if ends.sum() else np.zeros(kinds) - np.log(kinds)

    def score(group: pa.Table) -> pa.Table:
        words, sizes = split_list(group["words"])
        coded = words.dictionary_encode()
        word, words = coded.indices.to_numpy(), coded.dictionary
        counts = np.concatenate([np.frombuffer(c, np.int64).reshape(kinds, -1) for c in group["counts"].to_pylist()], axis=1)
        known = np.array([np.bincount(word, c, minlength=len(words)) for c in counts])
        names, spellers = fitted.value
        spelled = np.concatenate([np.zeros((kinds, 0)), *(np.array([s.logs(x) for s in spellers])
                                                         for x in lattices(Pieces(names), words))], axis=1)
        share = np.maximum(known - discount[:, None], 0) / own_total[:, None]
        share += (rest * (1 - end_share))[:, None] * np.exp(np.maximum(spelled, -600))
        shares, seen = np.log(share).astype(np.float32), known.sum(axis=0).astype(np.int64)
        cuts = np.cumsum([0, *sizes])
        runs = [word[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table([group["slice"], group["part"], pa.array([shares[:, w].tobytes() for w in runs], pa.binary()),
                         pa.array([seen[w].tobytes() for w in runs], pa.binary())], ["slice", "part", "shares", "seen"])

    def add(group: pa.Table) -> pa.Table:
        group = group.sort_by("slice")
        token, sizes, ids = (np.frombuffer(group[c][0].as_py(), k)
                             for c, k in (("tokens", np.int32), ("sizes", np.int32), ("ids", np.int64)))
        shares = np.concatenate([np.frombuffer(x, np.float32).reshape(kinds, -1) for x in group["shares"].to_pylist()], axis=1)
        seen = np.frombuffer(b"".join(group["seen"].to_pylist()), np.int64)
        ends_at, before = np.cumsum(sizes), occurrence(token, sizes)

        def by_text(values: np.ndarray) -> np.ndarray:
            run = np.concatenate([[0.0], np.cumsum(values)])
            return run[ends_at] - run[ends_at - sizes]

        n = sizes.astype(np.int64) + 1
        used_up = np.concatenate([[0.0], np.cumsum(np.log(HABIT + np.arange(n.max())))])[n]
        end = np.log(HABIT * (np.maximum(ends - discount, 0) / own_total + rest * end_share)) + prior
        logs = np.array([by_text(np.log(HABIT * s[token] + before)) for s in np.exp(shares.astype(np.float64))])
        logs += end[:, None] - used_up
        top = logs.max(axis=0)
        return pa.table({
            "doc_id": ids, "n_tokens": n, "n_known": by_text((seen > 0)[token]).astype(np.int64) + bool(ends.sum()),
            "train_tokens": np.full(len(n), total, np.int64),
            "base_score": by_text(np.log10(seen + 0.5)[token]) + np.log10(ends.sum() + 0.5) - n * np.log10(total + 0.5 * (vocabulary + 1)),
            "score": (top + np.log(np.exp(logs - top).sum(axis=0))) / np.log(10)})

    # Both branches must see the same parts, so these are written once.
    packed = staged(rows.mapInArrow(deal_words(count, kinds), PACKED), "text-words")
    scored = (packed.where("slice >= 0").select("slice", "part", "words", "counts")
              .groupBy("slice").applyInArrow(score, "slice int, part long, shares binary, seen binary"))
    tokens_by_part = packed.where("slice = -1").select("slice", "part", "tokens", "sizes", "ids")
    return (tokens_by_part.unionByName(scored, allowMissingColumns=True)
            .selectExpr("slice", "part", "tokens", "sizes", "ids", "coalesce(shares, X'') as shares", "coalesce(seen, X'') as seen")
            .groupBy("part").applyInArrow(add, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
