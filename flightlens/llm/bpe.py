"""Encode texts as byte-pair tokens of a given vocabulary and decode them again.

Each distinct word of an Arrow batch is encoded once.  The symbols of all those
words lie in one flat array; a round merges, in every word at the same time, the
pair that comes first in the merge list, until no word has a pair left.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.words import byte_slices, gather_runs


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    moved = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(kept))}
    return [moved.get(b, chr(b)) for b in range(256)]


class WordVocabulary:
    """A word-end byte-level BPE vocabulary, read from the text of its JSON file."""

    def __init__(self, source: str):
        settings = json.loads(source)
        model = settings["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        names = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        split = next(p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # A word of the batch ends in a line feed; vertical tabs and a form feed stand for a special token.
        self.pattern = regex.compile(rf"\n|\v+\f|{split}")
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int64)
        self.last = np.array([ids[c + end] for c in characters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)[order]

    def pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split distinct words; their pieces and how many each word has."""
        text = "\n".join(words.to_pylist()) + "\n"
        for i, token in enumerate(self.special):
            text = text.replace(token, "\v" * (i + 1) + "\f")
        # Capital sigma becomes the plain small one wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        found = pa.array(self.pattern.findall(text), pa.string())
        ends = np.flatnonzero(pc.equal(found, "\n").to_numpy(zero_copy_only=False))
        counts = np.diff(np.concatenate([[-1], ends])) - 1
        return found.filter(pc.not_equal(found, "\n")), counts

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of each word in the order of the merge list."""
        done_symbols, done_words = [], []
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], len(self.keys)), len(self.keys))
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(first, len(word)))
            least = np.minimum.reduceat(rank, first)
            ready = np.repeat(least == len(self.keys), lengths)
            if ready.any():
                done_symbols.append(symbols[ready])
                done_words.append(word[ready])
            chosen = (rank == np.repeat(least, lengths)) & ~ready
            # Of overlapping equal pairs (a a a), every second one counts, from the left.
            where = np.flatnonzero(chosen)
            run = np.flatnonzero(np.concatenate([[True], np.diff(where) != 1])) if len(where) else where
            place = np.arange(len(where)) - np.repeat(run, np.diff(np.append(run, len(where))))
            where = where[place % 2 == 0]
            symbols = symbols.copy()
            symbols[where] = self.merged[at[where]]
            keep = ~ready
            keep[where + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols = np.concatenate([*done_symbols, symbols])
        word = np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pieces in one array, and where each piece's begin and end."""
        pieces = pieces.cast(pa.large_binary())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[:offsets[-1]]
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        marks = np.flatnonzero((data[offsets[:-1]] == 11) | (data[offsets[:-1]] == 12)) if len(pieces) else []
        if len(marks):
            special = list(self.special.values())
            keep = ~np.isin(word, marks)
            extra = [special[offsets[m + 1] - offsets[m] - 2] for m in marks]
            ids, word = self.merge(symbols[keep], word[keep])
            ids, word = np.append(ids, extra), np.append(word, marks)
            order = np.argsort(word, kind="stable")
            ids, word = ids[order], word[order]
        else:
            ids, word = self.merge(symbols, word)
        return ids, np.searchsorted(word, np.arange(len(pieces) + 1))

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for each text; a null text has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        pieces, counts = self.pieces(coded.dictionary)
        if not len(pieces):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        pieces = pieces.dictionary_encode()
        ids, cuts = self.encode_pieces(pieces.dictionary)
        ids, cuts = gather_runs(ids, cuts, pieces.indices.to_numpy())  # by piece of each distinct word
        cuts = cuts[np.concatenate([[0], np.cumsum(counts)])]
        ids, cuts = gather_runs(ids, cuts, coded.indices.to_numpy())  # by word of each text
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(cuts[offsets].astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list as text, joined by spaces as this vocabulary's library does."""
        tokens = self.tokens.take(ids.flatten())
        offsets = pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py(), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def with_vocabulary(table: DataFrame, source: str, column: str, steps: dict[str, str], drop: bool = False) -> DataFrame:
    """Append one column for each of ``steps``, the vocabulary's methods by result name.

    The first step takes ``column``, each further one the result before it, all in one
    Python worker with one copy of the vocabulary.  ``drop`` leaves ``column`` out.
    """
    # A vocabulary is a file of a few megabytes, whatever the size of the corpus.
    shared = table.sparkSession.sparkContext.broadcast(source)
    names = [c for c in table.columns if c not in steps and not (drop and c == column)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = WordVocabulary(shared.value)
        for batch in batches:
            for part in byte_slices(batch, column):
                made = [part[column]]
                for method in steps.values():
                    made.append(getattr(vocabulary, method)(made[-1]))
                yield pa.RecordBatch.from_arrays([part[n] for n in names] + made[1:], [*names, *steps])

    # A column that is read but not kept travels last.
    source_columns = [*names, *({column} - set(names))]
    table = table.select(*(F.col(f"`{n}`") for n in source_columns))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema if f.name in names]
    kinds = {"encode": "array<int>", "decode": "string"}
    return table.mapInArrow(apply, ", ".join(fields + [f"`{result}` {kinds[method]}" for result, method in steps.items()]))


def encode(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Append ``tokens``, the token ids of each whole text, to ``documents``.

    ``vocabulary`` is the text of the tokenizer's JSON file.  No special tokens are
    added; their names within a text count as the special tokens.  A null, empty
    or blank text has an empty list.  A column already called ``tokens`` is
    replaced; all others stay.
    """
    return with_vocabulary(documents, vocabulary, text, {"tokens": "encode"})


def decode(encoded: DataFrame, vocabulary: str, tokens: str = "tokens") -> DataFrame:
    """Append ``decoded``, the text of the token ids in ``tokens``, to ``encoded``."""
    return with_vocabulary(encoded, vocabulary, tokens, {"decoded": "decode"})


def round_trip(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``documents`` with ``tokens`` and ``decoded`` as :func:`encode` and :func:`decode` make them, in one pass.

    The encoded text itself is left out.
    """
    return with_vocabulary(documents, vocabulary, text, {"tokens": "encode", "decoded": "decode"}, drop=True)
