"""Segmentations of words into the pieces of a unigram vocabulary, for many words at once."""

from __future__ import annotations

import ahocorasick
import numpy as np

SPACE = "▁"


class Pieces:
    """The pieces that may cover a text, found with one Aho-Corasick automaton."""

    def __init__(self, texts: list[str]):
        if any(SPACE in t.lstrip(SPACE) for t in texts) or any("\n" in t for t in texts):
            raise ValueError("a piece may hold word starts only at its own start, and no line feed")
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, text in enumerate(texts):
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.lengths = np.array([len(t) for t in texts])

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(self, words)


class Lattice:
    """Every way to put ``words`` together from pieces.

    Nodes are the places between characters of the words, laid end to end with one
    separator after each.  Each occurrence of a piece is an edge.  A character that
    is no piece by itself gets an edge of piece number -1.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        text = "\n".join(words) + "\n"
        lengths = np.array([len(w) for w in words])
        self.first = np.cumsum(lengths + 1) - lengths - 1
        self.last = self.first + lengths
        self.size = len(text)
        found = np.fromiter(pieces.automaton.iter(text), np.dtype([("end", np.int64), ("piece", np.int64)]))
        end, piece = found["end"] + 1, found["piece"]
        start = end - pieces.lengths[piece]
        alone = np.ones(self.size, bool)
        alone[start[pieces.lengths[piece] == 1]] = False
        alone[self.last] = False
        self.unknown = np.flatnonzero(alone)
        self.characters = text
        start = np.concatenate([start, self.unknown])
        end = np.concatenate([end, self.unknown + 1])
        piece = np.concatenate([piece, np.full(len(self.unknown), -1)])
        offset = end - np.repeat(self.first, lengths + 1)[start]
        # By place within the word, then node, then start: each step below handles one place in all words.
        order = np.lexsort((start, end, offset))
        self.start, self.end, self.piece = start[order], end[order], piece[order]
        self.steps = np.searchsorted(offset[order], np.arange(1, int(lengths.max(initial=0)) + 2))
        self.new = np.concatenate([[True], self.end[1:] != self.end[:-1]]) if len(start) else np.zeros(0, bool)

    def best_counts(self, scores: np.ndarray, unknown: float) -> np.ndarray:
        """Number of pieces of each word's best segmentation.

        Of equally good ways to reach a place, the one whose last piece starts first
        counts.  An unknown character counts as its UTF-8 bytes.
        """
        weight = np.append(scores, unknown)[self.piece]
        worth = np.ones(len(self.piece), np.int64)
        worth[self.piece < 0] = [len(self.characters[i].encode("utf-8", "surrogatepass")) for i in self.start[self.piece < 0]]
        best, count = np.zeros(self.size + 1), np.zeros(self.size + 1, np.int64)
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            if a == b:
                continue
            start, group = self.start[a:b], np.flatnonzero(self.new[a:b])
            reached = best[start] + weight[a:b]
            top = np.maximum.reduceat(reached, group)
            equal = reached == np.repeat(top, np.diff(np.append(group, b - a)))
            chosen = np.minimum.reduceat(np.where(equal, np.arange(b - a), b - a), group)
            node = self.end[a:b][group]
            best[node] = top
            count[node] = count[start[chosen]] + worth[a:b][chosen]
        return count[self.last]

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """Log of the summed weight of all ways to each node; ``weight`` is by edge."""
        total = np.zeros(self.size + 1)
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            if a < b:
                group = np.flatnonzero(self.new[a:b])
                reached = total[self.start[a:b]] + weight[a:b]
                top = np.maximum.reduceat(reached, group)
                sizes = np.diff(np.append(group, b - a))
                total[self.end[a:b][group]] = top + np.log(np.add.reduceat(np.exp(reached - np.repeat(top, sizes)), group))
        return total
