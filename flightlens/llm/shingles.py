"""Sets of five-word shingles and the signatures under which similar sets meet."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from flightlens.llm.words import SPACE, flat_texts, hash_runs, hash_windows, mix, separators, split_runs

IS_SPACE = separators(SPACE)


def shingle_sets(column, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer words has its whole word sequence as its only shingle; a text
    without words, or null, has none.
    """
    for _, data, offsets in flat_texts(column):
        starts, ends, first = split_runs(data, offsets, IS_SPACE)
        hashes = hash_runs(data, starts, ends, lower=True)
        windows = hash_windows(hashes, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(windows[a:b - size + 1])
            else:
                yield hash_windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else windows[:0]


@lru_cache(maxsize=None)
def size_bands(num: int, den: int, upto: int) -> np.ndarray:
    """First sizes of bands such that similar sets lie in one band or in two neighbouring ones."""
    firsts = [0, 1]
    while firsts[-1] <= upto:
        firsts.append(firsts[-1] * den // num + 1)
    return np.array(firsts)


@lru_cache(maxsize=None)
def scheme(band: int, num: int, den: int) -> tuple[int, np.ndarray]:
    """For pairs within ``band - 1`` or across it and ``band``: most differences, and domain cuts.

    Sets r and s with a Jaccard similarity of t or more differ in at most
    (1 - t) / (1 + t) * (|r| + |s|) elements.  Cutting the hash domain into more
    ranges than that leaves some range on which both sets agree.
    """
    firsts = size_bands(num, den, 1 << 40)
    most = int((den - num) * (firsts[band] - 1 + firsts[band + 1] - 1) // (den + num))
    ranges = 1 if not most else max(int((most + 1) * SPARE) + 1, 8 if most < 4 else 0)
    cuts = [(i << 64) // ranges for i in range(1, ranges)]
    return most, np.array(cuts, np.uint64)


SPARE = 1.3


def signatures(shingles: np.ndarray, num: int = 4, den: int = 5) -> np.ndarray:
    """Signatures of one set; sets with similarity num/den or more share at least one.

    Each set takes part in the scheme of its own size band and of the next, so
    any two sets that can be similar have a scheme in common.  A signature is
    the set's content in one range of the hash domain.  Two similar sets differ
    in at most ``most`` ranges, so the first ``most + 1`` non-empty ranges of
    each have one with equal content in common.  Sets that fill no more ranges
    than that share a signature kept for them.
    """
    if not len(shingles):
        return shingles
    firsts = size_bands(num, den, 1 << 40)
    own = int(np.searchsorted(firsts, len(shingles), "right")) - 1
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    out = []
    for band in (own, own + 1):
        most, cuts = scheme(band, num, den)
        edges = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        seed = np.uint64((band * 0x9E3779B97F4A7C15) & (1 << 64) - 1)
        if len(filled) <= most:
            out.append(np.array([seed]))
        filled = filled[:most + 1]
        content = sums[edges[filled + 1]] - sums[edges[filled]]
        out.append(mix(content + seed + filled.astype(np.uint64)))
    return np.concatenate(out)
