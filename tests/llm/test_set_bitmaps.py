"""Bitmaps of shingle sets never separate two sets that are similar enough."""

import numpy as np
import pyarrow as pa

from flightlens.llm.similar_documents import parity_bits, possible_partners


def block(sets):
    n = len(sets)
    return pa.table({"doc_id": pa.array(range(n), pa.int64()), "hub": pa.array([0] * n, pa.int64()),
                     "x": pa.array([0] * n, pa.int32()), "y": pa.array([0] * n, pa.int32()),
                     "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                     "bits": pa.array([parity_bits(s) for s in sets], pa.binary())})


def test_similar_sets_stay_and_unlike_sets_go():
    rng = np.random.default_rng(5)
    for size in (1, 4, 9, 90, 900, 9000):
        whole = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        part = whole[:-(-size * 4 // 5)]  # exactly four fifths of the union, or just above
        kept = possible_partners(80)(block([whole, part]))
        assert kept["doc_id"].to_pylist() == [0, 1]
    unlike = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in (50, 52, 500, 510)]
    assert possible_partners(80)(block(unlike)).num_rows == 0


def test_a_set_is_not_its_own_partner():
    assert possible_partners(80)(block([np.arange(30, dtype=np.uint64)])).num_rows == 0
