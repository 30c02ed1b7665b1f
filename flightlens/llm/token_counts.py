"""Count the tokens of texts under a unigram vocabulary without making the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.lattice import SPACE, Pieces
from flightlens.llm.words import byte_slices


UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece


def read_pieces(path: str) -> tuple[list[str], list[float]]:
    """Texts and scores of the ordinary pieces in a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]


def count_pieces(pieces: Pieces, scores: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pieces of each text's best segmentation.  Every distinct word is segmented once."""
    # A null byte and the byte 1 are both unknown characters of one byte; the first marks word starts here.
    plain = pc.replace_substring(texts.cast(pa.string()).fill_null(""), "\0", "\1")
    plain = pc.binary_join_element_wise(pc.if_else(pc.equal(plain, ""), "", " "), plain, "")
    words = pc.split_pattern(pc.replace_substring_regex(plain, " +", "\0\\0"), "\0")
    coded = words.flatten().dictionary_encode()
    distinct = pc.replace_substring(coded.dictionary, " ", SPACE).to_pylist()
    counts = pieces.lattice(distinct).best_counts(scores, scores.min() - UNKNOWN_PENALTY)
    sums = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
    return np.diff(sums[words.offsets.to_numpy() - words.offsets[0].as_py()])


def token_counts(documents: DataFrame, texts: list[str], scores: list[float]) -> DataFrame:
    """Append ``n_tokens`` (long) to ``documents``: the tokens of each whole ``text``.

    The tokens are those of the segmentation with the highest summed score, with a
    word start before the text and for every space; characters outside the
    vocabulary count as their bytes.  Scores are best given as whole numbers, whose
    sums are exact.  Null and empty texts have none.  A column that is already
    called ``n_tokens`` is replaced.
    """
    # The vocabulary's size doesn't depend on the corpus.
    shared = documents.sparkSession.sparkContext.broadcast((texts, np.array(scores)))
    names = [c for c in documents.columns if c != "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        pieces = Pieces(vocabulary)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                counts = pa.array(count_pieces(pieces, weights, part["text"]), pa.int64())
                yield pa.RecordBatch.from_arrays([part[n] for n in names] + [counts], [*names, "n_tokens"])

    documents = documents.select(*(F.col(f"`{n}`") for n in names))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(count, f"{fields}, n_tokens long")
