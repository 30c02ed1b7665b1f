"""Ready-made queries over a folder of ``<table>.parquet``, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightlens.llm import bpe
from flightlens.llm.contamination import contamination
from flightlens.llm.exact_search import largest_products
from flightlens.llm.quality_votes import labelled_texts, quality_scores
from flightlens.llm.repeated_lines import drop_repeated_lines
from flightlens.llm.repeated_passages import drop_repeated_passages
from flightlens.llm.similar_documents import similar_documents
from flightlens.llm.token_counts import read_pieces, token_counts
from flightlens.llm.vector_search import nearest_vectors
from flightlens.llm.word_scores import corpus_scores

WORD_VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and digests of each document's tokens and of their decoded text."""
    found = bpe.round_trip(table(spark, base_dir, "documents").select("doc_id", "text"), word_vocabulary())
    return found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and whether they make it unfit."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-identical documents."""
    return similar_documents(table(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without runs of three lines that stand earlier in the corpus."""
    return drop_repeated_lines(table(spark, base_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document shares with earlier ones, and a digest of the others."""
    found = drop_repeated_passages(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document under the scores of a public piece vocabulary."""
    texts, scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return token_counts(table(spark, base_dir, "documents").select("doc_id", "text"), texts, scores).select("doc_id", "n_tokens")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one, exactly."""
    return largest_products(table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def document_word_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of each document under a language model; every fifth document is held out."""
    texts, scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    found = corpus_scores(table(spark, base_dir, "documents"), "crc32(cast(doc_id as string)) % 5 <> 1", texts, scores, "lang")
    return found.withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 5 = 1")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, learned from labels of four fifths of them."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    labelled = labelled_texts(documents, table(spark, base_dir, "labels"), "crc32(cast(doc_id as string)) % 5 <> 0")
    return quality_scores(documents, labelled).select(
        "doc_id", F.expr("crc32(cast(doc_id as string)) % 5 = 0").alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
