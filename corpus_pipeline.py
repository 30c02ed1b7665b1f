"""From raw documents to the tokens of a training corpus.

``run`` applies the stages in order.  Each stage takes the documents that the one
before it kept, and its result is written as Parquet before the next one reads it.

All stages take any further columns along, whatever their names.  Rows are told apart
by ``doc_id`` and text together: where different texts share an id, or have none, each
is judged by itself.  Null and empty texts are documents like others, and an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightlens.llm import bpe
from flightlens.llm.contamination import contamination
from flightlens.llm.membership import free_name, split_by_keys
from flightlens.llm.quality_votes import labelled_texts, quality_scores
from flightlens.llm.queries import table, word_vocabulary
from flightlens.llm.repeated_lines import drop_repeated_lines
from flightlens.llm.similar_documents import similar_documents
from flightlens.llm.stages import staged

QUALITY = 0.3


def columns_of(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Append a number that tells rows apart unless both their ids and their texts are equal."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score, learned from the labelled ones, is below ``QUALITY``.

    Texts without a resemblance to labelled ones, such as empty texts, have the mean
    label as their score.
    """
    labelled = labelled_texts(docs, table(spark, sf_dir, "labels"), "true")
    own = free_name(docs.withColumn("score", F.lit(0)), "score")
    scored = quality_scores(docs.withColumnRenamed("score", own), labelled)
    return scored.where(F.col("score") >= QUALITY).drop("score").toDF(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of three-line runs; documents that consist of them alone go.

    Repeated rows count as one document and all stay here.
    """
    own = free_name(docs.withColumn("removed_lines", F.lit(0)), "removed_lines")
    cut = drop_repeated_lines(docs.withColumnRenamed("removed_lines", own))
    changed = F.col("removed_lines") > 0
    cut = cut.where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return cut.drop("removed_lines").toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-identical documents, keep the one with the smallest ``doc_id``.

    A missing id counts as larger than all others, and between equal ids the row key
    decides.  Of rows that repeat id and text, one stays.  Texts without words are
    like no other text.
    """
    keyed, key = with_row_key(docs)
    groups = similar_documents(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    rows = (keyed.select(F.col(key).alias("row"), F.col("doc_id").alias("id")).groupBy("row")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies")).join(groups.distinct(), "row"))
    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("row")))["row"]
    kept = rows.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("members")).where("members > 1")
    found = staged(rows.join(kept, "component_id", "left").select(F.col("row").alias(key), (F.col("row") != F.col("kept")).alias("similar"), "copies")
                   .where("similar or copies > 1"), "similar")
    possible, alone = split_by_keys(keyed, found, key)
    possible = possible.join(found.where("similar"), key, "left_anti").dropDuplicates([key])
    return alone.unionByName(possible).select(*columns_of(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    keyed, key = with_row_key(docs)
    found = contamination(keyed.select(F.col(key).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    found = staged(found.where("contaminated").select(F.col("doc_id").alias(key)), "contaminated")
    possible, clean = split_by_keys(keyed, found, key)
    return clean.unionByName(possible.join(found, key, "left_anti")).select(*columns_of(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document, with the text that they decode to.

    A null or blank text has no tokens and decodes to an empty text.
    """
    return bpe.round_trip(docs.select("doc_id", "text", "lang", "source"), word_vocabulary())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the ``documents`` below ``sf_dir``; returns tokens and decoded text by document."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
