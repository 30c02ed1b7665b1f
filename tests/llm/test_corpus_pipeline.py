"""Each stage of the corpus pipeline on rows with missing, repeated and clashing values.

All texts here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm.membership import split_by_keys

EXTRA = ["score", "label", "removed_lines", "doc", "repeated", "row_key", "tokens_", "n_shingles"]
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, count=60):
    random.seed(seed)
    return " ".join(random.choice(["the", "ward", "of", "river", f"w{random.randrange(5000)}"]) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(50, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, int(i % 2)) for i in range(100, 160)] + [(1, 1), (None, 0), (2, None)]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture
def documents(spark):
    """Build documents from (doc_id, text), each with columns that the stages use names of."""
    def build(rows):
        table = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
        return table.withColumn("n_chars", F.length("text")).withColumns({c: F.lit("own") for c in EXTRA})
    return build


def kept(stage, spark, docs, folder):
    result = STAGES[stage](spark, docs, folder)
    assert result.columns == docs.columns and result.dtypes[-1] == docs.dtypes[-1]
    assert result.where(F.expr(" and ".join(f"`{c}` = 'own'" for c in EXTRA))).count() == result.count()
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=repr)


def test_quality(spark, documents, folder):
    good = [(i, prose(i)) for i in range(101, 160, 2)]
    bad = [(i, " ".join(f"{w.upper()}!!" for w in prose(i).split(" "))) for i in range(100, 160, 2)]
    more = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, None), (5, "")]
    found = kept("quality classifier", spark, documents(good + bad + more), folder)
    assert found == sorted(good + more, key=repr)


def test_lines(spark, documents, folder):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc"), (2, "other\nlines\nof\ntext"), (2, "x\na\nb\nc"), (3, "b\nc\nd"), (None, "a\nb\nc"), (4, None)]
    found = kept("line dedup", spark, documents(rows), folder)
    assert found == sorted([(1, "a\nb\nc\nd"), (2, "x"), (2, "other\nlines\nof\ntext"), (2, "x"), (None, "a\nb\nc"), (4, None)], key=repr)
    without = documents(rows).drop("n_chars")
    assert STAGES["line dedup"](spark, without, folder).columns == without.columns


def test_similar_texts(spark, documents, folder):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(5, a), (3, a), (3, b), (7, a + " end"), (None, a), (None, b), (9, c), (9, c), (None, None), (10, None), (11, "")]
    found = kept("n-gram Jaccard join", spark, documents(rows), folder)
    assert found == sorted([(3, a), (3, b), (9, c), (None, None), (10, None), (11, "")], key=repr)


def test_benchmark_passages(spark, documents, folder):
    item = prose(50, 30)
    rows = [(1, f"so {item} it is"), (1, prose(4)), (None, item), (None, prose(5)), (2, None), (3, item), (3, item)]
    found = kept("benchmark decontamination", spark, documents(rows), folder)
    assert found == sorted([(1, prose(4)), (None, prose(5)), (2, None)], key=repr)


def test_tokens(spark, documents, folder):
    rows = [(1, "A river"), (1, "A river"), (None, "ward"), (2, None), (3, "")]
    found = STAGES["BPE encoding and decoding"](spark, documents(rows), folder).collect()
    assert sorted((str(r["doc_id"]), len(r["tokens"]) > 0) for r in found) == [
        ("1", True), ("1", True), ("2", False), ("3", False), ("None", True)]


def test_empty_tables_pass_every_stage(spark, documents, folder):
    for stage in STAGES.values():
        assert stage(spark, documents([(1, "x")]).limit(0), folder).count() == 0


def test_rows_are_told_from_those_without_a_match(spark):
    rows = spark.range(200_000).selectExpr("if(id % 1000 = 7, null, id) as k", "id")
    keys = spark.range(0, 200_000, 100).selectExpr("id as k")
    possible, others = split_by_keys(rows, keys, "k")
    assert possible.join(keys, "k").count() == 2000 and others.join(keys, "k").count() == 0
    assert possible.count() + others.count() == 200_000 and possible.count() < 20_000
    assert others.where("k is null").count() == 200
