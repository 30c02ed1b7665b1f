"""Digests and proofs, against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from flightlens.llm.dataset_manifest import FIELDS, dataset_manifest, folded, leaf_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(nodes):
    """The root of some nodes, and the siblings of each on the way up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for node in below[i]:
                    siblings[node].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes, below = [digest(*nodes[r[0]:r[-1] + 1]) for r in runs], [sum(below[r[0]:r[-1] + 1], []) for r in runs]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def rows():
    languages = ["en"] * 1100 + ["de"] * 513 + ["é"] * 9 + [None] * 8 + [""] + ["fr"] * 65
    rows = [dict(doc_id=(i * 7919) % 5000, source=None if i % 5 else "a:b", lang=lang, n_chars=i, text=f"Text é {i}", leaf=i)
            for i, lang in enumerate(languages)]
    rows[3]["text"], rows[4]["text"], rows[5]["n_chars"] = None, "", None
    return rows + [dict(rows[0]), dict(rows[0])]  # a row that stands in the table three times


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, leaf long").repartition(5)
    order = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r["doc_id"], leaf(r)) for r in rows if r["lang"] == lang) for lang in order}
    trees = {lang: tree([leaf for _, leaf in members[lang]]) for lang in order}
    root, upper = tree([trees[lang][0] for lang in order])
    want = sorted((doc, leaf, trees[lang][0], root, own + above) for lang, above in zip(order, upper)
                  for (doc, leaf), own in zip(members[lang], trees[lang][1]))
    found = dataset_manifest(table).withColumn("fits", folded("leaf", "siblings") == F.col("root"))
    found = found.withColumn("changed", folded(F.lit("0" * 64), "siblings") == F.col("root")).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) for r in found) == want
    assert all(r["fits"] and not r["changed"] for r in found)


def test_small_tables(spark):
    table = spark.createDataFrame([(None, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row = dataset_manifest(table).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("-----") and row["siblings"] == []
    assert dataset_manifest(table.limit(0)).count() == 0
    assert table.select(leaf_digest(F.lit(""), F.lit("é"))).first()[0] == digest("0:2:é")
