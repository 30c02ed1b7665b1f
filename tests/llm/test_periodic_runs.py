"""Runs of repeated words, against a search through all periods.

All texts here are made up for the tests.
"""

import random
import re

from flightlens.llm.periodic_runs import collapse_runs


def runs(words):
    """Every run by its definition: a smallest period that neither neighbour continues."""
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            unit = words[start:start + period]
            smaller = any(period % p == 0 and unit == unit[:p] * (period // p) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not smaller:
                yield start, end - start, period
            start = max(start + 1, end - period + 1)


def texts():
    random.seed(11)
    yield from [None, "", " \n ", "a", "a a a a a", "b a a a a a a c", "A a A a A a A a", "ä  " * 8, "no no " * 400]
    for _ in range(400):
        words = []
        for _ in range(random.randrange(1, 6)):
            unit = random.choices(["to", "be", "or"][:random.randrange(1, 4)], k=random.randrange(1, 7))
            words += (unit * random.randrange(1, 9))[:random.randrange(1, 40)]
        yield random.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_their_definition(spark):
    rows = [(i % 300, text, i) for i, text in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(3)
    found = {r["text"] if r["text"] is None else (r["text"], r["doc_id"]): r
             for r in collapse_runs(table, keep=("doc_id", "text")).collect()}
    total = 0
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = sorted(runs(words), key=lambda r: (r[0], r[2]))
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        row = found[text if text is None else (text, doc_id)]
        assert (row["n_words"], [tuple(r) for r in row["runs"]]) == (len(words), want), text
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        total += len(want)
    assert total > 300


def test_a_long_text_and_an_empty_table(spark):
    table = spark.range(1).selectExpr("id as doc_id", "repeat('one two three ', 100000) as text")
    row = collapse_runs(table).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 3)] and row["collapsed"] == "one two three"
    assert collapse_runs(table.limit(0)).count() == 0
