"""Each operator on small invented rows, against plain Python that follows its definition.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import bpe
from flightlens.llm.contamination import contamination
from flightlens.llm.preference_chats import preference_examples
from flightlens.llm.quality_votes import main_axes, quality_scores, term_counts, weighted
from flightlens.llm.queries import word_vocabulary
from flightlens.llm.repeated_lines import drop_repeated_lines
from flightlens.llm.repeated_passages import drop_repeated_passages, factors, first_least
from flightlens.llm.similar_documents import similar_documents
from flightlens.llm.stages import connected
from flightlens.llm.token_counts import read_pieces, token_counts
from flightlens.llm.vector_search import nearest_vectors
from flightlens.llm.word_scores import PACKED, corpus_scores, deal_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t ", "a", "É é ß ΑΣ ὈΔΥΣΣΕΎΣ İI", "x" * 3000, "aaaa aaaaa aaaaaa", "é   a b\x1cc\0d",
       "don't <|endoftext|>'s <|ENDOFTEXT|> 12,345.6", "two  spaces   three", "日本語 текст 🙂🙂"]


def prose(seed, count):
    random.seed(seed)
    return " ".join(random.choice(["the", "of", "Ward", "Fenol"]) if random.random() < 0.3 else f"w{random.randrange(900)}"
                    for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 400)
    edited = [" ".join(w if random.random() > share else "new" for w in base.split(" "))
              for share in (0.002, 0.01, 0.02, 0.03, 0.05, 0.1) for _ in range(6)]
    shared = prose(2, 60)
    return [*ODD, base, base, *edited, *(f"{prose(i, 40)}\n{shared}\n{prose(i + 50, 90)}" for i in range(3, 15)),
            prose(90, 9000), prose(91, 5), prose(91, 5), prose(92, 4)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts as documents, with a foreign column and one row without an id."""
    rows = [(i, t, "en" if i % 3 else None, i) for i, t in enumerate(texts)] + [(None, "no id", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node long").repartition(3)


def by_id(table):
    return {r["doc_id"]: r for r in table.where("doc_id is not null").collect()}


def test_tokens_match_the_library(documents, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    source = word_vocabulary()
    found = by_id(bpe.decode(bpe.encode(documents, source), source))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["tokens"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_counts_match_the_library(documents, texts):
    from tokenizers import Tokenizer, models

    pieces, scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [("<unk>", min(scores)), *((f"<0x{i:02X}>", min(scores)) for i in range(256)), *zip(pieces, scores)]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    found = by_id(token_counts(documents, pieces, scores))
    for i, text in enumerate(texts):
        marked = "▁" + text.replace(" ", "▁") if text else ""
        assert found[i]["n_tokens"] == len(library.encode(marked, add_special_tokens=False).ids), text


def test_similar_documents_are_linked_exactly(documents, texts):
    words = [WORDS.findall((t or "").translate(LOWER)) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in words]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = by_id(similar_documents(documents))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == \
        {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(texts) - 10


def test_long_chains_are_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages_go_from_later_documents(documents, texts):
    words = [WORDS.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    found, removed = by_id(drop_repeated_passages(documents)), 0
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        removed += len(gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert removed > 1000


def test_a_common_phrase_removes_no_words_around_it(spark):
    forty = "concat_ws(' ', transform(sequence(1, 40), i -> concat({}, i)))".format
    before, phrase, after = forty("'a', id, '-'"), forty("'licence'"), forty("'b', id, '-'")
    texts = spark.range(30_000).selectExpr("id as doc_id", f"concat_ws(' ', {before}, {phrase}, {after}) as text")
    found = drop_repeated_passages(texts).selectExpr("count(*)", "sum(n_words)", "sum(n_removed)").first()
    assert tuple(found) == (30_000, 3_600_000, 0)


def test_passages_continue_over_the_ends_of_factors(spark):
    """Passages made of parts of several earlier texts, periodic texts and one id with two texts."""
    a, b, c = prose(21, 300).split(" "), prose(22, 300).split(" "), prose(23, 300).split(" ")
    rows = [(1, a), (2, b), (3, a[250:] + b[:50]), (4, c[:10] + a[100:200] + b[50:120] + c[10:20]), (5, a[240:] + b[:60]),
            (6, ["x", "y"] * 90), (7, c[:5] + ["y", "x"] * 70), (8, ["z"] * 200), (8, c[:100]), (8, c[50:150]), (9, ["z"] * 120 + c[60:149]),
            (9, c[:30]), (10, a[:49] + ["new"] + a[49:98]), (11, a[:50]), (None, a), (12, a), (12, a)]
    windows = [{tuple(w[j:j + 50]) for j in range(len(w) - 49)} for _, w in rows]
    expected = []
    for i, w in rows:
        earlier = set().union(*(found for (k, _), found in zip(rows, windows) if None not in (i, k) and k < i))
        gone = {k for j in range(len(w) - 49) if tuple(w[j:j + 50]) in earlier for k in range(j, j + 50)}
        expected.append((i or 0, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = drop_repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    assert sorted((r[0] or 0, *r[1:]) for r in found.collect()) == sorted(expected)


def test_factors_join_blocks_that_follow_each_other_in_one_source():
    known = [[(0, 7, 0), (20, 7, 0), (46, 7, 0), (73, 7, 0), (80, 7, 3)], [], [(0, None, 0), (25, None, 0)], [(5, 8, 5), (29, 8, 5)]]
    column = pa.array([[dict(zip(("at", "source", "shift"), k)) for k in text] for text in known],
                      pa.list_(pa.struct([("at", pa.int32()), ("source", pa.int64()), ("shift", pa.int32())])))
    assert [x.tolist() for x in factors(column)] == [[0, 3], [0, 5], [72, 55]]
    values = np.array([5, 3, 3, 9, 1, 4, 4, 4, 4])
    assert first_least(values, 3).tolist() == [1, 1, 4, 4, 4, 5, 6]


def test_later_copies_of_three_lines_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "r\nr\nr\nr\nr"), (4, "a\nb"), (5, None), (6, "b\nc\nd"),
            (7, "\n\n\n\n"), (None, "a\nb\nc"), (8, "q\n\n\n\n\nq")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["text"], r["removed_lines"]) for r in found.collect()} == {
        (1, "a\nb\nc\nd", 0), (2, "x\ny", 3), (3, "r\nr\nr", 2), (4, "a\nb", 0), (5, None, 0), (6, "", 3),
        (7, "\n\n\n\n", 0), (None, "a\nb\nc", 0), (8, "q\n\n\n\n\nq", 0)}


def test_benchmark_passages_are_found(spark, documents, texts):
    passage = " ".join(texts[-4].split(" ")[100:130])
    items = [(1, passage.upper()), (2, "don't"), (3, None), (4, "..."), (5, passage), (10, "w1 w2 never seen here")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = pattern.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    found = by_id(contamination(documents, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        w, hit, names = pattern.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if tuple(w[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    names |= windows[tuple(w[j:j + size])]
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(names))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_nearest_vectors_reach_nine_tenths_recall(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000 + i, vectors[0].tolist()) for i in range(60)]
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (None, [1.0] * 24)]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 100 = 0").collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    ids = np.array([i for i, v in rows[:3060]])
    points = np.array([v for _, v in rows[:3060]])
    hits = 0
    queries = [i for i in ids if i % 100 == 0]
    assert sorted(found) == queries
    for query in queries:
        scores = (points * points[ids == query][0]).sum(axis=1)
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        hits += len(set(best) & set(found[query].values()))
        assert sorted(found[query]) == list(range(1, 21))
    assert hits >= 0.9 * 20 * len(queries)
    assert [found[0][k] for k in range(1, 21)] == list(range(5000, 5020))


def test_word_scores_are_probabilities_learned_from_training_rows(documents, texts):
    pieces, scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(corpus_scores(documents, "doc_id % 5 <> 1", pieces, scores, "lang"))
    words = [[*WORDS.findall((t or "").translate(LOWER)), None] for t in texts]
    known = [w for i, x in enumerate(words) if i % 5 != 1 for w in x]
    counts = {w: known.count(w) for w in set(known)}
    for i, w in enumerate(words):
        base = sum(np.log10((counts.get(x, 0) + 0.5) / (len(known) + 0.5 * (len(counts) + 1))) for x in w)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(w), sum(x in counts for x in w))
        assert found[i]["train_tokens"] == len(known)
        assert found[i]["base_score"] == pytest.approx(base)
        assert found[i]["score"] < 0
    # Texts that differ in nothing but their only word: their probabilities add up to less than one.
    assert sum(10 ** found[i]["score"] for i, w in enumerate(words) if len(w) == 2) < 1


def test_a_slice_of_words_does_not_grow_with_their_use(spark):
    def largest(times):
        texts = spark.range(1).selectExpr("id as doc_id", f"repeat('the ward of the ', {times}) as text", "0 as kind")
        sent = texts.mapInArrow(deal_words(4, 1), PACKED).where("slice >= 0")
        return sent.selectExpr("max(length(words) + length(counts) + length(tokens) + length(sizes))").first()[0]

    assert largest(1) == largest(50_000)


def test_quality_votes_follow_the_shape_of_words(spark):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"{w.upper()}!!" for w in prose(i, 60).split(" ")), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(i + 1000, t, None) for i, t in enumerate(ODD)], table.schema)
    found = by_id(quality_scores(table.unionByName(odd), table.where("doc_id < 100")))
    assert all((found[i]["score"] >= 0.3) == bool(label) for i, _, label in rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["score"] for r in quality_scores(odd, table.limit(0)).collect()} == {0.5}


def test_quality_votes_follow_wording_where_shapes_are_equal(spark):
    random.seed(8)
    kinds = [["river", "ward", "paper"], ["money", "pills", "prize"]]
    rows = [(i, " ".join(random.choice(kinds[i % 2]) for _ in range(40)), 1 - i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r["doc_id"]: r["score"] for r in quality_scores(table, table.where("doc_id < 80")).collect()}
    assert all(scores[i] > 0.9 if label else scores[i] < 0.1 for i, _, label in rows)


def test_quality_votes_equal_a_count_of_the_nearest_voters(spark):
    rows = [(i, prose(i, 30 + i) + " !" * (i % 4), int(i % 4 == 0)) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = {r["doc_id"]: r["score"] for r in quality_scores(table, table, neighbours=7).collect()}
    _, counts = next(term_counts(pa.array([t for _, t, _ in rows])))
    rarity = (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))).astype(np.float32)
    terms = weighted(counts, rarity)
    latent = terms @ main_axes(terms, 24)
    for i, a in enumerate(latent):
        near = sorted(((a @ b / np.linalg.norm(a) / np.linalg.norm(b), label) for j, (b, (_, _, label)) in
                       enumerate(zip(latent, rows)) if i != j), reverse=True)[:7]
        assert found[i] == pytest.approx(sum(c * label for c, label in near) / sum(c for c, _ in near), abs=1e-3)


def test_repeated_lines_equal_their_definition(spark):
    random.seed(9)
    rows = [(i % 35, "\n".join(random.choice(["a", "b", "", "c c", "d"]) for _ in range(random.randrange(0, 14)))) for i in range(40)]
    rows[36:38] = rows[1:3]  # documents that stand in the table twice
    seen, want = set(), {}
    order = {r: h[0] for r in set(rows) for h in [spark.createDataFrame([r], "i long, t string").selectExpr("xxhash64(t)").first()]}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0], order[r])):
        lines, gone, own = text.split("\n"), set(), {}
        for at in range(len(lines) - 2):
            run = tuple(lines[at:at + 3])
            if "".join(run).strip(" "):
                first = own.setdefault(run, at)
                gone |= set(range(at, at + 3)) if run in seen else set(range(max(at, first + 3), at + 3)) if first < at else set()
        seen |= set(own)
        want[doc_id, text] = "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)
    table = spark.createDataFrame([(*r, r[1], 0) for r in rows], "doc_id long, text string, repeated string, doc int")
    found = drop_repeated_lines(table).collect()
    assert len(found) == 40 and all((r["text"], r["removed_lines"]) == want[r["doc_id"], r["repeated"]] for r in found)


def test_preferences_share_their_common_turns(spark):
    kind = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 2, "user", "thanks"), (2, 0, "user", "same"),
              (3, 0, "user", "alone"), (4, 0, "user", None), (4, 1, "assistant", "x"), (None, 0, "user", "?"), (1, 0, "user", "hi")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (2, 0, "user", "same"), (4, 0, "user", ""), (4, None, "user", "?")]
    found = {r["conv_id"]: r for r in preference_examples(
        spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)).collect()}
    assert sorted(found) == [1, 4]
    assert found[1]["prompt"] == "<|user|>\nhi\n"
    assert [tuple(x) for x in found[1]["chosen"]] == [("<|assistant|>\ngood\n", True), ("<|user|>\nthanks\n", False)]
    assert [tuple(x) for x in found[1]["rejected"]] == [("<|assistant|>\nbad\n", True)]
    assert found[4]["rejected"] == []


def test_empty_tables_give_no_rows(spark, documents):
    none, source = documents.limit(0), word_vocabulary()
    items = spark.createDataFrame([], "item_id long, text string")
    pieces = ["▁", "a"], [0.0, -1.0]
    for result in (bpe.encode(none, source), token_counts(none, *pieces), similar_documents(none), drop_repeated_passages(none),
                   drop_repeated_lines(none), contamination(none, items), corpus_scores(none, "true", *pieces),
                   nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true")):
        assert result.count() == 0
    assert contamination(documents, items).where("contaminated").count() == 0
