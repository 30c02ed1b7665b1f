"""Find the words of documents that repeat passages of benchmark items.

Every run of ``size`` consecutive item words is a window.  Windows are found by
their rarest word: only where a document has that word at all is the window laid
over the text, at the place that the word's position gives, and compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flightlens.llm.stages import staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_words(text: Column) -> Column:
    """Runs of letters and digits; every character outside ASCII counts as one."""
    pattern = WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    return F.coalesce(F.regexp_extract_all(text.cast("string"), F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def folded(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct windows of all items, each with its rarest word and where it stands.

    Rare is a word that few items have; among those, a long word.
    """
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = words.withColumn("words", F.transform("words", folded))
    windows = words.select(
        "item_id", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("start"),
        "words").select("item_id", F.slice("words", F.col("start"), size).alias("window")).distinct()
    spread = words.select("item_id", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    rarest = (windows.select("window").distinct()
              .select("window", F.posexplode("window").alias("place", "word")).join(spread, "word")
              .groupBy("window").agg(F.min(F.struct("count", -F.length("word"), "word", "place")).alias("least")))
    return windows.join(rarest, "window").select(
        "item_id", F.array_join("window", " ").alias("passage"), F.size("window").alias("length"),
        F.lower("least.word").alias("word"), F.col("least.place").alias("place"))


def rarely_absent(words: DataFrame, found: Column, slots: int = 1 << 20) -> Column:
    """Whether ``found`` may be among ``words``: false only if it is not.

    The test is a bitmap of a fixed size, so it goes along with the plan however
    many words there are; with more of them it lets more others through.
    """
    slot = F.pmod(F.xxhash64("word"), F.lit(slots))
    parts = {r["part"]: r["bits"] for r in words.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("part"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).collect()}
    bitmap = F.split(F.lit(",".join(str(parts.get(i, 0)) for i in range(slots // 64))), ",").cast("array<bigint>")
    slot = F.pmod(F.xxhash64(found), F.lit(slots))
    return F.getbit(F.get(bitmap, F.shiftright(slot, 6).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1


def benchmark_hits(documents: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """Where windows of ``items`` (item_id, text) occur in ``documents`` (doc_id, text).

    Returns ``doc_id``, the 0-based word number ``start``, ``length`` and ``item_id``.
    An item of fewer than ``size`` words is one window; an item without words has none.
    """
    windows = staged(item_windows(items, size), "windows")
    passages = windows.select("passage", "length", "word", "place").distinct()
    words = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    # Only places with a word that some window needs go on, each with the words around it.
    places = (words.select("doc_id", "words", F.posexplode("words").alias("at", "found"))
              .where(rarely_absent(windows, F.lower("found")))
              .withColumn("before", F.least("at", F.lit(size - 1)))
              .select("doc_id", "at", F.lower("found").alias("word"), "before",
                      F.slice("words", F.col("at") - F.col("before") + 1, 2 * size - 1).alias("around")))
    found = (places.join(passages, "word")
             .where("before >= place and before - place + length <= size(around)")
             .where(folded(F.array_join(F.slice("around", F.col("before") - F.col("place") + 1, F.col("length")), " "))
                    == F.col("passage"))
             .select("doc_id", (F.col("at") - F.col("place")).alias("start"), "length", "passage"))
    return found.join(windows.select("passage", "item_id"), "passage").select("doc_id", "start", "length", "item_id")


def contamination(documents: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (sorted ids, as text, of the items whose windows occur) and
    ``contaminated``: at least one word in twenty is hit.  Null texts and texts
    without words have no hits.  Rows without ``doc_id`` are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    hits = staged(benchmark_hits(documents, items, size), "hits")
    spans = hits.select("doc_id", "start", "length").distinct()
    covered = (spans.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
               .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = (hits.select("doc_id", F.col("item_id").cast("string")).distinct()
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    counted = documents.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(covered, "doc_id", "left").join(named, "doc_id", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))
