"""Remove runs of three lines that already stand earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightlens.llm.membership import free_name, split_by_keys
from flightlens.llm.passages import without_spans
from flightlens.llm.stages import staged


def line_windows(documents: DataFrame, size: int) -> DataFrame:
    """A 128-bit key for each run of ``size`` lines, with its document and first line number.

    Runs of blank lines only are left out.
    """
    lines = documents.select("doc", F.split("text", "\n").alias("lines")).where(F.size("lines") >= size)
    runs = lines.select("doc", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - size)).alias("line"))
    parts = [F.element_at("lines", F.col("line") + i + 1) for i in range(size)]
    return (runs.where(F.trim(F.concat(*parts)) != "")
            .select("doc", "line", F.xxhash64(*parts).alias("key"), F.xxhash64(F.lit(1), *parts).alias("key2")))


def repeated_lines(documents: DataFrame, size: int) -> DataFrame:
    """Numbers of the lines of each ``doc`` that belong to a later copy of some run."""
    windows = line_windows(documents, size)
    firsts = (windows.groupBy("key", "key2")
              .agg(F.min(F.struct("doc", "line")).alias("first"), F.max(F.struct("doc", "line")).alias("last"))
              .where("first <> last").select("key", "key2", "first"))
    later = windows.join(firsts, ["key", "key2"]).where(F.struct("doc", "line") != F.col("first"))
    start = F.when(F.col("doc") == F.col("first.doc"), F.greatest("line", F.col("first.line") + size)).otherwise(F.col("line"))
    return (later.select("doc", F.explode(F.sequence(start, F.col("line") + size - 1)).alias("at")).distinct()
            .groupBy("doc").agg(F.array_sort(F.collect_list("at")).alias("repeated")))


def drop_repeated_lines(documents: DataFrame, size: int = 3) -> DataFrame:
    """Take later copies of ``size`` consecutive lines out of each document's ``text``.

    The first copy in the order of ``doc_id`` and line number stays; where a later
    copy overlaps it, only the lines beyond it go.  Lines are compared exactly.
    All columns are kept, and ``removed_lines`` (long) is appended, in place of any
    column of that name.  A text that loses all its lines becomes empty.  Texts of
    fewer lines, null texts and rows without ``doc_id`` stay as they are.  Rows that
    repeat a ``doc_id`` and its text count as one document; different texts with one
    ``doc_id`` are documents of their own.

    Only texts that may hold repeated lines are joined with these; the others, mostly
    nine of ten, are passed on where they are.
    """
    names = [c for c in documents.columns if c != "removed_lines"]
    documents = documents.select(*(F.col(f"`{c}`") for c in names))
    doc = F.when(F.col("doc_id").isNotNull() & F.col("text").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("copy")))
    repeated = staged(repeated_lines(documents.select(doc.alias("doc"), "text").where("doc is not null"), size), "repeated-lines")

    own, found = free_name(documents, "doc"), free_name(documents, "repeated")
    repeated = repeated.toDF(own, found)
    changed, same = split_by_keys(documents.withColumn(own, doc), repeated, own)
    kept = F.array_join(without_spans(F.split("text", "\n"), F.col(found), F.transform(found, lambda i: i + 1)), "\n")
    changed = (changed.join(repeated, own, "left")
               .withColumn("text", F.when(F.col(found).isNull(), F.col("text")).otherwise(kept))
               .withColumn("removed_lines", F.when(F.col(found).isNull(), 0).otherwise(F.size(found)).cast("long")))
    columns = [*(F.col(f"`{c}`") for c in names), "removed_lines"]
    return same.withColumn("removed_lines", F.lit(0).cast("long")).select(*columns).unionByName(changed.select(*columns))
