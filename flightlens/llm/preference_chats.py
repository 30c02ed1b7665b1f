"""Training examples from pairs of conversations, of which one is preferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def rendered(said: Column) -> Column:
    """One turn in the markup that the model is trained on."""
    return F.concat(F.lit("<|"), said["role"], F.lit("|>\n"), said["text"], F.lit("\n"))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations of the same ``conv_id`` and split them where they part.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``prompt`` (the longest common beginning, as one
    text) and ``chosen`` and ``rejected``: the turns after it as (text, trained),
    where ``trained`` marks what the model learns to write, the assistant's turns.

    Pairs that are equal throughout, and conversations without a counterpart, show no
    preference and are left out.  A null role or text counts as empty.  Rows without
    ``conv_id`` or ``turn`` are left out; of several rows for one turn, the smallest
    role and text count.
    """
    def side(table: DataFrame, preferred: bool) -> DataFrame:
        said = F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
        return table.where("conv_id is not null and turn is not null").select(
            "conv_id", "turn", said.alias("said"), F.lit(preferred).alias("preferred"))

    turns = (side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id", "turn")
             .agg(F.min(F.when(F.col("preferred"), F.col("said"))).alias("chosen"),
                  F.min(F.when(~F.col("preferred"), F.col("said"))).alias("rejected")))
    pairs = (turns.groupBy("conv_id").agg(
                F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"),
                (F.count("chosen") * F.count("rejected") > 0).alias("paired"))
             .withColumn("fork", F.array_position(
                 F.transform("turns", lambda t: ~t["chosen"].eqNullSafe(t["rejected"])), True).cast("int"))
             .where("paired and fork > 0"))

    def completion(name: str) -> Column:
        rest = F.filter(F.slice("turns", F.col("fork"), F.size("turns")), lambda t: t[name].isNotNull())
        return F.transform(rest, lambda t: F.struct(
            rendered(t[name]).alias("text"), (t[name]["role"] == "assistant").alias("trained"))).alias(name)

    common = F.transform(F.slice("turns", F.lit(1), F.col("fork") - 1), lambda t: rendered(t["chosen"]))
    return pairs.select("conv_id", F.array_join(common, "").alias("prompt"), completion("chosen"), completion("rejected"))
