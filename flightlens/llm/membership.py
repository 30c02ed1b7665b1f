"""Tell rows that surely match nothing from those that may, before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SLOTS = 1 << 15  # bits of a bitmap as Spark builds them
BITMAPS = 1 << 12  # so many at most, which makes 16 MB


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Cut ``rows`` into those whose ``key`` may be in ``keys``, and those whose key is not.

    Keys leave one bit each in bitmaps that go to every task.  Their number follows the
    number of keys up to a limit; beyond it, more rows count as possible ones.  A null
    key is in no table.  ``keys`` should be a written table, as it is read twice.
    """
    bitmaps = min(BITMAPS, max(1, -(-16 * keys.count() // SLOTS)))
    slot = F.pmod(F.xxhash64(key), F.lit(bitmaps * SLOTS))
    marks = (keys.where(F.col(key).isNotNull()).select(slot.alias("slot"))
             .groupBy(F.expr(f"slot div {SLOTS}").alias("bitmap of keys"))
             .agg(F.bitmap_construct_agg(F.col("slot") % SLOTS).alias("bits of keys")))
    bit = slot % SLOTS
    byte = F.conv(F.hex(F.substring("bits of keys", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    # ``BITMAPS`` bounds what is broadcast.
    marked = rows.join(F.broadcast(marks), F.floor(slot / SLOTS) == F.col("bitmap of keys"), "left")
    names = [F.col(f"`{c}`") for c in rows.columns]
    return marked.where(possible).select(*names), marked.where(~possible).select(*names)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores as make it differ from all columns of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
