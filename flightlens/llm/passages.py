"""Cut out stretches of a list: the lines or words of a text that some span covers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def without_spans(items: Column, starts: Column, ends: Column) -> Column:
    """The elements of ``items`` outside the 0-based spans [start, end).

    ``starts`` and ``ends`` are arrays in ascending order; spans may overlap.
    Null arrays cut nothing.
    """
    none = F.array().cast("array<int>")
    before = F.concat(F.array(F.lit(0)), F.coalesce(ends, none))
    after = F.concat(F.coalesce(starts, none), F.array(F.size(items)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(items, a + 1, F.greatest(b - a, F.lit(0)))))
