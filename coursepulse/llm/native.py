"""Small building blocks for text operators written with built-in column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: space and U+0009 to U+000D.
SPACE = " \\t\\n\\u000B\\f\\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, cut at white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def running_sums(lengths: Column, group: int = 200) -> Column:
    """0 and the running sums of an array of longs, in two levels so that long arrays stay cheap."""

    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")),
                           lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(parts: Column) -> Column:
        locals_ = F.transform(parts, sums)
        return let(locals_, lambda part: F.concat(
            F.array(F.lit(0).cast("long")),
            F.flatten(F.zip_with(part, F.slice(sums(F.transform(part, lambda p: F.element_at(p, -1))), 1, F.size(part)),
                                 lambda p, before: F.transform(F.slice(p, 2, F.size(p)), lambda x: x + before)))))

    return joined(F.transform(F.sequence(F.lit(0), F.greatest(F.size(lengths) - 1, F.lit(0)), F.lit(group)),
                              lambda i: F.slice(lengths, i + 1, group)))
