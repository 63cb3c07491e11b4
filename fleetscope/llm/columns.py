"""Column expressions over texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text that is not null: its runs of characters other than ASCII blanks."""
    return F.array_remove(F.split(text, f"{BLANK}+"), "")


def running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """For each element of an array of integers, ``combine`` over it and all before it.

    Appending to an array copies it, so totals are built in blocks and then carried over: work hardly
    grows faster than the array.
    """
    block, none = 256, F.array().cast("array<int>")

    def grow(totals: Column, value: Column) -> Column:
        return F.array_append(totals, combine(F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(start)), value))

    def blocks(of: Column) -> Column:
        count = F.ceil(F.size(of) / block).cast("int")
        numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(none)
        return F.transform(numbers, lambda k: F.aggregate(F.slice(of, k * block + 1, F.lit(block)), none, grow))

    def carry(parts: Column) -> Column:
        before = F.aggregate(parts, F.array(F.lit(start)), lambda a, part: grow(a, F.element_at(part, -1)))
        return F.flatten(F.transform(F.arrays_zip(parts.alias("part"), F.slice(before, F.lit(1), F.size(parts)).alias("before")),
                                     lambda x: F.transform(x["part"], lambda value: combine(x["before"], value))))

    return bound(bound(values, blocks), carry)
