"""Built-in expressions over arrays that stay quick when a text gives a very long one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements of a chunk. Growing an array or text by one element copies it, so only short ones are grown.
CHUNK = 256
#: Every power of two that an array's size can reach, largest first.
_STEPS = [1 << i for i in reversed(range(31))]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is costly to compute, and is computed once however often it occurs there."""
    return F.get(F.transform(F.array(value), lambda computed: use(computed)), F.lit(0))


def chunks(values: Column) -> Column:
    """An array cut into arrays of CHUNK elements, the last one shorter; an empty one gives one empty array."""
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * CHUNK + 1, F.lit(CHUNK)))


def search_steps(size: Column) -> Column:
    """The steps of a binary search in an array of this size."""
    return F.filter(F.lit(_STEPS), lambda step: step <= size)


def first_from(ordered: Column, steps: Column, least: Column) -> Column:
    """The first element of a sorted array that is at least `least`; null if there is none."""
    below = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(ordered, low + step - 1) < least, low + step).otherwise(low))
    return F.get(ordered, below)
