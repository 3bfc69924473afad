"""General helpers for building expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column's exact name in SQL, even if it holds dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """The column with exactly this name."""
    return F.col(quoted(name))


def unique_column_name(taken: Iterable[str], name: str) -> str:
    """`name`, lengthened until no column in `taken` has it in any case."""
    taken = {other.lower() for other in taken}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    An expression used inside an array lambda is otherwise evaluated again for every element, which
    makes work on long texts quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_digest(text: Column) -> Column:
    """A 32-byte stand-in for a text, so that joins and groups on it move little data."""
    return F.unhex(F.sha2(text, 256))


def floor_div(number: Column, divisor: int) -> Column:
    """Integer division rounded down, exact for every bigint."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def shift_array_right(words: Column, by: int = 1) -> Column:
    """An array of strings moved `by` places to the right. Zipped with itself, it pairs neighbours."""
    if by < 0:
        return F.slice(words, 1 - by, F.size(words))
    return F.concat(F.array_repeat(F.lit(None).cast("string"), by), words)
