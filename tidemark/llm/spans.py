"""Where a regular expression matches, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points kept from either side of a match.
BEFORE, AFTER = 40, 12
SPAN = "array<struct<start: int, end: int, value: string, before: string, after: string>>"


def matches(text: Column, pattern: str) -> Column:
    """The matches, leftmost and without overlap, NULL if there are none; give them a column before ``located``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.size(found) > 0, found)


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Numbers are added up in about sqrt(n) groups first, so no sum takes long.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)

    def grouped(v: Column) -> Column:
        numbers, width = v["numbers"], v["width"]
        groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / width).cast("int")), lambda g: total(F.slice(numbers, g * width + 1, width)))
        return held(groups, lambda sums: held(F.transform(sums, lambda _, g: total(F.slice(sums, F.lit(1), g))), lambda starts: F.transform(
            numbers,
            lambda _, i: F.get(starts, F.floor(i / width).cast("int")) + total(F.slice(numbers, F.floor(i / width).cast("int") * width + 1, i % width)),
        )))

    width = F.ceil(F.sqrt(F.size(numbers) + 1)).cast("int")
    return held(F.struct(numbers.alias("numbers"), width.alias("width")), grouped)


def located(text: Column, pattern: str, found: Column) -> Column:
    """The matches with their offsets in code points and some context.

    Splitting the text at the same pattern gives what stands between matches;
    offsets are running lengths of both.
    """

    def spans(v: Column) -> Column:
        between, values = v["between"], v["found"]
        lengths = F.transform(values, lambda value, i: (F.length(F.get(between, i)) + F.length(value)).cast("long"))

        def span(value: Column, i: Column, before: Column) -> Column:
            gap = F.get(between, i)
            start = (F.get(before, i) + F.length(gap)).cast("int")
            return F.struct(
                start.alias("start"),
                (start + F.length(value)).cast("int").alias("end"),
                value.alias("value"),
                F.right(gap, F.lit(BEFORE)).alias("before"),
                F.left(F.get(between, i + 1), F.lit(AFTER)).alias("after"),
            )

        return held(sums_before(lengths), lambda before: F.transform(values, lambda value, i: span(value, i, before)))

    parts = F.struct(F.split(text, pattern, -1).alias("between"), found.alias("found"))
    return F.when(found.isNotNull(), held(parts, spans)).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0
