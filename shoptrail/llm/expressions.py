"""Helpers for column expressions that operate on arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is reused in nested lambdas.

    Spark does not eliminate common subexpressions inside a lambda, so an array expression
    referenced there would be recomputed for each of its elements.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and projections do not recompute it."""
    return F.explode(F.array(value))


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan over an integer array, starting from 0.

    Element i combines 0 with the first i integers, so the result is one longer than the input.
    ``combine`` must be associative. Appending copies the array, so the scan runs in blocks of
    about sqrt(n) elements to avoid quadratic cost.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(values, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        prefixes = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, F.size(block)),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scanned))

    return bind(bind(numbers, split_into_blocks), scan_blocks)
