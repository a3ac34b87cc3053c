"""Arithmetic on ``array<double>`` columns."""

from collections.abc import Sequence
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_vector(vector: Column | str, weights: Sequence[float]) -> Column:
    """Multiply the vector element-wise by ``weights``."""
    weights_array = F.expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
    )
    return F.zip_with(vector, weights_array, mul)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors, summed in element order."""
    return F.aggregate(F.zip_with(left, right, mul), F.lit(0.0), add)


def norm(vector: Column | str) -> Column:
    """Return the vector's L2 norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: Column | str) -> Column:
    """L2-normalize the vector; the elements of a zero vector become null."""
    return F.zip_with(
        vector, F.array_repeat(norm(vector), F.size(vector)), F.try_divide
    )


def aggregate_elementwise(agg_template: str, width: int) -> Column:
    """Build an array with one SQL aggregate per element, substituting its index for ``{}``.

    Unlike aggregates over whole arrays, these support map-side hash aggregation.
    """
    return F.expr(f"array({', '.join(map(agg_template.format, range(width)))})")
