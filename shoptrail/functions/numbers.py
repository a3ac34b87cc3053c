"""Rounding, rates and deterministic hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_PLACES = 4
STABLE_HASH_RANGE = 2**32


def round_scaled(value: Column, decimals: int = RATE_PLACES) -> Column:
    """Round half to even by scaling in double precision, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on 1/32 and 17/800.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def per_view_rate(count: str, views_col: str = "total_views") -> Column:
    """Return ``count`` per view, rounded. With no views the divisor is 1, so rates can exceed 1."""
    return round_scaled(F.col(count) / F.greatest(F.col(views_col), F.lit(1)))


def sum_or_zero(column: Column | str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def md5_prefix(text: Column, hex_digits: int) -> Column:
    """Return the first ``hex_digits`` (at most 15) hex digits of the text's MD5 hash as a long."""
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("long")


def stable_hash(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a value below ``STABLE_HASH_RANGE``, reproducible in any engine."""
    return md5_prefix(F.concat_ws(":", F.lit(str(seed)), *keys), 8)
