"""Event types, weights and funnel expressions. Matching is case- and whitespace-sensitive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracked event types in funnel order, and their implicit feedback weights.
VIEW = "view"
CART = "addtocart"
TRANSACTION = "transaction"
EVENT_TYPES = (VIEW, CART, TRANSACTION)
EVENT_WEIGHTS = {VIEW: 1, CART: 2, TRANSACTION: 3}
# Default column names for the count of each event type.
FUNNEL_COLUMNS = ("views", "carts", "transactions")


def is_event(event_type: str) -> Column:
    """Check whether the row's event equals ``event_type``; false for a null event."""
    return F.col("event").eqNullSafe(event_type)


def event_weight(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Return the weight of the row's event, or null if its type is not in ``weights``."""
    return F.coalesce(
        *(F.when(is_event(name), weight) for name, weight in weights.items())
    )


def funnel_flags(aliases: Sequence[str]) -> list[Column]:
    """Return 0/1 indicator columns for view, cart and transaction events, named by ``aliases``."""
    return [
        is_event(event_type).cast("int").alias(alias)
        for event_type, alias in zip(EVENT_TYPES, aliases, strict=True)
    ]


def funnel_counts(aliases: Sequence[str] = FUNNEL_COLUMNS) -> list[Column]:
    """Return aggregates that count views, carts and transactions, named by ``aliases``."""
    return [
        F.count_if(is_event(event_type)).alias(alias)
        for event_type, alias in zip(EVENT_TYPES, aliases, strict=True)
    ]


def funnel_sums(aliases: Sequence[str] = FUNNEL_COLUMNS) -> list[Column]:
    """Return aggregates that sum each of ``FUNNEL_COLUMNS``, named by ``aliases``."""
    return [
        F.sum(column).alias(alias)
        for column, alias in zip(FUNNEL_COLUMNS, aliases, strict=True)
    ]
