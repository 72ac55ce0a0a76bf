"""Joins against lookup tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with a lookup table.

    The lookup side is counted first; it is broadcast only when it holds at
    most ``max_broadcast_rows`` rows. Beyond that the join is left to a
    shuffle join, where adaptive execution splits skewed keys.
    """
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
