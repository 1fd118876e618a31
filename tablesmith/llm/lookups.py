"""Joining large tables with tables of parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold.
BROADCAST_ROWS = 200_000


def join_parameters(large: DataFrame, parameters: DataFrame, on: Column | list[str], how: str = "inner") -> DataFrame:
    """Join with a parameter table: broadcast if a count shows that it is small, shuffled otherwise."""
    small = parameters.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return large.join(F.broadcast(parameters) if small else parameters, on, how)
