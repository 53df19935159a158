"""Equi-joins that keep every pair and survive skewed keys.

How to join is left to adaptive execution, which decides by measured
bytes: a small side is broadcast, and between two large sides a partition
that one key fills is split, its partner's rows copied to each piece. That
needs a plain table or shuffle on either side, so aggregate after the join
or store an aggregated side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def equi_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on one key column; a key with m left and n right rows gives m*n rows.

    NULL keys never match (SQL rules). ``how`` is 'inner', 'left_anti' or
    'left_semi'.
    """
    return left.join(right, on, how)
