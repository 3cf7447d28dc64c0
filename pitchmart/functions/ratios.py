"""Ratios in decimal arithmetic. Doubles would misround values such as 57/800 and make tie detection unreliable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

RATIO_TYPE = "decimal(10,4)"


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers, rounding half-up to four decimal places.

    Returns 0 if the denominator is zero. Otherwise, null input or overflow returns null.
    """
    quotient = f"try_cast(CAST({numerator} AS decimal(19,0)) / CAST({denominator} AS decimal(19,0)) AS {RATIO_TYPE})"
    return expr(
        f"CASE WHEN {denominator} = 0 THEN CAST(0 AS {RATIO_TYPE}) ELSE {quotient} END"
    )


def cross_difference(a: str, b: str, c: str, d: str) -> Column:
    """Compute ``a*d - c*b`` without bigint overflow. For positive denominators it has the sign of ``a/b - c/d``."""
    return expr(
        f"CAST({a} AS decimal(19,0)) * ({d}) - CAST({c} AS decimal(19,0)) * ({b})"
    )
