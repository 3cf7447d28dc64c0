"""Impute missing player positions from playing statistics, so that those rows need not be dropped.

The model is naive Bayes over event counts. Each position has a rate per appearance for each event type. A player's
count follows a negative binomial around that rate, which allows for variation between players in the same position.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")
EVENTS = ("substitutions", "goals", "penalties", "yellow_cards", "red_cards")
# Negative binomial shape parameter. Larger values assume less variation between players in the same position.
DISPERSION = 4


@dataclass(frozen=True)
class PositionModel:
    """Training row counts and per-appearance event rates for each position."""

    rows: Mapping[str, int]
    rates: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(cls, players: DataFrame) -> PositionModel:
        """Fit on the rows labelled with one of the four ``POSITIONS``, in a single aggregation."""
        rate_exprs = [
            expr(
                f"(sum(if({_valid_event_sql(e)}, {e}, 0)) + 0.5d) / (sum(if({_valid_event_sql(e)}, appearances, 0)) + 1) AS {e}"
            )
            for e in EVENTS
        ]
        labelled_df = players.filter(col("pos_name").isin(*POSITIONS))
        position_stats = (
            labelled_df.groupBy("pos_name")
            .agg(expr("count(1) AS rows"), *rate_exprs)
            .collect()
        )
        return cls(
            {row["pos_name"]: row["rows"] for row in position_stats},
            {
                row["pos_name"]: {event: row[event] for event in EVENTS}
                for row in position_stats
            },
        )

    def likeliest_position(self) -> Column:
        """Return the position predicted from a row's valid counts, or the most common position if it has none."""
        if not self.rows:
            return lit(POSITIONS[0])
        scores = [
            f"struct({self._log_likelihood(name)} AS score, '{name}' AS name)"
            for name in self.rows
        ]
        return expr(f"array_max(array({', '.join(scores)})).name")

    def _log_likelihood(self, position: str) -> str:
        terms = [
            f"if({_valid_event_sql(event)}, {event} * ln({rate}) - "
            f"({event} + {DISPERSION}d) * log1p(appearances * {rate / DISPERSION}d), 0)"
            for event, rate in self.rates[position].items()
        ]
        return " + ".join([f"{math.log(self.rows[position])}d", *terms])


def _valid_event_sql(event: str) -> str:
    return f"appearances > 0 AND {event} BETWEEN 0 AND {2**31 - 1}"
