"""Predict home win, draw and away win probabilities.

Goals are modelled as Poisson counts, following Maher, "Modelling association football scores" (1982): a team's expected
goals are the home or away mean, multiplied by its attack strength and the opponent's defence strength.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.sources.scratch import materialize_with_metrics
from pitchmart.warehouse.matches import sides

# A logistic curve with this slope approximates the normal CDF to within 0.01.
LOGISTIC_SLOPE = 1.702
# Lower bound on the predicted probability of any outcome.
MIN_PROBABILITY = 0.001


@dataclass(frozen=True)
class OutcomeModel:
    """Mean home and away goals, with ``attack`` and ``defence`` multipliers for each team."""

    home_mean: float
    away_mean: float
    strengths: DataFrame

    @classmethod
    def fit(
        cls,
        matches: DataFrame,
        before: date,
        half_life_days: int = 365,
        prior_goals: float = 10,
    ) -> OutcomeModel:
        """Fit on matches before the given date, with weights that decay exponentially with age.

        Each team gets a prior of ``prior_goals`` at the average rate, which shrinks small samples towards the mean.
        """
        weight = f"pow(0.5, datediff(DATE '{before}', match_date) / {half_life_days})"
        team_totals_df, metrics = materialize_with_metrics(
            sides(
                matches.filter(f"match_date < DATE '{before}'").selectExpr(
                    "*", f"{weight} AS weight"
                )
            )
            .groupBy("team_name")
            .agg(
                expr("sum(if(at_home, weight, 0)) AS home_matches"),
                expr("sum(if(at_home, 0, weight)) AS away_matches"),
                expr("sum(if(at_home, weight * scored, 0)) AS home_goals"),
                expr("sum(weight * scored) AS scored"),
                expr("sum(weight * conceded) AS conceded"),
            ),
            home_mean="coalesce((sum(home_goals) + 1) / (sum(home_matches) + 1), 1)",
            away_mean="coalesce((sum(scored - home_goals) + 1) / (sum(away_matches) + 1), 1)",
        )
        home = metrics["home_mean"]
        away = metrics["away_mean"]
        strengths_df = team_totals_df.selectExpr(
            "team_name",
            f"(scored + {prior_goals}) / (home_matches * {home} + away_matches * {away} + {prior_goals}) AS attack",
            f"(conceded + {prior_goals}) / (home_matches * {away} + away_matches * {home} + {prior_goals}) AS defence",
        )
        return cls(home, away, strengths_df)

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away`` to each fixture. Unseen teams default to average strength."""
        rated_df = fixtures
        for side in ("home", "away"):
            strengths_df = self.strengths.toDF(
                f"{side}_team", f"_{side}_attack", f"_{side}_defence"
            )
            rated_df = rated_df.join(strengths_df, f"{side}_team", "left")

        def win_prob_sql(team_xg: str, opponent_xg: str) -> str:
            # Goal difference is approximately normal: the mean is the difference in expected goals, the variance their sum.
            return f"1 / (1 + exp({LOGISTIC_SLOPE} * (0.5 + {opponent_xg} - {team_xg}) / sqrt({team_xg} + {opponent_xg})))"

        def smoothed_prob_sql(probability: str) -> str:
            return f"{MIN_PROBABILITY} + (1 - 3 * {MIN_PROBABILITY}) * ({probability})"

        return (
            rated_df.selectExpr(
                "*",
                f"{self.home_mean} * coalesce(_home_attack, 1) * coalesce(_away_defence, 1) AS _home",
                f"{self.away_mean} * coalesce(_away_attack, 1) * coalesce(_home_defence, 1) AS _away",
            )
            .selectExpr(
                "*",
                f"{win_prob_sql('_home', '_away')} AS _home_wins",
                f"{win_prob_sql('_away', '_home')} AS _away_wins",
            )
            .selectExpr(
                *fixtures.columns,
                f"{smoothed_prob_sql('_home_wins')} AS p_home",
                f"{smoothed_prob_sql('1 - _home_wins - _away_wins')} AS p_draw",
                f"{smoothed_prob_sql('_away_wins')} AS p_away",
            )
        )
