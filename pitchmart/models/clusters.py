"""Cluster players by scoring and playing patterns to compare similar players and find replacements."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.sources.scratch import materialize_with_metrics

RATES = {
    "goal_rate": "goals",
    "penalty_rate": "penalties",
    "substitution_rate": "substitutions",
}


def player_profile_clusters(
    landed_players: DataFrame,
    clusters: int = 6,
    min_appearances: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster regular players by k-means on standardised rates, numbering clusters from 1 by ascending goal rate."""
    profiles_df, metrics = materialize_with_metrics(
        landed_players.filter("player IS NOT NULL")
        .groupBy(expr("player AS player_name"))
        .agg(
            *[
                expr(f"sum(coalesce({name}, 0)) AS {name}")
                for name in ("appearances", *RATES.values())
            ]
        )
        .filter(f"appearances >= {max(min_appearances, 1)}")
        .selectExpr(
            "player_name",
            *[f"{total} / appearances AS {rate}" for rate, total in RATES.items()],
        ),
        players="count(1)",
        **{
            rate: f"if(min({rate}) < max({rate}), stddev_pop({rate}), 1)"
            for rate in RATES
        },
    )
    if not metrics["players"]:
        return profiles_df.selectExpr("*", "1 AS cluster_no")

    scaled_rates = expr(
        f"array({', '.join(f'{rate} / {metrics[rate]}d' for rate in RATES)})"
    )
    features_df = profiles_df.withColumn("features", array_to_vector(scaled_rates))
    model = KMeans(k=clusters, seed=seed, tol=0.01).fit(features_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels_sql = ", ".join(
        str(sorted(centroids).index(centroid) + 1) for centroid in centroids
    )
    return model.transform(features_df).selectExpr(
        *profiles_df.columns, f"array({labels_sql})[prediction] AS cluster_no"
    )
