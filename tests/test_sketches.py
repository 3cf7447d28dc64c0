"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from pitchmart.quality.queries import (
    approx_feed_key_counts,
    approx_frequent_names,
    approx_scoring_quantiles,
)
from pitchmart.quality.sketches import PERCENTILES
from pitchmart.sources.feeds import FEEDS
from tests.support import query_duckdb, sort_rows, collect_sorted_rows


@pytest.fixture(params=["awkward_archive", "medium_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_key_counts_are_within_two_percent(spark, archive):
    queries = [
        f"""SELECT '{feed.name}', period, count(*), count(DISTINCT row({", ".join(feed.key)}))
        FROM (SELECT *, unnest([strftime(load_date, '%Y-%m'), 'all']) AS period FROM {feed.name}) GROUP BY period"""
        for feed in FEEDS
    ]
    expected = sort_rows(query_duckdb(archive, " UNION ALL ".join(queries)))
    for estimated, exact in zip(
        collect_sorted_rows(approx_feed_key_counts(spark, archive)),
        expected,
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.02)


def test_frequent_names_are_found_with_exact_counts(spark, archive):
    columns = (
        "match_results.home_team",
        "match_results.away_team",
        "player_stats.team",
        "player_stats.player",
    )
    queries = [
        f"""SELECT '{column}', {column}, count(*) FROM {column.split(".")[0]} WHERE {column} IS NOT NULL
        GROUP BY {column} QUALIFY count(*) * 200 >= sum(count(*)) OVER ()"""
        for column in columns
    ]
    assert collect_sorted_rows(approx_frequent_names(spark, archive)) == sort_rows(
        query_duckdb(archive, " UNION ALL ".join(queries))
    )


def test_quantiles_are_observed_rates_within_rank_tolerance(spark, archive):
    rates = dict(
        query_duckdb(
            archive,
            """SELECT pos_name, list_sort(list(goals / appearances)) FROM landed_players
            WHERE pos_name IS NOT NULL AND goals IS NOT NULL AND appearances >= 5 GROUP BY pos_name""",
        )
    )
    actual = collect_sorted_rows(approx_scoring_quantiles(spark, archive))
    expected = [
        (pos, percentile, len(pos_rates))
        for pos, pos_rates in rates.items()
        for percentile in PERCENTILES
    ]
    assert [row[:3] for row in actual] == sort_rows(expected)
    for pos, percentile, count, rate in actual:
        first = bisect_left(rates[pos], rate) + 1
        last = bisect_right(rates[pos], rate)
        tolerance = count / 1000 + 1
        assert (
            first <= last
            and first - tolerance <= count * percentile / 100 <= last + tolerance
        )
