"""Streaming simulations: each function replays an archive through a stream into a scratch warehouse.

The archive is written to an inbox in several batches. The stream is stopped after each batch and restarted from its
checkpoint for the next. The final stored result is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchmart.operators.merge import union_all
from pitchmart.plans.initial_load import load_teams
from pitchmart.plans.landing import archive_and_land
from pitchmart.plans.restatement import restate_scores
from pitchmart.sources import replay
from pitchmart.sources.archive import Archive
from pitchmart.sources.feeds import MATCH_RESULTS, STANDINGS
from pitchmart.sources.scratch import materialize, create_scratch_folder
from pitchmart.streaming import matches, players
from pitchmart.warehouse import model
from pitchmart.warehouse.catalog import publish_views
from pitchmart.warehouse.matches import MATCH_KEY
from pitchmart.warehouse.star import StoredStar
from pitchmart.warehouse.store import Warehouse

# Dates of the two nightly runs before the dashboard simulation switches to streaming ingestion.
RUN_DATES = (date(2026, 1, 31), date(2026, 4, 30))


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder, compression="zstd")
