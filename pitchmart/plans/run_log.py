"""The audit log of job runs, with each run's status, error message and row counts."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from pitchmart.sources.csv_lines import ERROR_PREFIX
from pitchmart.sources.scratch import short_lived_pins
from pitchmart.warehouse.catalog import refresh_views
from pitchmart.warehouse.model import RUN_LOG
from pitchmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass
class Run:
    """The metrics and warnings of one job run. Metrics are stored as ``counts[table_name][measure]``."""

    job: str
    run_date: date
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)

    def count(self, table_name: str, **measures: int) -> None:
        """Record metrics for a table."""
        self.counts.setdefault(table_name, {}).update(measures)

    def __str__(self) -> str:
        return "\n".join(
            f"{table_name}: "
            + ", ".join(f"{measure} {value}" for measure, value in measures.items())
            for table_name, measures in sorted(self.counts.items())
        )


@contextmanager
def logged_run(
    warehouse: Warehouse, job: str, run_date: date | None = None
) -> Iterator[Run]:
    """Record the outcome of the enclosed block and send a notification. Exceptions are recorded and re-raised.

    On success, the warehouse's published views are refreshed to point at the newly written data.
    """
    run = Run(job, run_date or date.today())
    start_time = time.monotonic()
    try:
        with short_lived_pins(warehouse.spark):
            yield run
    except BaseException as error:
        try:
            _record_run(
                warehouse,
                run,
                start_time,
                "failed",
                f"{ERROR_PREFIX}{str(error) or type(error).__name__}",
            )
        except Exception:
            log.exception("The failure of %s could not be recorded", job)
        raise
    _record_run(
        warehouse,
        run,
        start_time,
        "succeeded",
        " ".join([f"{job} completed successfully.", *run.warnings]),
    )
    refresh_views(warehouse)


def get_run_counts(warehouse: Warehouse, job: str) -> DataFrame:
    """Return the counts from a job's successful runs, with one row per run, table and measure."""
    runs = warehouse.read(RUN_LOG).filter(f"job = '{job}' AND status = 'succeeded'")
    return runs.selectExpr("run_no", "run_date", "inline(counts)")


def _record_run(
    warehouse: Warehouse, run: Run, start_time: float, status: str, message: str
) -> None:
    table = warehouse.table(RUN_LOG)
    run_no = table.version().notes.get(run.job, 0) + 1
    counts = [
        {"table_name": table_name, "measure": measure, "value": value}
        for table_name, measures in sorted(run.counts.items())
        for measure, value in measures.items()
    ]
    entry = {
        "run_no": run_no,
        "job": run.job,
        "run_date": run.run_date.isoformat(),
        "seconds": round(time.monotonic() - start_time, 3),
        "status": status,
        "message": message,
    }
    entry_df = warehouse.spark.sql(
        f"SELECT {', '.join(f':{name} AS {name}' for name in entry)}, current_timestamp() AS finished_at, "
        f"from_json(:counts, '{RUN_LOG.columns['counts']}') AS counts",
        args={**entry, "counts": json.dumps(counts)},
    )
    try:
        table.append(entry_df, **{run.job: run_no})
    finally:
        _send_notification(warehouse, f"{run.job} {status}", f"{message}\n{run}")


def _send_notification(warehouse: Warehouse, subject: str, message: str) -> None:
    log.info("%s: %s", subject, message)
    if warehouse.notify:
        try:
            warehouse.notify(subject, message)
        except Exception:
            log.exception("The notification %r could not be sent", subject)
