"""Audit log of this library's job runs: dates processed, timings, input counts and status."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from settlekit.domain import COMPLETED, FAILED, IN_PROGRESS
from settlekit.operators.frames import last_per_key, create_small_df
from settlekit.storage.tables import Table

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id string, reference_date date, status string, file_count bigint, line_count bigint,"
    " started_at timestamp, completed_at timestamp, error string"
)


def now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class Run:
    """A run in progress. The job populates `sizes` with the file and line counts for each date."""

    dates: Sequence[date | None]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=now)
    sizes: dict[date, tuple[int, int]] = field(default_factory=dict)


class RunLog:
    """An append-only table with a start entry and an end entry for each run and date."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries = Table(spark, path)

    @contextmanager
    def run(self, dates: Sequence[date | None] = (None,)) -> Iterator[Run]:
        """Record a run as IN_PROGRESS on entry and as COMPLETED or FAILED on exit."""
        run = Run(dates)
        self._record(run, IN_PROGRESS)
        try:
            yield run
        except Exception as error:
            self._record(run, FAILED, now(), f"{type(error).__name__}: {error}")
            raise
        self._record(run, COMPLETED, now())

    def read(self) -> DataFrame:
        """Return the latest entry for each run and date. Killed runs remain IN_PROGRESS."""
        return last_per_key(
            self.entries.read(), ["run_id", "reference_date"], ["completed_at"]
        )

    def _record(
        self,
        run: Run,
        status: str,
        completed_at: datetime | None = None,
        error: str | None = None,
    ) -> None:
        timestamps = (run.started_at, completed_at)
        rows = [
            (
                run.run_id,
                day,
                status,
                *run.sizes.get(day, (None, None)),
                *timestamps,
                error,
            )
            for day in run.dates
        ]
        self.entries.append(
            create_small_df(self.entries.spark, rows, RUN_SCHEMA).coalesce(1)
        )
        log.info("run %s is %s", run.run_id, status)
