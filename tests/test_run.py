"""Tests for run settings and concurrent job submission."""

from datetime import date, datetime

import pytest

from firmlake.run import Run
from firmlake.session import run_concurrently
from tests.tables import AS_OF, make_run


def test_run_position_and_day_use_utc():
    brazil_run = Run(datetime.fromisoformat("2024-01-31T21:00-03:00"), AS_OF)
    assert (brazil_run.position, brazil_run.day) == (
        make_run(2).position,
        date(2024, 2, 1),
    )
    with pytest.raises(ValueError, match="time zone"):
        Run(datetime(2024, 2, 1), AS_OF)


def test_failing_job_does_not_cancel_other_jobs(spark):
    counts = []
    jobs = {
        "fails": lambda: 1 / 0,
        "counts": lambda: counts.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs)
    assert counts == [3]
