"""Run context shared by all steps of a job."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame

from firmlake.domains import ACTIVE_STATUS
from firmlake.functions import literal

AUDIT_COLUMNS = ("built_at", "run_id")

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), timezone.utc)


@dataclass(frozen=True)
class Run:
    """Context for one job run. Steps use its timestamps and never read the system clock.

    Attributes:
        loaded_at: Load timestamp for raw rows and effective time for history versions. A table
            that has already processed this timestamp skips the run, making restarts idempotent.
        as_of: Reference date for calculating company ages.
        active_status: Status code that counts as active.
        site_columns: Extra staged site columns, mapped to SQL over the raw site columns.
        fact_measures: Extra fact columns, mapped to SQL aggregates over a company's sites.
        run_id: Run identifier, written to every published row.
        built_at: Build timestamp, written to every published row.
    """

    loaded_at: datetime
    as_of: date
    active_status: str = ACTIVE_STATUS
    site_columns: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    fact_measures: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    built_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.loaded_at.tzinfo is None:
            raise ValueError("loaded_at needs a time zone")

    @classmethod
    def of_delivery(
        cls, delivery_date: date, as_of: date, active_status: str = ACTIVE_STATUS
    ) -> "Run":
        """Create a run for a landed delivery, with `loaded_at` at midnight UTC on its date."""
        return cls(start_of_day_utc(delivery_date), as_of, active_status)

    def on(self, delivery_date: date) -> "Run":
        """Return a new run with the same settings for the given landed delivery."""
        overrides = {"run_id": uuid.uuid4().hex, "built_at": utc_now()}
        return replace(self, loaded_at=start_of_day_utc(delivery_date), **overrides)

    def at_end_of_day(self) -> "Run":
        """Return a copy of this run with `loaded_at` at the end of its UTC day."""
        return replace(
            self, loaded_at=datetime.combine(self.day, time.max, timezone.utc)
        )

    @property
    def settings(self) -> list:
        """All settings that affect the fact table's rows, as serialisable values."""
        return [
            self.as_of.year,
            self.active_status,
            {**self.site_columns},
            {**self.fact_measures},
        ]

    @property
    def day(self) -> date:
        """The load date in UTC."""
        return self.loaded_at.astimezone(timezone.utc).date()

    @property
    def position(self) -> int:
        """The run's ordering key: its load timestamp in microseconds since the Unix epoch."""
        return (self.loaded_at - EPOCH) // timedelta(microseconds=1)

    @property
    def audit_columns(self) -> list[str]:
        """SQL expressions for the `built_at` and `run_id` audit columns."""
        return [
            f"{literal(self.built_at)} AS built_at",
            f"{literal(self.run_id)} AS run_id",
        ]

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the `built_at` and `run_id` audit columns to `df`."""
        return df.selectExpr("*", *self.audit_columns)
