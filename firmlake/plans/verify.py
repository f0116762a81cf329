"""Run the data quality checks and determine whether the run passed."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal
from firmlake.operators.checks import (
    ERROR,
    WARN,
    Check,
    TableProvider,
    build_check_report,
    check_status_sql,
)
from firmlake.quality.suite import CHECKS
from firmlake.run import Run
from firmlake.storage.table import Table
from firmlake.storage.warehouse import REPORTS, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckOutcome:
    """A run's stored check report, error and warning counts, and failure counts by check kind."""

    report: DataFrame
    errors: int
    warnings: int
    failures: Mapping[str, int]

    @property
    def failed(self) -> bool:
        """Whether any check reported an error. Warnings do not fail a run."""
        return self.errors > 0


def run_checks(
    warehouse: Warehouse,
    models: TableProvider,
    run: Run,
    checks: Sequence[Check] = CHECKS,
) -> CheckOutcome:
    """Evaluate all `checks`. Failures do not raise an exception or roll back any table.

    The stored report keeps the results of every run; a rerun overwrites only its own partition.
    """
    report = run.stamp(build_check_report(checks, models))
    kinds = sorted({check.kind for check in checks})
    warehouse.table(REPORTS, "checks").replace_partitions(
        report.selectExpr("*", f"{literal(run.position)} AS run_position"),
        "run_position",
        notes={
            "errors": F.expr(f"count_if(status = '{ERROR}')"),
            "warnings": F.expr(f"count_if(status = '{WARN}')"),
            **{
                kind: F.expr(f"sum(IF(kind = {literal(kind)}, failures, 0))")
                for kind in kinds
            },
        },
    )
    outcome = read_latest_outcome(warehouse, run)
    _log.info(
        "run %s %s its checks: %d errors, %d warnings",
        run.run_id,
        "failed" if outcome.failed else "passed",
        outcome.errors,
        outcome.warnings,
    )
    return outcome


def read_latest_outcome(warehouse: Warehouse, run: Run) -> CheckOutcome:
    """Read the outcome that `run_checks` stored for the latest run."""
    table = warehouse.table(REPORTS, "checks")
    report = table.read(lambda position: position == str(run.position)).drop(
        "run_position"
    )
    counts = dict(table.notes)
    return CheckOutcome(report, counts.pop("errors"), counts.pop("warnings"), counts)


def write_violations(
    warehouse: Warehouse, check: Check, models: TableProvider
) -> Table:
    """Write all rows that violate a check, recording `failures` and `status` as table metadata."""
    name = "_".join(filter(None, (check.kind, check.model, check.field)))
    table = warehouse.table(REPORTS, name).replace(
        check.violations(models),
        notes={
            "failures": F.count("*"),
            "status": F.expr(check_status_sql("count(*)", str(check.tolerance))),
        },
    )
    _log.info("check %s: %s", name, table.notes)
    return table
