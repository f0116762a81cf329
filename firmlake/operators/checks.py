"""Declarative data quality checks and a report that evaluates them in a single pass."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import is_in, literal
from firmlake.operators.frames import union_all
from firmlake.operators.joins import semi_join, anti_join

PASS, WARN, ERROR = "pass", "warn", "error"


class TableProvider(Protocol):
    """Provides DataFrames by table name, e.g. a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class CountSpec:
    """A row count required by a check: `model` filtered by `condition`, grouped by `values`."""

    model: str
    condition: str
    values: tuple[str, ...] = ()
    of_parents: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on `field` of the table `model`, or on its entire rows."""

    model: str
    field: str | None

    kind: ClassVar[str]
    # SQL for the failure count of one aggregated group, given its `rows` and `parents` counts.
    failures_in_group: ClassVar[str]

    @property
    def tolerance(self) -> int:
        """Maximum number of failures reported as a warning rather than an error."""
        return 0

    @abstractmethod
    def tallies(self) -> list[CountSpec]:
        """Return the count specs the report needs to evaluate this check."""

    @abstractmethod
    def violations(self, tables: TableProvider) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class _RowCheck(Check):
    """Reports one failure per row that matches the `offends` predicate."""

    failures_in_group = "rows"

    @property
    @abstractmethod
    def offends(self) -> str:
        """SQL predicate that matches invalid rows."""

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.model, self.offends)]

    def violations(self, tables: TableProvider) -> DataFrame:
        return tables[self.model].filter(self.offends)


@dataclass(frozen=True)
class NotNull(_RowCheck):
    """Checks that the field is never null."""

    kind = "not_null"

    @property
    def offends(self) -> str:
        return f"{self.field} IS NULL"


@dataclass(frozen=True)
class Expression(_RowCheck):
    """Checks that every row satisfies the SQL predicate `rule`; null results pass."""

    rule: str
    kind = "expression"

    @property
    def offends(self) -> str:
        return f"NOT ({self.rule})"


@dataclass(frozen=True)
class AtLeast(_RowCheck):
    """Checks that the field is at least `minimum`; nulls pass."""

    minimum: int
    kind = "range"

    @property
    def offends(self) -> str:
        return f"{self.field} < {self.minimum}"


@dataclass(frozen=True)
class _ValueCheck(Check):
    """Reports one failure per distinct invalid value, regardless of its row count (`n_rows`)."""

    def violations(self, tables: TableProvider) -> DataFrame:
        (spec,) = self.tallies()
        groups = tables[self.model].filter(spec.condition).groupBy(*spec.values)
        invalid_df = groups.agg(F.expr("count(*) AS rows")).filter(
            f"{self.failures_in_group} > 0"
        )
        return invalid_df.withColumnRenamed("rows", "n_rows")


@dataclass(frozen=True)
class AcceptedValues(_ValueCheck):
    """Checks that the field contains only the listed `values`; nulls pass."""

    values: tuple[str, ...]
    kind = "accepted_values"
    failures_in_group = "1"

    def tallies(self) -> list[CountSpec]:
        return [
            CountSpec(
                self.model, f"NOT {is_in(self.field, self.values)}", (self.field,)
            )
        ]


@dataclass(frozen=True)
class Unique(_ValueCheck):
    """Checks that the field's non-null values are unique."""

    kind = "unique"
    failures_in_group = "IF(rows > 1, 1, 0)"

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.model, f"{self.field} IS NOT NULL", (self.field,))]


@dataclass(frozen=True)
class UniqueCombination(Unique):
    """Checks that `columns` form a unique composite key, treating nulls as equal."""

    columns: tuple[str, ...]
    kind = "unique_combination"

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.model, "true", self.columns)]


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity: every non-null value exists in `parent_field` of `parent`."""

    parent: str
    parent_field: str
    kind = "relationships"
    failures_in_group = "IF(parents = 0, rows, 0)"

    def tallies(self) -> list[CountSpec]:
        return [
            CountSpec(self.model, f"{self.field} IS NOT NULL", (self.field,)),
            CountSpec(self.parent, "true", (self.parent_field,), of_parents=True),
        ]

    def violations(self, tables: TableProvider) -> DataFrame:
        child_df = tables[self.model].filter(f"{self.field} IS NOT NULL")
        parent_df = tables[self.parent].selectExpr(
            f"{self.parent_field} AS {self.field}"
        )
        return anti_join(child_df, parent_df, [self.field])


@dataclass(frozen=True)
class ParentRule(Check):
    """Checks `rule` on rows whose `parent` row, joined on `key`, satisfies `applies`."""

    rule: str
    parent: str
    key: str
    applies: str
    name: str
    tolerance: int = 0
    failures_in_group = "IF(parents > 0, rows, 0)"

    @property
    def kind(self) -> str:
        """Each business rule is reported under its own name."""
        return self.name

    def tallies(self) -> list[CountSpec]:
        return [
            CountSpec(
                self.model, f"{self.key} IS NOT NULL AND NOT ({self.rule})", (self.key,)
            ),
            CountSpec(self.parent, self.applies, (self.key,), of_parents=True),
        ]

    def violations(self, tables: TableProvider) -> DataFrame:
        child_df, parent_df = (
            tables[spec.model].filter(spec.condition) for spec in self.tallies()
        )
        return semi_join(child_df, parent_df, [self.key])


def check_status_sql(failures: str, tolerance: str) -> str:
    """Return SQL that derives a check's status from its failure count and tolerance."""
    return (
        f"CASE WHEN {failures} = 0 THEN '{PASS}' WHEN {failures} <= {tolerance} THEN '{WARN}'"
        f" ELSE '{ERROR}' END"
    )


def build_check_report(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Return one row per check with `model`, `kind`, `field`, `failures` and `status`.

    Each table is scanned once, regardless of how many checks it has. Its rows are unpivoted into
    one entry per count spec, and a single aggregation counts the entries of all tables. That
    aggregation also evaluates relationship checks, so there is no join for a hot key to skew.
    """
    counts_df = _aggregate_check_counts(checks, tables)
    cases = " ".join(
        f"WHEN {i} THEN {check.failures_in_group}" for i, check in enumerate(checks)
    )
    failed_df = counts_df.selectExpr("id", f"CASE id {cases} END AS failures").filter(
        "failures > 0"
    )
    check_ids_df = counts_df.sparkSession.range(len(checks), numPartitions=1)
    totals = (
        failed_df.unionByName(check_ids_df.selectExpr("id", "0 AS failures"))
        .groupBy("id")
        .agg(F.expr("sum(failures) AS failures"))
    )
    metadata_sql = ", ".join(
        f"struct({literal(check.model)} AS model, {literal(check.kind)} AS kind,"
        f" string({literal(check.field)}) AS field, {check.tolerance} AS tolerance)"
        for check in checks
    )
    return totals.selectExpr(
        f"get(array({metadata_sql}), int(id)) AS item", "failures"
    ).selectExpr(
        "item.model",
        "item.kind",
        "item.field",
        "failures",
        f"{check_status_sql('failures', 'item.tolerance')} AS status",
    )


def _aggregate_check_counts(
    checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    """Count `rows` and `parents` for each check (`id`) and grouping value."""
    specs = [
        (check_id, spec)
        for check_id, check in enumerate(checks)
        for spec in check.tallies()
    ]
    value_cols = [
        f"value_{i}" for i in range(max(len(spec.values) for _, spec in specs))
    ]
    entries_by_model = defaultdict(list)
    for check_id, spec in specs:
        null_padding = ["NULL"] * (len(value_cols) - len(spec.values))
        values = [f"string({value})" for value in (*spec.values, *null_padding)]
        entry = [str(check_id), spec.condition, str(spec.of_parents), *values]
        entries_by_model[spec.model].append(", ".join(entry))
    columns = ", ".join(["id", "counted", "of_parents", *value_cols])
    stacked_df = union_all(
        tables[model].selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})"
        )
        for model, entries in entries_by_model.items()
    )
    return (
        stacked_df.filter("counted")
        .groupBy("id", *value_cols)
        .agg(
            F.expr("count_if(NOT of_parents) AS rows"),
            F.expr("count_if(of_parents) AS parents"),
        )
    )


def find_lower_bound_violations(
    checks: Sequence[AtLeast], df: DataFrame, key: str
) -> DataFrame:
    """Find the violations of multiple lower-bound checks on `df` in a single pass."""
    bounds = [
        f"{literal(check.field)}, {check.field}, {literal(check.minimum)}"
        for check in checks
    ]
    stack_expr = (
        f"stack({len(bounds)}, {', '.join(bounds)}) AS (field, bad_value, min_value)"
    )
    violations_df = df.selectExpr(key, stack_expr).filter("bad_value < min_value")
    return violations_df.select("field", key, "bad_value", "min_value")
