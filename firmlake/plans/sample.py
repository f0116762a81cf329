"""Extract a small sample of a delivery that preserves referential integrity.

The first rows of each file would share very few company keys. Instead, the first sites are
sampled, and their company keys are used to filter the other files.
"""

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.frames import create_empty_df, union_with_label
from firmlake.operators.joins import lookup_join, semi_join
from firmlake.operators.sampling import take_first_rows, take_smallest_distinct
from firmlake.plans.intake import get_quarantine_table, write_intake_report
from firmlake.plans.reconcile import drop_orphans, build_orphan_report
from firmlake.session import run_concurrently
from firmlake.sources.dumps import Delivery
from firmlake.sources.layouts import (
    COMPANIES,
    COMPANY_KEY,
    DUMP_LAYOUTS,
    ENRICHMENT,
    LOOKUPS,
    PARTNERS,
    REGISTRY,
    SITES,
    TAX_OPTIONS,
    Layout,
)
from firmlake.sources.lookup_service import join_latest_responses
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table
from firmlake.storage.warehouse import EXPORTS, REPORTS, Warehouse

DEFAULT_SAMPLE_SIZE = 10_000

_log = logging.getLogger(__name__)


def _read_head_records(delivery: Delivery, size: int, scratch: Scratch) -> DataFrame:
    """Parse the start of the first site file until more than `size` records are accepted."""
    for prefix in delivery.starts_of(delivery.require_first_file(SITES), size, scratch):
        parsed_df = prefix.parsed(SITES, prefix.first_file(SITES))
        records, accepted_count = scratch.store_counting(
            parsed_df, "rejected_record IS NULL"
        )
        if accepted_count > size:
            break
    return records


def _take_first_accepted(records: DataFrame, size: int) -> DataFrame:
    return take_first_rows(
        records.filter("rejected_record IS NULL"), "block", "line", size
    )


def read_head_sites(delivery: Delivery, size: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Read the first `size` accepted records of the first site file, adding `sample_position`.

    The rest of the file is not read.
    """
    records = _read_head_records(delivery, size, Scratch(delivery.spark))
    return _take_first_accepted(records, size).select("sample_position", *SITES.columns)


def read_company_records(
    delivery: Delivery, layout: Layout, sites: DataFrame
) -> DataFrame:
    """Read the accepted records for the companies in `sites` from all shards of a layout."""
    return semi_join(
        delivery.accepted(layout).selectExpr(*layout.columns), sites, [COMPANY_KEY]
    )


def build_enrichment_worklist(sites: DataFrame, size: int) -> DataFrame:
    """Select the `size` smallest distinct company keys of the sampled sites for enrichment."""
    return take_smallest_distinct(sites, COMPANY_KEY, size)


def enrich(
    worklist: DataFrame, api_calls: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Export the recorded API responses for a worklist and return every key, matched or not."""
    report = warehouse.table(REPORTS, "enrichment").replace(
        join_latest_responses(worklist, api_calls),
        notes={"unanswered": F.expr("count_if(NOT answered)")},
    )
    if report.notes["unanswered"]:
        _log.warning("%d companies have no usable answer", report.notes["unanswered"])
    enriched_df = report.read().filter("answered").selectExpr(*ENRICHMENT.columns)
    warehouse.table(EXPORTS, ENRICHMENT.name).replace(enriched_df)
    return report.read()


def export_enrichment(
    warehouse: Warehouse,
    sites: DataFrame | None,
    count: int,
    api_calls: DataFrame | None,
) -> Table:
    """Export API responses for `count` companies in `sites`, or only a header if `count` is 0."""
    table = warehouse.table(EXPORTS, ENRICHMENT.name)
    if not count:
        return table.replace(create_empty_df(warehouse.spark, ENRICHMENT.schema))
    enrich(build_enrichment_worklist(sites, count), api_calls, warehouse)
    return table


def extract(
    delivery: Delivery,
    warehouse: Warehouse,
    size: int,
    enrich_count: int,
    api_calls: DataFrame | None,
) -> None:
    """Export the sample and the API responses for `enrich_count` of its companies."""
    with Scratch(delivery.spark) as scratch:
        sample = CoherentSample(delivery, scratch, size)
        sample.export(warehouse)
        export_enrichment(warehouse, sample.sites, enrich_count, api_calls)


class CoherentSample:
    """A referentially consistent sample of one delivery.

    Intermediate results are materialized in `scratch` on first use. Each dump is then parsed only
    once, and Spark knows the actual size of the key set, so it is broadcast only if it is small.
    """

    def __init__(
        self, delivery: Delivery, scratch: Scratch, size: int = DEFAULT_SAMPLE_SIZE
    ) -> None:
        self._delivery = delivery
        self._scratch = scratch
        self._size = size

    @cached_property
    def _site_records(self) -> DataFrame:
        """The sampled sites, plus any rejected records up to the sample cutoff."""
        records = _read_head_records(self._delivery, self._size, self._scratch)
        head_df = _take_first_accepted(records, self._size)
        position = F.struct("block", "line")
        cutoff = (
            head_df.filter(F.col("sample_position") == self._size)
            .agg(F.max(position))
            .scalar()
        )
        sampled_df = records.filter(
            F.coalesce(position <= cutoff, F.lit(self._size > 0))
        )
        source_file = F.lit(self._delivery.first_file(SITES))
        return self._scratch.store(sampled_df.withColumn("arquivo", source_file))

    @property
    def sites(self) -> DataFrame:
        """The sampled sites, including orphans."""
        return _select_accepted_fields(self._site_records, SITES)

    @cached_property
    def _records(self) -> dict[Layout, DataFrame]:
        """The parsed records that were sampled or rejected, keyed by layout."""
        keys = self.sites.selectExpr(COMPANY_KEY, "true AS sampled").distinct()

        def materialize_records(layout: Layout) -> DataFrame:
            records = self._delivery.parsed(layout).drop("block", "line")
            if layout not in LOOKUPS:
                flagged_df = lookup_join(records, keys, [COMPANY_KEY], "left")
                records = flagged_df.filter("sampled OR rejected_record IS NOT NULL")
            return self._scratch.store(records)

        jobs = {
            layout: partial(materialize_records, layout)
            for layout in DUMP_LAYOUTS
            if layout != SITES
        }
        return {
            SITES: self._site_records,
            **run_concurrently(self._delivery.spark, jobs),
        }

    @property
    def selected(self) -> dict[str, DataFrame]:
        """The sampled records of the four registry tables, including orphans."""
        return {
            layout.name: _select_accepted_fields(self._records[layout], layout)
            for layout in REGISTRY
        }

    def records_per_company(self) -> DataFrame:
        """Count records per sampled key; `kept` is true if the key has a company record."""
        keys = {name: df.select(COMPANY_KEY) for name, df in self.selected.items()}
        layouts_by_prefix = {
            "site": SITES,
            "company": COMPANIES,
            "partner": PARTNERS,
            "tax": TAX_OPTIONS,
        }
        count_exprs = [
            F.expr(f"count_if(source = '{layout.name}') AS {prefix}_records")
            for prefix, layout in layouts_by_prefix.items()
        ]
        counts_df = (
            union_with_label("source", keys).groupBy(COMPANY_KEY).agg(*count_exprs)
        )
        return counts_df.selectExpr("*", "company_records > 0 AS kept")

    def export(self, warehouse: Warehouse) -> dict[str, Table]:
        """Write the reconciled sample and lookups as CSV, and report rejected and orphan rows."""
        lookups = {
            layout.name: _select_accepted_fields(self._records[layout], layout)
            for layout in LOOKUPS
        }
        tables = {**drop_orphans(self.selected), **lookups}
        exports = {name: warehouse.table(EXPORTS, name) for name in tables}
        writes = {exports[name]: df for name, df in tables.items()}
        for layout, records in self._records.items():
            rejected_df = records.select("arquivo", "rejected_record").dropna()
            writes[get_quarantine_table(warehouse, layout)] = rejected_df
        jobs = {
            table: partial(table.replace, df, notes={"rows": F.count("*")})
            for table, df in writes.items()
        }
        orphan_report = warehouse.table(REPORTS, "sample_orphans")
        dropped_counts = {
            name: F.expr(f"sum(IF(table_name = '{name}', dropped_rows, 0))")
            for name in tables
        }
        jobs[orphan_report] = partial(
            orphan_report.replace,
            build_orphan_report(self.selected),
            notes=dropped_counts,
        )
        run_concurrently(warehouse.spark, jobs)

        counts = {
            layout.name: {
                "rejected": get_quarantine_table(warehouse, layout).notes["rows"],
                "orphans": orphan_report.notes[layout.name] or 0,
                "loaded": exports[layout.name].notes["rows"],
            }
            for layout in DUMP_LAYOUTS
        }
        write_intake_report(warehouse, counts)
        return exports


def _select_accepted_fields(records: DataFrame, layout: Layout) -> DataFrame:
    return records.filter("rejected_record IS NULL").select(*layout.columns)
