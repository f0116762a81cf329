"""Turn the monthly dumps of a company registry into analysis-ready tables.

Exits with code 1 if a data quality check reports an error. The tables are still fully written.
"""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from firmlake.domains import ACTIVE_STATUS
from firmlake.plans import (
    backfill,
    build,
    intake,
    load,
    publish,
    refresh,
    sample,
    serving,
    verify,
)
from firmlake.plans.landing import land_files, land_raw
from firmlake.plans.repair import reprocess_delivery
from firmlake.quality.suite import prune_columns_for_checks
from firmlake.run import AUDIT_COLUMNS, Run, utc_now
from firmlake.session import build_session
from firmlake.sources.dumps import PACKED_SCHEMA, DumpFolder
from firmlake.sources.landed import Timeline, make_raw_reader
from firmlake.sources.layouts import COMPANIES, LAYOUTS, REGISTRY, SITES
from firmlake.sources.lookup_service import CALLS_SCHEMA
from firmlake.storage.warehouse import REPORTS, Warehouse
from firmlake.streaming import history, landing, monitors, sites
from firmlake.streaming.runner import read_file_stream

_MAX_DISPLAY_ROWS = 100

# Maps each streaming job to its start function and input schemas, in argument order.
_STREAMS = {
    "land-dumps": (landing.land_records, [PACKED_SCHEMA]),
    "sites": (sites.track_sites, [SITES.raw_schema]),
    "site-counts": (sites.track_site_counts, [SITES.raw_schema]),
    "capital-history": (history.track_capital_history, [COMPANIES.raw_schema]),
    "orphan-sites": (
        monitors.track_orphan_sites,
        [SITES.raw_schema, COMPANIES.raw_schema],
    ),
    "load-quality": (monitors.track_load_quality, [SITES.landed_schema]),
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "--input": dict(required=True, help="folder with the dump files, at any depth"),
    "--data": dict(
        required=True, help="folder with one landed Parquet table per raw table"
    ),
    "--output": dict(required=True, help="the warehouse folder"),
    "--loaded-at": dict(
        type=_parse_timestamp, help="the run's time in UTC; repeat it to resume a run"
    ),
    "--delivery": dict(
        required=True, type=date.fromisoformat, help="the date of the delivery"
    ),
    "--as-of": dict(
        type=date.fromisoformat, help="date for company ages (default: today)"
    ),
    "--active-status": dict(
        default=ACTIVE_STATUS, help="the status code that counts as active"
    ),
    "--sample-size": dict(
        type=int, default=sample.DEFAULT_SAMPLE_SIZE, help="sites in the sample"
    ),
    "--all": dict(action="store_true", help="load the whole delivery and not a sample"),
    "--enrich": dict(type=int, default=0, help="companies to enrich from --calls"),
    "--calls": dict(help="Parquet table of recorded calls to the lookup service"),
    "--full-refresh": dict(
        action="store_true", help="rebuild sites and fact; keep the history"
    ),
    "--publish": dict(
        nargs="?", const="", metavar="PREFIX", help="register in the Spark catalog"
    ),
    "--files": dict(help="load this folder of dump files and not the exported sample"),
    "job": dict(choices=_STREAMS),
    "--feed": dict(
        nargs="+", required=True, help="folder of each feed; sites before companies"
    ),
    "--every": dict(
        help="trigger interval such as '5 minutes' (default: stop when caught up)"
    ),
    "name": dict(
        help="module and function in firmlake.queries, such as reports.opening_cohorts"
    ),
    "--save": dict(
        help="new folder for the result as Parquet (default: print the first rows)"
    ),
}
_RUN_OPTIONS = ("--output", "--loaded-at", "--as-of", "--active-status")
_SAMPLE_OPTIONS = ("--sample-size", "--enrich", "--calls")

_COMMAND_OPTIONS = {
    "refresh": (
        "--input",
        *_RUN_OPTIONS,
        *_SAMPLE_OPTIONS,
        "--all",
        "--full-refresh",
        "--publish",
    ),
    "validate": ("--input", "--output"),
    "ingest": ("--input", "--output", "--delivery"),
    "extract": ("--input", "--output", *_SAMPLE_OPTIONS),
    "load": (*_RUN_OPTIONS, "--files"),
    "land": _RUN_OPTIONS,
    "snapshot": _RUN_OPTIONS,
    "build": (*_RUN_OPTIONS, "--full-refresh", "--publish"),
    "check": _RUN_OPTIONS,
    "serve": ("--output", "--as-of", "--publish"),
    "reprocess": ("--data", "--output", "--delivery", "--as-of", "--active-status"),
    "backfill": ("--data", "--output", "--as-of", "--active-status"),
    "bootstrap": ("--data", "--output", "--as-of", "--active-status"),
    "stream": ("job", "--feed", "--output", "--every"),
    "query": ("name", "--data", "--save"),
    "superseded": ("--output",),
}


class Commands:
    """CLI subcommand handlers. Those that run data quality checks return True on a check error."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options
        self._warehouse = (
            Warehouse(spark, options.output) if "output" in options else None
        )

    def refresh(self) -> bool:
        """Run the full pipeline: extract, load, snapshot, build and check."""
        options = self._options
        outcome = refresh.refresh(
            DumpFolder(self._spark, options.input),
            self._warehouse,
            self._run(utc_now()),
            sample_size=None if options.all else options.sample_size,
            enrich_count=options.enrich,
            calls=self._calls(),
            full_refresh=options.full_refresh,
            catalog_prefix=options.publish,
        )
        return self._conclude(outcome)

    def validate(self) -> None:
        """Validate every record of a delivery against its layout and quarantine invalid records."""
        delivery = DumpFolder(self._spark, self._options.input)
        report = intake.validate_files(delivery, self._warehouse)
        _show(report.read().orderBy("rejected", ascending=False))
        print(f"The whole report is in {report.location}")

    def ingest(self) -> None:
        """Ingest a delivery's dump files into the landing zone and write a per-file report."""
        delivery = DumpFolder(self._spark, self._options.input)
        file_stats = land_files(delivery, self._warehouse, self._options.delivery)
        report = self._warehouse.table(REPORTS, "landed_files").replace(file_stats)
        _show(report.read().orderBy("rejected_rows", ascending=False))
        print(f"The whole report is in {report.location}")

    def reprocess(self) -> None:
        """Replace a landed delivery with corrected rows and repair history, site and fact tables."""
        options = self._options
        read_raw = make_raw_reader(self._spark, self._options.data)
        corrected = {layout.name: read_raw(layout.name) for layout in REGISTRY}
        run = Run.of_delivery(options.delivery, self._as_of(), options.active_status)
        changes = reprocess_delivery(self._warehouse, options.delivery, corrected, run)
        _show(changes.groupBy("model").count())

    def extract(self) -> None:
        """Export a referentially consistent sample of a delivery as CSV."""
        options = self._options
        delivery = DumpFolder(self._spark, options.input)
        calls = self._calls()
        sample.extract(
            delivery, self._warehouse, options.sample_size, options.enrich, calls
        )

    def load(self) -> None:
        """Overwrite the raw tables from the exported sample or from dump files."""
        run = self._run(utc_now())
        dump_dir = self._options.files
        if build.has_run_started(self._warehouse, run):
            raise ValueError(
                f"models were built from a load at or after {run.loaded_at}"
            )
        if dump_dir:
            print(
                load.load_delivery(
                    self._warehouse, DumpFolder(self._spark, dump_dir), run
                )
            )
        else:
            print(load.load_exports(self._warehouse, run))

    def land(self) -> None:
        """Write the raw tables to the landing zone under their load date."""
        land_raw(self._warehouse, self._run_of_last_load().day)

    def snapshot(self) -> None:
        """Merge the raw companies into the capital and size history table."""
        build.store_history(
            self._warehouse, self._warehouse.read_raw, self._run_of_last_load()
        )

    def build(self) -> None:
        """Build staging and marts from the raw tables."""
        warehouse = self._warehouse
        run = self._run_of_last_load()
        build.build_models(
            warehouse, warehouse.read_raw, run, self._options.full_refresh
        )
        if self._options.publish is not None:
            publish.publish(warehouse, run, self._options.publish)

    def check(self) -> bool:
        """Run data quality checks on the built models."""
        warehouse = self._warehouse
        run = self._run_of_last_load()
        models = build.read_stored_models(warehouse, run)
        return self._conclude(
            verify.run_checks(warehouse, prune_columns_for_checks(models), run)
        )

    def serve(self) -> None:
        """Refresh the sorted monthly tables, dashboard summary and analyst-facing partners table."""
        serving.refresh_serving(self._warehouse)
        if self._options.publish is not None:
            prefix = f"{self._options.publish}served_"
            publish.publish_serving_tables(self._warehouse, self._as_of(), prefix)

    def backfill(self) -> bool:
        """Run the pipeline for each landed delivery that has not been fully processed."""
        options = self._options
        timeline = Timeline(
            make_raw_reader(self._spark, options.data), LAYOUTS.values()
        )
        run_log = backfill.backfill(
            timeline, self._warehouse, self._as_of(), options.active_status
        )
        sorted_runs = run_log.orderBy("built_at", ascending=False)
        _show(sorted_runs)
        return any(latest_run.status == "failed" for latest_run in sorted_runs.take(1))

    def bootstrap(self) -> None:
        """Initialize the history, site and fact tables from all landed deliveries in one pass."""
        read_raw = make_raw_reader(self._spark, self._options.data)
        last_delivery = max(Timeline(read_raw, REGISTRY).dates)
        run = Run.of_delivery(last_delivery, self._as_of(), self._options.active_status)
        backfill.bootstrap(read_raw, self._warehouse, run)

    def stream(self) -> None:
        """Run a streaming job, resuming from its last checkpoint."""
        start_query, schemas = _STREAMS[self._options.job]
        feeds = zip(self._options.feed, schemas, strict=True)
        streams = [
            read_file_stream(self._spark, path, schema) for path, schema in feeds
        ]
        start_query(*streams, self._warehouse, self._options.every).awaitTermination()

    def query(self) -> None:
        """Run a predefined query against a data folder."""
        query = pkgutil.resolve_name(f"firmlake.queries.{self._options.name}")
        result = query(self._spark, self._options.data)
        if self._options.save:
            result.write.parquet(self._options.save)
        else:
            _show(result)

    def superseded(self) -> None:
        """List folders no longer referenced by any table, for a retention job to remove."""
        for folder in self._warehouse.superseded_folders():
            print(folder)

    def _as_of(self) -> date:
        return self._options.as_of or utc_now().date()

    def _run(self, default_time: datetime) -> Run:
        options = self._options
        return Run(
            options.loaded_at or default_time, self._as_of(), options.active_status
        )

    def _run_of_last_load(self) -> Run:
        return self._run(load.get_last_load_time(self._warehouse) or utc_now())

    def _calls(self) -> DataFrame | None:
        path = self._options.calls
        return self._spark.read.schema(CALLS_SCHEMA).parquet(path) if path else None

    @staticmethod
    def _conclude(outcome: verify.CheckOutcome) -> bool:
        _show(
            outcome.report.filter("failures > 0")
            .drop(*AUDIT_COLUMNS)
            .orderBy("model", "kind")
        )
        return outcome.failed


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, option_names in _COMMAND_OPTIONS.items():
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    if "enrich" in options and options.enrich and not options.calls:
        parser.error("--enrich needs --calls")
    return options


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    failed = getattr(Commands(spark or build_session(), options), options.command)()
    return 1 if failed else 0
