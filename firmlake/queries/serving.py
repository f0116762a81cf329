"""Read-optimized serving tables and the queries that run against them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions import optional_code
from firmlake.models.registry import FACT, Models
from firmlake.operators.frames import union_with_label
from firmlake.plans import landing, serving
from firmlake.plans.privacy import export_partners
from firmlake.plans.publish import publish_serving_tables, build_serving_inventory
from firmlake.queries.inputs import (
    AS_OF,
    history,
    models,
    read_api_calls,
    read_timeline,
)
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader, Timeline, make_raw_reader
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE, LAYOUTS, REGISTRY
from firmlake.storage.layout import MONTH_COLUMN, month_filter_sql
from firmlake.storage.scratch import Scratch
from firmlake.storage.warehouse import Warehouse


def land_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries, replay each table's latest one, and count stored and exposed rows."""
    warehouse = Warehouse.in_scratch(spark)
    raw_reader = make_raw_reader(spark, data_dir)
    for reader in (raw_reader, Timeline(raw_reader, LAYOUTS.values()).latest()):
        landing.land(warehouse, {name: reader(name) for name in LAYOUTS})

    def read_delivery_dates(reader: RawReader) -> DataFrame:
        return union_with_label(
            "entity", {name: reader(name).select(DELIVERY_DATE) for name in LAYOUTS}
        )

    views = {
        "stored": read_delivery_dates(landing.make_all_deliveries_reader(warehouse)),
        "exposed": read_delivery_dates(
            landing.make_recent_deliveries_reader(warehouse, AS_OF)
        ),
    }
    count_exprs = [
        F.expr(f"count_if(seen_as = '{view}') AS {view}_rows") for view in views
    ]
    return (
        union_with_label("seen_as", views)
        .groupBy("entity", DELIVERY_DATE)
        .agg(*count_exprs)
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered site, fact, history and partner tables, and profile each partition."""
    warehouse = Warehouse.in_scratch(spark)
    registry = models(spark, data_dir)

    def write_and_profile(model: str) -> DataFrame:
        df = history(spark, data_dir) if model == "scd2_snapshot" else registry[model]
        spec = serving.CLUSTERING_SPECS[model]
        stored_df = serving.write_clustered_model(warehouse, model, df).read()
        month = F.expr(MONTH_COLUMN if spec.month_of else "date(NULL)").alias(
            MONTH_COLUMN
        )
        return stored_df.groupBy(month).agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"min({spec.sort_by[0]}) AS min_value"),
            F.expr(f"max({spec.sort_by[0]}) AS max_value"),
        )

    jobs = {
        model: partial(write_and_profile, model) for model in serving.CLUSTERING_SPECS
    }
    return union_with_label("model", run_concurrently(spark, jobs))


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest delivery to the fact table and report the rewritten monthly partitions."""
    timeline = read_timeline(spark, data_dir, REGISTRY)
    previous_reader = timeline.accumulated(max(timeline.dates[:-1], default=None))
    table = serving.write_clustered_model(
        Warehouse.in_scratch(spark), FACT, Models(previous_reader, AS_OF)[FACT]
    )
    counts_before = Scratch(spark).store(table.read().groupBy(MONTH_COLUMN).count())
    rewritten_months = serving.CLUSTERING_SPECS[FACT].rewrite_changed_months(
        table, models(spark, data_dir)[FACT]
    )
    row_counts = {
        "before": counts_before,
        "after": table.read().groupBy(MONTH_COLUMN).count(),
    }
    count_exprs = [
        F.expr(f"sum(IF(state = '{state}', count, 0)) AS rows_{state}")
        for state in row_counts
    ]
    report = (
        union_with_label("state", row_counts).groupBy(MONTH_COLUMN).agg(*count_exprs)
    )
    return report.selectExpr("*", f"{month_filter_sql(rewritten_months)} AS rewritten")


def publish_partitioned_tables(
    spark: SparkSession, data_dir: str, prefix: str = "firmlake_served_"
) -> DataFrame:
    """Publish the landing zone and serving layer for SQL access, and count rows per partition.

    The tables are first published without the latest delivery, then refreshed under the same
    names to include it.
    """
    warehouse = Warehouse.in_scratch(spark)
    timeline = read_timeline(spark, data_dir, LAYOUTS.values())
    latest_date = max(timeline.dates, default=None)
    previous_reader = timeline.accumulated(max(timeline.dates[:-1], default=None))
    batches = [
        (previous_reader, previous_reader),
        (timeline.only(latest_date), timeline.accumulated(latest_date)),
    ]
    for batch_reader, cumulative_reader in batches:
        landing.land(warehouse, {name: batch_reader(name) for name in LAYOUTS})
        with Scratch(spark) as scratch:
            serving.serve(
                warehouse,
                serving.materialize_sources(cumulative_reader, AS_OF, scratch),
            )
        publish_serving_tables(warehouse, AS_OF, prefix)
    return build_serving_inventory(spark, prefix)


def segment_query(
    spark: SparkSession,
    data_dir: str,
    state: str = "SP",
    activity: str = "5611201",
    opened_since: date = date(2015, 1, 1),
) -> DataFrame:
    """Write the fact table partitioned by opening month and query a company segment.

    Defaults to restaurants in Sao Paulo state opened since 2015.
    """
    fact_table = serving.write_clustered_model(
        Warehouse.in_scratch(spark), FACT, models(spark, data_dir)[FACT]
    )
    return serving.get_company_segment(fact_table, state, activity, opened_since)


def summary_by_state_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return active company totals by state and activity for dashboards."""
    companies = models(spark, data_dir).active_companies()
    return serving.store_summary(Warehouse.in_scratch(spark), companies).read()


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners and capital history for every company requested from the lookup API."""
    api_calls = read_api_calls(spark, data_dir)
    company_keys = api_calls.selectExpr(
        f"{optional_code(COMPANY_KEY)} AS {COMPANY_KEY}"
    )
    return serving.look_up_companies(
        company_keys.dropna().distinct(), make_raw_reader(spark, data_dir)
    )


def restricted_partner_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tokenized partner records for analysts, keeping names in a restricted table."""
    partners = models(spark, data_dir).staged(
        "stg_partners", up_to="data_entrada_sociedade"
    )
    return export_partners(Warehouse.in_scratch(spark), partners).read()
