"""Register the models in the Spark catalog, one namespace per layer, and report on them."""

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions import literal
from firmlake.models import staging
from firmlake.models.descriptions import get_table_description
from firmlake.models.registry import DIMENSIONS, FACT, STAGING_VIEWS
from firmlake.operators.frames import build_empty_query, union_all
from firmlake.plans.landing import get_lookback_cutoff
from firmlake.quality.suite import CHECKS
from firmlake.run import AUDIT_COLUMNS, Run
from firmlake.sources.layouts import DELIVERY_DATE, LAYOUTS
from firmlake.storage import catalog
from firmlake.storage.files import Folder
from firmlake.storage.layout import MONTH_COLUMN
from firmlake.storage.warehouse import (
    LANDING,
    MARTS,
    RAW,
    SERVING,
    SNAPSHOTS,
    STAGING,
    Warehouse,
)

# Layer and materialization (view or table) of each published model.
PUBLISHED_MODELS = {
    **{
        name: (STAGING, "view" if name in STAGING_VIEWS else "table")
        for name in staging.MODELS
    },
    **{name: (MARTS, "table") for name in (*DIMENSIONS, FACT)},
}

# Published layer and optional partition column of each read-optimized table.
SERVING_TABLES = {
    **{name: (RAW, DELIVERY_DATE) for name in LAYOUTS},
    "stg_sites": (STAGING, MONTH_COLUMN),
    FACT: (MARTS, MONTH_COLUMN),
    "scd2_snapshot": (SNAPSHOTS, MONTH_COLUMN),
    "summary_by_state_activity": (MARTS, None),
    "restricted_partner_export": (MARTS, None),
}


def publish(
    warehouse: Warehouse,
    run: Run,
    prefix: str = "",
    landed_paths: Mapping[str, str] | None = None,
) -> None:
    """Register the existing warehouse tables in the catalog and define the staging views.

    Republishing under the same prefix replaces every model and exposes any new columns.

    Args:
        warehouse: The warehouse containing the built models.
        run: Provides the build time and run id for the views' audit columns.
        prefix: Prepended to each layer's name, as in `dev_marts.dim_company`.
        landed_paths: Paths of landed tables to publish instead of the warehouse's raw tables.
    """
    spark = warehouse.spark
    tables = [(RAW, name) for name in LAYOUTS if not landed_paths]
    tables += [
        (layer, name)
        for name, (layer, kind) in PUBLISHED_MODELS.items()
        if kind == "table"
    ]
    publish_tables(warehouse, [*tables, (SNAPSHOTS, "capital_history")], prefix)
    for name, path in (landed_paths or {}).items():
        schema = LAYOUTS[name].landed_schema
        location = Folder(spark, path).path
        catalog.register_table(
            spark,
            f"{prefix}{RAW}.{name}",
            schema,
            location,
            get_table_description(name),
        )

    for name in STAGING_VIEWS:
        source = staging.MODELS[name].source
        source_exists = (
            source.name in landed_paths
            if landed_paths
            else warehouse.table(RAW, source.name).exists
        )
        source_sql = (
            f"{prefix}{RAW}.{source.name}"
            if source_exists
            else f"({build_empty_query(source.raw_schema)})"
        )
        query = staging.MODELS[name].as_query(source_sql, run.audit_columns)
        catalog.register_view(
            spark, f"{prefix}{STAGING}.{name}", query, get_table_description(name)
        )


def publish_tables(
    warehouse: Warehouse, tables: list[tuple[str, str]], prefix: str
) -> None:
    """Publish the tables given as (layer, name) pairs, skipping any that do not exist."""
    _create_namespaces(warehouse, prefix)
    for layer, name in tables:
        table = warehouse.table(layer, name)
        qualified_name = f"{prefix}{layer}.{name}"
        if table.exists:
            description = get_table_description(name)
            catalog.register_table(
                table.spark, qualified_name, table.schema, table.location, description
            )


def publish_serving_tables(warehouse: Warehouse, as_of: date, prefix: str) -> None:
    """Publish recent deliveries and the serving layer with support for partition pruning.

    Some table names collide with model names, so use a different `prefix` than for `publish`.
    """
    spark = warehouse.spark
    _create_namespaces(warehouse, prefix)
    for name, (layer, partition_column) in SERVING_TABLES.items():
        table = warehouse.table(LANDING if layer == RAW else SERVING, name)
        qualified_name = f"{prefix}{layer}.{name}"
        description = get_table_description(name)
        if table.exists and partition_column:
            cutoff = get_lookback_cutoff(as_of) if layer == RAW else None
            catalog.register_partitions(
                table, qualified_name, partition_column, description, cutoff
            )
        elif table.exists:
            catalog.register_table(
                spark, qualified_name, table.schema, table.location, description
            )


def _create_namespaces(warehouse: Warehouse, prefix: str) -> None:
    for layer in (RAW, STAGING, MARTS, SNAPSHOTS):
        location = f"{warehouse.path}/catalog/{prefix}{layer}"
        catalog.create_namespace(warehouse.spark, prefix + layer, location)


def build_published_inventory(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Count each model's rows and distinct run ids by querying it through the catalog."""
    return union_all(spark.sql(f"""
            SELECT '{layer}' AS layer, '{name}' AS model, '{kind}' AS kind,
                   coalesce(sum(rows), 0) AS row_count, count(run_id) AS run_ids
            FROM (SELECT run_id, count(*) AS rows FROM {prefix}{layer}.{name} GROUP BY run_id)
            """) for name, (layer, kind) in PUBLISHED_MODELS.items())


def build_serving_inventory(spark: SparkSession, prefix: str) -> DataFrame:
    """Count the rows in each partition registered by `publish_serving_tables`, using plain SQL."""
    return union_all(spark.sql(f"""
            SELECT '{layer}' AS layer, '{name}' AS table_name,
                   {partition_column or "date(NULL)"} AS partition_start, count(*) AS n_rows
            FROM {prefix}{layer}.{name} GROUP BY partition_start
            """) for name, (layer, partition_column) in SERVING_TABLES.items())


def build_data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List each published column with its type, catalog descriptions, check count and null count.

    Every table is scanned once.
    """
    check_counts = Counter((check.model, check.field) for check in CHECKS)
    layers = dict.fromkeys(LAYOUTS, RAW) | {
        name: layer for name, (layer, _) in PUBLISHED_MODELS.items()
    }

    def describe_columns(model: str, layer: str) -> DataFrame:
        qualified_name = f"{prefix}{layer}.{model}"
        df = spark.table(qualified_name).drop(*AUDIT_COLUMNS)
        table_info = spark.catalog.getTable(qualified_name)
        column_structs = [
            f"""struct(
                '{column.name}' AS column_name, '{column.dataType.simpleString()}' AS data_type,
                string({literal(table_info.description)}) AS table_description,
                string({literal(column.metadata.get("comment"))}) AS column_description,
                {check_counts[model, column.name]}L AS checks, n_rows,
                n_rows - filled[{index}] AS null_rows)"""
            for index, column in enumerate(df.schema)
        ]
        non_null_counts_sql = ", ".join(f"count({column})" for column in df.columns)
        return df.selectExpr(
            "count(*) AS n_rows", f"array({non_null_counts_sql}) AS filled"
        ).selectExpr(
            f"'{layer}' AS layer",
            f"'{model}' AS model",
            f"inline(array({', '.join(column_structs)}))",
        )

    return union_all(
        describe_columns(model, layer)
        for model, layer in layers.items()
        if spark.catalog.tableExists(f"{prefix}{layer}.{model}")
    )
