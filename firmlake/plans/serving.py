"""Read-optimized serving tables and the queries they support."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.analytics.portfolio import aggregate_company_totals
from firmlake.functions import literal, trimmed, utc_date
from firmlake.models import staging
from firmlake.models.history import build_history_from_deliveries
from firmlake.models.registry import FACT, Models
from firmlake.operators.joins import semi_join
from firmlake.plans.privacy import export_partners
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader
from firmlake.sources.layouts import COMPANIES, COMPANY_KEY, PARTNERS, Layout
from firmlake.storage.layout import Clustering
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table
from firmlake.storage.warehouse import SERVING, Warehouse

# Partition by month, not state: most queries filter on a date range, and one state has 30% of rows.
CLUSTERING_SPECS = {
    "stg_sites": Clustering(
        "data_situacao_cadastral",
        ("uf", "cod_situacao_cadastral", "cod_cnae_principal"),
        "cnpj",
    ),
    FACT: Clustering(
        "data_inicio_atividade", ("uf", "cod_cnae_principal", "cod_porte"), COMPANY_KEY
    ),
    "scd2_snapshot": Clustering(utc_date("valid_from"), (COMPANY_KEY,), "version_id"),
    "stg_partners": Clustering(None, (COMPANY_KEY,), "documento_socio"),
}


def write_clustered_model(
    warehouse: Warehouse, model_name: str, df: DataFrame
) -> Table:
    """Write a model to the serving layer using its entry in `CLUSTERING_SPECS`."""
    return CLUSTERING_SPECS[model_name].write(warehouse.table(SERVING, model_name), df)


def store_summary(warehouse: Warehouse, fact: DataFrame) -> Table:
    """Overwrite the totals by state and activity that dashboards read instead of the fact table."""
    summary = aggregate_company_totals(fact, "uf", "cod_cnae_principal")
    return warehouse.table(SERVING, "summary_by_state_activity").replace(summary)


def refresh_serving(warehouse: Warehouse) -> None:
    """Refresh the serving layer after a run."""
    sources = {
        "stg_sites": warehouse.sites.read(),
        FACT: warehouse.fact.read(),
        "scd2_snapshot": warehouse.history.read(),
        "stg_partners": staging.PARTNERS.build(warehouse.read_raw(PARTNERS.name)),
    }
    serve(warehouse, sources)


def materialize_sources(
    read_landed: RawReader, as_of: date, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the inputs to `serve` from landed deliveries and materialize them in `scratch`.

    This avoids recomputing them for the fact table, the summary, the export and the selection of
    sort ranges.
    """
    views = {
        name: Models(read_landed, as_of)[name] for name in ("stg_sites", "stg_partners")
    }
    views["scd2_snapshot"] = build_history_from_deliveries(read_landed(COMPANIES.name))
    jobs = {name: partial(scratch.store, df) for name, df in views.items()}
    sources = run_concurrently(views["stg_sites"].sparkSession, jobs)
    return {
        **sources,
        FACT: scratch.store(Models(read_landed, as_of, stored=sources)[FACT]),
    }


def serve(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Sync the serving layer with `sources`, rewriting only changed months if partitioned."""

    def update_table(model_name: str) -> None:
        table = warehouse.table(SERVING, model_name)
        spec = CLUSTERING_SPECS[model_name]
        write = (
            spec.rewrite_changed_months
            if table.exists and spec.month_of
            else spec.write
        )
        write(table, sources[model_name])

    jobs = {model_name: partial(update_table, model_name) for model_name in sources}
    jobs["summary"] = partial(store_summary, warehouse, sources[FACT])
    jobs["analysts"] = partial(export_partners, warehouse, sources["stg_partners"])
    run_concurrently(warehouse.spark, jobs)


def get_company_segment(
    fact: Table, state: str, activity: str, opened_since: date
) -> DataFrame:
    """Return active companies in a state and activity that opened on or after `opened_since`.

    `fact` is the clustered fact table. Partitions for earlier months are pruned, and the date is
    required to avoid a full table scan.
    """
    if not isinstance(opened_since, date):
        raise ValueError("a segment request needs the date bound opened_since")
    first_month = date(opened_since.year, opened_since.month, 1).isoformat()
    return (
        fact.read(lambda month: month is not None and month >= first_month)
        .filter(f"uf = {literal(state)} AND cod_cnae_principal = {literal(activity)}")
        .filter(f"data_inicio_atividade >= {literal(opened_since)}")
        .selectExpr(
            COMPANY_KEY,
            "razao_social",
            "uf",
            "cod_cnae_principal",
            "data_inicio_atividade",
            "capital_social",
        )
    )


def look_up_companies(requested_keys: DataFrame, read_landed: RawReader) -> DataFrame:
    """Return partners and capital history for distinct company keys, including unknown keys.

    Only the raw rows of the requested companies are staged.
    """
    join_keys = requested_keys.selectExpr(f"{COMPANY_KEY} AS company")

    def read_requested_rows(layout: Layout) -> DataFrame:
        df = read_landed(layout.name).selectExpr(
            "*", f"{trimmed(COMPANY_KEY)} AS company"
        )
        return semi_join(df, join_keys, ["company"])

    partners = staging.PARTNERS.up_to("nome_socio").build(read_requested_rows(PARTNERS))
    partner_summary = partners.groupBy(COMPANY_KEY).agg(
        F.expr("count(*) AS partners"), F.expr("collect_list(nome_socio) AS names")
    )
    versions = build_history_from_deliveries(read_requested_rows(COMPANIES))
    capital_summary = versions.groupBy(COMPANY_KEY).agg(
        F.expr("count(*) AS versions"),
        F.expr("min_by(capital_social, valid_from) AS first_capital"),
        F.expr("max_by(capital_social, valid_from) AS current_capital"),
        F.expr("max(valid_from) AS current_since"),
    )
    joined_df = requested_keys.join(partner_summary, COMPANY_KEY, "left").join(
        capital_summary, COMPANY_KEY, "left"
    )
    return joined_df.selectExpr(
        COMPANY_KEY,
        "coalesce(partners, 0) AS partners",
        "sort_array(coalesce(names, array())) AS partner_names",
        "coalesce(versions, 0) AS versions",
        "first_capital",
        "current_capital",
        "current_since",
    )
