"""Company graph queries: ownership, shared partners and partner entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.analytics import identities, ownership
from firmlake.queries.inputs import models


def _read_staged_partners(
    spark: SparkSession, data_dir: str, up_to: str | None
) -> DataFrame:
    return models(spark, data_dir).staged("stg_partners", up_to)


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked through corporate partners."""
    return ownership.find_ownership_groups(
        _read_staged_partners(spark, data_dir, up_to="cod_tipo_socio")
    )


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ultimate parents by traversing the ownership graph to its roots."""
    return ownership.find_ultimate_parents(
        _read_staged_partners(spark, data_dir, up_to="cod_tipo_socio")
    )


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that directly or indirectly own themselves."""
    return ownership.find_ownership_cycles(
        _read_staged_partners(spark, data_dir, up_to="cod_tipo_socio")
    )


def partner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of companies that share individual partners."""
    return ownership.find_partner_networks(
        _read_staged_partners(spark, data_dir, up_to="nome_socio")
    )


def resolve_partner_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each individual partner row an ID shared by all rows for the same person."""
    return identities.resolve_persons(
        _read_staged_partners(spark, data_dir, up_to=None)
    )
