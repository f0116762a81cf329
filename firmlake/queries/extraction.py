"""Queries for sampling and enriching packed dump records, and for CSV export."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import sample
from firmlake.queries.inputs import (
    REGISTRY_DUMP,
    read_landed_table,
    read_packed_records,
    read_api_calls,
)
from firmlake.sources.dumps import PackedDump
from firmlake.sources.layouts import COMPANIES, COMPANY_KEY, PARTNERS
from firmlake.sources.lookup_service import parse_valid_responses
from firmlake.storage.warehouse import EXPORTS, Warehouse

WORKLIST_SIZE = 100


def _delivery(spark: SparkSession, data_dir: str) -> PackedDump:
    return PackedDump(read_packed_records(spark, data_dir, REGISTRY_DUMP))


def sample_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites that seed the sample: the head of the first site file, in file order."""
    return sample.read_head_sites(_delivery(spark, data_dir)).select(
        "sample_position",
        COMPANY_KEY,
        "cnpj_ordem",
        "cnpj_dv",
        "nome_fantasia",
        "situacao_cadastral",
        "uf",
    )


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company keys of the sampled sites."""
    return (
        sample.read_head_sites(_delivery(spark, data_dir))
        .select(COMPANY_KEY)
        .distinct()
    )


def sample_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner records of the sampled companies from all shards."""
    delivery = _delivery(spark, data_dir)
    return sample.read_company_records(
        delivery, PARTNERS, sample.read_head_sites(delivery)
    )


def enrichment_worklist(
    spark: SparkSession, data_dir: str, size: int = WORKLIST_SIZE
) -> DataFrame:
    """Return the sampled company keys selected for enrichment."""
    return sample.build_enrichment_worklist(
        sample.read_head_sites(_delivery(spark, data_dir)), size
    )


def enrich_sample(
    spark: SparkSession, data_dir: str, size: int = WORKLIST_SIZE
) -> DataFrame:
    """Join each worklist company to its latest valid API response and export the responses."""
    worklist = enrichment_worklist(spark, data_dir, size)
    return sample.enrich(
        worklist, read_api_calls(spark, data_dir), Warehouse.in_scratch(spark)
    )


def flatten_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid lookup API response into one row."""
    return parse_valid_responses(read_api_calls(spark, data_dir)).drop("consultado_em")


def sample_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw companies as CSV and read the files back."""
    companies = read_landed_table(spark, data_dir, COMPANIES).select(*COMPANIES.columns)
    return (
        Warehouse.in_scratch(spark)
        .table(EXPORTS, COMPANIES.name)
        .replace(companies)
        .read()
    )
