"""Build all models and their dependencies from one set of raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from firmlake.domains import ACTIVE_STATUS
from firmlake.functions import aliased
from firmlake.models import dimensions, fact, rollups, staging
from firmlake.operators.frames import create_empty_df
from firmlake.sources.landed import RawReader
from firmlake.sources.layouts import COMPANIES, ENRICHMENT

FACT = "fct_active_companies"
DIMENSIONS = ("dim_activity", "dim_legal_form", "dim_company")

# Only the largest staging model is materialised; the others are views over the raw tables.
STAGING_VIEWS = tuple(name for name in staging.MODELS if name != "stg_sites")


@dataclass(frozen=True)
class Models:
    """Lazy DataFrames of the models. A raw table is read only if a requested model needs it.

    Attributes:
        read_raw: Reads a raw table by name.
        as_of: Reference date for computing company ages.
        active_status: The status code that counts as active.
        stored: Materialised models by name, reused instead of being rebuilt.
        shared: Maps staging models to a fixed last column, overriding the caller's `up_to`. A query
            over several models then computes each of these only once.
        measures: Extra fact columns, each mapped to a SQL aggregate over a company's sites.
    """

    read_raw: RawReader
    as_of: date
    active_status: str = ACTIVE_STATUS
    stored: Mapping[str, DataFrame] = field(default_factory=dict)
    shared: Mapping[str, str] = field(default_factory=dict)
    measures: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a staging model or mart by its published name."""
        if name in self.stored:
            return self.stored[name]
        if name in staging.MODELS:
            return self.staged(name)
        mart_builders = {
            "dim_activity": self._activity_dimension,
            "dim_legal_form": self._legal_form_dimension,
            "dim_company": self._company_dimension,
            FACT: self._fact,
        }
        return mart_builders[name]()

    def staged(self, name: str, up_to: str | None = None) -> DataFrame:
        """Return a staging model. Columns after `up_to`, the last one needed, may be pruned."""
        if name in self.stored:
            return self.stored[name]
        up_to = self.shared.get(name, up_to)
        model = staging.MODELS[name].up_to(up_to) if up_to else staging.MODELS[name]
        return model.build(self.read_raw(model.source.name))

    def without_enrichment(self) -> "Models":
        """Return a copy of these models that reads the raw enrichment table as empty."""

        def read_raw(name: str) -> DataFrame:
            if name != ENRICHMENT.name:
                return self.read_raw(name)
            return create_empty_df(
                self.read_raw(COMPANIES.name).sparkSession, ENRICHMENT.raw_schema
            )

        return replace(self, read_raw=read_raw)

    def site_rollup(self) -> DataFrame:
        """Aggregate sites to one row per company."""
        sites = self.staged("stg_sites", up_to=None if self.measures else "uf")
        return rollups.aggregate_sites_by_company(
            sites, self.active_status, aliased(self.measures)
        )

    def company_profiles(self) -> DataFrame:
        """Return companies that have a site of any status."""
        companies = self.staged("stg_companies", up_to="cod_porte")
        return fact.company_profiles(companies, self.site_rollup(), self.as_of)

    def active_companies(self) -> DataFrame:
        """Return the fact table's rows without the partner and tax columns."""
        return fact.filter_active_companies(self.company_profiles())

    def partner_counts(self) -> DataFrame:
        """Count partners per company."""
        return rollups.partner_counts(
            self.staged("stg_partners", up_to="cod_tipo_socio")
        )

    def tax_flags(self) -> DataFrame:
        """Return the tax regime columns needed by the fact table."""
        return self.staged("stg_tax_regime", up_to="optante_mei")

    def _fact(self) -> DataFrame:
        return fact.build_active_company_fact(
            self.active_companies(),
            self.partner_counts(),
            self.tax_flags(),
            list(self.measures),
        )

    def _company_dimension(self) -> DataFrame:
        return dimensions.build_company_dimension(
            self["stg_companies"], self["stg_enrichment"]
        )

    def _activity_dimension(self) -> DataFrame:
        return dimensions.build_activity_dimension(self["stg_activities"])

    def _legal_form_dimension(self) -> DataFrame:
        return dimensions.build_legal_form_dimension(self["stg_legal_forms"])
