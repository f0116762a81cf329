"""Data quality checks for the staging and mart layers."""

from dataclasses import replace

from firmlake import domains
from firmlake.models.registry import FACT, Models
from firmlake.operators.checks import (
    AcceptedValues,
    AtLeast,
    Check,
    Expression,
    NotNull,
    ParentRule,
    Relationship,
    Unique,
    UniqueCombination,
)

# Tables with a single-column, non-null primary key.
_PRIMARY_KEYS = {
    "stg_companies": "cnpj_basico",
    "stg_sites": "cnpj",
    "stg_tax_regime": "cnpj_basico",
    "stg_activities": "cod_cnae",
    "stg_legal_forms": "cod_natureza_juridica",
    "dim_activity": "cod_cnae",
    "dim_legal_form": "cod_natureza_juridica",
    "dim_company": "cnpj_basico",
    FACT: "cnpj_basico",
}

# The public data always has a few companies missing required partners, hence the tolerance.
PARTNERLESS_COMPANIES_CHECK = ParentRule(
    FACT,
    None,
    name="partnerless_companies",
    rule="qtd_socios != 0",
    parent="dim_legal_form",
    key="cod_natureza_juridica",
    applies="exige_socios",
    tolerance=100,
)

CHECKS: tuple[Check, ...] = (
    *(Unique(model, key) for model, key in _PRIMARY_KEYS.items()),
    Unique("stg_enrichment", "cnpj_basico"),
    UniqueCombination("stg_sites", None, ("cnpj_basico", "cnpj_ordem")),
    *(NotNull(model, key) for model, key in _PRIMARY_KEYS.items()),
    NotNull("stg_sites", "cnpj_basico"),
    NotNull("stg_partners", "cnpj_basico"),
    NotNull("dim_activity", "cod_secao"),
    NotNull("dim_legal_form", "exige_socios"),
    AcceptedValues("stg_companies", "cod_porte", tuple(domains.SIZES)),
    AcceptedValues("stg_sites", "cod_matriz_filial", tuple(domains.SITE_KINDS)),
    AcceptedValues("stg_sites", "cod_situacao_cadastral", tuple(domains.STATUSES)),
    AcceptedValues("stg_partners", "cod_tipo_socio", tuple(domains.PARTNER_KINDS)),
    AcceptedValues(FACT, "uf", domains.STATES),
    Relationship("stg_sites", "cnpj_basico", "stg_companies", "cnpj_basico"),
    Relationship("stg_partners", "cnpj_basico", "stg_companies", "cnpj_basico"),
    Relationship(FACT, "cod_cnae_principal", "dim_activity", "cod_cnae"),
    Relationship(
        FACT, "cod_natureza_juridica", "dim_legal_form", "cod_natureza_juridica"
    ),
    Expression("stg_companies", "capital_social", "capital_social >= 0"),
    Expression(
        "stg_partners", None, "coalesce(nome_socio, documento_socio) IS NOT NULL"
    ),
    AtLeast(FACT, "qtd_estabelecimentos_ativos", 1),
    AtLeast(FACT, "qtd_socios", 0),
    PARTNERLESS_COMPANIES_CHECK,
)

# Detects opening dates in a future year. Runs on demand and does not affect the build status.
NON_NEGATIVE_AGE_CHECK = AtLeast(FACT, "anos_atividade", 0)

# Update a model's entry when adding a check on a column after the one listed here.
_LAST_NEEDED_COLUMNS = {
    "stg_companies": "ente_federativo_responsavel",
    "stg_sites": "uf",
    "stg_partners": "nome_socio",
    "stg_tax_regime": "optante_mei",
}


def prune_columns_for_checks(models: Models) -> Models:
    """Prune `models` to the staging columns needed by the checks and the marts they validate."""
    return replace(models, shared=_LAST_NEEDED_COLUMNS)


def get_checks_by_kind(kind: str) -> list[Check]:
    """Return the suite's checks of the given `kind`."""
    return [check for check in CHECKS if check.kind == kind]
