"""The company, activity and legal-form dimensions."""

from pyspark.sql import DataFrame

from firmlake.domains import (
    ACTIVITY_SECTIONS,
    BUSINESS_CATEGORY,
    LEGAL_CATEGORIES,
    SOLE_OWNER_FORMS,
)
from firmlake.functions import activity_ancestors, aliased, is_in, label, legal_category
from firmlake.sources.layouts import COMPANY_KEY


def build_company_dimension(companies: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Return all companies, with the lookup service's status and capital where available."""
    return companies.join(enrichment, COMPANY_KEY, "left").selectExpr(
        COMPANY_KEY,
        "razao_social",
        "cod_natureza_juridica",
        "cod_qualificacao_responsavel",
        "cod_porte",
        "porte",
        "capital_social",
        "ente_federativo_responsavel",
        "situacao_api",
        "capital_social_api",
    )


def build_activity_dimension(activities: DataFrame) -> DataFrame:
    """Return each activity with its class, group, division, section and section name."""
    section_names = {
        section: name for section, (_, _, name) in ACTIVITY_SECTIONS.items()
    }
    hierarchy_df = activities.selectExpr(
        "cod_cnae", "descricao_cnae", *aliased(activity_ancestors("cod_cnae"))
    )
    return hierarchy_df.selectExpr(
        "*", f"{label('cod_secao', section_names)} AS descricao_secao"
    )


def build_legal_form_dimension(legal_forms: DataFrame) -> DataFrame:
    """Return each legal form with its category and a flag for whether it requires partners."""
    is_sole_owner = is_in("cod_natureza_juridica", SOLE_OWNER_FORMS)
    return legal_forms.selectExpr(
        "cod_natureza_juridica",
        "descricao_natureza_juridica",
        f"{legal_category('cod_natureza_juridica')} AS cod_categoria",
    ).selectExpr(
        "*",
        f"{label('cod_categoria', LEGAL_CATEGORIES)} AS categoria",
        f"cod_categoria = '{BUSINESS_CATEGORY}' AND NOT {is_sole_owner} AS exige_socios",
    )
