"""File name patterns and positional field layouts of the registry's dumps."""

from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMPANY_KEY = "cnpj_basico"
LOAD_TIME = "carregado_em"
DELIVERY_DATE = "dt"


@dataclass(frozen=True)
class Layout:
    """Raw table definition: name, file name pattern and string columns in file order."""

    name: str
    file_pattern: str | None
    columns: tuple[str, ...]

    @property
    def like_pattern(self) -> str:
        """The file pattern in SQL LIKE syntax."""
        return self.file_pattern.replace("*", "%")

    @property
    def schema(self) -> StructType:
        """The source schema, with all columns as strings to preserve leading zeros."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def raw_schema(self) -> StructType:
        """The source schema plus the load timestamp."""
        return self.schema.add(LOAD_TIME, TimestampType())

    @property
    def landed_schema(self) -> StructType:
        """The source schema plus the load timestamp and delivery date."""
        return self.raw_schema.add(DELIVERY_DATE, DateType())


# The registry's published file layouts.
COMPANIES = Layout(
    "empresas",
    "*.EMPRECSV",
    (
        "cnpj_basico",
        "razao_social",
        "natureza_juridica",
        "qualificacao_responsavel",
        "capital_social",
        "porte",
        "ente_federativo_responsavel",
    ),
)
SITES = Layout(
    "estabelecimentos",
    "*.ESTABELE",
    (
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        "identificador_matriz_filial",
        "nome_fantasia",
        "situacao_cadastral",
        "data_situacao_cadastral",
        "motivo_situacao_cadastral",
        "nome_cidade_exterior",
        "pais",
        "data_inicio_atividade",
        "cnae_fiscal_principal",
        "cnae_fiscal_secundaria",
        "tipo_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "ddd_1",
        "telefone_1",
        "ddd_2",
        "telefone_2",
        "ddd_fax",
        "fax",
        "correio_eletronico",
        "situacao_especial",
        "data_situacao_especial",
    ),
)
PARTNERS = Layout(
    "socios",
    "*.SOCIOCSV",
    (
        "cnpj_basico",
        "identificador_socio",
        "nome_socio",
        "cnpj_cpf_socio",
        "qualificacao_socio",
        "data_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_representante",
        "qualificacao_representante",
        "faixa_etaria",
    ),
)
TAX_OPTIONS = Layout(
    "simples",
    "*SIMPLES*",
    (
        "cnpj_basico",
        "opcao_simples",
        "data_opcao_simples",
        "data_exclusao_simples",
        "opcao_mei",
        "data_opcao_mei",
        "data_exclusao_mei",
    ),
)
ACTIVITIES = Layout("cnaes", "*.CNAECSV", ("codigo", "descricao"))
LEGAL_FORMS = Layout("naturezas", "*.NATJUCSV", ("codigo", "descricao"))

# Flattened lookup service responses; these are not delivered as dump files.
ENRICHMENT = Layout(
    "api_empresas",
    None,
    (
        "cnpj_basico",
        "situacao",
        "porte",
        "abertura",
        "capital_social",
        "atividade_principal",
    ),
)

COMPANY_DETAILS = (SITES, PARTNERS, TAX_OPTIONS)
REGISTRY = (COMPANIES, *COMPANY_DETAILS)
LOOKUPS = (ACTIVITIES, LEGAL_FORMS)
LAYOUTS = {layout.name: layout for layout in (*REGISTRY, *LOOKUPS, ENRICHMENT)}

# Ordered by match priority: the broad tax pattern applies only if no other pattern matches.
DUMP_LAYOUTS = (COMPANIES, SITES, PARTNERS, *LOOKUPS, TAX_OPTIONS)


def find_layout(path: str) -> Layout | None:
    """Return the layout matching the base name of `path` (case-sensitive), or None."""
    name = path.rpartition("/")[2]
    return next(
        (layout for layout in DUMP_LAYOUTS if fnmatchcase(name, layout.file_pattern)),
        None,
    )


def layout_name_sql(path_column: str) -> str:
    """Return the SQL equivalent of `find_layout`: the layout name, or null if none matches."""
    name = f"substring_index({path_column}, '/', -1)"
    cases = [
        f"WHEN {name} LIKE '{layout.like_pattern}' THEN '{layout.name}'"
        for layout in DUMP_LAYOUTS
    ]
    return f"CASE {' '.join(cases)} END"
