"""Staging models that cast, standardise and deduplicate the raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from firmlake import domains
from firmlake.functions import (
    aliased,
    clean_text,
    decimal_comma_amount,
    decimal_point_amount,
    digits_only,
    is_present,
    label,
    optional_code,
    registry_date,
    required_key,
    service_date,
    site_key,
    trimmed,
    yes_flag,
)
from firmlake.functions.codes import ACTIVITY_CODE_WIDTH, LEGAL_FORM_WIDTH
from firmlake.operators.dedup import (
    get_latest_per_key,
    latest_first_ordering,
    row_number_sql,
)
from firmlake.sources import layouts
from firmlake.sources.layouts import COMPANY_KEY, LOAD_TIME, Layout


@dataclass(frozen=True)
class StagingModel:
    """Staging for a raw table: drop blank keys, apply the rules, keep the latest row per key.

    Attributes:
        source: Layout of the raw table. Rows whose first field is blank are dropped.
        key: The staged columns that uniquely identify a row.
        rules: Ordered mapping of staged columns to SQL expressions over the raw columns. The
            order also breaks ties between rows with the same load time.
        labels: Maps a code column to the name and value mapping of the label column that follows
            it. Labels are added after deduplication, so they are never shuffled.
    """

    source: Layout
    key: tuple[str, ...]
    rules: Mapping[str, str]
    labels: Mapping[str, tuple[str, Mapping[str, str]]] = field(default_factory=dict)

    def with_rules(self, rules: Mapping[str, str]) -> "StagingModel":
        """Return a copy with additional columns, which come last in the tie-break order."""
        return replace(self, rules={**self.rules, **rules})

    def up_to(self, column: str) -> "StagingModel":
        """Return a copy pruned to the key and the columns up to and including `column`.

        Later columns only break ties between rows that match on all earlier ones, so pruning them
        changes no values. Spark cannot infer this and would read, clean and shuffle them.
        """
        names = list(self.rules)
        selected = {*self.key, *names[: names.index(column) + 1]}
        return replace(
            self, rules={name: self.rules[name] for name in names if name in selected}
        )

    def clean(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop rows with blank keys and apply the rules, prepending the raw columns in `keep`."""
        return raw_df.filter(self._usable).selectExpr(
            *keep, *aliased(self.rules), LOAD_TIME
        )

    def latest(self, cleaned_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the latest cleaned row for each key and `per` group, with labels added."""
        latest_df = get_latest_per_key(cleaned_df, [*self.key, *per], LOAD_TIME)
        return latest_df.selectExpr(*self._labelled(latest_df.columns))

    def build(self, raw_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Build the staged table, deduplicating within each group of the raw columns in `per`."""
        return self.latest(self.clean(raw_df, keep=per), per)

    def as_query(self, raw_table: str, extra_columns: Sequence[str] = ()) -> str:
        """Return the SQL equivalent of `build` for a view over the catalog table `raw_table`."""
        columns = [*self.rules, LOAD_TIME]
        row_number = row_number_sql(
            self.key, latest_first_ordering(columns, self.key, LOAD_TIME)
        )
        return f"""
            SELECT {", ".join([*self._labelled(columns), *extra_columns])}
            FROM (
                SELECT *, {row_number} AS place
                FROM (
                    SELECT {", ".join(aliased(self.rules))}, {LOAD_TIME}
                    FROM {raw_table}
                    WHERE {self._usable}
                )
            )
            WHERE place = 1
        """

    @property
    def _usable(self) -> str:
        return is_present(self.source.columns[0])

    def _labelled(self, columns: Sequence[str]) -> list[str]:
        select_exprs = []
        for column in columns:
            select_exprs.append(column)
            if column in self.labels:
                label_col, labels_by_code = self.labels[column]
                select_exprs.append(f"{label(column, labels_by_code)} AS {label_col}")
        return select_exprs


COMPANIES = StagingModel(
    layouts.COMPANIES,
    key=(COMPANY_KEY,),
    rules={
        "cnpj_basico": required_key("cnpj_basico"),
        "razao_social": clean_text("razao_social"),
        "cod_natureza_juridica": optional_code("natureza_juridica", LEGAL_FORM_WIDTH),
        "cod_qualificacao_responsavel": optional_code("qualificacao_responsavel"),
        "capital_social": decimal_comma_amount("capital_social"),
        "cod_porte": optional_code("porte"),
        "ente_federativo_responsavel": clean_text("ente_federativo_responsavel"),
    },
    labels={"cod_porte": ("porte", domains.SIZES)},
)

SITES = StagingModel(
    layouts.SITES,
    key=("cnpj",),
    rules={
        "cnpj": site_key("cnpj_basico", "cnpj_ordem", "cnpj_dv"),
        "cnpj_basico": required_key("cnpj_basico"),
        "cnpj_ordem": trimmed("cnpj_ordem"),
        "cod_matriz_filial": optional_code("identificador_matriz_filial"),
        "nome_fantasia": clean_text("nome_fantasia"),
        "cod_situacao_cadastral": optional_code("situacao_cadastral"),
        "data_situacao_cadastral": registry_date("data_situacao_cadastral"),
        "data_inicio_atividade": registry_date("data_inicio_atividade"),
        "cod_cnae_principal": optional_code(
            "cnae_fiscal_principal", ACTIVITY_CODE_WIDTH
        ),
        "uf": f"upper({optional_code('uf')})",
        "cod_municipio": trimmed("municipio"),
        "cep": optional_code("cep"),
        "correio_eletronico": f"lower({optional_code('correio_eletronico')})",
    },
    labels={
        "cod_matriz_filial": ("matriz_filial", domains.SITE_KINDS),
        "cod_situacao_cadastral": ("situacao_cadastral", domains.STATUSES),
    },
)

# The key excludes the name: a company's partners with the same masked document and role are
# deduplicated to one row.
PARTNERS = StagingModel(
    layouts.PARTNERS,
    key=(COMPANY_KEY, "documento_socio", "cod_qualificacao_socio"),
    rules={
        "cnpj_basico": required_key("cnpj_basico"),
        "cod_tipo_socio": optional_code("identificador_socio"),
        "nome_socio": clean_text("nome_socio"),
        "documento_socio": trimmed("cnpj_cpf_socio"),
        "cod_qualificacao_socio": optional_code("qualificacao_socio"),
        "data_entrada_sociedade": registry_date("data_entrada_sociedade"),
        "cod_faixa_etaria": optional_code("faixa_etaria"),
    },
    labels={"cod_tipo_socio": ("tipo_socio", domains.PARTNER_KINDS)},
)

TAX_REGIME = StagingModel(
    layouts.TAX_OPTIONS,
    key=(COMPANY_KEY,),
    rules={
        "cnpj_basico": required_key("cnpj_basico"),
        "optante_simples": yes_flag("opcao_simples"),
        "data_opcao_simples": registry_date("data_opcao_simples"),
        "data_exclusao_simples": registry_date("data_exclusao_simples"),
        "optante_mei": yes_flag("opcao_mei"),
        "data_opcao_mei": registry_date("data_opcao_mei"),
        "data_exclusao_mei": registry_date("data_exclusao_mei"),
    },
)

ACTIVITIES = StagingModel(
    layouts.ACTIVITIES,
    key=("cod_cnae",),
    rules={
        "cod_cnae": optional_code("codigo", ACTIVITY_CODE_WIDTH),
        "descricao_cnae": clean_text("descricao"),
    },
)

LEGAL_FORMS = StagingModel(
    layouts.LEGAL_FORMS,
    key=("cod_natureza_juridica",),
    rules={
        "cod_natureza_juridica": optional_code("codigo", LEGAL_FORM_WIDTH),
        "descricao_natureza_juridica": clean_text("descricao"),
    },
)

ENRICHMENT = StagingModel(
    layouts.ENRICHMENT,
    key=(COMPANY_KEY,),
    rules={
        "cnpj_basico": required_key("cnpj_basico"),
        "situacao_api": clean_text("situacao"),
        "porte_api": clean_text("porte"),
        "data_abertura_api": service_date("abertura"),
        "capital_social_api": decimal_point_amount("capital_social"),
        "cod_cnae_api": digits_only("atividade_principal"),
    },
)

MODELS = {
    "stg_companies": COMPANIES,
    "stg_sites": SITES,
    "stg_partners": PARTNERS,
    "stg_tax_regime": TAX_REGIME,
    "stg_activities": ACTIVITIES,
    "stg_legal_forms": LEGAL_FORMS,
    "stg_enrichment": ENRICHMENT,
}
