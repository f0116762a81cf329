"""Catalog descriptions for the published tables and their columns."""

from firmlake.storage.catalog import TableDescription

_TABLE_DESCRIPTIONS = {
    "empresas": "Company records as delivered: all text, with repeats and faults.",
    "estabelecimentos": "Site records as delivered, with addresses and contacts: all text.",
    "socios": "Partner records as delivered: all text. Holds personal names.",
    "simples": "Small-business tax records as delivered: all text.",
    "cnaes": "The delivered list of economic activities.",
    "naturezas": "The delivered list of legal forms.",
    "api_empresas": "Answers of the company lookup service, flattened to text.",
    "stg_companies": "Each company's latest record, cleaned and typed.",
    "stg_sites": "Each site's latest record, cleaned and typed, under its full key.",
    "stg_partners": "The latest record for each company, partner document and role.",
    "stg_tax_regime": "Each company's two small-business tax options and their dates.",
    "stg_activities": "One cleaned entry per seven-digit activity code.",
    "stg_legal_forms": "One cleaned entry per four-digit legal-form code.",
    "stg_enrichment": "What the lookup service last said about each company it was asked about.",
    "dim_activity": "Activities with the class, group, division and section above them.",
    "dim_legal_form": "Legal forms with their category and whether they call for partners.",
    "dim_company": "All companies of the latest load, trading or not.",
    "fct_active_companies": "Site, partner, tax and age figures of companies with an active site.",
    "capital_history": "A row for each period in which a company's capital and size held.",
    "scd2_snapshot": "Periods of unchanged capital and size, by the month in which they began.",
    "summary_by_state_activity": "Active companies, their sites and capital by state and activity.",
    "restricted_partner_export": "Partners for analysts, with a token in place of each name.",
}

_COLUMN_DESCRIPTIONS = {
    "cnpj_basico": "The company's key, normally eight digits.",
    "cnpj": "The site's key: company key, site number and two check digits.",
    "cnpj_ordem": "The site's number within its company.",
    "razao_social": "The company's registered name.",
    "nome_fantasia": "The name under which the site trades.",
    "capital_social": "Share capital in reais.",
    "cod_porte": "Size class: 00 not given, 01 micro, 03 small, 05 other.",
    "cod_natureza_juridica": "The legal form's four-digit code.",
    "cod_matriz_filial": "1 for a head office, 2 for a branch.",
    "cod_situacao_cadastral": "Status: 01 void, 02 active, 03 suspended, 04 unfit, 08 closed.",
    "data_situacao_cadastral": "The day on which the site got its present status.",
    "data_inicio_atividade": "The opening day; for a company, that of its earliest site.",
    "cod_cnae": "The activity's seven-digit code.",
    "cod_cnae_principal": "The main activity's code; for a company, that of its head office.",
    "cod_secao": "The letter of the activity's section, the top of the hierarchy.",
    "uf": "The state's two letters, or EX for abroad.",
    "cod_tipo_socio": "Kind of partner: 1 company, 2 individual, 3 foreigner.",
    "nome_socio": "The partner's name. Personal data: not for the marts.",
    "documento_socio": "A company's full key, or an individual's partly masked tax number.",
    "name_token": "Equal for equal partner names, and says nothing else about them.",
    "exige_socios": "Whether a company of this form must have a partner.",
    "optante_simples": "Whether the company is in the small-business tax regime.",
    "optante_mei": "Whether the company is in the sole-trader tax regime.",
    "qtd_estabelecimentos": "How many sites the company has, of any status.",
    "qtd_estabelecimentos_ativos": "How many of its sites are active; at least one.",
    "qtd_socios": "How many partners the company has; 0 if none is registered.",
    "qtd_socios_pessoa_juridica": "How many of its partners are companies.",
    "anos_atividade": "The reporting year minus the opening year.",
    "valid_from": "When the period began.",
    "valid_to": "When the next period began; null for the present one.",
    "carregado_em": "When the record was loaded.",
    "dt": "The date of the delivery that brought the record.",
    "month_start": "The first day of the row's month. Filter on it to read less.",
    "built_at": "When the run that wrote the row began.",
    "run_id": "The run that wrote the row.",
}


def get_table_description(table: str) -> TableDescription:
    """Return a published table's description. Column descriptions are shared across all tables."""
    return TableDescription(_TABLE_DESCRIPTIONS[table], _COLUMN_DESCRIPTIONS)
