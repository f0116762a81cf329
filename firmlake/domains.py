"""Company registry reference codes and the labels used in published tables."""

UNKNOWN_LABEL = "NAO INFORMADO"

# Company size classes.
SIZES = {
    "00": "NAO INFORMADO",
    "01": "MICRO EMPRESA",
    "03": "EMPRESA DE PEQUENO PORTE",
    "05": "DEMAIS",
}
DECLARED_SIZES = ("01", "03", "05")

# Head office or branch.
SITE_KINDS = {"1": "MATRIZ", "2": "FILIAL"}
HEAD_OFFICE = "1"

# Registration status of a site.
STATUSES = {
    "01": "NULA",
    "02": "ATIVA",
    "03": "SUSPENSA",
    "04": "INAPTA",
    "08": "BAIXADA",
}
ACTIVE_STATUS = "02"
CLOSED_STATUS = "08"
HALTED_STATUSES = ("03", "04", "08")

# Partner types.
PARTNER_KINDS = {"1": "PESSOA JURIDICA", "2": "PESSOA FISICA", "3": "ESTRANGEIRO"}
CORPORATE_PARTNER = "1"
INDIVIDUAL_PARTNER = "2"

# Legal form categories, keyed by the first digit of the legal form code.
LEGAL_CATEGORIES = {
    "0": "NAO INFORMADA",
    "1": "ADMINISTRACAO PUBLICA",
    "2": "ENTIDADES EMPRESARIAIS",
    "3": "ENTIDADES SEM FINS LUCRATIVOS",
    "4": "PESSOAS FISICAS",
    "5": "ORGANIZACOES INTERNACIONAIS",
}
BUSINESS_CATEGORY = "2"

# Business forms that have a single owner and therefore no partners.
SOLE_OWNER_FORMS = ("2135", "2305", "2313")

# Sections of the national activity classification (CNAE): first division, last division, name.
ACTIVITY_SECTIONS = {
    "A": (1, 3, "AGRICULTURA, PECUARIA, PRODUCAO FLORESTAL, PESCA E AQUICULTURA"),
    "B": (5, 9, "INDUSTRIAS EXTRATIVAS"),
    "C": (10, 33, "INDUSTRIAS DE TRANSFORMACAO"),
    "D": (35, 35, "ELETRICIDADE E GAS"),
    "E": (36, 39, "AGUA, ESGOTO, GESTAO DE RESIDUOS E DESCONTAMINACAO"),
    "F": (41, 43, "CONSTRUCAO"),
    "G": (45, 47, "COMERCIO E REPARACAO DE VEICULOS AUTOMOTORES E MOTOCICLETAS"),
    "H": (49, 53, "TRANSPORTE, ARMAZENAGEM E CORREIO"),
    "I": (55, 56, "ALOJAMENTO E ALIMENTACAO"),
    "J": (58, 63, "INFORMACAO E COMUNICACAO"),
    "K": (64, 66, "ATIVIDADES FINANCEIRAS, DE SEGUROS E SERVICOS RELACIONADOS"),
    "L": (68, 68, "ATIVIDADES IMOBILIARIAS"),
    "M": (69, 75, "ATIVIDADES PROFISSIONAIS, CIENTIFICAS E TECNICAS"),
    "N": (77, 82, "ATIVIDADES ADMINISTRATIVAS E SERVICOS COMPLEMENTARES"),
    "O": (84, 84, "ADMINISTRACAO PUBLICA, DEFESA E SEGURIDADE SOCIAL"),
    "P": (85, 85, "EDUCACAO"),
    "Q": (86, 88, "SAUDE HUMANA E SERVICOS SOCIAIS"),
    "R": (90, 93, "ARTES, CULTURA, ESPORTE E RECREACAO"),
    "S": (94, 96, "OUTRAS ATIVIDADES DE SERVICOS"),
    "T": (97, 97, "SERVICOS DOMESTICOS"),
    "U": (99, 99, "ORGANISMOS INTERNACIONAIS E OUTRAS INSTITUICOES EXTRATERRITORIAIS"),
}

# The 27 federative units, and EX for sites abroad.
STATES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO EX".split()
)
