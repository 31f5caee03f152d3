"""Registry reference data: code values, their labels, and the keywords used to classify descriptions."""

NOT_INFORMED = "Não informado"

# Report labels for a group with a missing key and for the grand total.
UNKNOWN, ALL = "unknown", "all"

# Maximum valid code for each lookup table that has an upper bound.
MAX_CODES = {"natureza_juridica": 9999, "qualificacao_socio": 99}

# Values of matriz_filial and codigo_situacao that the jobs test for.
HEAD_OFFICE, BRANCH = 1, 2
ACTIVE, CLOSED = 2, 8

# The 27 states, keyed by their official number.
STATE_BY_NUMBER = {
    11: "RO",
    12: "AC",
    13: "AM",
    14: "RR",
    15: "PA",
    16: "AP",
    17: "TO",
    21: "MA",
    22: "PI",
    23: "CE",
    24: "RN",
    25: "PB",
    26: "PE",
    27: "AL",
    28: "SE",
    29: "BA",
    31: "MG",
    32: "ES",
    33: "RJ",
    35: "SP",
    41: "PR",
    42: "SC",
    43: "RS",
    50: "MS",
    51: "MT",
    52: "GO",
    53: "DF",
}
STATES = tuple(STATE_BY_NUMBER.values())
FOREIGN_STATE_CODE = "EX"

# The five regions, keyed by the first digit of the state number.
REGIONS = {1: "Norte", 2: "Nordeste", 3: "Sudeste", 4: "Sul", 5: "Centro-Oeste"}

# The state capitals.
CAPITALS = (
    "Rio Branco",
    "Maceió",
    "Macapá",
    "Manaus",
    "Salvador",
    "Fortaleza",
    "Brasília",
    "Vitória",
    "Goiânia",
    "São Luís",
    "Cuiabá",
    "Campo Grande",
    "Belo Horizonte",
    "Belém",
    "João Pessoa",
    "Curitiba",
    "Recife",
    "Teresina",
    "Rio de Janeiro",
    "Natal",
    "Porto Alegre",
    "Porto Velho",
    "Boa Vista",
    "Florianópolis",
    "São Paulo",
    "Aracaju",
    "Palmas",
)

# Accepted yes/no values for the tax regime option flags.
TRUE_VALUES = ("S", "SIM", "YES", "1", "TRUE", "VERDADEIRO")
FALSE_VALUES = ("N", "NAO", "NÃO", "NO", "0", "FALSE", "FALSO")

# Labels for the panel's coded columns.
ESTABLISHMENT_TYPES = {1: "Matriz", 2: "Filial"}
STATUSES = {1: "Nula", 2: "Ativa", 3: "Suspensa", 4: "Inapta", 8: "Baixada"}
STATUS_TYPES = {1: "Ativa", 2: "Baixa Voluntária", 3: "Outras Baixas"}
COMPANY_SIZES = {1: "Micro", 2: "Pequena", 3: "Média", 4: "Grande", 5: "Demais"}
OPTION_LABELS = {"S": "Sim", "N": "Não"}
OPTION_STATUSES = {"S": "ATIVO", "N": "INATIVO"}

# Fallback labels for when the motivo and natureza_juridica lookup tables are unavailable.
BUILT_IN_REASONS = {
    1: "Extinção por Encerramento",
    2: "Incorporação",
    3: "Fusão",
    4: "Cisão",
    5: "Encerramento de Falência",
    6: "Encerramento de Liquidação",
    7: "Cancelamento de Baixa",
}
BUILT_IN_LEGAL_FORMS = {
    1: "Administração Pública",
    2: "Entidade Empresarial",
    3: "Entidade sem Fins Lucrativos",
    4: "Pessoa Física",
    5: "Organização Internacional",
}

# Levels of the CNAE activity hierarchy, from broadest to most specific.
ACTIVITY_LEVELS = ("secao", "divisao", "grupo", "classe", "subclasse")

# The main category of each of the 21 activity sections, and the sections of each broad sector.
ACTIVITY_CATEGORIES = {
    "A": "Agricultura, Pecuária e Pesca",
    "B": "Indústrias Extrativas",
    "C": "Indústrias de Transformação",
    "D": "Eletricidade e Gás",
    "E": "Água, Esgoto e Resíduos",
    "F": "Construção",
    "G": "Comércio e Reparação",
    "H": "Transporte e Armazenagem",
    "I": "Alojamento e Alimentação",
    "J": "Informação e Comunicação",
    "K": "Atividades Financeiras",
    "L": "Atividades Imobiliárias",
    "M": "Atividades Profissionais",
    "N": "Atividades Administrativas",
    "O": "Administração Pública",
    "P": "Educação",
    "Q": "Saúde Humana e Social",
    "R": "Artes, Cultura e Esporte",
    "S": "Outras Atividades de Serviços",
    "T": "Serviços Domésticos",
    "U": "Organismos Internacionais",
}
SECTIONS = tuple(ACTIVITY_CATEGORIES)
SECTOR_SECTIONS = {
    "industrial": ("B", "C", "D"),
    "comercio": ("G",),
    "servicos": ("H", "I", "J", "K", "L", "M", "N", "P", "Q", "R", "S", "T"),
    "agropecuaria": ("A",),
}

# Legal forms: categories by code range, company types by code, and keywords that indicate company size.
PRIVATE_LEGAL_FORM_RANGE = (2000, 2999)
LEGAL_FORM_RANGES = {
    "Não Informada": (0, 0),
    "Indefinida": (1, 999),
    "Entidade Pública": (1000, 1999),
    "Empresa Privada": PRIVATE_LEGAL_FORM_RANGE,
    "Associação/Fundação": (3000, 3999),
}
COMPANY_TYPES = {
    2305: "EIRELI",
    2062: "LTDA",
    2046: "S/A",
    2054: "S/A",
    2135: "EI/MEI",
    1244: "Município",
}
COMPANY_SIZE_KEYWORDS = ("MICROEMPRESA", "PEQUENO PORTE", "EIRELI", "MEI", "INDIVIDUAL")

# Private legal form codes in the short format (no check digit).
PRIVATE_LEGAL_FORM_CODES = (201, 206, 213, 214, 224, 228, 230, 231, 267)

# Uppercase keywords for status reasons. Here and below, the first matching category takes precedence.
REASON_CATEGORIES = {
    "Encerramento": (
        "ENCERRAMENTO",
        "EXTINÇÃO",
        "LIQUIDAÇÃO",
        "FALÊNCIA",
        "DISSOLUÇÃO",
        "BAIXA",
        "CANCELAMENTO",
    ),
    "Transformação": (
        "INCORPORAÇÃO",
        "FUSÃO",
        "CISÃO",
        "TRANSFORMAÇÃO",
        "SUCESSÃO",
        "CONVERSÃO",
    ),
    "Suspensão": (
        "SUSPENSÃO",
        "SUSPENSA",
        "PARALISAÇÃO",
        "PARALIZADA",
        "INATIVA",
        "INATIVIDADE",
    ),
}

# Lowercase keywords for partner roles.
PARTNER_KEYWORDS = ("sócio", "socio")
EXECUTIVE_KEYWORDS = ("presidente", "diretor", "superintendente", "gerente")
DECISION_MAKER_KEYWORDS = (*EXECUTIVE_KEYWORDS, "administrador", "conselheiro")
ROLE_CATEGORIES = {
    "Sócio": PARTNER_KEYWORDS,
    "Administração": (*EXECUTIVE_KEYWORDS, "administrador"),
    "Conselho": ("conselheiro",),
    "Representação Legal": (
        "representante",
        "procurador",
        "curador",
        "tutor",
        "inventariante",
    ),
    "Familiar": ("mãe", "pai", "filho", "filha", "cônjuge", "companheiro"),
    "Exterior": ("exterior",),
}
ROLE_LEVELS = {
    "Alto": ("presidente", "diretor", "superintendente"),
    "Médio": ("administrador", "gerente", "conselheiro"),
    "Proprietário": PARTNER_KEYWORDS,
}
ROLE_ABBREVIATIONS = {
    "PRES": ("presidente",),
    "DIR": ("diretor",),
    "ADM": ("administrador",),
    "CONS": ("conselheiro",),
    "SOC": PARTNER_KEYWORDS,
    "PROC": ("procurador",),
}
ROLE_PERSON_TYPES = {
    "Pessoa Física": ("pessoa física",),
    "Pessoa Jurídica": ("pessoa jurídica",),
}

# Portuguese stopwords that stay lowercase inside a title.
TITLE_CASE_STOPWORDS = (
    "e",
    "de",
    "da",
    "do",
    "das",
    "dos",
    "em",
    "na",
    "no",
    "nas",
    "nos",
    "a",
    "o",
    "as",
    "os",
)


def normalize_state_code(text: str) -> str:
    """Trim and uppercase a user-supplied state code, raising ``ValueError`` if it is unknown."""
    code = text.strip().upper()
    if code not in (*STATES, FOREIGN_STATE_CODE):
        raise ValueError(f"Unknown state {text!r}")
    return code
