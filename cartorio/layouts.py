"""File layouts of the four registry dumps."""

from __future__ import annotations

# The fields of each dump, in file order. The files have no header.
LAYOUTS: dict[str, tuple[str, ...]] = {
    "empresa": (
        "cnpj_basico",
        "razao_social",
        "natureza_juridica",
        "qualificacao_responsavel",
        "capital_social",
        "porte_empresa",
        "ente_federativo_responsavel",
    ),
    "estabelecimento": (
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        "matriz_filial",
        "nome_fantasia",
        "codigo_situacao",
        "data_situacao_cadastral",
        "codigo_motivo",
        "nome_cidade_exterior",
        "pais",
        "data_inicio_atividades",
        "codigo_cnae",
        "cnae_secundaria",
        "tipo_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "codigo_municipio",
        "ddd1",
        "telefone1",
        "ddd2",
        "telefone2",
        "ddd_fax",
        "fax",
        "correio_eletronico",
        "situacao_especial",
        "data_situacao_especial",
    ),
    "simples": (
        "cnpj_basico",
        "opcao_simples",
        "data_opcao_simples",
        "data_exclusao_simples",
        "opcao_mei",
        "data_opcao_mei",
        "data_exclusao_mei",
    ),
    "socio": (
        "cnpj_basico",
        "identificador_socio",
        "nome_socio",
        "cnpj_cpf_socio",
        "qualificacao_socio",
        "data_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_representante",
        "qualificacao_representante_legal",
        "faixa_etaria",
    ),
}

ENTITIES = tuple(LAYOUTS)
PANEL_ENTITIES = ("estabelecimento", "empresa", "simples")

# Tokens that represent a missing value in the dumps.
NULL_TOKENS = ("", "NULL", "null", "00000000")

# Field delimiters used in the dumps, in order of preference.
SEPARATORS = (";", ",", "|", "\t")

# Archive filename prefix for each entity.
ARCHIVE_PREFIXES = {
    "empresa": "Empr",
    "estabelecimento": "Estabele",
    "simples": "Simples",
    "socio": "Socio",
}

# Filename substring that identifies each entity's extracted files. The first match takes precedence.
DUMP_FILE_MARKERS = {
    "empresa": "EMPRESAS",
    "estabelecimento": "ESTABELE",
    "simples": "SIMPLES",
    "socio": "SOCIOS",
}

# Composite key of a company in a monthly snapshot. The CNPJ root is first so the sort key prefix resolves comparisons.
COMPANY_KEY = ("cnpj_basico", "snapshot")


def get_entity_fields(entity: str) -> tuple[str, ...]:
    """Return the fields of ``entity`` in file order."""
    if entity not in LAYOUTS:
        raise ValueError(
            f"Unknown entity {entity!r}; expected one of {', '.join(ENTITIES)}"
        )
    return LAYOUTS[entity]
