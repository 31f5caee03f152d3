"""Record-level checks. Each function returns an ordered mapping of check names to conditions that are true on failure.

Checks on the raw dumps expect string columns with missing values converted to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, length, upper

from cartorio import codes
from cartorio.functions import documents, fields
from cartorio.functions.labels import all_of, null_to_false, label
from cartorio.functions.numbers import amount, has_minus_sign, integer, long_integer
from cartorio.functions.text import is_blank, is_digits, trim
from cartorio.tuning import built_once

Checks = dict[str, Column]

ACTIVITY_ID_RANGES = {
    "divisao": (1, 99),
    "grupo": (10, 999),
    "classe": (1000, 9999),
    "subclasse": (100000, 9999999),
}
_OPTION_FIELDS = ("opcao_simples", "opcao_mei")


def _is_false_or_null(condition: Column) -> Column:
    """Negate ``condition``, treating null as a failed check."""
    return ~null_to_false(condition)


def _root_checks() -> Checks:
    cnpj_root = long_integer(col("cnpj_basico"))
    return {
        "root_missing": _is_false_or_null(cnpj_root != 0),
        "root_range": ~cnpj_root.between(*documents.STRICT_ROOT_RANGE),
    }


@built_once
def company_checks() -> Checks:
    """Return the checks for raw company rows."""
    name = col("razao_social")
    capital = col("capital_social")
    return {
        **_root_checks(),
        "name_missing": name.isNull() | is_blank(name),
        "name_numeric": is_digits(trim(name)),
        "capital_negative": has_minus_sign(capital) & (amount(capital) > 0),
        "size_range": ~integer(col("porte_empresa")).between(1, 5),
    }


@built_once
def tax_regime_checks() -> Checks:
    """Return the checks for raw tax-regime rows."""
    return {
        **_root_checks(),
        **{field: ~col(field).isin("S", "N") for field in _OPTION_FIELDS},
    }


@built_once
def establishment_checks() -> Checks:
    """Return the checks for raw establishment rows, which must include the full CNPJ as ``cnpj_completo``."""
    cnpj = col("cnpj_completo")
    return {
        "root": cnpj.isNull() & documents.parse_cnpj_root(col("cnpj_basico")).isNull(),
        "number_length": length(cnpj) != documents.CNPJ_LENGTH,
        "number_repeated": documents.has_all_same_digits(cnpj),
        "first_check_digit": ~documents.check_digit_matches(
            cnpj, documents.CNPJ_WEIGHTS[1:]
        ),
        "second_check_digit": ~documents.check_digit_matches(
            cnpj, documents.CNPJ_WEIGHTS
        ),
        "uf": ~fields.is_valid_state(col("uf")),
        "cep": ~fields.is_valid_postcode(col("cep")),
        "matriz_filial": ~integer(col("matriz_filial")).isin(
            codes.HEAD_OFFICE, codes.BRANCH
        ),
    }


@built_once
def partner_checks() -> Checks:
    """Return the checks for raw partner rows."""
    document = col("cnpj_cpf_socio")
    return {
        "root": _is_false_or_null(
            long_integer(col("cnpj_basico")).between(*documents.STRICT_ROOT_RANGE)
        ),
        "document": ~(
            documents.is_valid_cpf(document) | documents.is_valid_cnpj(document)
        ),
        "representative": ~documents.is_valid_cpf(col("representante_legal")),
        "identificador": ~long_integer(col("identificador_socio")).between(1, 9),
        "name": is_digits(trim(col("nome_socio")))
        | is_digits(trim(col("nome_representante"))),
    }


def panel_checks() -> Checks:
    """Return the checks for final panel rows, keyed by field name. Null values pass."""
    return {
        "cnpj_basico": ~col("cnpj_basico").between(*documents.STRICT_ROOT_RANGE),
        "codigo_situacao": ~col("codigo_situacao").between(1, 8),
        "tipo_situacao_cadastral": ~col("tipo_situacao_cadastral").between(1, 3),
        "natureza_juridica": ~col("natureza_juridica").between(1, 9999),
        "sigla_uf": ~upper("sigla_uf").isin(*codes.STATES),
    }


def panel_record_checks() -> Checks:
    """Return the record-level checks for panel rows, keyed by field name. Only the CNPJ root is required."""
    return {
        "cnpj_basico": _is_false_or_null(
            col("cnpj_basico").between(*documents.STRICT_ROOT_RANGE)
        ),
        **{
            field: ~col(field).isin(*codes.OPTION_LABELS.values(), codes.NOT_INFORMED)
            for field in _OPTION_FIELDS
        },
        "natureza_juridica": ~col("natureza_juridica").between(1, 9999),
        "porte_empresa": ~col("porte_empresa").between(1, 5),
    }


def municipality_checks() -> Checks:
    """Return the checks for ``municipio`` rows."""
    expected_state = label(col("uf"), codes.STATE_BY_NUMBER)
    return {
        "code": _is_false_or_null(col("codigo").between(1_000_000, 9_999_999)),
        "name": _is_false_or_null(length(trim(col("nome"))) >= 2),
        "state_number": expected_state.isNull(),
        "state_letters": _is_false_or_null(col("sigla_uf").isin(*codes.STATES)),
        "state_mismatch": expected_state.isNotNull()
        & _is_false_or_null(expected_state == col("sigla_uf")),
    }


def activity_checks() -> Checks:
    """Return the checks for ``cnae`` rows: ID range per level, descriptions, and hierarchy consistency."""
    ids = {level: col(f"id_{level}") for level in ACTIVITY_ID_RANGES}
    has_all_ids = all_of(code.isNotNull() for code in ids.values())

    def has_prefix_mismatch(level: str, parent: str) -> Column:
        return has_all_ids & ~ids[level].cast("string").startswith(
            ids[parent].cast("string")
        )

    return {
        "secao": _is_false_or_null(upper("id_secao").isin(*codes.SECTIONS)),
        **{
            level: _is_false_or_null(ids[level].between(*bounds))
            for level, bounds in ACTIVITY_ID_RANGES.items()
        },
        "descricao": _is_false_or_null(
            all_of(
                length(trim(col(f"desc_{level}"))) >= 3
                for level in codes.ACTIVITY_LEVELS
            )
        ),
        "classe_prefix": has_prefix_mismatch("classe", "grupo"),
        "subclasse_prefix": has_prefix_mismatch("subclasse", "classe"),
    }


def code_list_checks(list_name: str) -> Checks:
    """Return the checks for the (codigo, descricao) rows of the given code list."""
    code = col("codigo")
    description_length = length(trim(col("descricao")))
    if list_name not in codes.MAX_CODES:
        return {
            "codigo": _is_false_or_null(code >= 0),
            "descricao": _is_false_or_null(description_length >= 3),
        }
    return {
        "codigo": _is_false_or_null(code.between(0, codes.MAX_CODES[list_name])),
        "descricao": description_length.isNull()
        | ((description_length == 0) & (code != 0)),
    }
