"""Schema validation rules for each raw dump: required fields, types, ranges and lengths."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, length

from cartorio.functions.documents import (
    CNPJ_LENGTH,
    CPF_LENGTH,
    STRICT_ROOT_RANGE,
    has_all_same_digits,
)
from cartorio.functions.numbers import amount, has_minus_sign, integer, long_integer
from cartorio.functions.text import digits, is_digits, tidy, trim
from cartorio.quality.rules import Rule, RuleSet, parsed_col
from cartorio.tuning import built_once

FieldParsers = Mapping[str, Callable[[Column], Column]]

MAX_MICRO_CAPITAL = 1_000_000


def _range_rule(field: str, low: int, high: int) -> Rule:
    return Rule(field, "range", ~parsed_col(field).between(low, high))


def _required_rule(field: str) -> Rule:
    return Rule(field, "missing", col(field).isNull())


def _build_rule_set(
    numeric_parsers: FieldParsers,
    rules: list[Rule],
    text_parsers: FieldParsers | None = None,
) -> RuleSet:
    """Build a rule set from the shared rules (CNPJ root required, numeric fields parseable) followed by ``rules``."""
    numeric_parsers = {"cnpj_basico": long_integer, **numeric_parsers}
    type_rules = [
        Rule(field, "type", col(field).isNotNull() & parsed_col(field).isNull())
        for field in numeric_parsers
    ]
    parse_exprs = {
        field: parser(col(field))
        for field, parser in {**numeric_parsers, **(text_parsers or {})}.items()
    }
    return RuleSet(parse_exprs, (_required_rule("cnpj_basico"), *type_rules, *rules))


def _company_rules() -> RuleSet:
    numeric_parsers = {
        "natureza_juridica": integer,
        "qualificacao_responsavel": integer,
        "capital_social": amount,
        "porte_empresa": integer,
    }
    name = col("razao_social")
    exceeds_micro_capital_limit = (parsed_col("porte_empresa") == 1) & (
        parsed_col("capital_social") > MAX_MICRO_CAPITAL
    )
    rules = [
        _range_rule("cnpj_basico", *STRICT_ROOT_RANGE),
        _required_rule("razao_social"),
        Rule("razao_social", "length", (length(name) > 500) | (length(trim(name)) < 3)),
        _range_rule("natureza_juridica", 1, 9999),
        _range_rule("qualificacao_responsavel", 1, 99),
        Rule("capital_social", "range", has_minus_sign(col("capital_social"))),
        _range_rule("porte_empresa", 1, 5),
        Rule(
            "ente_federativo_responsavel",
            "length",
            length("ente_federativo_responsavel") > 100,
        ),
        Rule(
            "capital_social",
            "consistency",
            exceeds_micro_capital_limit,
            cross_field=True,
        ),
    ]
    return _build_rule_set(numeric_parsers, rules, {"razao_social": tidy})


def _establishment_rules() -> RuleSet:
    code_fields = (
        "matriz_filial",
        "codigo_situacao",
        "codigo_motivo",
        "codigo_cnae",
        "codigo_municipio",
    )
    return _build_rule_set(dict.fromkeys(code_fields, integer), [])


def _tax_regime_rules() -> RuleSet:
    option_fields = ("opcao_simples", "opcao_mei")
    return _build_rule_set(
        {},
        [Rule(field, "value", ~col(field).isin("S", "N")) for field in option_fields],
    )


def _partner_rules() -> RuleSet:
    code_fields = (
        "identificador_socio",
        "qualificacao_socio",
        "qualificacao_representante_legal",
    )
    name_fields = ("nome_socio", "nome_representante")
    representative_cpf = parsed_col("representante_legal")
    rules = [
        Rule(
            "cnpj_cpf_socio",
            "length",
            ~length("cnpj_cpf_socio").isin(CPF_LENGTH, CNPJ_LENGTH),
        ),
        *(Rule(field, "value", is_digits(parsed_col(field))) for field in name_fields),
        *(
            Rule(field, "length", length(parsed_col(field)) < 3)
            for field in name_fields
        ),
        Rule("representante_legal", "length", length(representative_cpf) != CPF_LENGTH),
        Rule("representante_legal", "value", has_all_same_digits(representative_cpf)),
    ]
    text_parsers = {**dict.fromkeys(name_fields, tidy), "representante_legal": digits}
    return _build_rule_set(
        dict.fromkeys(code_fields, long_integer), rules, text_parsers
    )


_RULE_SET_BUILDERS = {
    "empresa": _company_rules,
    "estabelecimento": _establishment_rules,
    "simples": _tax_regime_rules,
    "socio": _partner_rules,
}


@built_once
def schema_rules(entity: str) -> RuleSet:
    """Return the built-in rule set for ``entity``."""
    return _RULE_SET_BUILDERS[entity]()
