"""Column expressions that classify statuses, tax regimes, locations, activities, legal forms and partner roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    lower,
    struct,
    upper,
    when,
)

from cartorio import codes
from cartorio.functions.labels import (
    label_by_range,
    contains_any,
    first_matching_label,
    null_to_false,
    label_by_keyword,
    label,
)
from cartorio.functions.text import (
    abbreviate,
    capitalize_letter_runs,
    portuguese_title_case,
    insert_separators,
)


def classify_status(status: Column, reason: Column) -> Column:
    """Classify a status as 1 (active with reason 0), 2 (closed voluntarily), 3 (closed for another reason) or 0 (other)."""
    return (
        when((status == codes.ACTIVE) & (reason == 0), 1)
        .when((status == codes.CLOSED) & (reason == 1), 2)
        .when((status == codes.CLOSED) & (reason != 1), 3)
        .otherwise(0)
    )


def encode_option(option: Column) -> Column:
    """Encode ``S`` as 1, ``N`` as 0 and anything else as null."""
    return when(option == "S", 1).when(option == "N", 0)


def is_in_tax_regime(
    option: Column, opt_in_date: Column, exclusion_date: Column
) -> Column:
    """Check whether a company opted for a tax regime and has an opt-in date but no exclusion date."""
    return (
        null_to_false(option == "S") & opt_in_date.isNotNull() & exclusion_date.isNull()
    )


def describe_tax_regime_status(
    option: Column, exclusion_date: Column, opt_in_date: Column | None = None
) -> Column:
    """Return a company's tax regime status label. If ``opt_in_date`` is given, undated opt-ins get their own label."""
    status_conditions = {
        "Não optante": ~null_to_false(option == "S"),
        "Excluído": exclusion_date.isNotNull(),
    }
    if opt_in_date is not None:
        status_conditions["Optante (sem data de opção)"] = opt_in_date.isNull()
    return first_matching_label(status_conditions, "Ativo")


def get_region(state_number: Column) -> Column:
    """Map a state number to its region."""
    first_digit = when(
        state_number.isin(*codes.STATE_BY_NUMBER), floor(state_number / 10)
    )
    return label(first_digit, codes.REGIONS, "Desconhecida")


def get_activity_category(section: Column) -> Column:
    """Map an activity section letter (case-insensitive) to its main category."""
    return label(upper(section), codes.ACTIVITY_CATEGORIES, "Categoria Desconhecida")


def format_activity_code(code: Column) -> Column:
    """Format a subclass code as ``dddd-d/dd`` (7 digits) or ``dddd-dd`` (6 digits), leaving other lengths unformatted."""
    text = code.cast("string")
    return (
        when(length(text) == 7, insert_separators(text, {4: "-", 5: "/"}))
        .when(length(text) == 6, insert_separators(text, {4: "-"}))
        .otherwise(text)
    )


def build_activity_hierarchy() -> Column:
    """Build a nested struct with the id and description of each of the five levels in a ``cnae`` row."""

    def build_level_struct(name: str) -> Column:
        return struct(
            col(f"id_{name}").alias("id"), col(f"desc_{name}").alias("descricao")
        ).alias(name)

    return struct(*map(build_level_struct, codes.ACTIVITY_LEVELS))


def derive_reason_attributes(code: Column, description: Column) -> dict[str, Column]:
    """Derive the category and the formatted and truncated descriptions of a status reason."""
    text = coalesce(description, lit(""))
    keyword_category = label_by_keyword(upper(text), codes.REASON_CATEGORIES, "Outros")
    return {
        "categoria": when(code == 0, "Sem Motivo").otherwise(keyword_category),
        "descricao_formatada": capitalize_letter_runs(text),
        "descricao_resumida": abbreviate(text),
    }


def derive_legal_form_attributes(
    code: Column, normalized_description: Column
) -> dict[str, Column]:
    """Derive the category, company type, company size flag and display name of a legal form."""
    return {
        "categoria": label_by_range(code, codes.LEGAL_FORM_RANGES, "Outros"),
        "tipo_societario": label(code, codes.COMPANY_TYPES, "Outros"),
        "is_porte_empresarial": contains_any(
            normalized_description, codes.COMPANY_SIZE_KEYWORDS
        ),
        "descricao_formatada": portuguese_title_case(normalized_description),
    }


def derive_role_attributes(code: Column, description: Column) -> dict[str, Column]:
    """Derive a partner role's category, seniority, abbreviation, person type and authority flags from its description."""
    text = lower(description)
    keyword_category = label_by_keyword(text, codes.ROLE_CATEGORIES, "Outros")
    return {
        "categoria": when(code == 0, "Não Informada").otherwise(keyword_category),
        "nivel": label_by_keyword(text, codes.ROLE_LEVELS, "Operacional"),
        "abreviacao": label_by_keyword(text, codes.ROLE_ABBREVIATIONS, "OUT"),
        "tipo_pessoa": label_by_keyword(text, codes.ROLE_PERSON_TYPES, "Indefinido"),
        "poder_decisao": contains_any(text, codes.DECISION_MAKER_KEYWORDS),
        "is_executivo": contains_any(text, codes.EXECUTIVE_KEYWORDS),
    }
