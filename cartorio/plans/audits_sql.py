"""DuckDB SQL reference implementation of ``audits``."""

from cartorio.layouts import LAYOUTS
from cartorio.plans.terms_sql import FULL_CNPJ, CNPJ_ROOT, parse_integer, raw


def _dangling_keys_sql(relation: str, key_expr: str, target_query: str) -> str:
    """Build the orphan key query. ``target_query`` selects ``target`` keys and may refer to the source row as ``s``."""
    return f"""
    SELECT '{relation}' AS relation, snapshot, count(*) AS source_rows, count(*) - count(key) AS null_keys,
        count(key) FILTER (NOT found) AS orphan_rows, count(DISTINCT key) FILTER (NOT found) AS orphan_keys
    FROM (
        SELECT *, EXISTS (SELECT 1 FROM ({target_query}) WHERE target = s.key) AS found
        FROM (SELECT snapshot, {key_expr} AS key FROM {raw(relation.split("_")[0])}) s)
    GROUP BY snapshot"""


def _select_roots_sql(entity: str) -> str:
    return f"SELECT {CNPJ_ROOT} AS target FROM {raw(entity)} r WHERE r.snapshot = s.snapshot"


def _select_codes_sql(code_list: str) -> str:
    return f"SELECT codigo AS target FROM dominio WHERE tabela = '{code_list}'"


DANGLING_KEYS = " UNION ALL ".join(
    [
        _dangling_keys_sql(
            "estabelecimento_empresa", CNPJ_ROOT, _select_roots_sql("empresa")
        ),
        _dangling_keys_sql("simples_empresa", CNPJ_ROOT, _select_roots_sql("empresa")),
        _dangling_keys_sql("socio_empresa", CNPJ_ROOT, _select_roots_sql("empresa")),
        _dangling_keys_sql(
            "empresa_estabelecimento", CNPJ_ROOT, _select_roots_sql("estabelecimento")
        ),
        _dangling_keys_sql(
            "estabelecimento_municipio",
            parse_integer("codigo_municipio"),
            "SELECT cod_mn_dados_abertos AS target FROM municipio",
        ),
        _dangling_keys_sql(
            "estabelecimento_cnae",
            parse_integer("codigo_cnae"),
            "SELECT id_subclasse AS target FROM cnae",
        ),
        _dangling_keys_sql(
            "estabelecimento_motivo",
            parse_integer("codigo_motivo"),
            _select_codes_sql("motivo"),
        ),
        _dangling_keys_sql(
            "empresa_natureza",
            parse_integer("natureza_juridica"),
            _select_codes_sql("natureza_juridica"),
        ),
        _dangling_keys_sql(
            "socio_qualificacao",
            parse_integer("qualificacao_socio", "BIGINT"),
            _select_codes_sql("qualificacao_socio"),
        ),
    ]
)


def _duplicate_keys_sql(entity: str, key_expr: str) -> str:
    non_key_fields = ", ".join(
        field
        for field in LAYOUTS[entity]
        if field not in ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    )
    return f"""
    SELECT '{entity}' AS entity, snapshot, record_key, count(*) AS row_count, count(DISTINCT [{non_key_fields}]) AS variants,
        min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM (SELECT *, {key_expr} AS record_key FROM {raw(entity)})
    WHERE record_key IS NOT NULL GROUP BY snapshot, record_key HAVING count(*) >= 2"""


_ROOT_TEXT = f"lpad(({CNPJ_ROOT})::TEXT, 8, '0')"

DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _duplicate_keys_sql("empresa", _ROOT_TEXT),
        _duplicate_keys_sql("simples", _ROOT_TEXT),
        _duplicate_keys_sql("estabelecimento", FULL_CNPJ),
    ]
)

_FIELDS = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, unnest({list(fields)}) AS field"
    for entity, fields in LAYOUTS.items()
)
_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, line_id, unnest({list(fields)}) AS field, unnest([{", ".join(fields)}]) AS value
    FROM {raw(entity)}"""
    for entity, fields in LAYOUTS.items()
)

COLUMN_PROFILE = f"""
SELECT entity, field, count(line_id) AS row_count, count(line_id) - count(value) AS missing_rows,
    count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
    max(length(value))::INTEGER AS max_length
FROM ({_FIELDS}) LEFT JOIN ({_UNPIVOTED_VALUES}) USING (entity, field) GROUP BY entity, field
"""

STORAGE_DECISIONS = f"""
SELECT entity, field, count(value) AS filled_rows,
    count(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) AS integer_rows,
    CASE filled_rows WHEN 0 THEN 'dropped' WHEN integer_rows THEN 'bigint' ELSE 'string' END AS decision
FROM ({_FIELDS}) LEFT JOIN ({_UNPIVOTED_VALUES}) USING (entity, field) GROUP BY entity, field
"""
