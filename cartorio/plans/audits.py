"""Table-level data quality audits: referential integrity, duplicate keys and column profiling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from cartorio.functions.documents import parse_cnpj_root, format_cnpj_root
from cartorio.functions.numbers import integer, long_integer
from cartorio.layouts import ENTITIES, LAYOUTS
from cartorio.operators.cleaning import build_establishment_cnpj
from cartorio.operators.joins import broadcast_if_small, union_all
from cartorio.operators.profiling import (
    apply_storage_types,
    profile_columns,
    infer_storage_types,
)
from cartorio.session import run_concurrently
from cartorio.sinks.lake import Lake
from cartorio.sources.registry import RECORD_KEYS, read_raw
from cartorio.sources.tables import literal_table, read_code_table
from cartorio.tuning import filter_in_place

# Tables whose CNPJ roots must exist in another table of the same snapshot: (source, target).
ROOT_RELATIONS = (
    ("estabelecimento", "empresa"),
    ("simples", "empresa"),
    ("socio", "empresa"),
    ("empresa", "estabelecimento"),
)

# Foreign keys to code tables: (source, field, code table, lookup key).
CODE_RELATIONS = {
    "estabelecimento_municipio": (
        "estabelecimento",
        "codigo_municipio",
        "municipio",
        "cod_mn_dados_abertos",
    ),
    "estabelecimento_cnae": ("estabelecimento", "codigo_cnae", "cnae", "id_subclasse"),
    "estabelecimento_motivo": ("estabelecimento", "codigo_motivo", "motivo", "codigo"),
    "empresa_natureza": ("empresa", "natureza_juridica", "natureza_juridica", "codigo"),
    "socio_qualificacao": (
        "socio",
        "qualificacao_socio",
        "qualificacao_socio",
        "codigo",
    ),
}

_KEY_FIELDS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def _count_root_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per relation, snapshot and CNPJ root. A single aggregation over all tables avoids four joins."""
    root = parse_cnpj_root(col("cnpj_basico")).alias("key")
    roots = union_all(
        tables[entity].select(root, "snapshot", lit(table_index).alias("table"))
        for table_index, entity in enumerate(ENTITIES)
    )
    counts = roots.groupBy("key", "snapshot").agg(
        *(
            count_if(col("table") == table_index).alias(entity)
            for table_index, entity in enumerate(ENTITIES)
        )
    )

    def build_relation_struct(source: str, target: str) -> Column:
        relation = lit(f"{source}_{target}").alias("relation")
        return struct(
            relation, col(source).alias("rows"), (col(target) > 0).alias("is_found")
        )

    relations = array(
        *(build_relation_struct(source, target) for source, target in ROOT_RELATIONS)
    )
    return counts.select("key", "snapshot", inline(relations)).filter(col("rows") > 0)


def _count_code_references(
    spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]
) -> DataFrame:
    """Count rows per relation, snapshot and code. Only the distinct codes are looked up."""
    source_dfs, lookup_dfs = [], []
    for name, (source, field, code_table, lookup_key) in CODE_RELATIONS.items():
        relation = lit(name).alias("relation")
        parse_code = long_integer if source == "socio" else integer
        source_dfs.append(
            tables[source].select(
                relation, parse_code(col(field)).alias("key"), "snapshot"
            )
        )
        lookup_dfs.append(
            read_code_table(spark, data_dir, code_table).select(
                relation, col(lookup_key).alias("key")
            )
        )
    counts = (
        union_all(source_dfs)
        .groupBy("relation", "key", "snapshot")
        .agg(count("*").alias("rows"))
    )
    target_keys = union_all(lookup_dfs).distinct().withColumn("is_found", lit(True))
    return counts.join(
        broadcast_if_small(target_keys), ["relation", "key"], "left"
    ).fillna({"is_found": False})


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, whose key matches no company, establishment or code, per relation and month."""
    tables = {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    reference_counts = _count_root_references(tables).unionByName(
        _count_code_references(spark, data_dir, tables)
    )
    row_count = col("rows")
    has_key = col("key").isNotNull()
    is_orphan = has_key & ~col("is_found")
    return reference_counts.groupBy("relation", "snapshot").agg(
        F.sum(row_count).alias("source_rows"),
        F.sum(when(has_key, 0).otherwise(row_count)).alias("null_keys"),
        F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def _hash_records(raw_df: DataFrame, entity: str) -> DataFrame:
    """Replace the non-key fields with a 128-bit hash to reduce shuffle size, dropping rows with a null key."""
    key = (
        build_establishment_cnpj()
        if entity == "estabelecimento"
        else format_cnpj_root(parse_cnpj_root(col("cnpj_basico")))
    )
    # xxhash64 skips nulls. Non-null fields are never empty, so the empty string is a safe null sentinel.
    non_key_values = array(
        *(
            coalesce(field, lit(""))
            for field in LAYOUTS[entity]
            if field not in _KEY_FIELDS
        )
    )
    hashed_df = raw_df.select(
        key.alias("record_key"),
        lit(entity).alias("entity"),
        "snapshot",
        "line_id",
        *(
            xxhash64(lit(hash_col), non_key_values).alias(hash_col)
            for hash_col in ("hash_high", "hash_low")
        ),
    )
    return filter_in_place(hashed_df, col("record_key").isNotNull())


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys within each dump, which would multiply panel rows, with their distinct record counts."""
    hashed_df = union_all(
        _hash_records(read_raw(spark, data_dir, entity), entity)
        for entity in RECORD_KEYS
    )
    key_counts = hashed_df.groupBy("record_key", "entity", "snapshot").agg(
        count("*").alias("row_count"),
        count_distinct("hash_high", "hash_low").alias("variants"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return key_counts.filter(col("row_count") > 1).select(
        "entity",
        "snapshot",
        "record_key",
        "row_count",
        "variants",
        "first_line_id",
        "last_line_id",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field over all months: null count, distinct count, min/max and max length."""
    return union_all(
        profile_columns(read_raw(spark, data_dir, entity), fields).select(
            lit(entity).alias("entity"), "*"
        )
        for entity, fields in LAYOUTS.items()
    )


def _write_compact_table(lake: Lake, data_dir: str, entity: str) -> DataFrame:
    raw_df = read_raw(lake.spark, data_dir, entity)
    storage_types_df = infer_storage_types(raw_df, LAYOUTS[entity]).select(
        lit(entity).alias("entity"), "*"
    )
    # Collects only one row per field; the driver needs them to determine the output schema.
    storage_types = storage_types_df.collect()
    lake.write(
        f"{entity}_compact",
        apply_storage_types(raw_df, {row.field: row.decision for row in storage_types}),
    )
    return literal_table(lake.spark, storage_types, storage_types_df.schema)


def compact_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each dump with all-null columns dropped and all-integer ones cast to bigint; return the inferred types."""
    lake = Lake(spark, output)
    return union_all(
        run_concurrently(
            spark,
            [
                partial(_write_compact_table, lake, data_dir, entity)
                for entity in ENTITIES
            ],
        )
    )
