"""Change tracking for establishments and companies across monthly snapshots."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from cartorio import codes, storage
from cartorio.functions.labels import first_matching_label, label
from cartorio.layouts import COMPANY_KEY
from cartorio.operators.cleaning import clean, is_missing_cnpj
from cartorio.operators.history import (
    diff_snapshots,
    merge_snapshot,
    list_snapshots,
    versions,
)
from cartorio.sinks.incremental import VersionedTable
from cartorio.sinks.lake import Lake
from cartorio.sources.registry import read_deduplicated
from cartorio.sources.tables import read_table

TRACKED_ESTABLISHMENT_FIELDS = (
    "cep",
    "codigo_cnae",
    "codigo_motivo",
    "codigo_municipio",
    "codigo_situacao",
    "nome_fantasia",
    "uf",
)
VERSIONED_COMPANY_FIELDS = (
    "razao_social",
    "natureza_juridica",
    "capital_social",
    "porte_empresa",
)
CURRENT_ESTABLISHMENT_FIELDS = (
    "cnpj_basico",
    "nome_fantasia",
    "codigo_situacao",
    "codigo_cnae",
    "uf",
    "codigo_municipio",
)


def upsert_establishments(
    spark: SparkSession, data_dir: str, output: str | None = None, retained: int = 2
) -> DataFrame:
    """Upsert monthly snapshots, oldest first, into a stored table with the latest record for each establishment.

    Rows are never deleted; ``in_latest`` flags those present in the latest snapshot. Rows without a full CNPJ are
    quarantined. A previously merged snapshot is skipped unless its rows have changed. An interrupted merge leaves
    the previous table version readable, and the last ``retained`` versions of a run are kept.
    """
    raw = read_table(spark, data_dir, "estabelecimento")
    lake = Lake(spark, output)
    merge_key = "cnpj_completo"
    cleaned = clean(raw, "estabelecimento").select(
        merge_key, "line_id", *CURRENT_ESTABLISHMENT_FIELDS, "snapshot"
    )
    schema = merge_snapshot(None, cleaned, merge_key).schema
    table = VersionedTable(
        spark, f"{lake.root}/estabelecimento_atual", schema, retained
    )
    digest_fields = struct(
        "snapshot", "line_id", "cnpj_ordem", "cnpj_dv", *CURRENT_ESTABLISHMENT_FIELDS
    )
    digests = dict(
        raw.groupBy("snapshot")
        .agg(F.hex(bit_xor(xxhash64(digest_fields.cast("string")))))
        .collect()
    )
    marker_paths = {
        snapshot: f"{table.folder}/_merged/{digests[snapshot]}"
        for snapshot in sorted(digests)
    }
    if pending_snapshots := [
        snapshot
        for snapshot, path in marker_paths.items()
        if not storage.exists(spark, path)
    ]:
        pending_rows = raw.filter(col("snapshot").isin(pending_snapshots))
        lake.write(
            "estabelecimento_without_number",
            pending_rows.filter(is_missing_cnpj()),
            source=pending_rows,
        )
    for snapshot in pending_snapshots:
        table.commit(
            merge_snapshot(
                table.read(), cleaned.filter(col("snapshot") == snapshot), merge_key
            )
        )
        storage.touch(spark, marker_paths[snapshot])
    return table.read().withColumn(
        "in_latest", col("last_snapshot") == max(digests, default="")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments that were added, removed or changed between consecutive snapshots."""
    snapshots = list_snapshots(read_table(spark, data_dir, "estabelecimento"))
    establishments = read_deduplicated(spark, data_dir, "estabelecimento")
    return diff_snapshots(
        establishments, "cnpj_completo", TRACKED_ESTABLISHMENT_FIELDS, snapshots
    ).select(
        "snapshot",
        "cnpj_completo",
        "previous_snapshot",
        "change",
        "changed_fields",
        col("old.codigo_situacao").alias("old_situacao"),
        col("new.codigo_situacao").alias("new_situacao"),
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, legal form, capital and size."""
    snapshots = list_snapshots(read_table(spark, data_dir, "empresa"))
    return versions(
        read_deduplicated(spark, data_dir, "empresa"),
        "cnpj_basico",
        VERSIONED_COMPANY_FIELDS,
        snapshots,
    )


def _read_company_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tax ``regime`` and head office ``uf`` for each company and snapshot."""
    establishments = read_deduplicated(spark, data_dir, "estabelecimento")
    head_offices = establishments.filter(
        col("matriz_filial") == codes.HEAD_OFFICE
    ).groupBy(*COMPANY_KEY)
    regime_conditions = {
        "mei": col("opcao_mei") == "S",
        "simples": col("opcao_simples") == "S",
    }
    return (
        read_deduplicated(spark, data_dir, "empresa")
        .join(read_deduplicated(spark, data_dir, "simples"), list(COMPANY_KEY), "left")
        .join(
            head_offices.agg(min_by("uf", "cnpj_completo").alias("uf")),
            list(COMPANY_KEY),
            "left",
        )
        .select(
            *COMPANY_KEY,
            first_matching_label(regime_conditions, "none").alias("regime"),
            "uf",
        )
    )


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per state, the companies that enter, leave, keep or switch tax regimes between consecutive snapshots.

    A regime is mei, simples or none, or ``absent`` if the company is missing from the snapshot. The state is that of
    the head office in the later snapshot, or in the earlier one if the company was removed.
    """
    next_by_snapshot = dict(
        pairwise(list_snapshots(read_table(spark, data_dir, "empresa")))
    )
    snapshot = col("snapshot")
    to_snapshot = col("later")
    previous_by_snapshot = {curr: prev for prev, curr in next_by_snapshot.items()}
    # Emit each row twice: as the new side of one transition and the old side of the next.
    exploded = _read_company_regimes(spark, data_dir).withColumn(
        "later", explode(array(snapshot, label(snapshot, next_by_snapshot)))
    )
    transitions = (
        exploded.filter(to_snapshot.isin(*previous_by_snapshot))
        .groupBy("cnpj_basico", "later")
        .agg(
            max_by("uf", snapshot).alias("uf"),
            F.max(when(snapshot < to_snapshot, col("regime"))).alias("old_regime"),
            F.max(when(snapshot == to_snapshot, col("regime"))).alias("new_regime"),
        )
    )
    filled = transitions.fillna(
        {"uf": "unknown", "old_regime": "absent", "new_regime": "absent"}
    )
    snapshot_columns = to_snapshot.alias("snapshot"), label(
        to_snapshot, previous_by_snapshot
    ).cast("string").alias("previous_snapshot")
    return filled.groupBy(*snapshot_columns, "uf", "old_regime", "new_regime").agg(
        count("*").alias("companies")
    )
