"""Clean streaming registry rows once and fan them out to multiple sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cartorio import codes
from cartorio.functions.documents import parse_cnpj_root
from cartorio.functions.labels import all_matching_labels
from cartorio.operators.cleaning import clean
from cartorio.operators.joins import union_all
from cartorio.sinks.incremental import BatchLog
from cartorio.sources.tables import stream_table
from cartorio.storage import resolve_output_folder
from cartorio.streaming.runner import run_available_now


class FanOut:
    """Route an entity's stream to ``main`` and named subset sinks, quarantining rows without a valid CNPJ root."""

    def __init__(
        self,
        raw_stream: DataFrame,
        entity: str,
        subset_filters: Mapping[str, Column],
        root: str,
    ) -> None:
        self.raw = raw_stream
        self.entity = entity
        self.subsets = subset_filters
        spark = raw_stream.sparkSession
        self.cleaned = BatchLog(
            spark,
            f"{root}/{entity}",
            self._routed(raw_stream).schema,
            partition_by=["sink", "snapshot"],
        )
        self.quarantine = BatchLog(
            spark, f"{root}/{entity}_quarantine", raw_stream.schema
        )

    def _routed(self, raw_df: DataFrame) -> DataFrame:
        """Clean the input and return one row per record and matching sink."""
        sink_names = when(
            col("cnpj_basico").isNotNull(),
            all_matching_labels({"main": lit(True), **self.subsets}),
        )
        return clean(raw_df, self.entity).withColumn("sink", explode(sink_names))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to all sinks. Idempotent: replaying a batch overwrites its previous output."""
        self.cleaned.write(self._routed(batch_df), batch_id)
        self.quarantine.write(
            batch_df.filter(parse_cnpj_root(col("cnpj_basico")).isNull()), batch_id
        )

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that writes each micro-batch to all sinks."""
        return self.raw.writeStream.foreachBatch(self.write_batch)

    def written_roots(self) -> DataFrame:
        """Return the entity, snapshot, sink and CNPJ root of every row written to the sinks."""
        cleaned_df = self.cleaned.read().select("snapshot", "sink", "cnpj_basico")
        quarantined_df = self.quarantine.read().select(
            "snapshot", lit("quarantine").alias("sink")
        )
        return union_all([cleaned_df, quarantined_df]).withColumn(
            "entity", lit(self.entity)
        )


def stream_fan_out(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state: str = "SP",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream establishments and companies to their main, subset and quarantine sinks.

    The subsets are establishments in ``state`` and private companies. Return row counts
    and distinct CNPJ root counts per entity, snapshot and sink.
    """
    output_dir = resolve_output_folder(spark, output)
    state = codes.normalize_state_code(state)
    filters_by_entity = {
        "estabelecimento": {f"uf_{state.lower()}": col("uf") == state},
        "empresa": {
            "empresa_privada": col("natureza_juridica").between(
                *codes.PRIVATE_LEGAL_FORM_RANGE
            )
        },
    }
    fan_outs = [
        FanOut(
            stream_table(spark, data_dir, entity, files_per_batch),
            entity,
            filters_by_entity[entity],
            output_dir,
        )
        for entity in filters_by_entity
    ]
    run_available_now(
        {fan_out.entity: fan_out.writer() for fan_out in fan_outs}, output_dir
    )
    written_df = union_all(fan_out.written_roots() for fan_out in fan_outs)
    return written_df.groupBy("entity", "snapshot", "sink").agg(
        count("*").alias("row_count"),
        count_distinct("cnpj_basico").alias("distinct_roots"),
    )
