"""Structured Streaming loaders: responses arrive as files and are loaded per micro-batch.

Each micro-batch runs the same insert-if-absent load as the batch job, keyed by
a batch id made of the stream's checkpoint identity and Spark's micro-batch id.
Spark replays an interrupted micro-batch with the same id after a restart; the
catalog's commit record makes that replay a no-op once committed, and an
overwrite of the partial output otherwise, so no row is lost or added twice.
The stream needs no state store: its only lasting state is the catalog itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.functions import expressions as E
from cratedig.operators import load as LD
from cratedig.session import ensure_importable, new_work_dir
from cratedig.sources.catalog import scan_catalog, stream_responses


def _batch_key(checkpoint_dir: str, batch_id: int) -> str:
    tag = hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:10]
    return f"{tag}-{batch_id:012d}"


def stream_catalog(
    responses_stream: DataFrame,
    stored: dict[str, DataFrame | None],
    catalog_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    tables: list[str] | None = None,
    on_added=None,
):
    """Start the streaming load; returns the StreamingQuery."""
    spark = responses_stream.sparkSession
    ensure_importable(spark)

    def load_micro_batch(batch: DataFrame, batch_id: int) -> None:
        LD.load_batch(spark, batch, stored, catalog_dir, _batch_key(checkpoint_dir, batch_id), tables, on_added)

    writer = responses_stream.writeStream.foreachBatch(load_micro_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_catalog_query(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored responses into a fresh catalog folder; rows added per table."""
    work = new_work_dir(spark, "stream-catalog")
    stored = LD.stored_tables(spark, base_dir)
    q = stream_catalog(stream_responses(spark, base_dir, max_files_per_trigger), stored, f"{work}/catalog", f"{work}/checkpoint")
    q.awaitTermination()
    return LD.rows_added(spark, f"{work}/catalog")


DECADE_SCHEMA = T.StructType([T.StructField("decade", T.StringType()), T.StructField("count", T.LongType())])


def stream_decade_distribution(spark: SparkSession, responses_stream: DataFrame, masters: DataFrame, work_dir: str):
    """Load master pages as they arrive and keep masters-per-decade current.

    Each micro-batch writes, before its commit, the decade counts of the masters
    it inserted; the report is the stored masters' counts plus the committed deltas.
    Returns (StreamingQuery, report function).
    """
    catalog_dir = f"{work_dir}/catalog"

    def write_delta(table: str, added: DataFrame, batch_id: str) -> None:
        delta = added.groupBy(E.decade("year").alias("decade")).agg(F.count(F.lit(1)).alias("count"))
        delta.write.mode("overwrite").parquet(f"{catalog_dir}/_decades/batch={batch_id}")

    q = stream_catalog(
        responses_stream.filter(F.col("kind") == "master"),
        {"master": masters},
        catalog_dir,
        f"{work_dir}/checkpoint",
        tables=["master"],
        on_added=write_delta,
    )

    def report() -> DataFrame:
        base = masters.groupBy(E.decade("year").alias("decade")).agg(F.count(F.lit(1)).alias("count"))
        batches = LD.committed_batches(spark, catalog_dir)
        parts = base
        if batches:
            full = T.StructType(DECADE_SCHEMA.fields + [T.StructField("batch", T.StringType())])
            deltas = spark.read.schema(full).option("basePath", f"{catalog_dir}/_decades").parquet(f"{catalog_dir}/_decades")
            parts = base.unionByName(deltas.filter(F.col("batch").isin(batches)).drop("batch"))
        return parts.groupBy("decade").agg(F.sum("count").cast("bigint").alias("count"))

    return q, report


def stream_decade_distribution_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masters per decade after streaming the stored master pages into the stored masters."""
    work = new_work_dir(spark, "stream-decades")
    q, report = stream_decade_distribution(spark, stream_responses(spark, base_dir), scan_catalog(spark, base_dir, "masters"), work)
    q.awaitTermination()
    return report()
