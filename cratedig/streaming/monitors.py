"""Streaming crawl monitor: fetch counts per hour of fetch time and page kind.

Each micro-batch appends its fetches, stored by day, and then counts anew the hours
that it touched. A fetch that arrives days late so counts in its own hour, and no
state grows with the stream. Both writes go under the micro-batch's id, so a replay
overwrites them; the report keeps the latest count of each hour.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.session import new_work_dir
from cratedig.sources.catalog import stream_responses

FETCH_SCHEMA = "url string, fetched_at timestamp, kind string, status int, b long, day date"
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetches", T.LongType()),
        T.StructField("ok", T.LongType()),
        T.StructField("throttled", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def count_windows(fetches: DataFrame) -> DataFrame:
    """Distinct fetches per hour and kind."""
    d = fetches.dropDuplicates(["url", "fetched_at"])
    return d.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status") == 429, 1)).alias("throttled"),
    )


def start_fetch_windows(responses_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the counts under ``out_dir`` current as responses arrive."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{out_dir}/fetches/b={batch_id}"
        fetches = batch.dropDuplicates(["url", "fetched_at"]).withColumn("day", F.to_date("fetched_at"))
        fetches.write.mode("overwrite").partitionBy("day").parquet(folder)
        known = spark.read.schema(FETCH_SCHEMA).parquet(f"{out_dir}/fetches").filter(F.col("b") <= batch_id)
        new = known.filter(F.col("b") == batch_id)
        hour = F.date_trunc("hour", "fetched_at").alias("hour")
        days = [r["day"] for r in new.select("day").distinct().collect()]  # few, and each names one folder
        touched = new.select("day", hour).distinct()
        again = known.filter(F.col("day").isin(days)).withColumn("hour", hour).join(touched, ["day", "hour"], "left_semi")
        counts = count_windows(again).withColumn("batch", F.lit(batch_id).cast("long"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/windows/b={batch_id}")

    writer = (
        responses_stream.select("url", "fetched_at", "kind", "status")
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of every hour: its row from the latest micro-batch that touched it; none before the first."""
    try:
        rows = spark.read.schema(WINDOW_SCHEMA).parquet(f"{out_dir}/windows")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType(WINDOW_SCHEMA.fields[:-1]))
    latest = rows.groupBy("window_start", "kind").agg(
        F.max_by(F.struct("fetches", "ok", "throttled"), "batch").alias("v")
    )
    return latest.select("window_start", "kind", "v.fetches", "v.ok", "v.throttled")


def stream_fetch_windows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored responses through the monitor; final counts per hour and kind."""
    work = new_work_dir(spark, "fetch-windows")
    q = start_fetch_windows(stream_responses(spark, base_dir), f"{work}/counts", f"{work}/checkpoint")
    q.awaitTermination()
    return latest_windows(spark, f"{work}/counts")


FETCH_WINDOWS_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, kind, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 429) AS throttled
FROM (SELECT DISTINCT url, fetched_at, kind, status FROM responses) GROUP BY 1, 2
"""
