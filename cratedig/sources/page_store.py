"""Parsed pages kept by fetch, so that a page is parsed once however many jobs load it."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.operators import extract as X

FETCH = ["url", "fetched_at"]
DAY = "day"


def fetch_day() -> Column:
    """The day of a fetch as text, by which pages and the history of fetches are filed."""
    return F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("none"))


def fetch_days(responses: DataFrame) -> list[str]:
    """The days on which these responses were fetched; as many as the crawl has days, at most."""
    return sorted(r[0] for r in responses.select(fetch_day()).distinct().collect())


class PageStore:
    """A folder of parsed pages, filed by day of fetch.

    Each row stands for itself, so what a crashed job left behind is used and only the rest is parsed again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def stored(self, days: list[str] | None = None) -> DataFrame | None:
        """The pages kept for ``days``, or all; None before the first are written. Repeated fetches may be repeated here."""
        schema = T.StructType([*X.PAGE_SCHEMA.fields, T.StructField(DAY, T.StringType())])
        try:
            pages = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return None
            raise
        return pages if days is None else pages.where(F.col(DAY).isin(days))

    def pages(self, responses: DataFrame) -> DataFrame:
        """The parsed pages of ``responses``. Those not yet kept are parsed and added first.

        Days of which nothing is kept are parsed where they are read. Of the others, only fetches that are missing are
        looked up again for their bodies; if none is, no body is read.
        """
        usable = X.processable(responses)
        days = fetch_days(responses)
        kept = self.stored(days)
        fresh = [usable]
        if kept is not None:
            begun = [r[0] for r in kept.select(DAY).distinct().collect()]
            old = fetch_day().isin(begun)
            missing = usable.where(old).select(*FETCH).join(kept.select(*FETCH), FETCH, "left_anti").distinct()
            fresh = [] if len(begun) == len(days) else [usable.where(~old)]
            if not missing.isEmpty():
                fresh.append(usable.where(old).join(missing, FETCH, "left_semi"))
        if fresh:
            parsed = X.parse_pages(reduce(DataFrame.unionByName, fresh), dedupe=False)
            parsed.withColumn(DAY, fetch_day()).write.mode("append").partitionBy(DAY).parquet(self.path)
        wanted = usable.select(*FETCH).distinct()
        kept = self.stored(days)
        return X.parse_pages(usable, dedupe=False) if kept is None else kept.drop(DAY).join(wanted, FETCH, "left_semi").select(*X.PAGE_SCHEMA.names)
