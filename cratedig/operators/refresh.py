"""Bringing stored masters and releases up to date with their newest pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig import schemas
from cratedig.operators import extract as X
from cratedig.operators import load
from cratedig.session import Materializer, new_work_dir
from cratedig.sources.catalog import scan_responses

# Tables that describe a page's own master or release, and the column with its id. The others only gain rows.
PAGE_TABLES = {
    "master": "id_master", "master_release": "id_master", "master_genre": "id_master", "master_style": "id_master", "master_composition": "id_master",
    "release": "id_release", "release_genre": "id_release", "release_style": "id_release", "release_composition": "id_release", "credit": "id_release",
}


def newest_pages(acc: DataFrame) -> DataFrame:
    """Of each master's and release's accepted pages the newest: by fetch time, then the smallest ``final_url``, then ``url``."""
    age = F.struct((-F.unix_micros("fetched_at")).alias("age"), "final_url", "url")
    newest = acc.groupBy("kind", "page_id").agg(F.min(age).alias("first")).select("kind", "page_id", "first.final_url", "first.url", F.timestamp_micros(-F.col("first.age")).alias("fetched_at"))
    return acc.join(newest, ["kind", "page_id", "final_url", "url", "fetched_at"], "left_semi")


def count_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Numbers of keys ``added``, ``changed`` (other columns differ) and ``removed``. Repeated rows count once."""
    sides = before.withColumn("_old", F.lit(True)).withColumn("_new", F.lit(False)).unionByName(after.withColumn("_old", F.lit(False)).withColumn("_new", F.lit(True)))
    rows = sides.groupBy(*before.columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    per_key = rows.groupBy(*keys).agg(F.max("_old").alias("old"), F.max("_new").alias("new"), F.min(F.col("_old") & F.col("_new")).alias("same"))
    return per_key.agg(F.count_if(F.expr("new AND NOT old")).alias("added"), F.count_if(F.expr("new AND old AND NOT same")).alias("changed"), F.count_if(F.expr("old AND NOT new")).alias("removed"))


def refresh_catalog(spark: SparkSession, responses: DataFrame, stored: dict[str, DataFrame | None], out_dir: str) -> DataFrame:
    """Writes all fifteen tables to ``<out_dir>/<table>``, updated from ``responses``; returns the changes per table.

    A master's or release's newest accepted page replaces its row, and its rows in each bridge table that the page has
    rows for. Tracks, artists, genres, styles and roles gain what they lack, as in a load. All else stays. Rejected pages
    go to ``<out_dir>/_rejected`` with the reason. Running it again on its own result changes nothing.
    """
    keep = Materializer(spark, "refresh")
    details = X.detail_pages(keep(X.parse_pages(load.pages_for(responses, schemas.CATALOG), dedupe=False)))
    X.rejected(details).dropDuplicates(["url", "fetched_at"]).write.mode("errorifexists").parquet(f"{out_dir}/_rejected")
    acc = X.accepted(details)
    newest = keep(newest_pages(acc))
    changes = []
    for table, (schema, keys, _) in schemas.CATALOG.items():
        before = stored.get(table)
        if before is None:
            before = spark.createDataFrame([], schema)
        if table in PAGE_TABLES:
            page = PAGE_TABLES[table]
            new = keep(X.INCOMING[table](newest).select(*schema.names).distinct())
            ids = new.select(page).distinct()
            old, rest = before.join(ids, page, "left_semi"), before.join(ids, page, "left_anti")
        else:
            new = keep(load.new_rows(table, before, acc))
            old, rest = before.limit(0), before
        rest.select(*schema.names).unionByName(new).write.mode("errorifexists").parquet(f"{out_dir}/{table}")
        counts = count_changes(old.select(*schema.names), new, keys or schema.names)
        changes.append(counts.select(F.lit(table).alias("table_name"), "added", "changed", "removed"))
    return reduce(DataFrame.unionByName, changes)


def refresh_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the stored responses change in the stored catalog when their newest pages replace older rows."""
    return refresh_catalog(spark, scan_responses(spark, base_dir), load.stored_tables(spark, base_dir), new_work_dir(spark, "refreshed"))
