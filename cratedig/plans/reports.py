"""The seven catalog reports and the named-report entry point.

Each report returns a two-column DataFrame (label, value). Reports are fully
distributed: aggregations are partial (map-side) before their shuffle, totals are
one-row aggregates attached after grouping, and ordering is left to the caller
except where the report is a top-k by definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig import schemas
from cratedig.functions import expressions as E
from cratedig.operators import load
from cratedig.session import new_work_dir
from cratedig.sources.catalog import Catalog, scan_catalog, scan_responses


def decade_distribution(masters: DataFrame) -> DataFrame:
    """Masters per decade of their year; NULL years form their own group."""
    return masters.groupBy(E.decade("year").alias("decade")).agg(F.count(F.lit(1)).alias("count"))


def _top_tags(entity: DataFrame, tags: DataFrame, key: str, tag_col: str, label: str, n: int) -> DataFrame:
    joined = tags.join(entity.select(key), key, "inner")
    counts = joined.groupBy(F.col(tag_col).alias(label)).agg(F.count(F.lit(1)).alias("master_count"))
    return counts.orderBy(F.col("master_count").desc(), F.col(label).asc()).limit(n)


def top_genres(masters: DataFrame, master_genres: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` genres with most master tag rows (stored masters only), ties by name."""
    return _top_tags(masters, master_genres, "id_master", "genre_name", "genre", n)


def top_styles(masters: DataFrame, master_styles: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` styles with most master tag rows (stored masters only), ties by name."""
    return _top_tags(masters, master_styles, "id_master", "style_name", "style", n)


def length_distribution(tracks: DataFrame) -> DataFrame:
    """Tracks with a known length per length bucket."""
    return (
        tracks.filter(F.col("length").isNotNull())
        .groupBy(E.length_bucket("length").alias("category"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def script_counts(tracks: DataFrame) -> DataFrame:
    """Tracks per title script: cyrilic, latin, or NULL for a missing title."""
    return tracks.groupBy(E.script_kind("name").alias("kind")).agg(F.count(F.lit(1)).alias("count"))


def script_share(tracks: DataFrame) -> DataFrame:
    """Percentage of all tracks per title script."""
    counts = script_counts(tracks)
    total = counts.agg(F.sum("count").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "kind", E.percent_half_up("count", "total").alias("count")
    )


def masters_per_genre_count(masters: DataFrame, master_genres: DataFrame) -> DataFrame:
    """Per stored master, its number of genre tag rows (repeats count)."""
    per_master = master_genres.groupBy("id_master").agg(F.count(F.lit(1)).alias("genre_count"))
    return per_master.join(masters.select("id_master"), "id_master", "inner")


def genre_count_distribution(masters: DataFrame, master_genres: DataFrame) -> DataFrame:
    """How many stored masters have one, two, three, or four or more genre tag rows."""
    return (
        masters_per_genre_count(masters, master_genres)
        .groupBy(E.genre_count_bucket("genre_count").alias("kind"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def genre_count_share(masters: DataFrame, master_genres: DataFrame) -> DataFrame:
    """The genre-count buckets as percentages of all master ids seen in the genre tags."""
    counts = genre_count_distribution(masters, master_genres)
    total = master_genres.agg(F.count_distinct("id_master").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "kind", E.percent_half_up("count", "total").alias("count")
    )


REPORTS = {
    "decade_distribution": lambda c: decade_distribution(c.masters),
    "top_genres": lambda c: top_genres(c.masters, c.master_genres),
    "length_distribution": lambda c: length_distribution(c.tracks),
    "script_share": lambda c: script_share(c.tracks),
    "script_counts": lambda c: script_counts(c.tracks),
    "genre_count_distribution": lambda c: genre_count_distribution(c.masters, c.master_genres),
    "genre_count_share": lambda c: genre_count_share(c.masters, c.master_genres),
}

DEFAULT_REPORT = "genre_count_share"


def run_report(spark: SparkSession, base_dir: str, report: str = DEFAULT_REPORT) -> DataFrame:
    """Run one named report over the stored catalog as (label, value) pairs."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(REPORTS)}")
    return _labelled(REPORTS[report](Catalog(spark, base_dir)))


def _labelled(report: DataFrame) -> DataFrame:
    label, value = report.columns
    return report.select(F.col(label).cast("string").alias("label"), F.col(value).cast("decimal(38,2)").alias("value"))


def reports_after_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """All reports, one below the other, over the catalog as it is after loading the stored responses."""
    catalog_dir = new_work_dir(spark, "catalog")
    tables = ["master", "master_genre", "composition"]
    stored = {t: scan_catalog(spark, base_dir, schemas.CATALOG[t][2]) for t in tables}
    load.load_batch(spark, scan_responses(spark, base_dir), stored, catalog_dir, "all", tables)
    loaded = load.LoadedCatalog(spark, base_dir, catalog_dir)
    parts = [_labelled(report(loaded)).select(F.lit(name).alias("report"), "*") for name, report in REPORTS.items()]
    return reduce(DataFrame.unionByName, parts)


def report_query(name: str):
    """A (spark, base_dir) callable for one report."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return REPORTS[name](Catalog(spark, base_dir))

    run.__name__ = name
    return run


decade_distribution_query = report_query("decade_distribution")
top_genres_query = report_query("top_genres")
length_distribution_query = report_query("length_distribution")
script_share_query = report_query("script_share")
script_counts_query = report_query("script_counts")
genre_count_distribution_query = report_query("genre_count_distribution")
genre_count_share_query = report_query("genre_count_share")


def top_styles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalog(spark, base_dir)
    return top_styles(c.masters, c.master_styles)


# Expected-result SQL (DuckDB dialect) stating what each report returns, used by the tests.
DECADE_SQL = "CAST(floor(year / 10) * 10 AS BIGINT) || 's'"
SCRIPT_SQL = (
    "CASE WHEN regexp_matches(name, '[Α-Ωα-ωА-я]') THEN 'cyrilic' WHEN name IS NOT NULL THEN 'latin' END"
)
GENRE_BUCKET_SQL = (
    "CASE genre_count WHEN 1 THEN 'one_genre' WHEN 2 THEN 'two_genres' WHEN 3 THEN 'three_genres' "
    "ELSE 'four_and_more_genres' END"
)

DECADE_DISTRIBUTION_SQL = f"SELECT {DECADE_SQL} AS decade, count(*) AS count FROM masters GROUP BY 1"

TOP_GENRES_SQL = """
SELECT g.genre_name AS genre, count(*) AS master_count
FROM master_genres g JOIN masters m USING (id_master)
GROUP BY 1 ORDER BY master_count DESC, genre LIMIT 6
"""

TOP_STYLES_SQL = """
SELECT s.style_name AS style, count(*) AS master_count
FROM master_styles s JOIN masters m USING (id_master)
GROUP BY 1 ORDER BY master_count DESC, style LIMIT 6
"""

LENGTH_DISTRIBUTION_SQL = """
SELECT CASE WHEN length <= 90 THEN 'below90' WHEN length <= 180 THEN 'below180'
            WHEN length <= 240 THEN 'below240' WHEN length <= 300 THEN 'below300'
            WHEN length <= 360 THEN 'below360' ELSE 'over360' END AS category,
       count(*) AS count
FROM tracks WHERE length IS NOT NULL GROUP BY 1
"""

SCRIPT_COUNTS_SQL = f"SELECT {SCRIPT_SQL} AS kind, count(*) AS count FROM tracks GROUP BY 1"

SCRIPT_SHARE_SQL = f"""
WITH c AS ({SCRIPT_COUNTS_SQL}), tot AS (SELECT count(*) AS t FROM tracks)
SELECT kind, CAST(((20000 * c.count + t) // (2 * t)) / 100.0 AS DECIMAL(38,2)) AS count FROM c, tot
"""

GENRE_COUNT_DISTRIBUTION_SQL = f"""
WITH per AS (SELECT g.id_master, count(*) AS genre_count
             FROM master_genres g JOIN masters m USING (id_master) GROUP BY 1)
SELECT {GENRE_BUCKET_SQL} AS kind, count(*) AS count FROM per GROUP BY 1
"""

GENRE_COUNT_SHARE_SQL = f"""
WITH d AS ({GENRE_COUNT_DISTRIBUTION_SQL}), tot AS (SELECT count(DISTINCT id_master) AS t FROM master_genres)
SELECT kind, CAST(((20000 * d.count + t) // (2 * t)) / 100.0 AS DECIMAL(38,2)) AS count FROM d, tot
"""

RUN_REPORT_SQL = f"""
WITH r AS ({GENRE_COUNT_SHARE_SQL})
SELECT kind AS label, CAST(count AS DECIMAL(38,2)) AS value FROM r
"""
