"""Data-quality checks over the stored catalog: dangling references and repeated bridge rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.sources.catalog import Catalog

# (bridge table, column, referenced table, referenced key) for every foreign-key check.
FOREIGN_KEY_CHECKS = [
    ("master_genres", "id_master", "masters", "id_master"),
    ("master_styles", "id_master", "masters", "id_master"),
    ("master_versions", "id_master", "masters", "id_master"),
    ("release_genres", "id_release", "releases", "id_release"),
    ("release_styles", "id_release", "releases", "id_release"),
    ("master_versions", "id_release", "releases", "id_release"),
    ("release_tracks", "id_release", "releases", "id_release"),
    ("credits", "id_release", "releases", "id_release"),
    ("release_tracks", "id_composition", "tracks", "id_composition"),
    ("credits", "id_artist", "artists", "id_artist"),
]

BRIDGES = ["master_genres", "master_styles", "release_genres", "release_styles", "master_versions", "release_tracks", "credits"]


def dangling_bridge_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign-key check: bridge rows whose value is missing from its entity, and distinct such values."""
    parts = []
    for table, column, target, key in FOREIGN_KEY_CHECKS:
        # rows per distinct value first, so a hot value (artist 0) is one row in the anti-join
        values = tables[table].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = tables[target].select(F.col(key).alias("v"))
        missing = values.join(keys, "v", "left_anti")
        parts.append(
            missing.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_values")
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "distinct_values")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_bridge_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per bridge table: rows, distinct rows and exact repeats."""
    parts = []
    for table in BRIDGES:
        df = tables[table]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows").cast("bigint"), F.lit(0).cast("bigint")).alias("rows"),
                "distinct_rows",
                (F.coalesce(F.col("rows").cast("bigint"), F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias(
                    "extra_rows"
                ),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    c = Catalog(spark, base_dir)
    return {n: getattr(c, n) for n in names}


def dangling_bridge_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    names = {t for check in FOREIGN_KEY_CHECKS for t in (check[0], check[2])}
    return dangling_bridge_rows(_tables(spark, base_dir, names))


def duplicate_bridge_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_bridge_rows(_tables(spark, base_dir, BRIDGES))


DANGLING_BRIDGE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(DISTINCT {c}) AS distinct_values "
    f"FROM {t} WHERE {c} NOT IN (SELECT {k} FROM {e})"
    for t, c, e, k in FOREIGN_KEY_CHECKS
)

DUPLICATE_BRIDGE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_rows"
    for t in BRIDGES
)
