"""The stored catalog as tables bucketed by key.

A load looks up each new row's key in the stored table. If that is bucketed by the key, only the new rows are shuffled, to
where their buckets are; the stored table, which may be thousands of times larger, is read in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig import schemas
from cratedig.sources.catalog import scan_catalog


def keys_of(table: str) -> list[str]:
    """What a catalog table's rows are looked up by: its key, or all columns of a bridge table."""
    schema, keys, _ = schemas.CATALOG[table]
    return keys or schema.names


def bucket_catalog(spark: SparkSession, base_dir: str, out_dir: str, buckets: int, prefix: str = "catalog_") -> dict[str, DataFrame | None]:
    """Writes the stored tables under ``base_dir`` to ``out_dir``, bucketed by key, and returns them by catalog table name.

    The result can be passed to the load functions in place of ``load.stored_tables``. The tables are registered in the
    session's catalog as ``prefix`` and their name. A bucket should fit into an executor's memory.
    """
    for table, (_schema, _keys, stored) in schemas.CATALOG.items():
        if stored:
            keys = keys_of(table)
            writer = scan_catalog(spark, base_dir, stored).repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
            writer.option("path", f"{out_dir.rstrip('/')}/{table}").saveAsTable(prefix + table)
    return {table: spark.table(prefix + table) if stored else None for table, (_s, _k, stored) in schemas.CATALOG.items()}


def open_bucketed(spark: SparkSession, out_dir: str, buckets: int, prefix: str = "catalog_") -> dict[str, DataFrame | None]:
    """The tables that ``bucket_catalog`` wrote, registered anew in a session that doesn't know them."""
    out = {}
    for table, (schema, _keys, stored) in schemas.CATALOG.items():
        if stored:
            keys = ", ".join(keys_of(table))
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {prefix}{table} ({columns}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{out_dir.rstrip('/')}/{table}'"
            )
        out[table] = spark.table(prefix + table) if stored else None
    return out
