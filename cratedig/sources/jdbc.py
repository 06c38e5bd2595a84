"""Read a catalog table that still lives in a relational database.

Spark's JDBC source splits the read on a numeric key into ``num_partitions``
range queries, so a large table is pulled in parallel rather than through one
connection. The database's JDBC driver must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratedig import schemas
from cratedig.sources.catalog import STORED


def declared_schema(table: str) -> StructType | None:
    """The schema of a catalog table by either of its names; None for other tables."""
    name = table.split(".")[-1].strip('`"').lower()
    return STORED[name] if name in STORED else schemas.CATALOG.get(name, (None,))[0]


def scan_catalog_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """One catalog table over JDBC, cast to its declared schema.

    ``table`` is the database's own name (``master``, ``composition`` ...) or that of a stored table (``masters``,
    ``tracks`` ...), in any case and with or without a database's name before it.
    ``key`` and ``bounds`` (the key's smallest and largest value) split the read;
    without them the table is read by one query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if key and bounds:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    schema = declared_schema(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
